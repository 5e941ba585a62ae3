"""Test the reroute search against a brute-force search on a synthetic flight network."""

import random
from datetime import timedelta

import pytest

from groundstop.reports import reroutes
from groundstop.schemas import BOOLEAN, LONG, TEXT, TIMESTAMP
from groundstop.storage.scratch import materialize
from tests.support import at, create_df, get_physical_plan, collect_sorted

COLUMNS = {
    "row_id": LONG,
    **dict.fromkeys(["carrier_code", "origin_code", "dest_code"], TEXT),
    **dict.fromkeys(["dep_utc", "arr_utc"], TIMESTAMP),
    "cancelled": BOOLEAN,
}
QUARTER_HOUR = timedelta(minutes=15)


@pytest.fixture
def flights():
    rng = random.Random(11)

    def make_flight(row_id):
        route = rng.choices("ABCDEFGHIJKLMNOPQRST", [6, 4] + [1] * 18, k=2)
        dep_utc = at("2025-04-10T00:00") + rng.randrange(200) * QUARTER_HOUR
        arr_utc = dep_utc + rng.randint(1, 6) * QUARTER_HOUR
        return row_id, rng.choice("YZZZ"), *route, dep_utc, arr_utc, rng.random() < 0.4

    return [make_flight(row_id) for row_id in range(900)]


def find_earliest_arrival(cancelled_flight, flights, max_legs):
    _, carrier, origin, dest, scheduled_dep, _, _ = cancelled_flight
    candidate_legs = [row[2:6] for row in flights if row[1] == carrier and not row[6]]
    frontier, arrivals = {(origin, scheduled_dep)}, []
    for leg_cnt in range(1, max_legs + 1):
        reached = {
            (leg_dest, arr_utc)
            for leg_origin, leg_dest, dep_utc, arr_utc in candidate_legs
            if arr_utc <= scheduled_dep + timedelta(days=1)
            and any(
                leg_origin == airport and earliest_dep <= dep_utc
                for airport, earliest_dep in frontier
            )
        }
        arrivals += [
            (arr_utc, leg_cnt) for airport, arr_utc in reached if airport == dest
        ]
        frontier = {
            (airport, arr_utc + 3 * QUARTER_HOUR) for airport, arr_utc in reached
        }
    return min(arrivals, default=(None, None))


@pytest.mark.parametrize("max_legs", [1, 2, 3, 4])
def test_finds_earliest_arrival_without_broadcast(
    spark, flights, monkeypatch, max_legs
):
    plans = []

    def materialize_spy(df):
        plans.append(get_physical_plan(df))
        return materialize(df)

    monkeypatch.setattr(reroutes, "materialize", materialize_spy)
    result_df = reroutes.find_best_reroutes(
        create_df(spark, flights, COLUMNS), max_legs
    )
    expected = [
        (row[0], *find_earliest_arrival(row, flights, max_legs))
        for row in flights
        if row[6]
    ]
    assert {leg_cnt for *_, leg_cnt in expected} == {None, *range(1, max_legs + 1)}
    assert collect_sorted(result_df, "row_id", "best_arr_utc", "leg_cnt") == expected
    assert "Broadcast" not in "".join([*plans, get_physical_plan(result_df)])
