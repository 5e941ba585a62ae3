"""Sketch-based estimates stay within their documented error bounds."""

import math
from collections import defaultdict

import pytest

from groundstop.definitions import get_sql_definition
from groundstop.reports.estimates import QUANTILES
from groundstop.reports.queries import approx_affected_aircraft, approx_delay_quantiles
from tests.support import run_sql

RANK_ERROR = 0.002


@pytest.fixture(params=["large_sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def departures(data_dir):
    columns = "origin_code, flight_month, tail_num, dep_delay_min, cancelled"
    affected_expr = "weather_cancelled OR weather_delayed AS affected"
    return run_sql(
        data_dir,
        f"SELECT {columns}, {affected_expr} FROM ({get_sql_definition('departures')})",
    )


def test_delay_quantiles_are_within_rank_error(spark, data_dir, departures):
    delays = defaultdict(list)
    for flight in departures.to_pylist():
        if not flight["cancelled"] and flight["dep_delay_min"] is not None:
            for month in (flight["flight_month"], "all"):
                delays[flight["origin_code"], month].append(flight["dep_delay_min"])

    rows = approx_delay_quantiles(spark, data_dir).collect()
    assert sorted((row.origin_code, row.flight_month) for row in rows) == sorted(delays)
    for row in rows:
        values = sorted(delays[row.origin_code, row.flight_month])
        assert row.flight_cnt == len(values)
        for name, quantile in QUANTILES.items():
            min_rank = max(math.floor((quantile - RANK_ERROR) * len(values)), 1)
            max_rank = math.ceil((quantile + RANK_ERROR) * len(values))
            assert row[name] in values[min_rank - 1 : max_rank]


def test_aircraft_counts_are_within_tolerance_at_every_grain(
    spark, data_dir, departures
):
    groups = defaultdict(list)
    for flight in departures.to_pylist():
        if flight["tail_num"]:
            for origin in (flight["origin_code"], None):
                for month in (flight["flight_month"], None):
                    groups[origin, month].append(flight)

    rows = approx_affected_aircraft(spark, data_dir).collect()
    assert len(rows) == len(groups)
    for row in rows:
        flights = groups[row.origin_code, row.flight_month]
        aircraft = {flight["tail_num"] for flight in flights}
        affected = {flight["tail_num"] for flight in flights if flight["affected"]}
        assert row.departure_cnt == len(flights)
        assert row.aircraft_est == pytest.approx(len(aircraft), rel=0.05, abs=2)
        assert row.affected_est == pytest.approx(
            len(affected), rel=0.05, abs=2 if affected else 0
        )
