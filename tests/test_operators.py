"""Tests for the generic operators against brute-force references on random data with a hot key."""

import random
from datetime import timedelta
from itertools import accumulate, pairwise
from statistics import median, median_low

import pytest
from pyspark.sql.functions import coalesce, col, lit, when

from groundstop.functions.clock import MINUTES_PER_HOUR, slot_number
from groundstop.operators import keys, quantiles, trailing, tuning
from groundstop.operators.components import connected_components
from groundstop.operators.intervals import (
    RING_SLOTS,
    join_points_to_intervals,
    with_interval_end,
)
from groundstop.operators.ordered import (
    with_lag_and_lead,
    with_running_total,
    with_runs,
)
from groundstop.schemas import INT, TEXT, TIMESTAMP
from tests.support import at, create_df, sort_rows, get_physical_plan, collect_sorted

START = at("2025-03-08T20:00")
KEYS = ["hot"] * 6 + ["warm", "warm", "cold", ""]
VERSIONED_COLUMNS = {"key": TEXT, "version": INT, "value": TEXT}
EVENT_COLUMNS = {"key": TEXT, "time": TIMESTAMP, "value": INT}


@pytest.fixture
def rng():
    return random.Random(7)


@pytest.fixture
def events(rng):
    """Return rows unique on (key, time), with dense bursts, long gaps and null values."""
    offsets = [
        rng.choice([rng.uniform(0, 300), rng.uniform(0, 9000)]) for _ in range(400)
    ]
    times = [
        START + timedelta(minutes=rng.choice([offset, round(offset)]))
        for offset in offsets
    ]
    values_by_key = {
        (rng.choice(KEYS), time): rng.choice([None, *range(-3, 9)]) for time in times
    }
    return sorted((*key, value) for key, value in values_by_key.items())


def group_by_key(events):
    return [[row for row in events if row[0] == key] for key in set(KEYS)]


def test_latest_per_key_keeps_entire_row_including_nulls(spark):
    rows = [
        ("a", 1, "old"),
        ("a", 2, None),
        ("b", None, "x"),
        ("b", 0, "y"),
        (None, 1, "z"),
    ]
    latest_df = keys.latest_per_key(
        create_df(spark, rows, VERSIONED_COLUMNS), ["key"], ["version"]
    )
    assert collect_sorted(latest_df) == [(None, 1, "z"), ("a", 2, None), ("b", 0, "y")]


def test_latest_per_key_deduplicates_before_shuffle(spark):
    df = create_df(
        spark, [("hot", version, "x") for version in range(9)], VERSIONED_COLUMNS
    )
    latest_df = keys.latest_per_key(df, ["key"], ["version"])
    _, shuffle_input_plan = get_physical_plan(latest_df).split("Exchange")
    assert "WindowGroupLimit" in shuffle_input_plan


def test_unversioned_upsert_overwrites_matching_rows(spark):
    target_df = create_df(spark, [("a", 9, "old"), ("b", 9, "kept")], VERSIONED_COLUMNS)
    batch_df = create_df(spark, [("a", 1, None), ("c", 1, "new")], VERSIONED_COLUMNS)
    expected = [("a", 1, None), ("b", 9, "kept"), ("c", 1, "new")]
    assert collect_sorted(keys.upsert(target_df, batch_df, ["key"])) == expected


def test_versioned_upserts_are_commutative_and_idempotent(spark, rng):
    rows = [(rng.choice(KEYS), version, str(rng.random())) for version in range(60)]
    rng.shuffle(rows)
    target_df = create_df(spark, [], VERSIONED_COLUMNS)
    for batch in (rows[40:], rows[:20], rows[20:40], rows[:20]):
        target_df = keys.upsert(
            target_df, create_df(spark, batch, VERSIONED_COLUMNS), ["key"], ["version"]
        )
    assert collect_sorted(target_df) == sorted(
        {row[0]: row for row in sorted(rows)}.values()
    )


@pytest.mark.parametrize("broadcast", [True, False])
def test_split_by_keys_separates_matched_and_unmatched_rows(spark, broadcast):
    target_df = create_df(
        spark, [("a", 1, "x"), ("b", 1, "x"), (None, 1, "x")], VERSIONED_COLUMNS
    )
    batch_df = create_df(
        spark,
        [("a", 2, "y"), ("a", 3, "y"), (None, 2, "y"), ("c", 2, "y")],
        VERSIONED_COLUMNS,
    )
    matched_df, unmatched_df = keys.split_by_keys(
        target_df, batch_df, ["key"], broadcast
    )
    assert (collect_sorted(matched_df, "key"), collect_sorted(unmatched_df, "key")) == (
        [(None,), ("a",)],
        [("b",)],
    )


def test_find_invalid_keys_returns_null_and_duplicate_keys(spark):
    df = create_df(
        spark,
        [("a", 1, ""), ("a", 2, ""), ("", 1, ""), (None, 1, "")],
        VERSIONED_COLUMNS,
    )
    assert collect_sorted(keys.find_invalid_keys(df, ["key"])) == [(None, 1), ("a", 2)]


def test_snapshot_comparison_is_null_safe(spark):
    old_df = create_df(
        spark, [("a", None, None), ("b", 1, None), ("c", 1, "x")], VERSIONED_COLUMNS
    )
    new_df = create_df(
        spark, [("a", None, None), ("b", 1, ""), ("c", None, "y")], VERSIONED_COLUMNS
    )
    joined_df = keys.join_snapshots(old_df, new_df, ["key"], "inner")
    changed_fields = collect_sorted(
        joined_df, "key", keys.changed_field_names(["version", "value"])
    )
    assert changed_fields == [("a", []), ("b", ["value"]), ("c", ["version", "value"])]


@pytest.mark.parametrize("slice_min", [1, MINUTES_PER_HOUR, 10**6])
def test_lag_and_lead_span_time_buckets(spark, events, slice_min):
    actual_df = with_lag_and_lead(
        create_df(spark, events, EVENT_COLUMNS),
        ["key"],
        ["time"],
        slot_number(col("time"), slice_min),
        previous={"before": col("value")},
        following={"after": col("time")},
    )
    null_row = (None, None, None)
    expected = [
        (*row, prev_row[2], next_row[1])
        for rows in group_by_key(events)
        for prev_row, row, next_row in zip(
            [null_row, *rows], rows, [*rows[1:], null_row], strict=False
        )
    ]
    assert collect_sorted(actual_df) == sort_rows(expected)


@pytest.mark.parametrize("slice_min", [1, MINUTES_PER_HOUR, 10**6])
def test_run_start_propagates_across_time_buckets(spark, events, slice_min):
    run_start = when(col("value") == 8, col("time"))
    time_bucket = slot_number(col("time"), slice_min)
    actual_df = with_runs(
        create_df(spark, events, EVENT_COLUMNS),
        ["key"],
        ["time"],
        time_bucket,
        run_start,
    )
    expected = []
    for rows in group_by_key(events):
        for position, row in enumerate(rows):
            run_starts = [
                (rows[n][1], position - n)
                for n in range(position + 1)
                if rows[n][2] == 8
            ]
            expected.append((*row, *(run_starts[-1] if run_starts else (None, None))))
    assert collect_sorted(actual_df) == sort_rows(expected)


@pytest.mark.parametrize("slice_min", [1, MINUTES_PER_HOUR, 10**6])
def test_running_totals_accumulate_across_time_buckets(spark, events, slice_min):
    time_bucket = slot_number(col("time"), slice_min)
    amount = coalesce("value", lit(0))
    actual_df = with_running_total(
        create_df(spark, events, EVENT_COLUMNS), ["key"], ["time"], time_bucket, amount
    )
    expected = []
    for rows in group_by_key(events):
        totals = list(accumulate(value or 0 for *_, value in rows))
        expected += [
            (*row, total, totals[-1]) for row, total in zip(rows, totals, strict=True)
        ]
    assert collect_sorted(actual_df) == sort_rows(expected)


def test_interval_end_equals_next_interval_start(spark, events):
    actual_df = with_interval_end(
        create_df(spark, events, EVENT_COLUMNS), ["key"], "time", "until"
    )
    expected = [
        (*row, next_row[1])
        for rows in group_by_key(events)
        for row, next_row in pairwise([*rows, (0, None)])
    ]
    assert collect_sorted(actual_df) == sort_rows(expected)


@pytest.mark.parametrize("how", ["left", "inner"])
def test_range_join_matches_points_to_all_containing_intervals(spark, rng, events, how):
    ring_period = timedelta(hours=RING_SLOTS)
    lengths = [
        None,
        timedelta(),
        timedelta(microseconds=1),
        timedelta(hours=1),
        ring_period,
        3 * ring_period,
    ]
    intervals = [
        (key, time, None if (length := rng.choice(lengths)) is None else time + length)
        for key, time, _ in rng.sample(events, 40)
    ]
    points = [
        (key, time + rng.choice([-1, 0, 0, 1, 2]) * ring_period)
        for key, time, _ in events
    ]
    points += [(key, end) for key, _, end in intervals] + [
        (None, START),
        ("other", START),
    ]

    joined_df = join_points_to_intervals(
        create_df(spark, points, {"key": TEXT, "at": TIMESTAMP}),
        create_df(
            spark, intervals, {"key": TEXT, "start": TIMESTAMP, "end": TIMESTAMP}
        ),
        ["key"],
        "at",
        ("start", "end"),
        how,
    )
    expected = []
    for key, timestamp in points:
        matches = [
            (start, end)
            for interval_key, start, end in intervals
            if interval_key == key
            and timestamp
            and start <= timestamp
            and (end is None or timestamp < end)
        ]
        unmatched = [(None, None)] if how == "left" else []
        expected += [(key, timestamp, *bounds) for bounds in matches or unmatched]
    assert collect_sorted(joined_df) == sort_rows(expected)


def test_trailing_window_bounds_are_inclusive(spark, rng, events):
    lookback = timedelta(minutes=90)
    event_minutes = [
        (key, time.replace(second=0, microsecond=0)) for key, time, _ in events
    ]
    window_ends = {
        (key, time + rng.choice([0, 1]) * lookback) for key, time in event_minutes
    } | {("none", START)}
    actual_df = trailing.compute_trailing_aggregates(
        create_df(spark, window_ends, {"key": TEXT, "time": TIMESTAMP}),
        create_df(spark, events, EVENT_COLUMNS),
        ["key"],
        "time",
        90,
        {"total": (trailing.SUM, col("value")), "top": (trailing.MAX, col("value"))},
    )
    expected = []
    for key, end in window_ends:
        window_values = [
            row[2]
            for row in events
            if row[0] == key and end - lookback <= row[1] <= end
        ]
        non_null_values = [value for value in window_values if value is not None]
        expected.append(
            (key, end, sum(non_null_values), max(non_null_values, default=None))
        )
    assert collect_sorted(actual_df) == sort_rows(expected)


def test_order_statistics_are_exact(spark, events):
    rows = create_df(spark, [*events, ("void", START, None)], EVENT_COLUMNS)
    actual_df = (
        quantiles.compute_ranked_counts(rows, ["key"], "value")
        .groupBy("key")
        .agg(quantiles.quantile_value("value", 1, 2), quantiles.median("value"))
    )
    expected = [("void", None, None)]
    for rows in group_by_key(events):
        non_null_values = [value for *_, value in rows if value is not None]
        expected.append(
            (rows[0][0], median_low(non_null_values), median(non_null_values))
        )
    assert collect_sorted(actual_df) == sort_rows(expected)


def test_connected_components_on_path_star_and_random_graphs(spark, rng):
    path = rng.sample(range(200), 200)
    edges = [*pairwise(path), *[(399, leaf) for leaf in range(300, 399)], (500, 500)]
    edges += [(rng.randrange(600, 700), rng.randrange(600, 700)) for _ in range(60)]
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components |= dict.fromkeys(merged, merged)

    actual_df = connected_components(
        create_df(spark, edges, {"one": INT, "other": INT})
    )
    component_ids = {node: min(component) for node, component in components.items()}
    assert collect_sorted(actual_df) == sorted(
        pair for pair in component_ids.items() if pair[0] != pair[1]
    )


def test_broadcast_hint_is_applied_only_after_size_check(spark):
    small_df = spark.range(1000)
    large_df = spark.range(10**9)
    assert tuning.broadcast_if_small(large_df) is large_df
    assert tuning.broadcast_if_small(small_df, no_larger_than=large_df) is small_df
    assert "Broadcast" in get_physical_plan(
        large_df.join(tuning.broadcast_if_small(small_df), "id")
    )
