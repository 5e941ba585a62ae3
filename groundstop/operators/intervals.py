"""Validity intervals and point-in-interval range joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    equal_null,
    explode,
    least,
    pmod,
    sequence,
    xxhash64,
)

from groundstop.functions.clock import MINUTES_PER_HOUR, just_before, slot_number
from groundstop.operators.keys import first_per_key
from groundstop.operators.ordered import with_lag_and_lead
from groundstop.operators.tuning import broadcast_if_small
from groundstop.storage.scratch import materialize

# Slot numbers wrap around after this many slots: about half a year with hourly slots.
RING_SLOTS = 4096


def with_interval_end(
    df: DataFrame,
    key: Sequence[str],
    start_col: str,
    end_col: str,
    slice_minutes: int = MINUTES_PER_HOUR,
    ties: Sequence[str] = (),
) -> DataFrame:
    """Add ``end_col`` as the next ``start_col`` value per key, or null on the key's last row.

    A few rows may share a start. Only the one with the greatest values in the ``ties``
    tie-breaker columns is kept, since the others are zero-length intervals.
    """
    slice_by = slot_number(col(start_col), slice_minutes)
    intervals = with_lag_and_lead(
        df, key, [start_col, *ties], slice_by, following={end_col: col(start_col)}
    )
    return intervals.where(~equal_null(start_col, end_col))


def join_points_to_intervals(
    points: DataFrame,
    intervals: DataFrame,
    key: Sequence[str],
    time_col: str,
    bounds: tuple[str, str],
    how: str = "left",
    slot_minutes: Column | int = MINUTES_PER_HOUR,
    few_points: bool = False,
) -> DataFrame:
    """Join points to intervals on the key and ``start <= time_col < end``; a null end is open.

    Joining on the key alone would compare all of an airport's points with all of its intervals
    in one task. Instead, time is bucketed into slots, each interval is exploded into the slots it
    overlaps, and the join is on key and slot. Slot numbers wrap modulo ``RING_SLOTS``, so even an
    open-ended interval produces at most that many rows. Every match is checked against the exact
    bounds.

    ``how`` is ``left`` or ``inner``, or ``right`` before a per-interval aggregation. A right join
    also returns an interval, with null point columns, once for each of its unmatched slots.
    ``slot_minutes`` may be one of the key columns. Apart from the key, the two sides must not
    share a column name.

    With ``few_points``, a first pass finds the slots that contain points, and only the interval
    rows in those slots are shuffled. Do not use it with a ``right`` join.
    """
    start, end = (col(name) for name in bounds)
    key_aliases = {name: f"_interval_{name}" for name in key}
    exploded = _explode_into_slots(intervals, key, bounds, slot_minutes)
    point_time = col(time_col)
    point_bucket = _bucket_hash(key, slot_number(point_time, slot_minutes))
    if few_points:
        exploded = _filter_by_buckets(exploded, points.select(point_bucket))
    condition = [
        col("_point_place") == col("_interval_place"),
        *[col(name) == col(alias) for name, alias in key_aliases.items()],
        (start <= point_time) & (end.isNull() | (point_time < end)),
    ]
    # Spark's size estimate ignores the explode, so force a sort-merge join to prevent a broadcast.
    exploded = exploded.withColumnsRenamed(key_aliases).hint("merge")
    joined = points.withColumn("_point_place", point_bucket).join(
        exploded, condition, how
    )
    if how == "right":
        joined = joined.withColumns(
            {name: col(alias) for name, alias in key_aliases.items()}
        )
    return joined.drop("_point_place", "_interval_place", *key_aliases.values())


def filter_intervals_near_points(
    intervals: DataFrame,
    points: DataFrame,
    key: Sequence[str],
    time_col: str,
    bounds: tuple[str, str],
) -> DataFrame:
    """Keep the intervals that overlap the hourly slot of a point with the same key.

    Intervals must be unique by key and start. Use this to prune them once before several joins
    with a small set of points.
    """
    buckets = points.select(
        _bucket_hash(key, slot_number(col(time_col), MINUTES_PER_HOUR))
    )
    matched = _filter_by_buckets(
        _explode_into_slots(intervals, key, bounds, MINUTES_PER_HOUR), buckets
    )
    return first_per_key(matched, [*key, bounds[0]], ["_interval_place"]).drop(
        "_interval_place"
    )


def _explode_into_slots(
    intervals: DataFrame,
    key: Sequence[str],
    bounds: tuple[str, str],
    slot_minutes: Column | int,
) -> DataFrame:
    start, end = (col(name) for name in bounds)
    first_slot = slot_number(start, slot_minutes)
    last_slot = least(
        slot_number(just_before(end), slot_minutes), first_slot + (RING_SLOTS - 1)
    )
    return (
        intervals.where(end.isNull() | (start < end))
        .withColumn("_slot", explode(sequence(first_slot, last_slot)))
        .select(
            *intervals.columns, _bucket_hash(key, col("_slot")).alias("_interval_place")
        )
    )


def _filter_by_buckets(exploded: DataFrame, buckets: DataFrame) -> DataFrame:
    buckets = broadcast_if_small(
        materialize(buckets.toDF("_interval_place").distinct())
    )
    return exploded.join(buckets, "_interval_place", "left_semi")


def _bucket_hash(key: Sequence[str], slot: Column) -> Column:
    return xxhash64(*key, pmod(slot, RING_SLOTS))
