"""Merging of new, late-arriving and corrected readings into an SCD Type 2 history table."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, lit, when

from groundstop.errors import KeyViolationError
from groundstop.functions.clock import format_timestamp
from groundstop.functions.values import is_true
from groundstop.operators.keys import any_field_changed, latest_per_key, join_snapshots
from groundstop.operators.sieve import is_large_input
from groundstop.operators.tuning import (
    BROADCAST_LIMIT_ROWS,
    broadcast_if_small,
    scanned_bytes,
)
from groundstop.plans.weather import (
    HISTORY_ORDER,
    close_intervals,
    format_history_for_export,
    filter_valid_after,
)
from groundstop.storage.catalog import (
    WEATHER_CONDITION_FIELDS,
    DDS_WEATHER,
    is_open_ended,
)
from groundstop.storage.periods import PeriodGranularity
from groundstop.storage.scratch import materialize
from groundstop.storage.table import SMALL_TABLE_BYTES, Snapshot, Table


def merge_into_history(
    table: Table, updates: DataFrame, are_current: bool = False
) -> set[str]:
    """Upsert history rows, closing and splitting the existing intervals they fall into.

    Writes and returns only the periods that gain a row or contain one whose end time may change.
    If those periods are large, only rows overlapping their airport's update range are processed
    and replaced, unless they are the majority and exceed the broadcast limit. Later rows supply
    only their earliest start times, as boundaries that close the preceding intervals.

    Duplicate readings resolve to the latest processing timestamp. With ``are_current``, staging
    has already selected the current versions, so the updates replace the existing rows.
    """
    snapshot = table.snapshot()
    latest = latest_per_key(updates, table.spec.key, HISTORY_ORDER)
    if not snapshot.periods:
        return table.upsert(close_intervals(latest), is_keyed=True)
    if not (affected_periods := _affected_periods(table, snapshot, updates)):
        return affected_periods

    affected_rows = snapshot.read(affected_periods)
    later_rows = snapshot.read(
        {
            period
            for period in snapshot.periods - affected_periods
            if period > min(affected_periods)
        }
    )
    if use_row_level_update := scanned_bytes(affected_rows) > SMALL_TABLE_BYTES:
        time_ranges = broadcast_if_small(materialize(get_entry_time_ranges(updates)))
        existing = snapshot.located(affected_periods).join(time_ranges, "airport_rk")
        overlap_cnt = existing.where(_overlaps_entries()).count()
        use_row_level_update = (
            overlap_cnt <= BROADCAST_LIMIT_ROWS
            or 2 * overlap_cnt <= affected_rows.count()
        )
    if use_row_level_update:
        affected_rows = materialize(existing.where(_overlaps_entries()))
        later_rows = later_rows.join(time_ranges, "airport_rk", "left_semi")
        rows_after_range = existing.where("valid_from_dttm > last_entry")
        later_rows = later_rows.unionByName(rows_after_range, allowMissingColumns=True)

    boundaries = later_rows.groupBy("airport_rk", table.period).agg(
        F.min("valid_from_dttm").alias("valid_from_dttm")
    )
    combined = (
        affected_rows.withColumn("_incoming", lit(False))
        .unionByName(
            latest.withColumn("_incoming", lit(True)), allowMissingColumns=True
        )
        .unionByName(boundaries.select(*table.spec.key), allowMissingColumns=True)
    )
    order_columns = ["local_time"] if are_current else HISTORY_ORDER
    merged = close_intervals(
        combined.drop("valid_to_dttm"), ties=[*order_columns, "_incoming"]
    )
    merged = merged.where("_incoming IS NOT NULL")
    if use_row_level_update:
        table.exchange(affected_rows, merged)
    elif is_large_input(affected_rows):
        table.rewrite_periods(affected_periods, merged)
    else:
        table.replace_periods(affected_periods, merged)
    return affected_periods


def get_entry_time_ranges(updates: DataFrame) -> DataFrame:
    """Return each airport's earliest and latest start time as ``first_entry`` and ``last_entry``."""
    return updates.groupBy("airport_rk").agg(
        F.min("valid_from_dttm").alias("first_entry"),
        F.max("valid_from_dttm").alias("last_entry"),
    )


def filter_valid_during(
    history: Snapshot, periods: Collection[str], granularity: PeriodGranularity
) -> DataFrame:
    """Return the history rows valid at any time from the first period through the last."""
    last_period = max(periods)
    candidates = history.read(
        {period for period in history.periods if period <= last_period}
    )
    return filter_valid_after(candidates, granularity.start_of(min(periods)))


def diff_history(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the rows of ``new`` that were added or changed relative to ``old``.

    The change type is ``insert`` for a new row, ``correct`` if the weather conditions changed, or
    ``shorten`` if only the end time changed.
    """
    change_type = (
        when(isnull("old"), "insert")
        .when(any_field_changed(WEATHER_CONDITION_FIELDS), "correct")
        .when(any_field_changed(["valid_to_dttm"]), "shorten")
    )
    compared = join_snapshots(old, new, DDS_WEATHER.key, "right").select(
        *DDS_WEATHER.key,
        "new.*",
        change_type.alias("change_type"),
        format_timestamp(col("old.valid_to_dttm")).alias("old_valid_to_dttm"),
    )
    changed = compared.where("change_type IS NOT NULL")
    return format_history_for_export(changed, "change_type", "old_valid_to_dttm")


def check_one_open_row(history: DataFrame) -> None:
    """Raise ``KeyViolationError`` unless every airport has exactly one open-ended row."""
    counts = history.groupBy("airport_rk").agg(
        count_if(is_open_ended()).alias("open_cnt")
    )
    if violation := counts.where("open_cnt != 1").first():
        raise KeyViolationError(
            f"the history of {violation.airport_rk} has {violation.open_cnt} open rows"
        )


def check_contiguous_intervals(history: DataFrame) -> None:
    """Raise ``KeyViolationError`` if any airport's validity intervals have a gap or an overlap."""
    intervals = history.select(
        *DDS_WEATHER.key, col("valid_to_dttm").alias("stored_end")
    )
    if (
        violation := close_intervals(intervals)
        .where("stored_end != valid_to_dttm")
        .first()
    ):
        location = f"{violation.airport_rk} after {violation.valid_from_dttm}"
        raise KeyViolationError(f"the history has a gap or an overlap at {location}")


def _affected_periods(table: Table, snapshot: Snapshot, updates: DataFrame) -> set[str]:
    """Return the periods of the updates, plus earlier periods with rows that overlap them."""
    update_periods = table.periods_of(updates)
    last_period = max(update_periods, default="")
    if not (
        earlier_periods := {
            period
            for period in snapshot.periods - update_periods
            if period < last_period
        }
    ):
        return update_periods
    unexpired = filter_valid_after(
        snapshot.read(earlier_periods), table.grain.start_of(min(update_periods))
    )
    cross_period_rows = unexpired.where(
        table.grain.period(col("valid_to_dttm")) != table.period
    )
    overlapping = cross_period_rows.join(
        get_entry_time_ranges(updates), "airport_rk"
    ).where(_overlaps_entries())
    return update_periods | table.periods_of(overlapping)


def _overlaps_entries() -> Column:
    """Return a predicate for rows overlapping the range from ``first_entry`` to ``last_entry``."""
    start = col("valid_from_dttm")
    end = col("valid_to_dttm")
    ends_after_first_entry = (end > col("first_entry")) | is_open_ended()
    return is_true((start <= col("last_entry")) & ends_after_first_entry)
