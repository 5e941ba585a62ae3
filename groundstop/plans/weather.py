"""Build the weather history from raw readings and join flights to point-in-time weather."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from groundstop.functions.clock import (
    DAY,
    MINUTES_PER_HOUR,
    format_timestamp,
    just_before,
    minute_number,
    timestamp_lit,
)
from groundstop.functions.values import finite_or_null, null_to_zero
from groundstop.functions.weather import has_precipitation
from groundstop.functions.zones import TimeZoneShift, near_clock_change
from groundstop.operators.intervals import (
    join_points_to_intervals,
    filter_intervals_near_points,
    with_interval_end,
)
from groundstop.operators.keys import latest_per_key
from groundstop.plans.airports import join_airport
from groundstop.plans.stamps import advance_to_run_interval_end
from groundstop.schemas import READING_KEY, READING_MEASURES, READING_VALUES
from groundstop.storage.catalog import WEATHER_CONDITION_FIELDS, DDS_WEATHER, OPEN_END

VALIDITY_BOUNDS = ("valid_from_dttm", "valid_to_dttm")
SPAN_BOUNDS = ("reading_time", "next_reading_time")

# A DST change can map two readings to one timestamp. Keep the latest load of the later reading.
HISTORY_ORDER = ("local_time", "processed_dttm")

# Local time column for each flight endpoint.
_ENDPOINT_TIME_COLUMNS = {"origin": "sched_local", "dest": "arr_local"}

# All UTC offsets have been a whole number of minutes since this date.
_WHOLE_MINUTE_OFFSETS_SINCE = datetime(1973, 1, 1)


def clean_readings(raw: DataFrame) -> DataFrame:
    """Replace NaN and infinite measures with null."""
    return raw.withColumns(
        {name: finite_or_null(col(name)) for name in READING_MEASURES}
    )


def current_readings(raw: DataFrame) -> DataFrame:
    """Return the most recently loaded reading per station and local time, without merging versions."""
    return clean_readings(latest_per_key(raw, READING_KEY, ["processed_dttm"]))


def prepare_staged_readings(raw: DataFrame, run_end: datetime) -> DataFrame:
    """Clean readings for staging and set ``processed_dttm`` to the end of the run interval."""
    audit_columns = {
        "loaded_dttm": col("processed_dttm"),
        "processed_dttm": timestamp_lit(run_end),
    }
    return clean_readings(raw).withColumns(audit_columns)


def prepare_staged_readings_by_load(raw: DataFrame) -> DataFrame:
    """Like ``prepare_staged_readings``, but derive each row's run interval from its load time."""
    return advance_to_run_interval_end(
        clean_readings(raw).withColumn("loaded_dttm", col("processed_dttm"))
    )


def join_readings_to_airports(
    readings: DataFrame, airports: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join readings to usable airports, adding the airport's ``iata_code`` and ``time_zone``."""
    columns = {name: name for name in ("icao_code", "iata_code", "time_zone")}
    return join_airport(readings, airports, columns, how)


def build_history_entries(
    readings: DataFrame, airports: DataFrame, shift: TimeZoneShift
) -> DataFrame:
    """Convert readings to history rows with no end time. The result may contain duplicate keys."""
    return join_readings_to_airports(readings, airports).select(
        col("iata_code").alias("airport_rk"),
        "w_speed",
        null_to_zero("max_gws").alias("max_gws"),
        col("temperature").alias("t_deg"),
        "w_phenomena",
        shift.apply(col("local_time"), col("time_zone")).alias("valid_from_dttm"),
        "processed_dttm",
        "local_time",
    )


def close_intervals(
    entries: DataFrame, per: Sequence[str] = (), ties: Sequence[str] = ()
) -> DataFrame:
    """Set ``valid_to_dttm`` to the next entry's start, partitioned by airport and ``per``.

    For duplicate keys, the entry with the greatest values in the ``ties`` columns is kept.
    """
    closed = with_interval_end(
        entries, ["airport_rk", *per], *VALIDITY_BOUNDS, ties=ties
    )
    return closed.withColumn(
        "valid_to_dttm", coalesce("valid_to_dttm", timestamp_lit(OPEN_END))
    )


def build_weather_history(
    readings: DataFrame,
    airports: DataFrame,
    shift: TimeZoneShift = TimeZoneShift.UTC_TO_LOCAL,
) -> DataFrame:
    """Build each usable airport's weather history as contiguous, non-overlapping intervals."""
    entries = build_history_entries(clean_readings(readings), airports, shift)
    return close_intervals(latest_per_key(entries, DDS_WEATHER.key, HISTORY_ORDER))


def build_history_from_staged(
    readings: DataFrame, airports: DataFrame, shift: TimeZoneShift
) -> DataFrame:
    """Like ``build_weather_history``, but for clean, deduplicated readings, saving one shuffle."""
    return close_intervals(
        build_history_entries(readings, airports, shift), ties=["local_time"]
    )


def filter_valid_after(history: DataFrame, cutoff: datetime) -> DataFrame:
    """Return rows that end after ``cutoff``. Parquet statistics let the scan skip the rest."""
    return history.where(col("valid_to_dttm") > timestamp_lit(cutoff))


def find_readings_without_airport(
    readings: DataFrame, airports: DataFrame
) -> DataFrame:
    """Find readings rejected from the history because their station matches no usable airport."""
    return join_readings_to_airports(readings, airports, "left_anti").withColumn(
        "problem", lit("no_airport")
    )


def find_readings_lost_to_clock_change(
    readings: DataFrame, airports: DataFrame, shift: TimeZoneShift
) -> DataFrame:
    """Find current readings superseded by a later reading that converts to the same timestamp."""
    local_time = col("local_time")
    zone = col("time_zone")
    history_key_window = Window.partitionBy("iata_code", shift.apply(local_time, zone))
    return (
        join_readings_to_airports(readings, airports)
        .where(near_clock_change(local_time, zone))
        .withColumn("_kept", F.max(local_time).over(history_key_window))
        .where(local_time < col("_kept"))
        .select(*readings.columns, lit("clock_change").alias("problem"))
    )


def find_rejected_readings(
    readings: DataFrame, airports: DataFrame, shift: TimeZoneShift
) -> DataFrame:
    """Find current readings rejected from the history as ``no_airport`` or ``clock_change``."""
    superseded = find_readings_lost_to_clock_change(readings, airports, shift)
    return find_readings_without_airport(readings, airports).unionByName(superseded)


def format_history_for_export(
    history: DataFrame, *extra_columns: Column | str
) -> DataFrame:
    """Format history rows for export. The end is a string because ``OPEN_END`` overflows pandas."""
    valid_to = format_timestamp(col("valid_to_dttm")).alias("valid_to_dttm")
    return history.select(
        "airport_rk",
        *WEATHER_CONDITION_FIELDS,
        "valid_from_dttm",
        valid_to,
        *extra_columns,
    )


def join_weather_history(facts: DataFrame, history: DataFrame, at: str) -> DataFrame:
    """Left join a small set of fact rows to their origin's weather history as of ``at``."""
    is_candidate = _contains_whole_minute(*VALIDITY_BOUNDS) | (
        col("valid_from_dttm") < timestamp_lit(_WHOLE_MINUTE_OFFSETS_SINCE)
    )
    intervals = history.where(is_candidate).select(
        col("airport_rk").alias("origin_airport_dk"),
        *VALIDITY_BOUNDS,
        *WEATHER_CONDITION_FIELDS,
        has_precipitation().alias("has_precip"),
    )
    return join_points_to_intervals(
        facts, intervals, ["origin_airport_dk"], at, VALIDITY_BOUNDS, few_points=True
    )


def reading_spans(
    readings: DataFrame, airports: DataFrame, slice_minutes: int = MINUTES_PER_HOUR
) -> DataFrame:
    """Convert each usable airport's current readings to validity intervals (spans).

    Spans run from ``reading_time`` to ``next_reading_time`` in local time, with no time zone
    conversion. The last span is open-ended.
    """
    airport_readings = join_readings_to_airports(readings, airports).select(
        "iata_code", col("local_time").alias("reading_time"), *READING_VALUES
    )
    return with_interval_end(
        airport_readings, ["iata_code"], *SPAN_BOUNDS, slice_minutes
    )


def spans_in_force(reading_versions: DataFrame, airports: DataFrame) -> DataFrame:
    """Build ``reading_spans`` from all reading versions, keeping only those a flight can match.

    Flights are scheduled on whole minutes, so only the last reading at or before each minute
    boundary matters. This deduplication also selects the latest load and starts map-side, before
    the shuffle. It keeps at most 1440 rows per station per day, regardless of reporting frequency.
    """
    by_minute = reading_versions.withColumn(
        "_minute", minute_number(just_before(col("local_time")))
    )
    latest_per_minute = latest_per_key(
        by_minute, ["icao_code", "_minute"], HISTORY_ORDER
    )
    return reading_spans(clean_readings(latest_per_minute), airports, slice_minutes=DAY)


def join_weather_as_of(
    flights: DataFrame,
    spans: DataFrame,
    how: str = "left",
    airport: str = "origin_code",
    at: str = "sched_local",
    few_flights: bool = False,
) -> DataFrame:
    """Join each flight to the latest reading at or before its local time, with no staleness limit."""
    intervals = (
        spans.where(_contains_whole_minute(*SPAN_BOUNDS))
        .withColumnRenamed("iata_code", airport)
        .withColumn("has_precip", has_precipitation())
    )
    joined = join_points_to_intervals(
        flights, intervals, [airport], at, SPAN_BOUNDS, how, few_points=few_flights
    )
    return joined.drop("next_reading_time")


def with_endpoint_weather(
    utc_departures: DataFrame, spans: DataFrame, is_adverse: Column
) -> DataFrame:
    """Flag adverse weather at each flight's scheduled departure and arrival.

    Adds ``origin_reading_time`` and ``origin_adverse``, and the same for ``dest``. Both are null
    for an endpoint with no matching reading.
    """
    flights = utc_departures
    for endpoint, time_column in _ENDPOINT_TIME_COLUMNS.items():
        # Null arrival times would all fall into one time bucket and skew the join. Fall back to
        # the departure time for those flights and ignore the resulting match.
        with_lookup_time = flights.withColumn(
            "_at", coalesce(time_column, "sched_local")
        )
        has_reading = isnotnull("reading_time") & isnotnull(time_column)
        flights = join_weather_as_of(
            with_lookup_time, spans, airport=f"{endpoint}_code", at="_at"
        ).select(
            *flights.columns,
            when(has_reading, col("reading_time")).alias(f"{endpoint}_reading_time"),
            when(has_reading, is_adverse).alias(f"{endpoint}_adverse"),
        )
    return flights


def filter_endpoint_spans(spans: DataFrame, utc_departures: DataFrame) -> DataFrame:
    """Filter spans to those that ``with_endpoint_weather`` may need for a small set of flights."""
    endpoints = [
        struct(col(f"{endpoint}_code").alias("iata_code"), col(time_column).alias("at"))
        for endpoint, time_column in _ENDPOINT_TIME_COLUMNS.items()
    ]
    points = utc_departures.select(inline(array(*endpoints)))
    return filter_intervals_near_points(spans, points, ["iata_code"], "at", SPAN_BOUNDS)


def _contains_whole_minute(start: str, end: str) -> Column:
    """Check whether an interval contains a minute boundary.

    Flights are scheduled on whole minutes, so no other interval can match. Filtering on this
    before a join leaves at most 60 intervals per station per hour, regardless of reporting frequency.
    """
    start_minute, end_minute = (
        minute_number(just_before(col(bound))) for bound in (start, end)
    )
    return isnull(end) | (end_minute > start_minute)
