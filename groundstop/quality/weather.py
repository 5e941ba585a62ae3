"""Data quality checks for weather readings: key collisions, gaps, revisions and outliers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    col,
    count,
    count_if,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from groundstop.functions.clock import (
    DAY,
    MINUTES_PER_HOUR,
    exact_minutes_between,
    just_after,
    slot_number,
    whole_minutes_between,
)
from groundstop.functions.weather import is_adverse
from groundstop.functions.zones import TimeZoneShift, near_clock_change
from groundstop.operators.keys import (
    changed_field_names,
    any_field_changed,
    join_snapshots,
)
from groundstop.operators.ordered import with_lag_and_lead
from groundstop.operators.quantiles import compute_ranked_counts, quantile_value
from groundstop.operators.tuning import broadcast_if_small
from groundstop.plans.airports import join_airport
from groundstop.plans.dataset import Dataset
from groundstop.plans.figures import with_interval_metrics
from groundstop.plans.weather import (
    join_readings_to_airports,
    clean_readings,
    reading_spans,
    join_weather_as_of,
)
from groundstop.schemas import FILE_KEY, READING_KEY, READING_VALUES
from groundstop.sources.weather_files import get_latest_readings, parse_readings

# An interval between readings is a gap if it exceeds this multiple of the station's median.
GAP_FACTOR = 3

# A value is a spike if it is above or below both adjacent readings by more than this threshold,
# in degrees or metres per second.
SPIKE_THRESHOLDS = {"temperature": 25.0, "w_speed": 25.0}

# Readings older than this are too stale to represent the weather at departure.
STALE_MINUTES = 3 * MINUTES_PER_HOUR

_IMPACT_METRICS = ("departure_cnt", "cancelled_cnt")


def find_shift_collisions(dataset: Dataset) -> DataFrame:
    """Find history keys shared by multiple readings after a time zone shift in either direction."""
    local_time = col("local_time")
    time_zone = col("time_zone")
    shifts = [
        struct(
            lit(shift.value).alias("direction"),
            shift.apply(local_time, time_zone).alias("valid_from_dttm"),
        )
        for shift in TimeZoneShift
    ]
    values = struct(*READING_VALUES)
    return (
        dataset.readings_where(near_clock_change(local_time, time_zone))
        .select("*", inline(array(*shifts)))
        .groupBy("direction", col("iata_code").alias("airport_rk"), "valid_from_dttm")
        .agg(
            count("*").alias("reading_cnt"),
            F.min(local_time).alias("dropped_local_time"),
            F.max(local_time).alias("kept_local_time"),
            (min_by(values, local_time) != max_by(values, local_time)).alias(
                "values_differ"
            ),
        )
        .where("reading_cnt > 1")
    )


def find_reporting_gaps(
    readings: DataFrame, departures: DataFrame, airports: DataFrame
) -> DataFrame:
    """Find each station's reporting gaps and count departures scheduled strictly within them."""
    intervals = (
        reading_spans(readings, airports)
        .where("next_reading_time IS NOT NULL")
        .select(
            "iata_code",
            col("reading_time").alias("gap_start"),
            col("next_reading_time").alias("gap_end"),
            exact_minutes_between(col("reading_time"), col("next_reading_time")).alias(
                "gap_min"
            ),
        )
    )
    median_intervals = (
        compute_ranked_counts(intervals, ["iata_code"], "gap_min")
        .groupBy("iata_code")
        .agg(quantile_value("gap_min", 1, 2).alias("usual_min"))
    )
    gaps = intervals.join(
        broadcast_if_small(median_intervals, airports), "iata_code"
    ).where(col("gap_min") > GAP_FACTOR * col("usual_min"))
    gaps_with_bounds = gaps.withColumn("_silent_from", just_after(col("gap_start")))
    bounds = ("_silent_from", "gap_end")
    return with_interval_metrics(
        gaps_with_bounds, bounds, departures, *_IMPACT_METRICS
    ).drop("_silent_from")


def compute_weather_coverage(
    departures: DataFrame, spans: DataFrame, airports: DataFrame
) -> DataFrame:
    """Compute the share of departures with a fresh reading per origin and month.

    The remaining departures are counted by cause. Where coverage is low, the weather reports
    represent few flights or rely on stale readings.
    """
    column_mapping = {"iata_code": "origin_code", "icao_code": "station"}
    flights = join_weather_as_of(
        join_airport(departures, airports, column_mapping, "left"), spans
    )
    age_min = whole_minutes_between(col("reading_time"), col("sched_local"))
    return flights.groupBy("origin_code", "flight_month").agg(
        count("*").alias("departure_cnt"),
        count_if(isnull("station")).alias("no_airport_cnt"),
        count_if(isnotnull("station") & age_min.isNull()).alias("no_reading_cnt"),
        count_if(age_min > STALE_MINUTES).alias("stale_cnt"),
        (count_if(age_min <= STALE_MINUTES) / count("*")).alias("fresh_share"),
        F.max(age_min).alias("max_age_min"),
    )


def find_sensor_spikes(
    readings: DataFrame, departures: DataFrame, airports: DataFrame
) -> DataFrame:
    """Find spikes relative to both adjacent readings and count the flights matched to them.

    Loads do not filter out these outliers, so they end up as a mart's minimum or maximum.
    """
    reading = struct("local_time", *SPIKE_THRESHOLDS)
    readings_with_neighbours = with_lag_and_lead(
        join_readings_to_airports(readings, airports),
        ["iata_code"],
        ["local_time"],
        slot_number(col("local_time"), MINUTES_PER_HOUR),
        previous={"before": reading},
        following={"after": reading},
    )

    def detect_spike(name: str, threshold: float) -> Column:
        value = col(name)
        prev_value = col(f"before.{name}")
        next_value = col(f"after.{name}")
        is_above = (value - prev_value > threshold) & (value - next_value > threshold)
        is_below = (prev_value - value > threshold) & (next_value - value > threshold)
        spike_details = struct(
            lit(name).alias("measure"),
            value.alias("value"),
            prev_value.alias("previous_value"),
            next_value.alias("next_value"),
        )
        return when(is_above | is_below, spike_details)

    spikes = readings_with_neighbours.select(
        "iata_code",
        col("local_time").alias("reading_time"),
        col("after.local_time").alias("next_reading_time"),
        inline(
            array_compact(
                array(*[detect_spike(*item) for item in SPIKE_THRESHOLDS.items()])
            )
        ),
    )
    bounds = ("reading_time", "next_reading_time")
    return with_interval_metrics(spikes, bounds, departures, *_IMPACT_METRICS)


def find_reading_revisions(raw_readings: DataFrame) -> DataFrame:
    """Return each reading changed by a load, with its old and new values.

    ``turned`` holds the new weather classification, ``adverse`` or ``calm``, if it changed.
    """
    values = struct(*READING_VALUES, is_adverse().alias("bad"))
    version_pairs = with_lag_and_lead(
        clean_readings(raw_readings).withColumn("new", values),
        READING_KEY,
        ["processed_dttm"],
        slot_number(col("processed_dttm"), DAY),
        previous={"previous_dttm": col("processed_dttm"), "old": col("new")},
    )
    reclassified_as = when(
        any_field_changed(["bad"]), when(col("new.bad"), "adverse").otherwise("calm")
    )
    return version_pairs.where(
        isnotnull("old") & any_field_changed(READING_VALUES)
    ).select(
        *READING_KEY,
        "processed_dttm",
        "previous_dttm",
        array_join(changed_field_names(READING_VALUES), ",").alias("changed_columns"),
        *[
            col(f"{version}.{name}").alias(f"{version}_{name}")
            for name in READING_VALUES
            for version in ("old", "new")
        ],
        reclassified_as.alias("turned"),
    )


def audit_station_files(lines: DataFrame, readings: DataFrame) -> DataFrame:
    """Report how loading each delivered station file would change the current readings.

    Each data line is counted as malformed, superseded by a later line, inserted, changed or
    unchanged. The first and last timestamps come from well-formed lines only. Files with no data
    lines are included with all counts set to 0.
    """
    parsed = parse_readings(lines)
    line_stats = parsed.groupBy(*FILE_KEY).agg(
        count("*").alias("line_cnt"),
        count("problem").alias("malformed_cnt"),
        F.min(when(isnull("problem"), col("local_time"))).alias("first_time"),
        F.max(when(isnull("problem"), col("local_time"))).alias("last_time"),
    )
    key_exists = isnotnull("old")
    upsert_counts = (
        join_snapshots(readings, get_latest_readings(parsed), READING_KEY, "right")
        .groupBy(*[col(f"new.{name}").alias(name) for name in FILE_KEY])
        .agg(
            count_if(~key_exists).alias("inserted_cnt"),
            count_if(key_exists & any_field_changed(READING_VALUES)).alias(
                "changed_cnt"
            ),
            count_if(key_exists & ~any_field_changed(READING_VALUES)).alias(
                "unchanged_cnt"
            ),
        )
    )
    superseded_expr = (
        "line_cnt - malformed_cnt - inserted_cnt - changed_cnt - unchanged_cnt"
    )
    files = lines.select(*FILE_KEY).distinct().join(line_stats, list(FILE_KEY), "left")
    audit = files.join(upsert_counts, list(FILE_KEY), "left").fillna(0)
    return audit.withColumn("superseded_cnt", expr(superseded_expr))
