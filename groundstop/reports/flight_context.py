"""Flight-level reports enriched with true UTC times and the weather at and before departure."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit, struct, when

from groundstop.functions.clock import MINUTES_PER_HOUR, whole_minutes_between
from groundstop.functions.weather import has_precipitation, is_adverse
from groundstop.functions.zones import clock_state
from groundstop.operators.trailing import MAX, MIN, SUM, compute_trailing_aggregates
from groundstop.plans.weather import (
    join_readings_to_airports,
    filter_endpoint_spans,
    with_endpoint_weather,
    join_weather_as_of,
)
from groundstop.schemas import READING_VALUES
from groundstop.storage.scratch import materialize


def build_utc_schedule(utc_departures: DataFrame) -> DataFrame:
    """Return UTC times and block minutes, flagging departures affected by a DST transition."""
    sched_local = col("sched_local")
    dep_utc = col("dep_utc")
    arr_utc = col("arr_utc")
    return utc_departures.select(
        "row_id",
        "origin_code",
        "dest_code",
        "sched_local",
        "dep_utc",
        clock_state(sched_local, dep_utc, col("time_zone")).alias("clock_state"),
        "arr_utc",
        whole_minutes_between(dep_utc, arr_utc).cast("int").alias("block_min"),
    )


def get_weather_at_departure(departures: DataFrame, spans: DataFrame) -> DataFrame:
    """As-of join each departure to its origin's reading, if any, and add the reading's age."""
    return join_weather_as_of(departures, spans).select(
        "row_id",
        "origin_code",
        "carrier_code",
        "sched_local",
        "cancelled",
        "dep_delay_min",
        "reading_time",
        *READING_VALUES,
        "has_precip",
        whole_minutes_between(col("reading_time"), col("sched_local")).alias("age_min"),
    )


def classify_endpoint_weather(utc_departures: DataFrame, spans: DataFrame) -> DataFrame:
    """Classify each weather cancellation by which route endpoints had adverse weather."""
    required_columns = (
        "row_id",
        "origin_code",
        "dest_code",
        "sched_local",
        "arr_local",
    )
    cancellations = materialize(
        utc_departures.where("weather_cancelled").select(*required_columns)
    )
    spans = materialize(filter_endpoint_spans(spans, cancellations))
    flights = with_endpoint_weather(cancellations, spans, is_adverse())
    origin_adverse = col("origin_adverse")
    dest_adverse = col("dest_adverse")
    classification = (
        when(origin_adverse & dest_adverse, "both")
        .when(origin_adverse, "origin")
        .when(dest_adverse, "destination")
        .when(~origin_adverse & ~dest_adverse, "neither")
        .otherwise("unknown")
    )
    return flights.select(
        "row_id",
        "origin_code",
        "dest_code",
        "origin_reading_time",
        "dest_reading_time",
        origin_adverse,
        dest_adverse,
        classification.alias("verdict"),
    )


def aggregate_preceding_weather(
    departures: DataFrame,
    readings: DataFrame,
    airports: DataFrame,
    lookback_hours: int = 6,
) -> DataFrame:
    """Aggregate origin readings for ``lookback_hours`` up to each cancellation's scheduled time."""
    cancellations = materialize(
        departures.where("cancelled").select(
            "row_id", "origin_code", "reason", "sched_local"
        )
    )
    observations = join_readings_to_airports(readings, airports).withColumnsRenamed(
        {"iata_code": "origin_code", "local_time": "sched_local"}
    )
    timestamped_temperature = when(
        isnotnull("temperature"), struct("sched_local", "temperature")
    )
    trailing_aggregates = compute_trailing_aggregates(
        cancellations,
        observations,
        ["origin_code"],
        "sched_local",
        lookback_hours * MINUTES_PER_HOUR,
        {
            "reading_cnt": (SUM, lit(1)),
            "precip_cnt": (SUM, has_precipitation().cast("int")),
            "max_w_speed": (MAX, col("w_speed")),
            "top_gust": (MAX, col("max_gws")),
            "min_temperature": (MIN, col("temperature")),
            "earliest": (MIN, timestamped_temperature),
            "latest": (MAX, timestamped_temperature),
        },
    )
    temperature_change = col("latest.temperature") - col("earliest.temperature")
    weather_metrics = trailing_aggregates.withColumn(
        "temperature_change", temperature_change
    ).drop("earliest", "latest")
    return cancellations.join(weather_metrics, ["origin_code", "sched_local"]).select(
        *cancellations.columns, *weather_metrics.columns[2:]
    )
