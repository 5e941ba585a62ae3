"""Data marts that enrich cancellations with airport, reason and weather data."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if

from groundstop.functions.clock import format_year_month
from groundstop.functions.flights import (
    ALL_REASONS,
    CANCELLATION_REASONS,
    cancellation_reason,
)
from groundstop.functions.weather import has_precipitation
from groundstop.plans.airports import join_airport
from groundstop.plans.figures import metric_columns
from groundstop.plans.weather import join_weather_history
from groundstop.storage.catalog import (
    AIRPORT_NAME_FIELDS,
    DM_CANCELLED_BASE,
    DM_CANCELLED_DUE_WEATHER,
)


def build_cancelled_base(
    cancelled: DataFrame,
    airports: DataFrame,
    reasons: Mapping[str, str] = CANCELLATION_REASONS,
) -> DataFrame:
    """Enrich the cancellation fact table with the reason and origin airport name fields."""
    columns = {"iata_code": "origin_airport_dk"} | {
        name: name for name in AIRPORT_NAME_FIELDS
    }
    with_airport_names = join_airport(cancelled, airports, columns, "left")
    with_reason = with_airport_names.withColumn("reason", cancellation_reason(reasons))
    return with_reason.select(*DM_CANCELLED_BASE.columns)


def build_cancelled_due_weather(base: DataFrame, history: DataFrame) -> DataFrame:
    """Join weather cancellations to the origin's conditions at the scheduled departure time."""
    joined = join_weather_history(
        base.where("reason = 'weather'"), history, "sched_dttm_local"
    )
    return joined.select(*DM_CANCELLED_DUE_WEATHER.columns)


def build_airport_dashboard(
    departures: DataFrame, airport_readings: DataFrame
) -> DataFrame:
    """Aggregate cancellations by reason, weather delays and observed weather per airport and month."""
    flight_metrics = departures.groupBy("origin_code", "flight_month").agg(
        *metric_columns("departure_cnt"),
        *[count_if(col("reason") == name).alias(f"{name}_cnt") for name in ALL_REASONS],
        *metric_columns("cancel_rate", "weather_delayed_cnt", "weather_delay_total"),
    )
    month = format_year_month(col("local_time")).alias("flight_month")
    weather_metrics = airport_readings.groupBy(
        col("iata_code").alias("origin_code"), month
    ).agg(
        avg("temperature").alias("avg_temperature"),
        avg("w_speed").alias("avg_w_speed"),
        F.max("max_gws").alias("top_gust"),
        avg(has_precipitation().cast("int")).alias("precip_share"),
    )
    return flight_metrics.join(weather_metrics, ["origin_code", "flight_month"], "left")
