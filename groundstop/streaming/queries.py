"""Entry points that run each streaming job against a data directory.

Each function replays the input into a temporary warehouse in several batches, restarting the
stream between batches, and returns the stream's output table.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from groundstop.functions.clock import utc_now
from groundstop.jobs.airports import file_to_dimension
from groundstop.jobs.trial import create_temp_warehouse
from groundstop.plans.facts import union_facts
from groundstop.plans.weather import format_history_for_export
from groundstop.schemas import FLIGHT_FIELDS, RAW_FLIGHTS, READING_KEY, Columns
from groundstop.session import run_concurrently
from groundstop.sources.landing import FLIGHTS, WEATHER, read_lines
from groundstop.sources.tables import read_raw
from groundstop.storage import stream_catalog
from groundstop.storage.catalog import (
    DDS_AIRPORT,
    DDS_CANCELLED,
    DDS_COMPLETED,
    DDS_WEATHER,
    DM_CANCELLED_DUE_WEATHER,
    STG_FLIGHTS,
)
from groundstop.storage.warehouse import Warehouse
from groundstop.streaming import both_feeds, flights, weather
from groundstop.streaming.replay import Recording, replay


def stream_flights_to_stg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw flight rows and return the flight staging table."""
    warehouse = Warehouse.temporary(spark)
    replay(
        partial(flights.keep_staging, warehouse),
        _build_flight_recording(spark, data_dir, RAW_FLIGHTS),
    )
    processed_time = col("loaded_dttm").alias("processed_dttm")
    return (
        warehouse[STG_FLIGHTS].read().select("row_id", *FLIGHT_FIELDS, processed_time)
    )


def stream_flight_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream flight files into staging and return flight counts per month and carrier."""
    warehouse = Warehouse.temporary(spark)
    recording = Recording.of_files(read_lines(spark, data_dir, FLIGHTS))
    replay(partial(flights.stage_arriving_files, warehouse), recording)
    staged_flights = warehouse[STG_FLIGHTS].read()
    return staged_flights.groupBy("year_month", "carrier_code").agg(
        count("*").alias("flight_cnt"),
        count_if(col("cancelled_flg") == 0).alias("completed_cnt"),
        count_if(col("cancelled_flg") == 1).alias("cancelled_cnt"),
        F.max("delivery_id").alias("last_delivery_id"),
    )


def stream_flight_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream flights and return the union of both fact tables, with superseded versions removed."""
    warehouse, recording = run_concurrently(
        spark,
        lambda: create_temp_warehouse(spark, data_dir, DDS_AIRPORT),
        lambda: _build_flight_recording(
            spark, data_dir, stream_catalog.RAW_FACT_INPUT_FIELDS
        ),
    )
    replay(partial(flights.keep_facts, warehouse), recording)
    return union_facts(warehouse[DDS_COMPLETED].read(), warehouse[DDS_CANCELLED].read())


def stream_daily_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream flights and return daily cancellation counts per airport, with corrections applied."""
    warehouse = Warehouse.temporary(spark)
    recording = _build_flight_recording(
        spark, data_dir, stream_catalog.RAW_STATUS_FIELDS
    )
    replay(partial(flights.keep_daily_counts, warehouse), recording)
    return warehouse[stream_catalog.DAILY_CANCELLATIONS].read()


def stream_weather_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream readings in arbitrary order and return the weather history."""
    warehouse, recording = run_concurrently(
        spark,
        lambda: create_temp_warehouse(spark, data_dir, DDS_AIRPORT),
        lambda: _build_weather_recording(spark, data_dir),
    )
    replay(partial(weather.keep_history, warehouse), recording)
    return format_history_for_export(warehouse[DDS_WEATHER].read())


def stream_weather_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream station files in arbitrary order and return the weather history."""
    warehouse, recording = run_concurrently(
        spark,
        lambda: create_temp_warehouse(spark, data_dir, DDS_AIRPORT),
        lambda: Recording.of_files(read_lines(spark, data_dir, WEATHER)),
    )
    replay(partial(weather.load_arriving_files, warehouse), recording)
    return format_history_for_export(warehouse[DDS_WEATHER].read())


def stream_station_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream readings and return each station's latest reading and last precipitation time."""
    warehouse = Warehouse.temporary(spark)
    replay(
        partial(weather.keep_station_board, warehouse),
        _build_weather_recording(spark, data_dir),
    )
    return warehouse[stream_catalog.STATION_CONDITIONS].read()


def stream_cancellations_with_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both feeds and return weather cancellations joined to their readings."""
    warehouse, *recordings = run_concurrently(
        spark,
        lambda: create_temp_warehouse(spark, data_dir, DDS_AIRPORT),
        lambda: _build_flight_recording(
            spark, data_dir, stream_catalog.RAW_STATUS_FIELDS
        ),
        lambda: _build_weather_recording(spark, data_dir),
    )
    replay(partial(both_feeds.keep_weather_matches, warehouse), *recordings)
    return warehouse[stream_catalog.WEATHER_MATCHES].read()


def stream_load_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both feeds and return their volume and lateness metrics per five-minute interval."""
    warehouse = Warehouse.temporary(spark)
    recordings = run_concurrently(
        spark,
        lambda: _build_flight_recording(
            spark, data_dir, stream_catalog.RAW_STATUS_FIELDS
        ),
        lambda: _build_weather_recording(spark, data_dir),
    )
    replay(partial(both_feeds.keep_load_monitor, warehouse), *recordings)
    return warehouse[stream_catalog.LOAD_MONITOR].read()


def stream_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load flight and weather files through a single stream and return the weather mart."""
    warehouse = Warehouse.temporary(spark)
    _, *recordings = run_concurrently(
        spark,
        lambda: file_to_dimension(warehouse, data_dir, utc_now()),
        lambda: Recording.of_files(read_lines(spark, data_dir, FLIGHTS)),
        lambda: Recording.of_files(read_lines(spark, data_dir, WEATHER)),
    )
    replay(partial(both_feeds.keep_warehouse, warehouse), *recordings)
    return warehouse[DM_CANCELLED_DUE_WEATHER].read()


def _build_flight_recording(
    spark: SparkSession, data_dir: str, columns: Columns
) -> Recording:
    return Recording.of_rows(
        read_raw(spark, data_dir, "raw_flights").select(*columns), ["row_id"]
    )


def _build_weather_recording(spark: SparkSession, data_dir: str) -> Recording:
    readings = read_raw(spark, data_dir, "raw_weather")
    return Recording.of_rows(readings, [*READING_KEY, "processed_dttm"])
