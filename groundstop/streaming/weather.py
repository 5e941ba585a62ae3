"""Streaming jobs that load readings into the weather history and station conditions tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, max_by, struct, when
from pyspark.sql.streaming import StreamingQuery

from groundstop.functions.weather import has_precipitation
from groundstop.jobs.arrivals import extend_history, lines_to_history
from groundstop.operators.keys import split_by_keys
from groundstop.operators.sieve import is_large_input
from groundstop.operators.tuning import BROADCAST_LIMIT_ROWS
from groundstop.plans.weather import clean_readings
from groundstop.schemas import RAW_WEATHER, READING_KEY
from groundstop.sources.landing import WEATHER
from groundstop.sources.weather_files import station_file_pattern
from groundstop.storage import stream_catalog
from groundstop.storage.scratch import materialize
from groundstop.storage.warehouse import Warehouse
from groundstop.streaming.run import (
    number_batch_lines,
    start,
    read_text_stream,
    read_parquet_stream,
)


def keep_history(
    warehouse: Warehouse, inbox: str, every: str | None = None
) -> StreamingQuery:
    """Maintain ``dds.weather``, closing open intervals and splitting intervals on late readings."""
    readings = clean_readings(read_parquet_stream(warehouse.spark, inbox, RAW_WEATHER))
    return start(warehouse, "weather_history", readings, extend_history, every)


def load_arriving_files(
    warehouse: Warehouse, folder: str, every: str | None = None
) -> StreamingQuery:
    """Load each station file into ``dds.weather`` once, as it arrives in the ``weather`` folder."""
    lines = read_text_stream(warehouse, "weather_files", folder, station_file_pattern())
    return start(warehouse, "weather_files", lines, _load_lines, every)


def keep_station_board(
    warehouse: Warehouse, inbox: str, every: str | None = None
) -> StreamingQuery:
    """Maintain a table of each station's latest reading and last precipitation time."""
    readings = clean_readings(read_parquet_stream(warehouse.spark, inbox, RAW_WEATHER))
    return start(
        warehouse, "station_conditions", readings, _update_station_conditions, every
    )


def _load_lines(warehouse: Warehouse, scanned: DataFrame) -> None:
    lines_to_history(warehouse, number_batch_lines(warehouse, scanned, WEATHER))


def _update_station_conditions(warehouse: Warehouse, batch: DataFrame) -> None:
    """Upsert a batch of readings and refresh the station conditions table.

    Earlier readings are retained because a correction can retract a precipitation report.
    Summaries per station and period avoid rescanning all of them on each refresh.
    """
    readings_table = warehouse[stream_catalog.STATION_READINGS]
    summary_table = warehouse[stream_catalog.STATION_PERIODS]
    if affected_periods := readings_table.upsert(batch):
        precip_time = when(has_precipitation(), col("local_time"))
        readings = readings_table.read(affected_periods).withColumn(
            "last_precip_time", precip_time
        )
        if is_large_input(readings):
            readings = _get_latest_readings_per_period(readings, readings_table.period)
        summary_table.replace_periods(
            affected_periods, _newest(readings, readings_table.period)
        )
        warehouse[stream_catalog.STATION_CONDITIONS].replace(
            _newest(summary_table.read())
        )


def _get_latest_readings_per_period(readings: DataFrame, period: Column) -> DataFrame:
    """Return the latest reading and the latest with precipitation for each station and period.

    Only timestamps are aggregated, since aggregating whole rows makes each task sort its input.
    """
    times = array(F.max("local_time"), F.max("last_precip_time")).alias("times")
    latest_times = readings.groupBy("icao_code", period).agg(times)
    keys = materialize(
        latest_times.select("icao_code", explode("times").alias("local_time"))
    )
    matched_df, _ = split_by_keys(
        readings, keys, READING_KEY, keys.count() <= BROADCAST_LIMIT_ROWS
    )
    return matched_df


def _newest(readings: DataFrame, *within: Column) -> DataFrame:
    return (
        readings.groupBy("icao_code", *within)
        .agg(
            max_by(struct(*RAW_WEATHER), "local_time").alias("newest"),
            F.max("last_precip_time").alias("last_precip_time"),
        )
        .select("newest.*", "last_precip_time")
    )
