"""Run the five-minute loads from stored watermarks rather than the current time.

Each layer commits its watermark only after all its writes are published. The writes are
idempotent, so a run that fails at any point can be restarted.
"""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, count_if, lit

from groundstop.functions.clock import Interval
from groundstop.functions.weather import has_precipitation
from groundstop.jobs.flights import load_facts, stage_flights, staging_to_facts
from groundstop.jobs.hand_over import commit_watermark, get_watermark
from groundstop.jobs.weather import stage_readings, staging_to_history, update_history
from groundstop.plans.facts import FACTS
from groundstop.session import run_concurrently
from groundstop.storage import catalog
from groundstop.storage.table import Table, TableSpec
from groundstop.storage.warehouse import Warehouse


def catch_up_staging(warehouse: Warehouse, until: datetime) -> None:
    """Stage pending raw flights loaded before ``until``."""
    raw_table = warehouse[catalog.ODS_FLIGHTS]
    staging_table = warehouse[catalog.STG_FLIGHTS]
    _stage_pending(raw_table, staging_table, until, partial(stage_flights, warehouse))


def catch_up_facts(warehouse: Warehouse, until: datetime = datetime.max) -> None:
    """Load the facts from pending rows staged by a job or stream, timestamped before ``until``."""
    if pending := staging_to_facts(warehouse).waiting(until):
        load_facts(warehouse, pending)


def catch_up_flights(warehouse: Warehouse, until: datetime) -> None:
    """Stage raw flights loaded before ``until``, then load all pending rows into the facts."""
    catch_up_staging(warehouse, until)
    catch_up_facts(warehouse)


def catch_up_readings(warehouse: Warehouse, until: datetime) -> None:
    """Stage pending raw readings loaded before ``until``."""
    raw_table = warehouse[catalog.ODS_WEATHER]
    staging_table = warehouse[catalog.STG_WEATHER]

    def stage_interval(interval: Interval) -> None:
        stage_readings(warehouse, raw_table.read().where(interval.holds()))

    _stage_pending(raw_table, staging_table, until, stage_interval)


def catch_up_weather(warehouse: Warehouse, until: datetime) -> None:
    """Stage raw readings loaded before ``until``, then merge all pending rows into the history."""
    catch_up_readings(warehouse, until)
    if pending := staging_to_history(warehouse).waiting():
        update_history(warehouse, pending)


def catch_up(warehouse: Warehouse, until: datetime) -> None:
    """Bring staging, the facts and the history up to date with the raw loads before ``until``."""
    run_concurrently(
        warehouse.spark,
        lambda: catch_up_flights(warehouse, until),
        lambda: catch_up_weather(warehouse, until),
    )


def count_flight_rows(warehouse: Warehouse) -> DataFrame:
    """Count rows and distinct origins per flight table, processing time and carrier."""

    def select_with_table_name(
        table_name: str, df: DataFrame, origin_col: str
    ) -> DataFrame:
        label = lit(table_name).alias("table_name")
        return df.select(
            label, "processed_dttm", "carrier_code", col(origin_col).alias("origin")
        )

    combined_df = select_with_table_name(
        "stg_flights", warehouse[catalog.STG_FLIGHTS].read(), "origin_code"
    )
    for fact in FACTS:
        fact_df = warehouse[fact.table].read()
        combined_df = combined_df.unionByName(
            select_with_table_name(f"{fact.name}_flights", fact_df, "origin_airport_dk")
        )
    return combined_df.groupBy("table_name", "processed_dttm", "carrier_code").agg(
        count("*").alias("row_cnt"), count_distinct("origin").alias("origin_cnt")
    )


def count_weather_rows(warehouse: Warehouse) -> DataFrame:
    """Summarize the current contents of weather staging by station and the history by airport."""

    def summarize_table(spec: TableSpec, is_open: Column) -> DataFrame:
        airport_col, time_col = spec.key
        label = lit(spec.name.replace(".", "_")).alias("table_name")
        by_airport = (
            warehouse[spec]
            .read()
            .groupBy(label, col(airport_col).alias("airport_code"))
        )
        return by_airport.agg(
            count("*").alias("row_cnt"),
            count_if(has_precipitation()).alias("precip_cnt"),
            count_if(is_open).alias("open_cnt"),
            F.max(time_col).alias("last_time"),
            avg("w_speed").alias("avg_w_speed"),
        )

    staging_summary_df = summarize_table(catalog.STG_WEATHER, lit(False))
    return staging_summary_df.unionByName(
        summarize_table(catalog.DDS_WEATHER, catalog.is_open_ended())
    )


def _stage_pending(
    raw_table: Table,
    staging_table: Table,
    until: datetime,
    stage_interval: Callable[[Interval], object],
) -> None:
    """Stage the interval from the watermark to ``until``, then commit the new watermark.

    A watermark is valid for one version of the raw table. A late load creates a new version, so
    it is still staged even if the clock or an earlier run has already passed its timestamp.
    """
    raw_version = raw_table.edition()
    if (watermark := get_watermark(staging_table, raw_version)) >= until:
        return
    if not raw_table.read().where(Interval(watermark, until).holds()).isEmpty():
        stage_interval(Interval(watermark, until))
        commit_watermark(staging_table, raw_version, until)
