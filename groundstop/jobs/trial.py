"""Temporary warehouses seeded from a data directory with only the tables a job needs."""

from collections.abc import Callable
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from groundstop.functions.clock import RUN_LENGTH, Interval
from groundstop.operators.sieve import is_large_input
from groundstop.operators.tuning import broadcast_if_small
from groundstop.operators.vetting import filter_rejected
from groundstop.plans.dataset import Dataset
from groundstop.plans.facts import CANCELLED, COMPLETED, FactSpec
from groundstop.plans.flights import prepare_staged_flights
from groundstop.plans.stamps import with_processed_time
from groundstop.plans.weather import find_rejected_readings, prepare_staged_readings
from groundstop.schemas import FILE_KEY
from groundstop.session import run_concurrently
from groundstop.sources.landing import AIRPORTS, FLIGHTS, WEATHER, Feed, read_lines
from groundstop.sources.tables import table_path
from groundstop.storage import catalog
from groundstop.storage.scratch import materialize, create_scratch_folder
from groundstop.storage.table import TableSpec
from groundstop.storage.warehouse import Warehouse

# Default processing timestamp for the airports and readings that seed a temporary warehouse.
INITIAL_LOAD_TIME = datetime(2000, 1, 1)

_RAW_TABLES = {
    catalog.ODS_AIRPORT: "raw_airports",
    catalog.ODS_FLIGHTS: "raw_flights",
    catalog.ODS_WEATHER: "raw_weather",
}
_ALREADY_KEYED = (catalog.DDS_AIRPORT, catalog.DDS_WEATHER)
_AIRPORT_MATCHED_TABLES = {
    catalog.DDS_COMPLETED,
    catalog.DDS_CANCELLED,
    catalog.REJECTED_STAGED_FLIGHTS,
}


def create_temp_warehouse(
    spark: SparkSession,
    data_dir: str,
    *tables: TableSpec,
    loads: Interval | None = None,
    staged_at: datetime = INITIAL_LOAD_TIME,
    free_after: timedelta | None = None,
) -> Warehouse:
    """Create a temporary warehouse and seed ``tables`` from the raw rows loaded within ``loads``.

    Each table is derived directly from the raw tables, skipping intermediate layers. The ``ods``
    tables point to the raw tables themselves, so they always include all loads.
    """
    warehouse = Warehouse.temporary(spark, free_after)
    dataset = Dataset(spark, data_dir, loads)
    routed = (
        dataset.placed_flights if _AIRPORT_MATCHED_TABLES.intersection(tables) else None
    )

    def build_fact_rows(fact: FactSpec) -> DataFrame:
        # Materialize large inputs: an upsert reads them several times, and routing is expensive.
        return (
            materialize(fact.rows(routed))
            if is_large_input(routed)
            else fact.rows(routed)
        )

    table_builders: dict[TableSpec, Callable[[], DataFrame]] = {
        catalog.DDS_AIRPORT: lambda: with_processed_time(dataset.dimension, staged_at),
        catalog.STG_FLIGHTS: lambda: prepare_staged_flights(dataset.raw_flights),
        catalog.STG_FLIGHT_BATCHES: lambda: prepare_staged_flights(dataset.raw_flights),
        catalog.DDS_COMPLETED: lambda: build_fact_rows(COMPLETED),
        catalog.DDS_CANCELLED: lambda: build_fact_rows(CANCELLED),
        catalog.REJECTED_STAGED_FLIGHTS: lambda: filter_rejected(routed),
        catalog.STG_WEATHER: lambda: prepare_staged_readings(
            dataset.raw_weather, staged_at
        ),
        catalog.REJECTED_READINGS: lambda: find_rejected_readings(
            with_processed_time(dataset.readings, staged_at + RUN_LENGTH),
            dataset.airports,
            dataset.shift,
        ),
        catalog.DDS_WEATHER: lambda: with_processed_time(
            dataset.history(), staged_at + RUN_LENGTH
        ),
    }

    def seed_table(spec: TableSpec) -> None:
        if spec in _RAW_TABLES:
            warehouse[spec].adopt(table_path(data_dir, _RAW_TABLES[spec]))
        else:
            warehouse[spec].upsert(
                table_builders[spec](), is_keyed=spec in _ALREADY_KEYED
            )

    run_concurrently(spark, *[partial(seed_table, spec) for spec in tables])
    return warehouse


def create_partial_landing(
    spark: SparkSession, landing: str, after: float, up_to: float
) -> str:
    """Create a temporary landing directory with the airport list and a subset of other deliveries.

    For each flight or weather file name, keeps the deliveries whose cumulative distribution,
    ordered by ``delivery_id``, is greater than ``after`` and at most ``up_to``.
    """
    output_dir = create_scratch_folder(spark).path
    file_window = Window.partitionBy("file_name")
    cume_dist = F.cume_dist().over(file_window.orderBy("delivery_id"))

    def copy_feed(feed: Feed) -> None:
        lines = read_lines(spark, landing, feed)
        if feed != AIRPORTS:
            files = lines.select(*FILE_KEY).distinct()
            selected_files = files.withColumn(
                "found", (cume_dist > after) & (cume_dist <= up_to)
            ).where("found")
            lines = lines.join(
                broadcast_if_small(materialize(selected_files)),
                list(FILE_KEY),
                "left_semi",
            )
        lines.write.parquet(table_path(output_dir, feed.packed))

    run_concurrently(
        spark, *[partial(copy_feed, feed) for feed in (AIRPORTS, FLIGHTS, WEATHER)]
    )
    return output_dir
