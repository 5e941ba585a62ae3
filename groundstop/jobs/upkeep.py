"""Warehouse maintenance: read and validate tables, and vacuum unused directories."""

from collections.abc import Mapping
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit

from groundstop.errors import WarehouseError
from groundstop.jobs.history import check_contiguous_intervals
from groundstop.session import run_concurrently
from groundstop.storage import catalog, stream_catalog
from groundstop.storage.table import TableSpec
from groundstop.storage.warehouse import Warehouse

TABLES = {
    spec.name: spec
    for module in (catalog, stream_catalog)
    for spec in vars(module).values()
    if isinstance(spec, TableSpec)
}


def read_table(warehouse: Warehouse, table: str) -> DataFrame:
    """Read the current rows of a table by name, such as ``dm.cancelled_base``."""
    if table not in TABLES:
        raise WarehouseError(
            f"there is no table {table}; choose from {', '.join(TABLES)}"
        )
    return warehouse[TABLES[table]].read()


def query_tables(warehouse: Warehouse, statement: str) -> DataFrame:
    """Run Spark SQL on the current tables, exposed as views (``dds.weather`` as ``dds_weather``)."""
    for name, spec in TABLES.items():
        # Reading a table triggers a file listing, so only register views named in the statement.
        if (view := name.replace(".", "_")) in statement.lower():
            warehouse[spec].read().createOrReplaceTempView(view)
    return warehouse.spark.sql(statement)


def check_tables(warehouse: Warehouse) -> None:
    """Fail if any stored key is missing or duplicated, or the history has gaps or overlaps."""
    keyed_tables = [
        warehouse[spec]
        for spec in TABLES.values()
        if spec.key and not spec.key_may_be_null
    ]
    run_concurrently(
        warehouse.spark,
        *[table.check_key for table in keyed_tables if table.snapshot().periods],
        lambda: check_contiguous_intervals(warehouse[catalog.DDS_WEATHER].read()),
    )


def unused_folders(warehouse: Warehouse) -> list[str]:
    """List the directories of replaced or orphaned output without deleting them.

    In-progress writes are listed too, and a running query may still be reading a replaced directory,
    so a retention policy should only delete directories that have been listed for some time.
    """
    stores = [*(warehouse[spec] for spec in TABLES.values()), warehouse.cleaned_weather]
    return [folder for store in stores for folder in store.unused_folders()]


def vacuum_replaced_data(warehouse: Warehouse, grace: timedelta) -> dict[str, int]:
    """Delete output from this run that was replaced or left incomplete at least ``grace`` ago.

    Returns the bytes freed per table and for the ``cleaned`` weather files. Call it between loads,
    on a warehouse opened with ``free_after``; other warehouses do not track their output. Current
    rows, saved progress, adopted external directories and output from other runs are never touched.
    """
    stores = {name: warehouse[spec] for name, spec in TABLES.items()}
    stores["cleaned"] = warehouse.cleaned_weather
    return {name: store.free_replaced(grace) for name, store in stores.items()}


def count_storage_rows(
    warehouse: Warehouse, tables: Mapping[str, TableSpec]
) -> DataFrame:
    """Count each table's current rows and the rows in all its stored files, by table ``label``."""

    def count_rows(label: str, spec: TableSpec) -> DataFrame:
        current = warehouse[spec].read().select(lit(True).alias("is_read"))
        combined = current.union(warehouse[spec].rows_on_storage().select(lit(False)))
        return combined.agg(
            lit(label).alias("label"),
            count_if("is_read").alias("row_cnt"),
            count_if(~col("is_read")).alias("stored_row_cnt"),
        )

    return reduce(
        DataFrame.union, [count_rows(label, spec) for label, spec in tables.items()]
    )
