"""Readers for the raw Parquet tables in a data folder, which hold the full load history."""

from pyspark.sql import DataFrame, SparkSession

from groundstop.schemas import RAW_AIRPORTS, RAW_FLIGHTS, RAW_WEATHER, to_struct_type

RAW_TABLES = {
    "raw_airports": RAW_AIRPORTS,
    "raw_flights": RAW_FLIGHTS,
    "raw_weather": RAW_WEATHER,
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return a table's path in ``data_dir``, which may be a Parquet file or a folder of them."""
    return f"{data_dir.rstrip('/')}/{table_name}.parquet"


def read_raw(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a raw table with its declared schema."""
    return spark.read.schema(to_struct_type(RAW_TABLES[table_name])).parquet(
        table_path(data_dir, table_name)
    )
