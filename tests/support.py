"""Helpers for building small test inputs and comparing results."""

import math
from collections import Counter
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from groundstop import schemas
from groundstop.definitions import get_sql_definition
from groundstop.sources.tables import RAW_TABLES, table_path

TABLES = RAW_TABLES | {
    "airport_lines": schemas.select_fields(schemas.FILE_LINES, "line_no", "line_text"),
    "flight_lines": schemas.FILE_LINES,
    "weather_lines": schemas.FILE_LINES,
}

at = datetime.fromisoformat


def create_arrow_table(rows, schema):
    """Create an Arrow table from dicts, filling missing columns with nulls."""
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(schemas.to_struct_type(schema))
    )


def create_df(spark, rows, schema):
    """Create a DataFrame from dicts or from tuples in schema order."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        create_arrow_table(records, schema), schemas.to_struct_type(schema)
    )


def write_tables(folder, **rows_by_table):
    """Write all input tables to ``folder`` and return its path. Omitted tables are empty."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name, schema in TABLES.items():
        pq.write_table(
            create_arrow_table(rows_by_table.get(name, []), schema),
            table_path(str(folder), name),
        )
    return str(folder)


def sort_rows(rows):
    """Return rows as a sorted list of tuples, with nulls first."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def collect_sorted(df, *columns):
    """Collect a DataFrame, or only the given columns, and sort the result with ``sort_rows``."""
    return sort_rows((df.select(*columns) if columns else df).collect())


def get_physical_plan(df):
    """Return the DataFrame's initial physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session configuration."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_sql(data_dir, sql):
    """Run a DuckDB query over the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'"
            )
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result_df, query_name, data_dir):
    """Assert that a DataFrame has the same rows and columns as the named SQL definition."""
    actual = result_df.toArrow()
    expected = run_sql(data_dir, get_sql_definition(query_name))
    assert sorted(actual.column_names) == sorted(expected.column_names)
    # Put non-float columns first so rows that differ only by floating-point error sort alike.
    columns = sorted(
        actual.column_names, key=lambda name: pa.types.is_floating(actual[name].type)
    )
    actual_counts, expected_counts = (
        Counter(zip(*[table[name].to_pylist() for name in columns], strict=True))
        for table in (actual, expected)
    )
    extra = sort_rows((actual_counts - expected_counts).elements())
    missing = sort_rows((expected_counts - actual_counts).elements())
    assert len(extra) == len(
        missing
    ), f"{columns}\nextra {extra[:3]}\nmissing {missing[:3]}"
    for row, expected_row in zip(extra, missing, strict=True):
        assert all(
            map(_is_close, row, expected_row)
        ), f"{columns}\ngot    {row}\nwanted {expected_row}"


def _is_close(one, other):
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other
