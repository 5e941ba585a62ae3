"""Parser for monthly flight files: CSV with a header, named after the reporting month."""

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, regexp_extract, when

from groundstop.functions.values import matches
from groundstop.schemas import FILE_KEY, FLIGHT_FIELDS
from groundstop.sources.delimited import parse_csv

_ANY_MONTH = "[0-9]{4}-[0-9]{2}"


def monthly_file_pattern(year_month: str | None = None) -> str:
    """Return the file name regex for one month (``yyyy-MM``), or for any month if omitted."""
    if year_month is not None and not re.fullmatch(_ANY_MONTH, year_month):
        raise ValueError(f"{year_month!r} is not a month of the form yyyy-MM")
    return rf"T_ONTIME_REPORTING-({year_month or _ANY_MONTH})\.csv"


def parse_flights(lines: DataFrame) -> DataFrame:
    """Parse and validate data lines as raw flight records, adding each file's ``year_month``."""
    parsed = parse_csv(lines.where("line_no != 1"), FLIGHT_FIELDS)
    year_month = regexp_extract("file_name", monthly_file_pattern(), 1)
    return parsed.withColumns(
        {"year_month": year_month, "row_id": lit(None).cast("long")}
    )


def validate_flight_files(lines: DataFrame) -> DataFrame:
    """Count data lines and malformed lines per file, and decide whether the file can be loaded.

    ``verdict`` is ``ignored`` for an unrecognized file name, ``rejected`` if any data line is
    malformed, and ``loaded`` otherwise.
    """
    is_data = col("line_no") != 1
    is_malformed = is_data & col("problem").isNotNull()
    counts = (
        parse_csv(lines, FLIGHT_FIELDS)
        .groupBy(*FILE_KEY)
        .agg(
            count_if(is_data).alias("data_line_cnt"),
            count_if(is_malformed).alias("bad_line_cnt"),
            F.min(when(is_malformed, col("line_no"))).alias("first_bad_line_no"),
        )
    )
    load_status = (
        when(~matches(col("file_name"), monthly_file_pattern()), "ignored")
        .when(col("bad_line_cnt") > 0, "rejected")
        .otherwise("loaded")
    )
    return counts.withColumn("verdict", load_status)
