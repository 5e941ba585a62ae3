"""Parser for the airport list, a single CSV file with a header."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from groundstop.schemas import AIRPORT_FIELDS
from groundstop.sources.delimited import parse_csv


def parse_airports(lines: DataFrame) -> DataFrame:
    """Parse and validate data lines as raw airport records, using the line number as ``row_id``."""
    parsed = parse_csv(lines.where("line_no != 1"), AIRPORT_FIELDS)
    return parsed.withColumn("row_id", col("line_no"))
