"""Filters for validated rows, whose ``problem`` column is null unless the row must be rejected."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, when


def filter_valid(validated: DataFrame) -> DataFrame:
    """Return the rows that passed validation, without the ``problem`` column."""
    return validated.where("problem IS NULL").drop("problem")


def filter_rejected(validated: DataFrame) -> DataFrame:
    """Return the rows that failed validation."""
    return validated.where("problem IS NOT NULL")


def clear_valid_line_text(validated: DataFrame) -> DataFrame:
    """Null out ``line_text`` on valid rows to halve their size; only rejected rows need it."""
    return validated.withColumn(
        "line_text", when(isnotnull("problem"), col("line_text"))
    )
