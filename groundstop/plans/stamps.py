"""Helpers for setting ``processed_dttm``, which drives incremental loads between layers."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from groundstop.functions.clock import interval_end, timestamp_lit


def with_processed_time(df: DataFrame, processed_at: datetime) -> DataFrame:
    """Set ``processed_dttm`` to ``processed_at`` on every row."""
    return df.withColumn("processed_dttm", timestamp_lit(processed_at))


def advance_to_run_interval_end(df: DataFrame) -> DataFrame:
    """Advance each row's ``processed_dttm`` to the end of the run interval that contains it."""
    return df.withColumn("processed_dttm", interval_end(col("processed_dttm")))
