"""Exact quantiles computed from value counts, so no task sorts a whole group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    isnotnull,
    lit,
    log1p,
    signum,
    when,
)

from groundstop.operators.ordered import with_running_total

# Measured values can all be distinct, so even the value counts are ranked in slices of 0.1% width.
_SLICES_PER_LOG_UNIT = 1000


def compute_ranked_counts(
    df: DataFrame, key: Sequence[str], value_col: str, *extra_aggs: Column
) -> DataFrame:
    """Return one row per key and distinct value, for aggregating by key with ``quantile_value``.

    ``row_cnt`` is the value's row count and ``value_cnt`` is the key's count of non-null values.
    ``last_position`` is the 1-based position of the value's last occurrence among those, sorted
    ascending. ``extra_aggs`` are computed in the same aggregation, which saves a second pass for
    a report's other metrics.
    """
    counts = df.groupBy(*key, value_col).agg(count("*").alias("row_cnt"), *extra_aggs)
    log_bucket = signum(value_col) * floor(
        log1p(F.abs(col(value_col) * 1.0)) * _SLICES_PER_LOG_UNIT
    )
    slice_by = coalesce(log_bucket, lit(float("-inf")))
    non_null_cnt = when(isnotnull(value_col), col("row_cnt")).otherwise(0)
    return with_running_total(
        counts, key, [value_col], slice_by, non_null_cnt
    ).withColumnsRenamed({"running_total": "last_position", "key_total": "value_cnt"})


def quantile_value(value_col: str, numerator: int, denominator: int) -> Column:
    """Aggregate n sorted values to the one at position ``ceil(n * numerator / denominator)``."""
    reaches_quantile = (
        col("last_position") * denominator >= col("value_cnt") * numerator
    )
    return F.min(when(reaches_quantile, col(value_col)))


def median(value_col: str) -> Column:
    """Aggregate to the median: the middle value, or the mean of the two middle values."""
    upper_median = F.min(
        when(col("last_position") * 2 > col("value_cnt"), col(value_col))
    )
    return quantile_value(value_col, 1, 2) / 2 + upper_median / 2
