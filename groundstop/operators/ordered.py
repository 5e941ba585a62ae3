"""Skew-resistant window operations over each key's ordered rows.

A window partitioned only by airport or aircraft sorts a hot key in a single task. These
operators split each key's rows into slices, such as hours, and compute within each slice. Only
the slice boundary rows are then partitioned by key, to propagate values between slices.

``order`` must be unique within a key. ``slice_by`` must not be null, and the rows of a slice must
be consecutive in that order.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    first,
    lag,
    last,
    lead,
    lit,
    row_number,
    struct,
    when,
)


def with_lag_and_lead(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[Column | str],
    slice_by: Column,
    *,
    previous: Mapping[str, Column] | None = None,
    following: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add lag (``previous``) and lead (``following``) columns per key; null if no such row exists."""
    offset_specs = [
        (name, value, lag, "_first") for name, value in (previous or {}).items()
    ]
    offset_specs += [
        (name, value, lead, "_last") for name, value in (following or {}).items()
    ]
    slice_window = Window.partitionBy("_slice", *key).orderBy(*order)
    boundary_window = _slice_boundary_window(key, order, col("_first") | col("_last"))

    sliced = df.withColumn("_slice", slice_by).withColumns(
        {
            "_first": lag("_slice").over(slice_window).isNull(),
            "_last": lead("_slice").over(slice_window).isNull(),
            **{
                name: offset_fn(value).over(slice_window)
                for name, value, offset_fn, _ in offset_specs
            },
        }
    )
    return sliced.withColumns(
        {
            name: when(
                col(boundary_col), offset_fn(value).over(boundary_window)
            ).otherwise(col(name))
            for name, value, offset_fn, boundary_col in offset_specs
        }
    ).drop("_slice", "_first", "_last")


def with_runs(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[Column | str],
    slice_by: Column,
    head: Column,
) -> DataFrame:
    """Forward-fill ``head`` within each key, starting a new run at each non-null value.

    Adds the filled value as ``run_head`` and the row's offset from the start of its run as
    ``run_step``. Both are null before a key's first non-null ``head``. Run length is unbounded.
    """
    slice_partition = Window.partitionBy("_slice", *key)
    slice_window = slice_partition.orderBy(*order)
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    prior_slices = _slice_boundary_window(key, order, col("_last")).rowsBetween(
        Window.unboundedPreceding, -1
    )

    def shift_position(marker: Column, offset: Column) -> Column:
        return marker.withField("position", marker["position"] + offset)

    row_marker = when(
        head.isNotNull(), struct(col("_position").alias("position"), head.alias("head"))
    )
    sliced = (
        df.withColumn("_slice", slice_by)
        .withColumn("_position", row_number().over(slice_window).cast("long"))
        .withColumn("_last", lead("_slice").over(slice_window).isNull())
        .withColumn("_mark", last(row_marker, ignorenulls=True).over(running_window))
    )
    # On each slice's last row, look up the latest head from earlier slices and make its position
    # relative to this slice's start. Then propagate it to the rest of the slice.
    prior_head = last(
        shift_position(col("_mark"), col("_offset")), ignorenulls=True
    ).over(prior_slices)
    propagated = sliced.withColumn(
        "_offset", coalesce(F.sum("_position").over(prior_slices), lit(0))
    ).withColumn(
        "_carried", when(col("_last"), shift_position(prior_head, -col("_offset")))
    )
    marker = coalesce(
        "_mark", first("_carried", ignorenulls=True).over(slice_partition)
    )
    return propagated.withColumn("_mark", marker).select(
        *df.columns,
        col("_mark.head").alias("run_head"),
        (col("_position") - col("_mark.position")).alias("run_step"),
    )


def with_running_total(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[Column | str],
    slice_by: Column,
    amount: Column,
) -> DataFrame:
    """Add the cumulative sum and the overall sum of a non-null ``amount`` per key.

    The new columns are ``running_total`` and ``key_total``.
    """
    slice_partition = Window.partitionBy("_slice", *key)
    slice_window = slice_partition.orderBy(*order)
    boundary_window = _slice_boundary_window(key, order, col("_last"))

    def sum_slice_totals(frame_end: int) -> Column:
        return F.sum("_so_far").over(
            boundary_window.rowsBetween(Window.unboundedPreceding, frame_end)
        )

    sums = struct(
        coalesce(sum_slice_totals(-1), lit(0)).alias("before"),
        sum_slice_totals(Window.unboundedFollowing).alias("total"),
    )
    return (
        df.withColumn("_slice", slice_by)
        .withColumn("_so_far", F.sum(amount).over(slice_window))
        .withColumn("_last", lead("_slice").over(slice_window).isNull())
        .withColumn("_sums", when(col("_last"), sums))
        .withColumn("_sums", first("_sums", ignorenulls=True).over(slice_partition))
        .select(
            *df.columns,
            (col("_sums.before") + col("_so_far")).alias("running_total"),
            col("_sums.total").alias("key_total"),
        )
    )


def _slice_boundary_window(
    key: Sequence[str], order: Sequence[Column | str], is_boundary: Column
) -> WindowSpec:
    """Build a window that partitions boundary rows by key and other rows by key and slice."""
    return Window.partitionBy(*key, when(~is_boundary, col("_slice"))).orderBy(*order)
