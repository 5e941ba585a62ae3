"""Trailing time-window aggregates evaluated at many points in time."""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    when,
)

from groundstop.functions.clock import just_before, minute_number
from groundstop.functions.values import null_to_zero


class MergeableAggregate(NamedTuple):
    """An aggregate whose partial results can be merged."""

    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


SUM = MergeableAggregate(
    F.sum, lambda left, right: null_to_zero(left) + null_to_zero(right)
)
MIN = MergeableAggregate(F.min, least)
MAX = MergeableAggregate(F.max, greatest)


def compute_trailing_aggregates(
    points: DataFrame,
    events: DataFrame,
    key: Sequence[str],
    time_col: str,
    window_minutes: int,
    aggregates: Mapping[str, tuple[MergeableAggregate, Column]],
) -> DataFrame:
    """Aggregate events over the trailing ``window_minutes`` for each distinct key and point.

    Both bounds are inclusive. Points must fall on whole minutes; events may have any timestamp.

    Time is split into blocks of the window length, so each window is a suffix of one block plus
    a prefix of the next. Both are running aggregates, which avoids joining points to events.
    Events are first pre-aggregated into ticks, which bounds the block size regardless of data
    volume: tick 2m is exactly minute m, and tick 2m + 1 is everything strictly between minutes m
    and m + 1.
    """
    ticks_per_block = 2 * window_minutes
    tick = (
        minute_number(col(time_col)) + minute_number(just_before(col(time_col))) + 1
    ).alias("_tick")
    tick_aggregates = (
        events.groupBy(*key, tick)
        .agg(
            *[
                agg.aggregate(value).alias(name)
                for name, (agg, value) in aggregates.items()
            ]
        )
        .withColumn("_blocks_ahead", explode(array(lit(0), lit(1))))
    )
    query_points = points.select(
        *key, time_col, tick, lit(0).alias("_blocks_ahead")
    ).distinct()
    timeline = tick_aggregates.unionByName(
        query_points, allowMissingColumns=True
    ).withColumns(
        {
            "_block": floor(col("_tick") / ticks_per_block) + col("_blocks_ahead"),
            "_offset": pmod("_tick", ticks_per_block),
        }
    )
    block_window = Window.partitionBy("_block", *key)

    def aggregate_window(name: str, agg: MergeableAggregate) -> Column:
        prefix, suffix = (
            when(col("_blocks_ahead") == blocks_ahead, col(name))
            for blocks_ahead in (0, 1)
        )
        return agg.combine(
            agg.aggregate(prefix).over(block_window.orderBy(asc("_offset"))),
            agg.aggregate(suffix).over(block_window.orderBy(desc("_offset"))),
        ).alias(name)

    agg_cols = [aggregate_window(name, agg) for name, (agg, _) in aggregates.items()]
    return timeline.select(*key, time_col, *agg_cols).where(col(time_col).isNotNull())
