"""Departure metric definitions shared by all reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from groundstop.functions.values import null_to_zero
from groundstop.operators.intervals import join_points_to_intervals

_METRIC_EXPRESSIONS = {
    "departure_cnt": "count(cancelled)",
    "cancelled_cnt": "count_if(cancelled)",
    "weather_cnt": "count_if(weather_cancelled)",
    "weather_delayed_cnt": "count_if(weather_delayed)",
    "weather_delay_total": "coalesce(sum(weather_delay_min) FILTER (WHERE weather_delayed), 0)",
    "cancel_rate": "count_if(cancelled) / count(cancelled)",
}


def metric_columns(*names: str) -> list[Column]:
    """Return the named metrics as aggregate expressions for a ``groupBy`` over departures."""
    return [expr(_METRIC_EXPRESSIONS[name]).alias(name) for name in names]


def with_interval_metrics(
    intervals: DataFrame,
    bounds: tuple[str, str],
    departures: DataFrame,
    *count_metrics: str
) -> DataFrame:
    """Add counts of scheduled departures to distinct local-time intervals per ``iata_code``.

    The start is inclusive, the end is exclusive, and a null end is open. Flights are pre-aggregated
    by minute, so even a hub airport contributes at most one row per minute to the join.
    """
    per_minute = departures.groupBy(
        col("origin_code").alias("iata_code"), "sched_local"
    ).agg(*metric_columns(*count_metrics))
    return (
        join_points_to_intervals(
            per_minute, intervals, ["iata_code"], "sched_local", bounds, "right"
        )
        .groupBy(*intervals.columns)
        .agg(*[null_to_zero(F.sum(name)).alias(name) for name in count_metrics])
    )
