"""Monthly carrier performance reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_if,
    lag,
    trunc,
    try_divide,
    when,
)

from groundstop.functions.flights import DELAY_CAUSES, LATE_MINUTES
from groundstop.functions.values import sum_columns, is_true
from groundstop.operators.quantiles import compute_ranked_counts, quantile_value
from groundstop.plans.figures import metric_columns


def aggregate_delay_causes(departures: DataFrame) -> DataFrame:
    """Aggregate positive delay minutes by carrier, month and cause."""
    cause_columns = [
        col(name).alias(name.removesuffix("_delay_min")) for name in DELAY_CAUSES
    ]
    cause_cnt = sum_columns(is_true(col(name) > 0).cast("int") for name in DELAY_CAUSES)
    group_key = ["carrier_code", "flight_month"]
    monthly_total = F.sum("total_min").over(Window.partitionBy(*group_key))
    return (
        departures.where("NOT cancelled")
        .select(*group_key, cause_cnt.alias("cause_cnt"), *cause_columns)
        .where("cause_cnt > 0")
        .unpivot([*group_key, "cause_cnt"], None, "cause", "delay_min")
        .where("delay_min > 0")
        .groupBy(*group_key, "cause")
        .agg(
            count("*").alias("flight_cnt"),
            count_if(col("cause_cnt") == 1).alias("sole_cause_cnt"),
            F.sum("delay_min").alias("total_min"),
            F.max("delay_min").alias("max_min"),
        )
        .withColumn("minute_share", col("total_min") / monthly_total)
    )


def rank_carriers_by_month(departures: DataFrame) -> DataFrame:
    """Rank carriers by cancellation rate, with on-time metrics and month-over-month rank change."""
    group_key = ["flight_month", "month_start", "carrier_code"]
    flights = departures.withColumns(
        {
            "month_start": trunc("flight_date", "month"),
            "delay": when(~col("cancelled"), col("arr_delay_min")),
        }
    )
    on_time_cnt = F.sum((col("delay") < LATE_MINUTES).cast("int") * col("row_cnt"))
    monthly_metrics = (
        compute_ranked_counts(
            flights, group_key, "delay", *metric_columns("cancelled_cnt")
        )
        .groupBy(*group_key)
        .agg(
            F.sum("row_cnt").alias("departure_cnt"),
            (F.sum("cancelled_cnt") / F.sum("row_cnt")).alias("cancel_rate"),
            try_divide(on_time_cnt, F.max("value_cnt")).alias("on_time_rate"),
            quantile_value("delay", 9, 10).alias("p90_arr_delay_min"),
        )
    )
    rank = F.rank().over(Window.partitionBy("flight_month").orderBy("cancel_rate"))
    carrier_window = Window.partitionBy("carrier_code").orderBy("month_start")
    flew_last_month = lag("month_start").over(carrier_window) == add_months(
        "month_start", -1
    )
    rank_change = when(
        flew_last_month, col("month_rank") - lag("month_rank").over(carrier_window)
    )
    ranked = monthly_metrics.withColumn("month_rank", rank)
    return ranked.withColumn("rank_change", rank_change).drop("month_start")
