"""Flight cancellations by location, time and reason.

Window functions run over aggregates rather than individual flights, so the number of rows per
airport is bounded by the date range.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    grouping_id,
    hour,
    lag,
    least,
    lit,
    row_number,
    struct,
    unix_date,
    weekday,
    when,
)

from groundstop.functions.clock import slot_number, whole_minutes_between
from groundstop.functions.flights import ALL_REASONS, LATE_MINUTES
from groundstop.functions.values import is_non_empty
from groundstop.plans.figures import metric_columns

DRILL_DOWN_DIMENSIONS = ("origin_code", "carrier_code", "flight_month", "reason")


def summary(departures: DataFrame) -> DataFrame:
    """Roll up cancellations at each drill-down level, with each row's share of its parent total."""
    leaf_counts = departures.where("cancelled").groupBy(*DRILL_DOWN_DIMENSIONS).count()
    depth = lit(len(DRILL_DOWN_DIMENSIONS)) - bit_count(grouping_id())
    totals = leaf_counts.rollup(*DRILL_DOWN_DIMENSIONS).agg(
        depth.alias("depth"), F.sum("count").alias("cancelled_cnt")
    )
    parent_key = [
        when(col("depth") > level, col(name))
        for level, name in enumerate(DRILL_DOWN_DIMENSIONS, 1)
    ]
    parent_cnt = F.sum("cancelled_cnt").over(Window.partitionBy("depth", *parent_key))
    share = when(col("depth") > 0, col("cancelled_cnt") / parent_cnt)
    return totals.select(
        "depth", *DRILL_DOWN_DIMENSIONS, "cancelled_cnt", share.alias("parent_share")
    )


def compute_daily_counts(departures: DataFrame) -> DataFrame:
    """Count departures and cancellations per airport and day."""
    return departures.groupBy("origin_code", "flight_date").agg(
        *metric_columns("departure_cnt", "cancelled_cnt", "weather_cnt", "cancel_rate")
    )


def compute_rate_trend(departures: DataFrame) -> DataFrame:
    """Return daily counts with cancellation rates for the trailing 7 days and the prior 28."""
    date_window = Window.partitionBy("origin_code").orderBy(unix_date("flight_date"))

    def compute_rolling_rate(start_offset: int, end_offset: int) -> Column:
        frame = date_window.rangeBetween(start_offset, end_offset)
        return F.sum("cancelled_cnt").over(frame) / F.sum("departure_cnt").over(frame)

    rates = {
        "rate_7d": compute_rolling_rate(-6, 0),
        "rate_prior_28d": compute_rolling_rate(-34, -7),
    }
    return compute_daily_counts(departures).withColumns(rates)


def aggregate_by_weekday_and_hour(departures: DataFrame) -> DataFrame:
    """Aggregate cancellations and delays by airport, local weekday (1 is Monday) and hour."""
    flown_delay = when(~col("cancelled"), col("dep_delay_min"))
    return departures.groupBy(
        "origin_code",
        (weekday("flight_date") + 1).alias("day_of_week"),
        hour("sched_local").alias("hour_of_day"),
    ).agg(
        *metric_columns("departure_cnt", "cancelled_cnt", "cancel_rate"),
        count_if(flown_delay >= LATE_MINUTES).alias("delayed_cnt"),
        avg(flown_delay).alias("avg_dep_delay_min"),
    )


def find_cancellation_waves(departures: DataFrame, gap_min: int = 180) -> DataFrame:
    """Sessionize each airport's cancellations into waves.

    A wave is a run of two or more cancellations at most ``gap_min`` minutes apart. A time bucket
    of ``gap_min`` minutes cannot span two waves, so sessionization runs over buckets.
    """
    bucket_key = ["origin_code", "block"]
    carrier_counts = (
        departures.where("cancelled")
        .withColumn("block", slot_number(col("sched_local"), gap_min))
        .groupBy(*bucket_key, "carrier_code", "reason")
        .agg(
            F.min("sched_local").alias("first"),
            F.max("sched_local").alias("last"),
            count("*").alias("flight_cnt"),
        )
    )
    bucket_window = Window.partitionBy("origin_code").orderBy("block")
    starts_new_wave = (
        whole_minutes_between(lag("last").over(bucket_window), col("first")) > gap_min
    )
    bucket_to_wave = (
        carrier_counts.groupBy(*bucket_key)
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .withColumn("after_lull", starts_new_wave)
        .select(*bucket_key, count_if("after_lull").over(bucket_window).alias("wave"))
    )

    def count_for_reason(reason: str) -> Column:
        return F.sum(when(col("reason") == reason, col("flight_cnt")).otherwise(0))

    reason_sort_keys = [
        struct((-count_for_reason(reason)).alias("rank"), lit(reason).alias("reason"))
        for reason in ALL_REASONS
    ]
    return (
        carrier_counts.join(bucket_to_wave, bucket_key)
        .groupBy("origin_code", "wave")
        .agg(
            F.min("first").alias("wave_start"),
            F.max("last").alias("wave_end"),
            F.sum("flight_cnt").alias("cancelled_cnt"),
            count_distinct("carrier_code").alias("carrier_cnt"),
            count_for_reason("weather").alias("weather_cnt"),
            least(*reason_sort_keys)["reason"].alias("main_reason"),
        )
        .where("cancelled_cnt > 1")
        .drop("wave")
    )


def rank_worst_routes(departures: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each airport's ``top_n`` routes by number of weather cancellations and delays."""
    disrupted_cnt = col("weather_cancelled_cnt") + col("weather_delayed_cnt")
    metric_names = (
        "departure_cnt",
        "weather_cnt",
        "weather_delayed_cnt",
        "weather_delay_total",
    )
    routes = (
        departures.where(is_non_empty("dest_code"))
        .groupBy("origin_code", "dest_code")
        .agg(*metric_columns(*metric_names))
        .withColumnRenamed("weather_cnt", "weather_cancelled_cnt")
        .where(disrupted_cnt > 0)
        .withColumn("disrupted_rate", disrupted_cnt / col("departure_cnt"))
    )
    rank_window = Window.partitionBy("origin_code").orderBy(
        disrupted_cnt.desc(), desc("weather_delay_total"), "dest_code"
    )
    ranked = routes.select(
        "origin_code",
        row_number().over(rank_window).alias("place"),
        *routes.columns[1:],
    )
    return ranked.where(col("place") <= top_n)


def find_frequent_routes(
    departures: DataFrame, share_denominator: int = 500
) -> DataFrame:
    """Return routes that account for at least ``1 / share_denominator`` of all cancellations.

    Partial aggregation already reduces the shuffle to one count per route and task, so a
    frequent-items sketch would save little. The counts are therefore exact.
    """
    routes = (
        departures.where(col("cancelled") & is_non_empty("dest_code"))
        .groupBy("origin_code", "dest_code")
        .agg(count("*").alias("cancelled_est"))
    )
    total = routes.agg(F.sum("cancelled_est")).scalar()
    return routes.withColumn("total_cnt", total).where(
        col("cancelled_est") * share_denominator >= col("total_cnt")
    )
