"""Weather disruptions that span multiple airports and days."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, date_sub, lag, struct, when

from groundstop.operators.components import connected_components
from groundstop.plans.figures import metric_columns
from groundstop.storage.scratch import materialize

# An airport-day is disrupted if weather cancels at least one in this many departures.
DISRUPTION_RATE_DENOMINATOR = 10

_AIRPORT_DAY_KEY = ["origin_code", "flight_date"]


def find_disruption_clusters(departures: DataFrame) -> DataFrame:
    """Assign each disrupted airport-day to a cluster using connected components.

    Airport-days are connected if they are consecutive at one airport, or if weather cancelled a
    flight between their airports on their shared date. A cluster is identified by its first
    airport-day, ordered by date and airport code.
    """
    cancelled_dest = when(col("weather_cancelled"), col("dest_code")).alias("cut_off")
    daily_counts = materialize(
        departures.groupBy(*_AIRPORT_DAY_KEY, cancelled_dest).agg(
            *metric_columns("departure_cnt", "weather_cnt")
        )
    )
    disrupted_days = materialize(_find_disrupted_days(daily_counts))
    day_to_run = disrupted_days.select(*_AIRPORT_DAY_KEY, "spell")
    edges = (
        daily_counts.join(day_to_run, _AIRPORT_DAY_KEY)
        .join(
            day_to_run.toDF("cut_off", "flight_date", "other_spell"),
            ["cut_off", "flight_date"],
        )
        .select("spell", "other_spell")
    )
    clustered_days = disrupted_days.join(
        connected_components(edges).toDF("spell", "cluster"), "spell", "left"
    )
    clustered_days = clustered_days.withColumn("cluster", coalesce("cluster", "spell"))
    cluster_totals = clustered_days.groupBy("cluster").agg(
        count("*").alias("cluster_size"),
        F.sum("weather_cnt").alias("cluster_weather_cnt"),
    )
    return clustered_days.join(cluster_totals, "cluster").select(
        *_AIRPORT_DAY_KEY,
        "departure_cnt",
        "weather_cnt",
        col("cluster.first_date").alias("cluster_date"),
        col("cluster.origin_code").alias("cluster_origin_code"),
        "cluster_size",
        "cluster_weather_cnt",
    )


def _find_disrupted_days(daily_counts: DataFrame) -> DataFrame:
    return (
        daily_counts.groupBy(*_AIRPORT_DAY_KEY)
        .agg(*[F.sum(name).alias(name) for name in ("departure_cnt", "weather_cnt")])
        .where(col("weather_cnt") * DISRUPTION_RATE_DENOMINATOR >= col("departure_cnt"))
        .withColumn("spell", _disruption_run_id())
    )


def _disruption_run_id() -> Column:
    """Return the graph node ID for an airport's run of consecutive disrupted days."""
    date_window = Window.partitionBy("origin_code").orderBy("flight_date")
    is_consecutive = (
        lag("flight_date").over(date_window).eqNullSafe(date_sub("flight_date", 1))
    )
    first_date = F.max(when(~is_consecutive, col("flight_date"))).over(date_window)
    return struct(first_date.alias("first_date"), "origin_code")
