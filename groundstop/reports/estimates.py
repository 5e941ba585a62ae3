"""Approximate quantiles and distinct counts using mergeable, bounded-size sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    when,
)

from groundstop.functions.values import is_non_empty

QUANTILES = {"p50_min": 0.5, "p90_min": 0.9, "p99_min": 0.99}

# The rank error of each quantile is at most n / 2000.
QUANTILE_ACCURACY = 2000

# 2^14 HyperLogLog registers keep the standard error of a distinct count under 1%.
SKETCH_BITS = 14


def estimate_delay_quantiles(departures: DataFrame) -> DataFrame:
    """Estimate departure delay quantiles per airport, by month and across ``all`` months."""
    estimates = percentile_approx(
        "dep_delay_min", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        departures.where("NOT cancelled AND dep_delay_min IS NOT NULL")
        .withColumn("flight_month", explode(array("flight_month", lit("all"))))
        .groupBy("origin_code", "flight_month")
        .agg(
            count("*").alias("flight_cnt"),
            *[estimates[index].alias(name) for index, name in enumerate(QUANTILES)],
        )
    )


def estimate_affected_aircraft(departures: DataFrame) -> DataFrame:
    """Estimate total and weather-affected distinct aircraft over a cube of airport and month.

    HyperLogLog sketches are built once at the finest grain and merged for the coarser levels.
    """
    grain = ["origin_code", "flight_month"]
    affected_tail_num = when(
        col("weather_cancelled") | col("weather_delayed"), col("tail_num")
    )
    sketches = (
        departures.where(is_non_empty("tail_num"))
        .groupBy(*grain)
        .agg(
            count("*").alias("departure_cnt"),
            hll_sketch_agg("tail_num", SKETCH_BITS).alias("aircraft"),
            hll_sketch_agg(affected_tail_num, SKETCH_BITS).alias("affected"),
        )
    )
    return sketches.cube(*grain).agg(
        F.sum("departure_cnt").alias("departure_cnt"),
        hll_sketch_estimate(hll_union_agg("aircraft")).alias("aircraft_est"),
        hll_sketch_estimate(hll_union_agg("affected")).alias("affected_est"),
    )
