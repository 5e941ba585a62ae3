"""Reports on how cancellations and delays vary with the weather.

``weather_departures`` holds the departures that have a reading in effect, joined to that reading.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    covar_pop,
    explode,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from groundstop.functions.flights import CANCELLATION_REASONS
from groundstop.functions.values import null_to_zero
from groundstop.functions.weather import phenomena, temperature_band, wind_band
from groundstop.operators.quantiles import median, compute_ranked_counts
from groundstop.plans.figures import metric_columns
from groundstop.plans.weather import join_weather_history


def aggregate_delays_by_weather(
    completed_flights: DataFrame, weather_history: DataFrame
) -> DataFrame:
    """Aggregate weather-delayed completed flights by airport, wind band and precipitation."""
    delayed_flights = completed_flights.where(
        col("delay_reasons_code").contains("Weather")
    )
    has_precip = col("has_precip")
    precip_label = when(has_precip, "yes").when(~has_precip, "no").otherwise("unknown")
    return (
        join_weather_history(delayed_flights, weather_history, "flight_dttm_local")
        .groupBy(
            "origin_airport_dk",
            wind_band().alias("wind_band"),
            precip_label.alias("precip"),
        )
        .agg(
            count("*").alias("flight_cnt"),
            avg("dep_delay_min").alias("avg_delay_min"),
            F.max("dep_delay_min").alias("max_delay_min"),
        )
    )


def compute_rates_by_band(weather_departures: DataFrame) -> DataFrame:
    """Compute each airport's cancellation rate per weather band and ``lift`` over its overall rate."""
    airport_window = Window.partitionBy("origin_code")
    baseline_rate = F.sum("cancelled_cnt").over(airport_window) / F.sum(
        "departure_cnt"
    ).over(airport_window)
    return (
        weather_departures.groupBy(
            "origin_code",
            wind_band().alias("wind_band"),
            temperature_band().alias("temp_band"),
            "has_precip",
        )
        .agg(
            *metric_columns(
                "departure_cnt", "cancelled_cnt", "weather_cnt", "cancel_rate"
            )
        )
        .withColumn("lift", try_divide("cancel_rate", baseline_rate))
    )


def profile_weather_by_outcome(weather_departures: DataFrame) -> DataFrame:
    """Compute weather statistics per airport and outcome (completed or the cancellation reason)."""
    group_keys = ["origin_code", "outcome"]
    wind_counts = compute_ranked_counts(
        weather_departures.withColumn("outcome", coalesce("reason", lit("completed"))),
        group_keys,
        "w_speed",
        F.max("max_gws").alias("top_gust"),
        F.sum("temperature").alias("temperature_sum"),
        count("temperature").alias("temperature_cnt"),
        F.min("temperature").alias("min_temperature"),
        count_if("has_precip").alias("precip_cnt"),
    )
    wind_sum = F.sum(col("w_speed") * col("row_cnt"))
    return wind_counts.groupBy(*group_keys).agg(
        F.sum("row_cnt").alias("flight_cnt"),
        try_divide(wind_sum, F.max("value_cnt")).alias("avg_w_speed"),
        median("w_speed").alias("median_w_speed"),
        F.max("top_gust").alias("top_gust"),
        try_divide(F.sum("temperature_sum"), F.sum("temperature_cnt")).alias(
            "avg_temperature"
        ),
        F.min("min_temperature").alias("min_temperature"),
        (F.sum("precip_cnt") / F.sum("row_cnt")).alias("precip_share"),
    )


def compute_correlations(weather_departures: DataFrame) -> DataFrame:
    """Compute per-airport Pearson correlations between weather factors and cancellation reasons."""
    factors = weather_departures.select(
        "origin_code",
        "reason",
        col("w_speed").alias("wind"),
        null_to_zero("max_gws").alias("gust"),
        "temperature",
        col("has_precip").cast("double").alias("precip"),
    ).unpivot(["origin_code", "reason"], None, "factor", "x")

    def correlate_with_reason(reason: str) -> Column:
        matches_reason = col("reason").eqNullSafe(reason)
        pair_cnt = count("x")
        cancelled_cnt = count_if(matches_reason & isnotnull("x"))
        cancel_rate = cancelled_cnt / pair_cnt
        stddev_product = stddev_pop("x") * sqrt(cancel_rate * (1 - cancel_rate))
        pearson = try_divide(
            covar_pop("x", matches_reason.cast("double")), stddev_product
        )
        has_variance = (
            (F.min("x") < F.max("x")) & (cancelled_cnt > 0) & (cancelled_cnt < pair_cnt)
        )
        # Floating-point error can push a perfect correlation slightly outside [-1, 1].
        clamped = greatest(least(pearson, lit(1.0)), lit(-1.0))
        return struct(
            lit(reason).alias("reason"),
            pair_cnt.alias("pair_cnt"),
            cancelled_cnt.alias("cancelled_cnt"),
            when(has_variance, clamped).alias("correlation"),
        )

    return (
        factors.groupBy("origin_code", "factor")
        .agg(
            array(
                *[
                    correlate_with_reason(reason)
                    for reason in CANCELLATION_REASONS.values()
                ]
            ).alias("by_reason")
        )
        .select("origin_code", "factor", inline("by_reason"))
        .select(
            "origin_code",
            "reason",
            "factor",
            "pair_cnt",
            "cancelled_cnt",
            "correlation",
        )
    )


def aggregate_by_phenomenon(weather_departures: DataFrame) -> DataFrame:
    """Count cancellations and weather delays for each reported weather phenomenon."""
    metric_names = (
        "departure_cnt",
        "cancelled_cnt",
        "weather_cnt",
        "weather_delayed_cnt",
    )
    # Pre-aggregate so that each distinct w_phenomena string is split only once.
    counts_by_text = weather_departures.groupBy("w_phenomena").agg(
        *metric_columns(*metric_names)
    )
    return (
        counts_by_text.withColumn("phenomenon", explode(phenomena()))
        .groupBy("phenomenon")
        .agg(*[F.sum(name).alias(name) for name in metric_names])
        .withColumn("cancel_rate", col("cancelled_cnt") / col("departure_cnt"))
    )
