"""Estimate weather-attributable cancellations, regardless of the stated reason.

The method is analogous to excess mortality. A flight has *direct* exposure if the weather is
adverse at its origin or destination, and *knock-on* exposure if an earlier leg since the aircraft's
last rest period was directly exposed. Unexposed flights provide baseline cancellation rates per
carrier and month, and per airport. Cancellations of exposed flights above that baseline are
attributed to weather. The excess is signed so that noise cancels out when rows are summed.

Weather that no station reports remains in the baseline, so the estimate is biased low.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    isnull,
    sqrt,
    try_divide,
    when,
)

from groundstop.functions.clock import MINUTES_PER_HOUR, minutes_interval, slot_number
from groundstop.functions.values import is_non_empty, is_true, null_to_zero
from groundstop.functions.weather import is_adverse, phenomena_contain_any
from groundstop.models.features import HAZARDS
from groundstop.operators.ordered import with_lag_and_lead, with_runs
from groundstop.plans.figures import metric_columns
from groundstop.plans.flights import with_estimated_utc_times
from groundstop.plans.weather import with_endpoint_weather
from groundstop.storage.scratch import materialize

# Prior weight, in cancellations, that shrinks sparse groups towards the pooled average.
PRIOR_CANCELLATIONS = 5


def estimate_attributable_cancellations(
    departures: DataFrame, airports: DataFrame, spans: DataFrame, rest_hours: int = 6
) -> DataFrame:
    """Return estimated and stated weather cancellations per origin and month.

    Every departure is counted. Those with no origin reading and no known exposure cannot be
    classified, so they are excluded from the estimates and reported in the ``unjudged`` counts.
    Knock-on exposure propagates across any number of legs, until the aircraft completes a flight
    and then stays on the ground for ``rest_hours``.

    ``std_error`` is the standard error of ``attributable_est``, combining the sampling error of the
    exposed flights and the baseline. Estimates are null for months with no fair-weather flights.
    """
    strata = materialize(
        _with_exposure(
            with_estimated_utc_times(departures, airports), spans, rest_hours
        )
        .groupBy("origin_code", "flight_month", "carrier_code", "exposure")
        .agg(*metric_columns("departure_cnt", "cancelled_cnt", "weather_cnt"))
    )

    def sum_for_exposures(expression: str, *exposures: str) -> Column:
        return F.sum(col("exposure").isin(*exposures).cast("int") * expr(expression))

    exposed = ("direct", "knock_on")
    excess = "cancelled_cnt - expected"
    attributable = sum_for_exposures(excess, *exposed)
    expected = sum_for_exposures("expected", *exposed)
    variance = (
        greatest(sum_for_exposures("cancelled_cnt", *exposed), expected)
        + sum_for_exposures("expected * expected / carrier_evidence", *exposed)
        + expected * expected / F.max("origin_evidence")
    )
    return (
        _with_expected_cancellations(strata)
        .groupBy("origin_code", "flight_month")
        .agg(
            F.sum("departure_cnt").alias("departure_cnt"),
            F.sum("cancelled_cnt").alias("cancelled_cnt"),
            F.sum("weather_cnt").alias("stated_weather_cnt"),
            sum_for_exposures("departure_cnt", "unjudged").alias("unjudged_cnt"),
            sum_for_exposures("cancelled_cnt", "unjudged").alias(
                "unjudged_cancelled_cnt"
            ),
            sum_for_exposures("expected", "fair", *exposed).alias("fair_weather_est"),
            sum_for_exposures(excess, "direct").alias("direct_est"),
            sum_for_exposures(excess, "knock_on").alias("knock_on_est"),
            attributable.alias("attributable_est"),
            sqrt(variance).alias("std_error"),
            try_divide(attributable, F.sum("cancelled_cnt")).alias(
                "attributable_share"
            ),
        )
    )


def _with_exposure(
    utc_departures: DataFrame, spans: DataFrame, rest_hours: int
) -> DataFrame:
    is_bad_weather = is_adverse() | phenomena_contain_any(
        word for words in HAZARDS.values() for word in words
    )
    is_direct = is_true(col("origin_adverse") | col("dest_adverse"))
    aircraft_window = (
        ["tail_num"],
        ["dep_utc", "row_id"],
        slot_number(col("dep_utc"), MINUTES_PER_HOUR),
    )
    rest_end = coalesce("arr_utc", "dep_utc") + minutes_interval(
        rest_hours * MINUTES_PER_HOUR
    )
    legs = with_lag_and_lead(
        with_endpoint_weather(utc_departures, spans, is_bad_weather),
        *aircraft_window,
        previous={"rested": when(~col("cancelled"), rest_end)},
    )
    resets_exposure = ~is_non_empty("tail_num") | (col("dep_utc") >= col("rested"))
    exposure = (
        when(is_direct, "direct")
        .when(col("run_head"), "knock_on")
        .when(isnull("origin_reading_time"), "unjudged")
        .otherwise("fair")
    )
    legs_with_runs = with_runs(
        legs, *aircraft_window, when(is_direct | resets_exposure, is_direct)
    )
    return legs_with_runs.withColumn("exposure", exposure)


def _with_expected_cancellations(strata: DataFrame) -> DataFrame:
    """Add ``expected`` fair-weather cancellations from the carrier-month rate and airport factor."""
    strata = strata.withColumn("expected", col("departure_cnt"))
    strata = _calibrate_expected(strata, "month", ["flight_month"], prior=0)
    strata = _calibrate_expected(
        strata, "carrier", ["flight_month", "carrier_code"], PRIOR_CANCELLATIONS
    )
    return _calibrate_expected(strata, "origin", ["origin_code"], PRIOR_CANCELLATIONS)


def _calibrate_expected(
    strata: DataFrame, name: str, group_cols: list[str], prior: int
) -> DataFrame:
    """Scale ``expected`` to match each group's fair-weather cancellations, smoothed by ``prior``.

    The smoothed count is kept as ``<name>_evidence``; its inverse is the factor's relative variance.
    """

    def smoothed_fair_weather_sum(column: str) -> Column:
        return null_to_zero(F.sum(when(col("exposure") == "fair", col(column)))) + prior

    evidence = smoothed_fair_weather_sum("cancelled_cnt")
    factor = try_divide(evidence, smoothed_fair_weather_sum("expected"))
    factors = strata.groupBy(*group_cols).agg(
        factor.alias("factor"), evidence.alias(f"{name}_evidence")
    )
    scaled = strata.join(factors, group_cols).withColumn(
        "expected", expr("expected * factor")
    )
    return scaled.drop("factor")
