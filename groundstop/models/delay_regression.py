"""Per-airport ridge regression of departure delay on weather features.

A single aggregation computes each airport's means and covariances. The 3 x 3 normal equations are
then solved in closed form, so an airport's flights never need to fit in a single partition.
"""

from itertools import combinations_with_replacement, product

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, covar_pop, greatest, lit, sqrt

from groundstop.functions.values import sum_columns
from groundstop.functions.weather import frost_degrees

_FEATURES = ("wind", "frost", "precip")
_TARGET = "delay"


def fit_delay_regression(observed: DataFrame, penalty: float = 1.0) -> DataFrame:
    """Estimate the delay minutes associated with wind, frost and precipitation at each airport.

    The fit minimizes the sum of squared errors plus ``penalty`` times the sum of squared slopes.
    """
    flights = (
        observed.where("NOT cancelled")
        .dropna(subset=["dep_delay_min", "w_speed", "temperature"])
        .select(
            "origin_code",
            col("w_speed").alias("wind"),
            frost_degrees().alias("frost"),
            col("has_precip").cast("double").alias("precip"),
            col("dep_delay_min").cast("double").alias(_TARGET),
        )
    )
    variables = sorted([*_FEATURES, _TARGET])
    moments = flights.groupBy("origin_code").agg(
        count("*").alias("flight_cnt"),
        *[avg(name).alias(f"mean_{name}") for name in variables],
        *[
            (covar_pop(x, y) * count("*")).alias(_scatter_name(x, y))
            for x, y in combinations_with_replacement(variables, 2)
        ],
    )
    slopes = {f"{name}_coef": _solve_slope(name, penalty) for name in _FEATURES}
    coef = {name: col(f"{name}_coef") for name in _FEATURES}
    mean_effect = sum_columns(coef[name] * col(f"mean_{name}") for name in _FEATURES)
    squared_error = (
        _scatter_entry(_TARGET, _TARGET)
        - 2
        * sum_columns(coef[name] * _scatter_entry(name, _TARGET) for name in _FEATURES)
        + sum_columns(
            coef[a] * coef[b] * _scatter_entry(a, b)
            for a, b in product(_FEATURES, _FEATURES)
        )
    )
    return moments.withColumns(slopes).select(
        "origin_code",
        "flight_cnt",
        (col(f"mean_{_TARGET}") - mean_effect).alias("intercept"),
        *slopes,
        sqrt(greatest(squared_error, lit(0.0)) / col("flight_cnt")).alias("rmse"),
    )


def _scatter_name(x: str, y: str) -> str:
    return "scatter_" + "_".join(sorted([x, y]))


def _scatter_entry(x: str, y: str) -> Column:
    """Return the scatter matrix entry (sum of centered cross-products) for two variables."""
    return col(_scatter_name(x, y))


def _solve_slope(feature: str, penalty: float) -> Column:
    """Solve for one slope using Cramer's rule. The penalty keeps the determinant positive."""
    normal_matrix = {
        column: [
            _scatter_entry(row, column) + (penalty if row == column else 0)
            for row in _FEATURES
        ]
        for column in _FEATURES
    }
    numerator_matrix = normal_matrix | {
        feature: [_scatter_entry(row, _TARGET) for row in _FEATURES]
    }
    return _determinant(*numerator_matrix.values()) / _determinant(
        *normal_matrix.values()
    )


def _determinant(a: list[Column], b: list[Column], c: list[Column]) -> Column:
    return sum_columns(
        a[i] * (b[i - 2] * c[i - 1] - b[i - 1] * c[i - 2]) for i in range(3)
    )
