"""Weather features and the result type shared by the classifiers."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, floor, greatest, isnull, lit

from groundstop.functions.values import null_to_zero
from groundstop.functions.weather import (
    frost_degrees,
    has_precipitation,
    phenomena_contain_any,
)

# Keywords for the weather phenomena that close airports.
HAZARDS = {
    "snow": ["snow"],
    "ice": ["freezing", "pellets"],
    "thunder": ["thunder"],
    "hail": ["hail"],
    "fog": ["fog"],
    "heavy": ["heavy", "blowing"],
}

# Regularization strength for standardized coefficients, in training rows. It stabilizes a fit
# on a few hundred flights and is negligible on millions.
PRIOR_ROWS = 10


class ScoringResult(NamedTuple):
    """A model's predictions and evaluation metrics. Undefined metrics are None."""

    rows: DataFrame
    quality: dict[str, float | None]


def laplace_smoothed_rate(positive_cnt: int, row_cnt: int, outcome_cnt: int) -> float:
    """Return the Laplace-smoothed rate, the fallback when the training data has only one class."""
    return (positive_cnt + 1) / (row_cnt + outcome_cnt)


def weather_features() -> dict[str, Column]:
    """Return integer features that increase with weather severity, plus missing-value indicators."""

    def bucketize(value: Column, width: int) -> Column:
        return floor(greatest(null_to_zero(value), lit(0)) / width)

    flags = {
        "precipitation": has_precipitation(),
        "steady_precipitation": has_precipitation() & ~phenomena_contain_any(["light"]),
        **{name: phenomena_contain_any(keywords) for name, keywords in HAZARDS.items()},
        "no_wind_reading": isnull("w_speed"),
        "no_temperature_reading": isnull("temperature"),
    }
    return {
        "wind": bucketize(col("w_speed"), 1),
        "gust": bucketize(col("max_gws"), 5),
        "frost": bucketize(frost_degrees(), 5),
        **{name: flag.cast("int") for name, flag in flags.items()},
    }
