"""Column expressions for weather readings."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    col,
    greatest,
    lit,
    lower,
    size,
    split,
    transform,
    trim,
    when,
)

from groundstop.functions.values import bucketize, is_true

# Stations do not report amounts, so precipitation is detected by these keywords.
PRECIPITATION_WORDS = ("rain", "drizzle", "snow", "hail", "pellets")

# Wind is in metres per second and temperature in degrees Celsius; band bounds are exclusive.
ADVERSE_WIND = 10
WIND_BANDS = {"light": 5, "moderate": 10, "strong": 15}
TEMPERATURE_BANDS = {"deep_frost": -15, "frost": 0, "cool": 15}


def phenomena_contain_any(keywords: Iterable[str]) -> Column:
    """Return whether the reported phenomena contain any keyword, ignoring ASCII case."""
    return is_true(col("w_phenomena").rlike("(?i)" + "|".join(keywords)))


def has_precipitation() -> Column:
    """Return whether the reading reports precipitation; false if the phenomena are missing."""
    return phenomena_contain_any(PRECIPITATION_WORDS)


def is_adverse() -> Column:
    """Return whether the reading reports precipitation or strong wind."""
    return has_precipitation() | is_true(col("w_speed") >= ADVERSE_WIND)


def frost_degrees() -> Column:
    """Return the degrees below freezing; 0 if the temperature is non-negative or null."""
    return greatest(-col("temperature"), lit(0.0))


def wind_band() -> Column:
    """Bucket wind speed as ``light``, ``moderate``, ``strong``, ``severe`` or ``unknown``."""
    return bucketize(col("w_speed"), WIND_BANDS, "severe")


def temperature_band() -> Column:
    """Bucket temperature as ``deep_frost``, ``frost``, ``cool``, ``warm`` or ``unknown``."""
    return bucketize(col("temperature"), TEMPERATURE_BANDS, "warm")


def phenomena() -> Column:
    """Split the phenomena on commas into distinct lowercase values; ``["none"]`` if empty."""
    tokens = transform(split("w_phenomena", ","), lambda token: lower(trim(token)))
    distinct_tokens = array_distinct(array_remove(tokens, ""))
    return when(size(distinct_tokens) > 0, distinct_tokens).otherwise(
        array(lit("none"))
    )
