"""Column expressions for flight records."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    substring,
    substring_index,
    when,
)

from groundstop.functions.clock import MINUTES_PER_HOUR, try_make_timestamp
from groundstop.functions.values import sum_columns, matches

# The five delay causes and their labels in delay_reasons_code. The trailing spaces are
# part of the stored value.
DELAY_LABELS = {
    "carrier_delay_min": "Carrier ",
    "weather_delay_min": "Weather ",
    "nas_delay_min": "NAS ",
    "security_delay_min": "Security ",
    "late_aircraft_delay_min": "Late_aircraft",
}
DELAY_CAUSES = tuple(DELAY_LABELS)

# The cancellation codes of US on-time reporting.
CANCELLATION_REASONS = {"A": "carrier", "B": "weather", "C": "nas", "D": "security"}
UNKNOWN_REASON = "unknown"
ALL_REASONS = (*CANCELLATION_REASONS.values(), UNKNOWN_REASON)

# Minimum delay at which on-time reporting counts a flight as late.
LATE_MINUTES = 15

_DATE_PREFIX_PATTERN = r"\A\d\d?/\d\d?/\d{4}(?: |\z)"
_CLOCK_PATTERN = r"(?:[01]\d|2[0-3])[0-5]\d"


def parse_date_hhmm(date_text: Column, hhmm: Column) -> Column:
    """Parse a timestamp from the leading ``M/D/YYYY`` in ``date_text`` and an ``HHMM`` time.

    Anything after the first space in ``date_text`` is ignored. Invalid dates and times,
    including ``2400``, return null.
    """
    ts = try_make_timestamp(
        year=substring(substring_index(date_text, " ", 1), -4, 4),
        month=substring_index(date_text, "/", 1),
        day=substring_index(substring_index(date_text, "/", 2), "/", -1),
        hour=substring(hhmm, 1, 2),
        minute=substring(hhmm, 3, 2),
    )
    return when(
        date_text.rlike(_DATE_PREFIX_PATTERN) & matches(hhmm, _CLOCK_PATTERN), ts
    )


def scheduled_time() -> Column:
    """Return the scheduled departure in the origin airport's local time."""
    return parse_date_hhmm(col("flight_dt"), col("scheduled_dep_tm"))


def minute_of_day(hhmm: Column) -> Column:
    """Convert an ``HHMM`` time to minutes since midnight; null if it is invalid."""
    hour, minute = (substring(hhmm, start, 2).try_cast("int") for start in (1, 3))
    return when(matches(hhmm, _CLOCK_PATTERN), hour * MINUTES_PER_HOUR + minute)


def sum_delay_causes() -> Column:
    """Sum the five delay causes as a long; null if any of them is null."""
    return sum_columns(col(cause).cast("long") for cause in DELAY_CAUSES)


def delay_reasons() -> Column:
    """Concatenate the labels of causes with a positive delay; empty if there are none."""
    labels = [when(col(cause) > 0, label) for cause, label in DELAY_LABELS.items()]
    return concat_ws("", *labels)


def cancellation_reason(reasons: Mapping[str, str] = CANCELLATION_REASONS) -> Column:
    """Map the cancellation code to its reason by exact match, defaulting to ``unknown``."""
    code = col("cancellation_code")
    cases = [when(code == letter, reason) for letter, reason in reasons.items()]
    return coalesce(*cases, lit(UNKNOWN_REASON))
