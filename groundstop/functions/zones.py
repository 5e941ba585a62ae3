"""Timestamp conversion between UTC and an airport's time zone."""

from enum import StrEnum

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import array_contains, convert_timezone, lit, split, when

from groundstop.functions.clock import DAY, minutes_interval

# IANA names that Spark resolves although the JVM does not list them as regions.
_FIXED_OFFSET_NAMES = ("EST", "MST", "HST", "GMT+0", "GMT-0")


def to_local(utc: Column, zone: Column) -> Column:
    """Convert a UTC timestamp to local time in ``zone``."""
    return convert_timezone(lit("UTC"), zone, utc)


def to_utc(local: Column, zone: Column) -> Column:
    """Convert a local timestamp in ``zone`` to UTC.

    A time in a DST gap or overlap uses the offset from before the transition.
    """
    return convert_timezone(zone, lit("UTC"), local)


class TimeZoneShift(StrEnum):
    """How source local times are converted for storage in the facts and weather history.

    ``UTC_TO_LOCAL`` treats the time as UTC and converts it to the airport's zone, so 10:00 in
    Anchorage in January is stored as 01:00. This is the established convention for these tables.
    ``LOCAL_TO_UTC`` stores the true UTC time, 19:00.
    """

    UTC_TO_LOCAL = "utc_to_local"
    LOCAL_TO_UTC = "local_to_utc"

    def apply(self, ts: Column, zone: Column) -> Column:
        """Convert a source timestamp to its stored value."""
        return (
            to_local(ts, zone)
            if self is TimeZoneShift.UTC_TO_LOCAL
            else to_utc(ts, zone)
        )


def is_known_zone(spark: SparkSession, zone: Column) -> Column:
    """Return whether ``zone`` exactly matches an IANA zone name that Spark supports."""
    regions = (
        spark._jvm.java.time.ZoneId.getAvailableZoneIds()
        .toString()
        .strip("[]")
        .split(", ")
    )
    names = sorted(name for name in regions if not name.startswith("SystemV/"))
    known_zones = split(lit(",".join([*names, *_FIXED_OFFSET_NAMES])), ",")
    return zone.isNotNull() & array_contains(known_zones, zone)


def near_clock_change(ts: Column, zone: Column) -> Column:
    """Return whether the zone's UTC offset changes within two days of ``ts``."""
    margin = minutes_interval(2 * DAY)
    return _utc_offset(ts - margin, zone) != _utc_offset(ts + margin, zone)


def clock_state(local: Column, utc: Column, zone: Column) -> Column:
    """Classify ``local`` as ``skipped``, ``repeated`` or ``normal``, given its ``to_utc`` value."""
    utc_with_later_offset = local - _utc_offset(utc + minutes_interval(DAY), zone)
    is_ambiguous = (utc_with_later_offset > utc) & (
        to_local(utc_with_later_offset, zone) == local
    )
    return (
        when(to_local(utc, zone) != local, "skipped")
        .when(is_ambiguous, "repeated")
        .otherwise("normal")
    )


def _utc_offset(utc: Column, zone: Column) -> Column:
    return to_local(utc, zone) - utc
