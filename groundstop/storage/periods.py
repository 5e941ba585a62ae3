"""Monthly and daily partition periods for date-partitioned tables."""

from collections.abc import Iterable
from datetime import date, datetime, timedelta
from enum import StrEnum

from pyspark.sql import Column
from pyspark.sql.functions import greatest, least, lit, substring

# Out-of-range and null dates are clamped to the boundary periods. This bounds the partition
# count, and therefore the only list that a write collects to the driver.
_FIRST_DAY = date(1970, 1, 1)
_LAST_DAY = date(2099, 12, 31)


class PeriodGranularity(StrEnum):
    """Date partition granularity. Monthly partitions suit small feeds and bulk-loaded tables."""

    MONTH = "month"
    DAY = "day"

    def period(self, timestamp: Column) -> Column:
        """Return each row's partition value. Values sort chronologically."""
        day = least(greatest(timestamp.cast("date"), lit(_FIRST_DAY)), lit(_LAST_DAY))
        return substring(day.cast("string"), 1, self._name_length)

    def period_at(self, timestamp: datetime) -> str:
        """Return the partition value for a single timestamp."""
        return min(max(timestamp.date(), _FIRST_DAY), _LAST_DAY).isoformat()[
            : self._name_length
        ]

    def start_of(self, period: str) -> datetime:
        """Return a period's inclusive lower bound, which is ``datetime.min`` for the first one."""
        start = self._first_day(period)
        return start if start.date() > _FIRST_DAY else datetime.min

    def holding(self, days: Iterable[str]) -> set[str]:
        """Convert daily partition values to periods at this granularity."""
        return {day[: self._name_length] for day in days}

    def widened(self, periods: Iterable[str]) -> set[str]:
        """Return the given periods plus the previous and next period of each."""
        offsets = [
            timedelta(days)
            for days in (-1, 0, 31 if self is PeriodGranularity.MONTH else 1)
        ]
        return {
            self.period_at(self._first_day(period) + offset)
            for period in periods
            for offset in offsets
        }

    def _first_day(self, period: str) -> datetime:
        return datetime.fromisoformat(
            f"{period}-01" if self is PeriodGranularity.MONTH else period
        )

    @property
    def _name_length(self) -> int:
        return len("yyyy-MM" if self is PeriodGranularity.MONTH else "yyyy-MM-dd")
