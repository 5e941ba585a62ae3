"""Wall-clock arithmetic on ``timestamp_ntz`` columns.

``date_trunc``, ``date_format`` and ``timestamp_diff`` convert these values through the session
time zone, which shifts times that fall in a DST gap. These helpers avoid that conversion.
"""

from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, expr, floor, lit, substring, when

MINUTES_PER_HOUR = 60
DAY = 24 * MINUTES_PER_HOUR

# The scheduled loads run every five minutes.
RUN_MINUTES = 5
RUN_LENGTH = timedelta(minutes=RUN_MINUTES)


def timestamp_lit(ts: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal."""
    return lit(ts.isoformat(" ")).cast("timestamp_ntz")


def minutes_interval(minutes: Column | int) -> Column:
    """Return an interval of the given number of minutes."""
    return expr("INTERVAL 1 MINUTE") * minutes


def just_before(ts: Column) -> Column:
    """Subtract one microsecond, making an exclusive upper bound inclusive."""
    return ts - expr("INTERVAL 1 MICROSECOND")


def just_after(ts: Column) -> Column:
    """Add one microsecond, making an exclusive lower bound inclusive."""
    return ts + expr("INTERVAL 1 MICROSECOND")


def whole_minutes_between(start: Column, end: Column) -> Column:
    """Return the whole minutes from ``start`` to ``end``."""
    return (end - start).cast("interval minute").cast("long")


def exact_minutes_between(start: Column, end: Column) -> Column:
    """Return the minutes from ``start`` to ``end``, including the fractional part."""
    return (end - start).cast("decimal(18,6)").cast("double") / 60


def minute_number(ts: Column) -> Column:
    """Return the whole minutes since ``datetime.min``."""
    return whole_minutes_between(timestamp_lit(datetime.min), ts)


def slot_number(ts: Column, slot_minutes: Column | int) -> Column:
    """Return the index of the clock-aligned slot of ``slot_minutes`` that contains ``ts``."""
    return floor(minute_number(ts) / slot_minutes)


def interval_end(ts: Column) -> Column:
    """Return the end of the five-minute run interval that contains ``ts``."""
    return timestamp_lit(datetime.min) + minutes_interval(
        (slot_number(ts, RUN_MINUTES) + 1) * RUN_MINUTES
    )


def format_timestamp(ts: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``."""
    return substring(ts.cast("string"), 1, 19)


def format_year_month(ts: Column) -> Column:
    """Format a timestamp as ``yyyy-MM``."""
    return substring(ts.cast("date").cast("string"), 1, 7)


def try_make_timestamp(
    year: Column, month: Column, day: Column, hour: Column, minute: Column
) -> Column:
    """Build a timestamp from digit strings; null if the date or time is invalid."""
    dash = lit("-")
    text = concat(year, dash, month, dash, day, lit(" "), hour, lit(":"), minute)
    return when(year != "0000", text.try_cast("timestamp_ntz"))


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, like all warehouse timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)


def run_start(ts: datetime) -> datetime:
    """Return the start of the five-minute run interval that contains ``ts``."""
    return ts - (ts - datetime.min) % RUN_LENGTH


@dataclass(frozen=True)
class Interval:
    """A half-open time range ``[start, end)`` covering one run, or several when catching up."""

    start: datetime = datetime.min
    end: datetime = run_start(datetime.max)

    def __post_init__(self) -> None:
        if self.start > self.end:
            raise ValueError(
                f"the interval starts at {self.start}, after its end {self.end}"
            )
        for bound in (self.start, self.end):
            if bound != run_start(bound):
                raise ValueError(f"{bound} is not on a {RUN_MINUTES}-minute mark")

    def __str__(self) -> str:
        return f"{self.start.isoformat()}/{self.end.isoformat()}"

    @classmethod
    def parse(cls, text: str) -> "Interval":
        """Parse the ``START/END`` format produced by ``str``."""
        return cls(*map(datetime.fromisoformat, text.split("/")))

    @classmethod
    def around(cls, ts: datetime) -> "Interval":
        """Return the run interval that contains ``ts``."""
        start = run_start(ts)
        return cls(start, start + RUN_LENGTH)

    def following(self) -> "Interval":
        """Return the next run interval, in which the downstream layer reads this run's output."""
        return Interval.around(self.end)

    def holds(self, timestamp_col: str = "processed_dttm") -> Column:
        """Return whether ``timestamp_col`` falls within the interval."""
        return (col(timestamp_col) >= timestamp_lit(self.start)) & (
            col(timestamp_col) < timestamp_lit(self.end)
        )
