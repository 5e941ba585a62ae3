"""Tracking of rows written by one layer but not yet consumed by the next.

Timestamps alone are not enough, because a load may be published after its interval was processed.
Every write therefore creates a new offer (a pending time range with a unique ID), and each
downstream table records an offer ID with its watermark. Each layer stores this metadata on its own
table, so the two can run concurrently.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime
from uuid import uuid4

from groundstop.functions.clock import Interval
from groundstop.storage.table import Table

_OFFERED, _TAKEN = "offered", "taken"


def get_watermark(table: Table, offer_id: str) -> datetime:
    """Return the table's watermark for an offer, or ``datetime.min`` if it has none for that ID."""
    stored_offer_id, watermark = table.note(_TAKEN) or (None, None)
    return (
        datetime.fromisoformat(watermark)
        if stored_offer_id == offer_id
        else datetime.min
    )


def commit_watermark(table: Table, offer_id: str, watermark: datetime) -> None:
    """Persist a watermark, marking the offer's rows with earlier timestamps as consumed."""
    table.set_note(_TAKEN, offer_id, watermark.isoformat())


@dataclass(frozen=True)
class IncrementalHandoff:
    """Tracks which timestamped rows in ``source`` are pending for the ``targets``."""

    source: Table
    targets: Sequence[Table]

    def offer(self, min_timestamp: datetime, max_timestamp: datetime) -> None:
        """Add a timestamp range to the pending interval. Call this after its rows are published."""
        start = Interval.around(min_timestamp).start
        end = Interval.around(max_timestamp).end
        if pending := self.waiting():
            start = min(start, pending.start)
            end = max(end, pending.end)
        self.source.set_note(_OFFERED, uuid4().hex, start.isoformat(), end.isoformat())

    def waiting(self, until: datetime = datetime.max) -> Interval | None:
        """Return the interval before ``until`` that is pending for any target, or ``None``."""
        _, starts, end = self._standing()
        start, end = min(starts), min(end, until)
        return Interval(start, end) if start < end else None

    @contextmanager
    def taking(self, interval: Interval) -> Iterator[None]:
        """Advance watermarks after the block loads an interval, unless it fails or leaves a gap."""
        offer_id, starts, end = self._standing()
        yield
        for target, start in zip(self.targets, starts, strict=True):
            if interval.start <= start < min(interval.end, end):
                commit_watermark(target, offer_id, min(interval.end, end))

    def _standing(self) -> tuple[str, list[datetime], datetime]:
        """Return the current offer's ID, each target's resume time, and the offer's end time."""
        offer_id, *bounds = self.source.note(_OFFERED) or (
            "",
            *[datetime.min.isoformat()] * 2,
        )
        start, end = map(datetime.fromisoformat, bounds)
        return (
            offer_id,
            [max(start, get_watermark(target, offer_id)) for target in self.targets],
            end,
        )
