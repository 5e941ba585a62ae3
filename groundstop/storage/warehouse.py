"""Warehouse storage: a root directory containing the tables of every layer."""

import json
from datetime import timedelta

from pyspark.sql import SparkSession

from groundstop.errors import InvalidLayoutError, WarehouseError
from groundstop.functions.zones import TimeZoneShift
from groundstop.storage.catalog import CLEANED_WEATHER
from groundstop.storage.location import Location
from groundstop.storage.periods import PeriodGranularity
from groundstop.storage.retention import RetentionManager
from groundstop.storage.scratch import create_scratch_folder
from groundstop.storage.table import Table, TableSpec
from groundstop.storage.text_files import TextFiles

_SETTINGS_FILE = "settings.json"
_DEFAULT_SETTINGS = {
    "grain": PeriodGranularity.DAY,
    "shift": TimeZoneShift.UTC_TO_LOCAL,
}


class Warehouse:
    """Open the warehouse at ``root``, creating it if it does not exist.

    ``grain`` and ``shift`` are fixed at creation because all stored rows depend on them:
    flights and weather can only be joined if they use the same time zone conversion. If
    ``free_after`` is set, data written by this instance is deleted that long after being replaced.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        grain: PeriodGranularity | None = None,
        shift: TimeZoneShift | None = None,
        free_after: timedelta | None = None,
    ) -> None:
        self.spark = spark
        self.root = Location(spark, root)
        requested = {
            name: value for name, value in (("grain", grain), ("shift", shift)) if value
        }
        settings = self._settle(requested)
        self.grain = PeriodGranularity(settings["grain"])
        self.shift = TimeZoneShift(settings["shift"])
        self._retention = None if free_after is None else RetentionManager(free_after)

    @classmethod
    def temporary(
        cls, spark: SparkSession, free_after: timedelta | None = None
    ) -> "Warehouse":
        """Create an empty warehouse in scratch space that is deleted when the application exits.

        It is partitioned by month because it receives only a few loads, each spanning all dates.
        """
        return cls(
            spark,
            create_scratch_folder(spark).path,
            PeriodGranularity.MONTH,
            free_after=free_after,
        )

    @staticmethod
    def exists(spark: SparkSession, root: str) -> bool:
        """Return whether a warehouse exists at ``root``."""
        return (Location(spark, root) / _SETTINGS_FILE).exists()

    def __getitem__(self, spec: TableSpec) -> Table:
        return Table(self.root, spec, self.grain, self._retention)

    @property
    def cleaned_weather(self) -> TextFiles:
        """The cleaned copies of the weather files."""
        return TextFiles(
            self.root / "cleaned/weather", self[CLEANED_WEATHER], self._retention
        )

    def stream_checkpoint(self, stream_name: str) -> str:
        """Return the checkpoint location of a stream that writes to this warehouse."""
        return (self.root / "streams" / stream_name).path

    def keep_layout(self, feed: str, layout: str) -> None:
        """Record a feed's layout on first load; raise ``InvalidLayoutError`` if it later changes."""
        layout_file = self.root / "layouts" / feed
        if not layout_file.exists():
            layout_file.create_text(layout)
        if (stored_layout := layout_file.read_text()) != layout:
            raise InvalidLayoutError(
                f"{feed} were loaded from {stored_layout} and cannot be ordered with {layout}"
            )

    def _settle(self, requested: dict[str, str]) -> dict[str, str]:
        settings_file = self.root / _SETTINGS_FILE
        if not settings_file.exists():
            settings_file.create_text(json.dumps(_DEFAULT_SETTINGS | requested))
        settings = json.loads(settings_file.read_text())
        if settings | requested != settings:
            raise WarehouseError(f"{self.root.path} was created with {settings}")
        return settings
