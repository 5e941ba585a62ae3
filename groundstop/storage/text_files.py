"""Text file storage for consumers that bulk-load text instead of reading Parquet."""

from collections.abc import Sequence
from contextlib import nullcontext
from datetime import timedelta
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length

from groundstop.functions.values import null_to_zero
from groundstop.storage.location import Location
from groundstop.storage.retention import RetentionManager
from groundstop.storage.table import Table

# Target bytes sorted per task, regardless of line count or compression ratio.
PART_BYTES = 32 * 2**20

# Per-line sort overhead in addition to the text: file key, line number and a pointer.
_LINE_OVERHEAD_BYTES = 128

# Spark pads part file numbers to five digits, so more parts would not sort correctly by name.
_MAX_PARTS = 100_000


class TextFiles:
    """A set of text files, each stored as a folder of part files to be read in name order.

    The ``index`` table maps each file to the ``folder`` under ``home`` with its current version.
    That folder is partitioned by file key, for example ``delivery_id=7/icao_code=PANC``.
    """

    def __init__(
        self, home: Location, index: Table, retention: RetentionManager | None = None
    ) -> None:
        self.home = home
        self.index = index
        self._retention = retention

    def write(self, lines_df: DataFrame, text: str) -> None:
        """Write the files in ``lines_df``, replacing previous versions of those files only."""
        folder, key = uuid4().hex, self.index.spec.key
        with (
            self._retention.writing(self.home, folder)
            if self._retention
            else nullcontext()
        ):
            write_lines(lines_df, key, text, (self.home / folder).path)
        if self._retention:
            self._retention.after_write(self.home, [folder])
        index_df = lines_df.select(*key).distinct().withColumn("folder", lit(folder))
        self.index.upsert(index_df, is_keyed=True)
        if self._retention:
            self._retention.note_used(self.home, self._used_folders())

    def unused_folders(self) -> list[str]:
        """List the folders that the index does not reference."""
        used = self._used_folders()
        return [
            (self.home / folder).path
            for folder in self.home.find("*")
            if folder not in used
        ]

    def free_replaced(self, grace_period: timedelta) -> int:
        """Delete this run's folders unused for ``grace_period`` and return the bytes freed."""
        if not self._retention:
            return 0
        self._retention.note_used(self.home, self._used_folders())
        return self._retention.free(self.home, grace_period)

    def _used_folders(self) -> set[str]:
        return {
            folder
            for (folder,) in self.index.read().select("folder").distinct().collect()
        }


def write_lines(
    lines_df: DataFrame, file_key: Sequence[str], text: str, path: str
) -> None:
    """Write one folder per file in ``line_no`` order, splitting large files across tasks.

    The input size is measured first, so larger inputs produce more tasks rather than larger ones.
    """
    sort_cols = [*file_key, "line_no"]
    lines_df = lines_df.select(*sort_cols, text)
    if (num_partitions := _estimate_partition_count(lines_df, text)) > 1:
        sorted_df = lines_df.repartitionByRange(
            num_partitions, *sort_cols
        ).sortWithinPartitions(*sort_cols)
    else:
        sorted_df = lines_df.orderBy(*sort_cols)
    sorted_df.drop("line_no").write.partitionBy(*file_key).text(path)


def _estimate_partition_count(lines_df: DataFrame, text: str) -> int:
    line_bytes = null_to_zero(octet_length(text)) + _LINE_OVERHEAD_BYTES
    (total_bytes,) = lines_df.agg(null_to_zero(F.sum(line_bytes))).first()
    return min(total_bytes // PART_BYTES + 1, _MAX_PARTS)
