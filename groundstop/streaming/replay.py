"""Replay stored rows through a streaming job to rebuild its tables or to test it."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, when, xxhash64
from pyspark.sql.streaming import StreamingQuery

from groundstop.operators.tuning import build_partitioned_writer
from groundstop.schemas import FILE_KEY
from groundstop.storage.location import Location
from groundstop.storage.scratch import create_scratch_folder
from groundstop.storage.text_files import write_lines

NUM_BATCHES = 3


@dataclass(frozen=True)
class Recording:
    """Rows hash-partitioned into unordered batches of files, staged for delivery to an inbox."""

    folder: Location

    @classmethod
    def of_rows(cls, df: DataFrame, key_columns: Sequence[str]) -> "Recording":
        """Write ``df`` as Parquet, assigning rows to batches by a hash of ``key_columns``."""
        recording = cls(create_scratch_folder(df.sparkSession))
        build_partitioned_writer(_assign_batches(df, key_columns), "batch").parquet(
            recording._waiting.path
        )
        return recording

    @classmethod
    def of_files(cls, lines: DataFrame) -> "Recording":
        """Rebuild text files from a DataFrame of lines, assigning each file to a single batch."""
        recording = cls(create_scratch_folder(lines.sparkSession))
        # Readers skip the first line, so write an empty header if the input has none.
        header = coalesce(F.max(when(col("line_no") == 1, col("line_text"))), lit(""))
        headers = lines.groupBy(*FILE_KEY).agg(
            (F.min("line_no") - 1).alias("line_no"), header.alias("line_text")
        )
        batched_lines = _assign_batches(
            headers.unionByName(lines.where("line_no != 1")), FILE_KEY
        )
        write_lines(
            batched_lines, ["batch", *FILE_KEY], "line_text", recording._waiting.path
        )
        return recording

    @property
    def inbox(self) -> str:
        """The input directory that the stream reads from."""
        return (self.folder / "inbox").make_folder().path

    def deliver(self, batch_id: int) -> None:
        """Move one batch's files into the inbox."""
        batch_dir = self._waiting / f"batch={batch_id}"
        if batch_dir.exists():
            batch_dir.move_to(
                Location(batch_dir.spark, self.inbox) / f"batch-{batch_id}"
            )

    @property
    def _waiting(self) -> Location:
        return self.folder / "waiting"


def replay(start_query: Callable[..., StreamingQuery], *recordings: Recording) -> None:
    """Deliver the recordings one batch at a time, calling ``start_query`` on their inboxes.

    The stream stops after every batch and resumes from its checkpoint for the next.
    """
    for batch_id in range(NUM_BATCHES):
        for recording in recordings:
            recording.deliver(batch_id)
        start_query(*[recording.inbox for recording in recordings]).awaitTermination()


def _assign_batches(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    return df.withColumn("batch", pmod(xxhash64(*key_columns), NUM_BATCHES))
