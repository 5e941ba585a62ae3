"""Helpers for reading file streams and starting streaming queries that write to a warehouse."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    current_timestamp,
    make_dt_interval,
    regexp_replace,
    unix_seconds,
)
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from groundstop.errors import InvalidLayoutError
from groundstop.functions.clock import timestamp_lit
from groundstop.schemas import Columns, to_struct_type
from groundstop.sources.landing import (
    Feed,
    FeedLayout,
    list_files,
    number_lines,
    scan_text,
)
from groundstop.storage.location import Location
from groundstop.storage.scratch import scratch_scope
from groundstop.storage.warehouse import Warehouse

# Callback that processes each micro-batch. It must be idempotent.
BatchHandler = Callable[[Warehouse, DataFrame], None]


def read_parquet_stream(spark: SparkSession, inbox: str, columns: Columns) -> DataFrame:
    """Read the Parquet files in ``inbox`` and its subdirectories as a stream."""
    reader = spark.readStream.schema(to_struct_type(columns)).option(
        "recursiveFileLookup", True
    )
    return _disable_max_file_age(reader).parquet(inbox)


def read_text_stream(
    warehouse: Warehouse, stream_name: str, folder: str, file_pattern: str
) -> DataFrame:
    """Stream lines from the text files under ``folder``, adding the micro-batch timestamp.

    The timestamp is checkpointed, so a retried batch gets the same value. Spark reads each path
    only once, so this raises ``InvalidLayoutError`` if a file has changed since the stream read it.
    """
    spark = warehouse.spark
    _validate_files_unchanged(
        Location(spark, warehouse.stream_checkpoint(stream_name)), folder, file_pattern
    )
    epoch_offset = make_dt_interval(secs=unix_seconds(current_timestamp()))
    lines = scan_text(_disable_max_file_age(spark.readStream), folder, file_pattern)
    return lines.withColumn(
        "processed_dttm", timestamp_lit(datetime(1970, 1, 1)) + epoch_offset
    )


def number_batch_lines(
    warehouse: Warehouse, batch: DataFrame, *feeds: Feed
) -> DataFrame:
    """Add line numbers to a micro-batch from ``read_text_stream``.

    Raises ``InvalidLayoutError`` for files outside delivery folders.
    """

    def validate_layout(layout: FeedLayout) -> None:
        if layout is FeedLayout.LOOSE:
            raise InvalidLayoutError(
                f"a stream would miss corrections to {layout}; load them with a job"
            )
        for feed in feeds:
            warehouse.keep_layout(feed.files, layout)

    return number_lines(batch, validate_layout)


def start(
    warehouse: Warehouse,
    stream_name: str,
    stream_df: DataFrame,
    batch_handler: BatchHandler,
    every: str | None,
) -> StreamingQuery:
    """Start a query that applies each micro-batch to the warehouse with ``batch_handler``.

    The query resumes from the checkpoint for ``stream_name``. ``every`` is a trigger interval such
    as ``"5 minutes"``. Without one, the query processes all available data and stops.
    """

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        with scratch_scope():
            batch_handler(warehouse, batch)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(process_batch)
        .outputMode("update")
        .option("checkpointLocation", warehouse.stream_checkpoint(stream_name))
        .trigger(**trigger)
        .start()
    )


def _disable_max_file_age(reader: DataStreamReader) -> DataStreamReader:
    """Prevent the file source from skipping files over a week older than the newest file."""
    return reader.option("maxFileAge", "36500d")


def _validate_files_unchanged(
    checkpoint: Location, folder: str, file_pattern: str
) -> None:
    """Check that file modification times match those in the checkpoint's file source log."""
    spark = checkpoint.spark
    source_logs = checkpoint / "sources"
    if not source_logs.exists():
        return

    def strip_scheme(uri_column: str) -> Column:
        return regexp_replace(uri_column, "^[^/]*/+", "").alias("file")

    reader = spark.read.schema("path string, timestamp long").option(
        "recursiveFileLookup", True
    )
    processed_files = reader.json(source_logs.path).select(
        strip_scheme("path"), "timestamp"
    )
    current_files = list_files(spark, folder, file_pattern).select(
        strip_scheme("uri"), "path", "modified_ms"
    )
    if (
        modified_file := current_files.join(processed_files, "file")
        .where("modified_ms != timestamp")
        .first()
    ):
        raise InvalidLayoutError(
            f"{modified_file.path} changed after it was read; move it to a new delivery"
        )
