"""Streaming ingestion of files overwritten in place, which Spark's file source does not reread."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from groundstop.functions.clock import utc_now
from groundstop.jobs.ledger import stage_new_file_versions
from groundstop.storage.warehouse import Warehouse
from groundstop.streaming.run import start


def stage_republished_files(
    warehouse: Warehouse, landing: str, every: str | None = None
) -> StreamingQuery:
    """Update both staging tables from monthly and per-station files that are overwritten in place.

    The rate source only triggers polling. Each micro-batch compares the landing folder with the
    stored file ledger and reads only new or modified files, including after a restart.
    """
    rate_stream = (
        warehouse.spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", 1)
        .load()
    )

    def poll(warehouse: Warehouse, _batch: DataFrame) -> None:
        stage_new_file_versions(warehouse, landing, utc_now())

    return start(warehouse, "republished_files", rate_stream, poll, every)
