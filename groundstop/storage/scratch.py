"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from groundstop.errors import WarehouseError
from groundstop.storage.location import Location, TemporaryFolder

_SCOPE: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def create_scratch_folder(spark: SparkSession) -> Location:
    """A new folder under ``spark.checkpoint.dir``, which only a local session may leave unset.

    It lasts until the application ends, or the enclosing ``scratch_scope`` if there is one.
    """
    base_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not base_dir:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise WarehouseError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        base_dir = tempfile.gettempdir()
    folder = TemporaryFolder(Location(spark, base_dir), "groundstop")
    if scope := _SCOPE.get():
        scope.callback(folder.discard)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch folders on exit, so streaming jobs do not accumulate them."""
    with ExitStack() as scope:
        scope.callback(_SCOPE.reset, _SCOPE.set(scope))
        yield


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, truncating its lineage."""
    spark = rows.sparkSession
    path = (create_scratch_folder(spark) / "rows").path
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
