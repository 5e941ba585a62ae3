"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, spark_partition_id, struct, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from groundstop.storage.scratch import create_scratch_folder, scratch_scope

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"

# A row may hold megabytes, so the Parquet writer must check its buffers from the first row on.
_WIDE_ROW_PARQUET_OPTIONS = {
    "parquet.block.size": str(16 * 2**20),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}


def select_text_columns(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select only ``doc_id``, ``text`` and ``extra_cols`` to avoid clashes with internal columns."""
    return docs.select(
        col("doc_id").cast("long"), col("text").cast("string"), *extra_cols
    )


def row_hash() -> Column:
    """Hash ``doc_id`` and ``text`` to distinguish documents with a duplicate or null id."""
    return xxhash64(col("doc_id").cast("long"), col("text").cast("string"))


def is_same_document(docs: DataFrame, results: DataFrame) -> Column:
    """Build the join condition for documents and results keyed by ``doc_id`` and ``row_hash``."""
    doc_hash = xxhash64(docs["doc_id"].cast("long"), docs["text"].cast("string"))
    return docs["doc_id"].eqNullSafe(results["doc_id"]) & (
        doc_hash == results["row_hash"]
    )


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete each action's shuffle files as soon as it finishes, within this context."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def checkpoint(df: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize ``df`` as a new Parquet table, in shared scratch by default, and read it back."""
    spark = df.sparkSession
    path = path or (create_scratch_folder(spark) / "rows").path
    with freeing_shuffles(spark):
        df.write.options(**_WIDE_ROW_PARQUET_OPTIONS).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def checkpoint_and_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Checkpoint the result of ``compute`` and delete its intermediate scratch tables."""
    path = (create_scratch_folder(spark) / "rows").path
    with scratch_scope():
        return checkpoint(compute(), path)


def to_arrow_table(schema: pa.Schema, *columns: object) -> pa.Table:
    """Build an Arrow table from Arrow or NumPy columns and cast it to ``schema``."""
    return pa.table(list(columns), names=schema.names).cast(schema)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Lower the Arrow batch size from 64 MB to 8 MB, unless the session already sets it.

    Every task holds several copies of its batch, all outside the JVM heap.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES, "8m")


def release_memory() -> None:
    """Release unused Arrow memory, since workers outlive their tasks. Reallocating it has a cost."""
    pa.default_memory_pool().release_unused()


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[pa.Table]],
    schema: pa.Schema,
) -> DataFrame:
    """Apply ``func`` to each Arrow batch and return the resulting tables as a DataFrame."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for table in func(batch):
                yield from table.to_batches()
        release_memory()

    limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(process_batches, from_arrow_schema(schema))


def map_groups(
    groups: GroupedData, func: Callable[[int, pa.Table], pa.Table], schema: pa.Schema
) -> DataFrame:
    """Apply ``func`` to each group, passing its first grouping key and its rows."""

    def process_group(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        return func(key[0].as_py(), table)

    return groups.applyInArrow(process_group, from_arrow_schema(schema))


def map_group_pairs(
    left: GroupedData,
    right: GroupedData,
    func: Callable[[int, pa.Table, pa.Table], pa.Table],
    schema: pa.Schema,
) -> DataFrame:
    """Cogroup ``left`` and ``right`` and apply ``func``, skipping keys with no left rows."""

    def process_cogroup(
        key: tuple[pa.Scalar, ...], left_table: pa.Table, right_table: pa.Table
    ) -> pa.Table:
        return (
            func(key[0].as_py(), left_table, right_table)
            if len(left_table)
            else schema.empty_table()
        )

    return left.cogroup(right).applyInArrow(process_cogroup, from_arrow_schema(schema))


def with_row_index(
    df: DataFrame, key: str, order_by: Sequence[Column], output_col: str
) -> DataFrame:
    """Add a zero-based row index per key in ``order_by`` order, without sending a key to one task.

    Rows are range-partitioned and numbered within each partition. Only the partition counts are
    shuffled by key, to compute the offsets.
    """
    partitioned = df.repartitionByRange(col(key), *order_by)
    partitioned = checkpoint(
        partitioned.withColumn("_range", struct(key, spark_partition_id().alias("at")))
    )
    offset_window = Window.partitionBy(f"_range.{key}").orderBy("_range.at")
    offsets = (
        partitioned.groupBy("_range")
        .count()
        .select(
            "_range",
            (F.sum("count").over(offset_window) - col("count")).alias("_offset"),
        )
    )
    local_row_number = row_number().over(
        Window.partitionBy("_range").orderBy(*order_by)
    )
    indexed = partitioned.join(offsets, "_range").withColumn(
        output_col, col("_offset") + local_row_number - 1
    )
    return indexed.drop("_range", "_offset")
