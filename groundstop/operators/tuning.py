"""Performance hints that affect Spark's execution plan without changing results."""

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql.functions import array, broadcast, explode

BROADCAST_LIMIT_BYTES = 16 * 2**20

# A broadcast key takes about 64 bytes of memory, regardless of file compression.
BROADCAST_LIMIT_ROWS = BROADCAST_LIMIT_BYTES // 64

_MAX_FILE_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on input file sizes."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def scanned_bytes(df: DataFrame) -> int:
    """Return the total input file size. Unlike ``estimated_bytes``, joins do not inflate it."""
    scans = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(scans.apply(i).computeStats().sizeInBytes()) for i in range(scans.size())
    )


def broadcast_if_small(
    df: DataFrame, no_larger_than: DataFrame | None = None
) -> DataFrame:
    """Add a broadcast hint if the DataFrame's estimated size is within the broadcast limit.

    Above the limit the join shuffles, and adaptive query execution splits skewed partitions.
    If given, ``no_larger_than`` is measured instead as an upper bound. For example, the airport
    list bounds an aggregate with one row per listed airport.
    """
    upper_bound = df if no_larger_than is None else no_larger_than
    return (
        broadcast(df) if estimated_bytes(upper_bound) <= BROADCAST_LIMIT_BYTES else df
    )


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Force a sort-merge join for a join side that grows with the data.

    Spark estimates a few columns of a compressed file as a fraction of the file size, so it can
    mistake millions of rows for a table small enough to broadcast.
    """
    return df.hint("merge")


def join_skewed_aggregate(
    df: DataFrame, agg_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join a DataFrame to an aggregate over the same key, allowing skew join optimization.

    Adaptive query execution splits a partition only if both sides come directly from a shuffle,
    so the join must not reuse the aggregate's partitioning.
    """
    return df.join(agg_df.hint("rebalance"), key, how)


def with_column_no_pushdown(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column, blocking predicate pushdown so later filters reuse its value.

    Spark pushes a filter below a projection by inlining the projected expression at every
    reference. It cannot push such a filter below a generator.
    """
    return df.withColumn(name, explode(array(value)))


def build_partitioned_writer(df: DataFrame, partition_col: str) -> DataFrameWriter:
    """Return a writer partitioned by ``partition_col`` that skips sorting for a few partitions.

    By default a task sorts its output so that only one file is open at a time. Unless the session
    already sets a limit, this allows 16 concurrent file writers, which also affects later writes.
    """
    conf = df.sparkSession.conf
    if conf.get(_MAX_FILE_WRITERS_CONF, None) is None:
        conf.set(_MAX_FILE_WRITERS_CONF, 16)
    return df.write.partitionBy(partition_col)
