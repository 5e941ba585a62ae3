"""K-d tree partitioning into shards of similar byte size that each cover a narrow metadata range.

The tree is built one level at a time. Spark computes the bounds of all nodes in one pass, then
finds their weighted medians by iteratively refining histograms. Only a few values per node are
collected to the driver.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    coalesce,
    col,
    crc32,
    floor,
    lit,
    octet_length,
    shiftleft,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType

from groundstop.llm.frames import (
    map_batches,
    checkpoint,
    to_arrow_table,
    with_row_index,
)
from groundstop.operators.tuning import join_skewed_aggregate

# Per-document overhead in bytes, excluding the text.
ROW_BYTES = 16

# An axis key stores the coordinate in this many bits, above a 32-bit tiebreaker.
_COORDINATE_BITS = 30
_BINS = 2**14

# The median search stops once the median's bin holds at most this fraction of a shard.
_TOLERANCE = 0.001

_BINS_SCHEMA = pa.schema(
    {"node": pa.int64(), "bin": pa.int64(), "key": pa.int64(), "size": pa.int64()}
    | {"wanted": pa.float64()}
)
_ASSIGNMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "size": pa.int64(),
        "text_crc32": pa.int64(),
        "shard": pa.int32(),
    }
)


@dataclass(frozen=True)
class TreeLevel:
    """The splits at one tree depth. Arrays are indexed by node ID, which is its first shard's ID."""

    axes: np.ndarray
    cuts: np.ndarray
    right_children: np.ndarray


def assign_kd_shards(
    docs: DataFrame,
    dimensions: Sequence[Column | str],
    shards: int | None = None,
    target_bytes: int | None = None,
) -> DataFrame:
    """Assign each row to a shard.

    Returns ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot``, a contiguous row index
    within the shard.

    Pass either the number of ``shards`` or the ``target_bytes`` per shard. Each node is split on
    its widest dimension relative to the corpus range, so that each child's bytes are proportional
    to its shard count. Numeric values keep their order; others are hashed to colocate equal values.

    Duplicate texts share a shard unless their combined size exceeds it. Ties in a dimension are
    broken by text hash, so a skewed value can be split like any range. Null and non-finite values
    are treated as the minimum. Null text has size ``ROW_BYTES`` and a null checksum. Slots are
    ordered by ``doc_id``, nulls last, and duplicate rows each get their own slot. Some shards stay
    empty if there are too few rows.
    """
    if (shards is None) == (target_bytes is None) or (shards or target_bytes or 0) < 1:
        raise ValueError(
            "give either a positive number of shards or positive target bytes"
        )
    if not dimensions:
        raise ValueError("give at least one dimension")
    features_df = _extract_document_features(docs, dimensions)
    axes = [f"axis{i}" for i in range(len(dimensions))]
    stats = features_df.agg(
        F.sum("size"), *(struct(F.min(axis), F.max(axis)) for axis in axes)
    ).first()
    total_bytes = stats[0] or 0
    shards = shards or max(1, math.ceil(total_bytes / target_bytes))
    points = checkpoint(
        _with_axis_keys(
            features_df, dict(zip(axes, stats[1:], strict=True)), total_bytes / shards
        )
    )

    levels: list[TreeLevel] = []
    leaf_counts = np.bincount([0], [shards], shards).astype(np.int64)
    while total_bytes and leaf_counts.max() > 1:
        levels.append(
            _split_nodes(
                points, tuple(levels), leaf_counts, _TOLERANCE * total_bytes / shards
            )
        )
        parents = np.flatnonzero(leaf_counts > 1)
        leaf_counts[levels[-1].right_children[parents]] = (
            leaf_counts[parents] - leaf_counts[parents] // 2
        )
        leaf_counts[parents] //= 2

    def assign_batch(batch: pa.RecordBatch) -> Iterator[pa.Table]:
        yield to_arrow_table(
            _ASSIGNMENTS_SCHEMA, *batch.columns[:3], _descend(levels, _keys(batch))
        )

    order_by = [asc_nulls_last("doc_id"), asc("size"), asc("text_crc32")]
    return with_row_index(
        map_batches(points, assign_batch, _ASSIGNMENTS_SCHEMA),
        "shard",
        order_by,
        "slot",
    )


def _extract_document_features(
    docs: DataFrame, dimensions: Sequence[Column | str]
) -> DataFrame:
    """Checkpoint the features needed to build the tree, so that the texts are read only once."""
    axes, text = [], col("text").cast("string")
    for i, (value, field) in enumerate(
        zip(dimensions, docs.select(*dimensions).schema)
    ):
        value = col(value) if isinstance(value, str) else value
        if not isinstance(field.dataType, NumericType):
            value = when(value.isNotNull(), xxhash64(value))
        numeric_value = value.cast("double")
        axes.append(
            when(F.abs(numeric_value) < math.inf, numeric_value / 2).alias(f"axis{i}")
        )
    return checkpoint(
        docs.select(
            col("doc_id").cast("long"),
            (coalesce(octet_length(text), lit(0)).cast("long") + ROW_BYTES).alias(
                "size"
            ),
            crc32(text).alias("text_crc32"),
            xxhash64(text).alias("text_hash"),
            *axes,
        )
    )


def _with_axis_keys(
    features_df: DataFrame, ranges: dict[str, tuple], shard_bytes: float
) -> DataFrame:
    """Add a ``keys`` struct with one key per axis. Duplicate texts that fit in a shard share keys."""
    text_groups = features_df.groupBy("text_hash").agg(
        (F.sum("size") <= shard_bytes).alias("fits"),
        struct(*(F.min(axis).alias(axis) for axis in ranges)).alias("shared"),
    )
    tiebreaker = when(col("fits"), col("text_hash")).otherwise(
        xxhash64("text_hash", "doc_id")
    )
    keys = []
    for axis, (min_value, max_value) in ranges.items():
        value = when(col("fits"), col(f"shared.{axis}")).otherwise(col(axis))
        normalized = (
            (value - min_value) / (max_value - min_value)
            if min_value != max_value
            else lit(0)
        )
        coordinate = floor(coalesce(normalized, lit(0)) * (2**_COORDINATE_BITS - 1))
        keys.append(shiftleft(coordinate, 32) + shiftrightunsigned(tiebreaker, 32))
    joined = join_skewed_aggregate(features_df, text_groups, "text_hash")
    return joined.select("doc_id", "size", "text_crc32", struct(*keys).alias("keys"))


def _keys(batch: pa.RecordBatch) -> np.ndarray:
    return np.stack([axis.to_numpy() for axis in batch["keys"].flatten()])


def _descend(levels: Sequence[TreeLevel], keys: np.ndarray) -> np.ndarray:
    """Traverse the given tree levels and return each point's node ID."""
    point_idx = np.arange(keys.shape[1])
    nodes = np.zeros_like(point_idx)
    for level in levels:
        goes_right = keys[level.axes[nodes], point_idx] > level.cuts[nodes]
        nodes = np.where(goes_right, level.right_children[nodes], nodes)
    return nodes


def _split_nodes(
    points: DataFrame,
    levels: Sequence[TreeLevel],
    leaf_counts: np.ndarray,
    tolerance: float,
) -> TreeLevel:
    """Split every node that covers more than one leaf shard."""
    points = points.select("size", "keys")
    axes, min_keys, max_keys, weights = _widest_axes(points, levels, len(leaf_counts))
    target_weights = weights * (leaf_counts // 2) / np.maximum(leaf_counts, 1)
    while (
        is_active := (leaf_counts > 1) & (min_keys < max_keys) & (weights > tolerance)
    ).any():
        median_bins = _median_bins(
            points,
            levels,
            axes,
            min_keys,
            np.where(is_active, max_keys, -1),
            target_weights,
        )
        nodes, *bin_stats = (column.to_numpy() for column in median_bins.columns)
        min_keys[nodes], max_keys[nodes], weights[nodes], target_weights[nodes] = (
            bin_stats
        )
    split_keys = np.where(weights <= 2 * target_weights, max_keys, min_keys - 1)
    return TreeLevel(axes, split_keys, np.arange(len(leaf_counts)) + leaf_counts // 2)


def _widest_axes(
    points: DataFrame, levels: Sequence[TreeLevel], shards: int
) -> np.ndarray:
    """Return each node's widest axis, its min and max key on that axis, and its size in bytes."""
    axis_names = points.schema["keys"].dataType.names
    schema = pa.schema(dict.fromkeys(["node", "size", *axis_names], pa.int64()))

    def assign_nodes(batch: pa.RecordBatch) -> Iterator[pa.Table]:
        keys = _keys(batch)
        yield to_arrow_table(schema, _descend(levels, keys), batch["size"], *keys)

    extents = map_batches(points, assign_nodes, schema).groupBy("node")
    extents = extents.agg(
        F.sum("size"), *map(F.min, axis_names), *map(F.max, axis_names)
    ).toArrow()
    nodes, weights, *bounds = (column.to_numpy() for column in extents.columns)
    min_keys, max_keys = np.split(np.stack(bounds), 2)
    widest_idx = (max_keys - min_keys).argmax(axis=0), np.arange(len(nodes))
    result = np.zeros((4, shards), np.int64)
    result[:, nodes] = (
        widest_idx[0],
        min_keys[widest_idx],
        max_keys[widest_idx],
        weights,
    )
    return result


def _median_bins(
    points: DataFrame,
    levels: Sequence[TreeLevel],
    axes: np.ndarray,
    min_keys: np.ndarray,
    max_keys: np.ndarray,
    target_weights: np.ndarray,
) -> pa.Table:
    """Find the histogram bin where each node's cumulative bytes reach its target weight.

    Returns the node, the bin's min and max key, its size in bytes, and the target's byte offset
    within the bin.
    """

    def assign_bins(batch: pa.RecordBatch) -> Iterator[pa.Table]:
        nodes = _descend(levels, keys := _keys(batch))
        keys = keys[axes[nodes], np.arange(len(nodes))]
        in_range = (keys >= min_keys[nodes]) & (keys <= max_keys[nodes])
        nodes, keys = nodes[in_range], keys[in_range]
        bins = (keys - min_keys[nodes]) // (
            (max_keys[nodes] - min_keys[nodes]) // _BINS + 1
        )
        yield to_arrow_table(
            _BINS_SCHEMA,
            nodes,
            bins,
            keys,
            batch["size"].filter(in_range),
            target_weights[nodes],
        )

    histogram = (
        map_batches(points, assign_bins, _BINS_SCHEMA)
        .groupBy("node", "wanted", "bin")
        .agg(
            F.min("key").alias("low"),
            F.max("key").alias("high"),
            F.sum("size").alias("bytes"),
        )
    )
    preceding_bytes = F.sum("bytes").over(
        Window.partitionBy("node").orderBy("bin")
    ) - col("bytes")
    bins = histogram.withColumn("rest", col("wanted") - preceding_bytes).drop(
        "wanted", "bin"
    )
    return bins.where("rest > 0 AND rest <= bytes").toArrow()
