"""Detect near-duplicate embeddings using one HNSW graph per shard.

Each label's distinct vectors are hash-partitioned into shards of bounded size, and each shard's
graph is built once. Every shard then queries itself and every other shard with the same label,
doubling the beam width until a recall audit against brute-force search passes. Links are verified
in double precision.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    first,
    forall,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from groundstop.llm.arrays import Ragged, union_components
from groundstop.llm.frames import (
    map_group_pairs,
    map_groups,
    checkpoint,
    to_arrow_table,
)
from groundstop.llm.hnsw import DEGREE, Graph, paired_dot_products
from groundstop.llm.packets import pack, unpack
from groundstop.operators.components import connected_components
from groundstop.operators.tuning import join_skewed_aggregate

INITIAL_BEAM_WIDTH = 16

_QUERY_BATCH_SIZE = 256

# Single precision may underestimate a cosine by this much, so the search lowers its threshold by it.
_ROUNDING_TOLERANCE = 1e-4

_NODE_TYPE = pa.struct(
    {"lacks_id": pa.bool_(), "id": pa.int64(), "high": pa.int64(), "low": pa.int64()}
)
_SHARDS_SCHEMA = pa.schema(
    {
        "space": pa.int64(),
        "shard": pa.int64(),
        "shards": pa.int64(),
        "payload": pa.binary(),
    }
)
_LINKS_SCHEMA = pa.schema(
    {
        "node": _NODE_TYPE,
        "relative": _NODE_TYPE,
        "links": pa.int64(),
        "recall": pa.float64(),
    }
)


@dataclass(frozen=True)
class RecallAudit:
    """Target ``recall``, measured on ``queries`` real and as many synthetic at-threshold queries."""

    recall: float = 0.99
    queries: int = 128


def cluster_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.98,
    shard_size: int = 8192,
    audit: RecallAudit = RecallAudit(),
) -> DataFrame:
    """Cluster rows (``vec_id``, ``embedding``, ``label``) by cosine similarity within each label.

    Returns one row per input row with ``vec_id``, ``n_links`` (the number of other rows linked
    directly), ``component_id`` (the minimum id in its connected component), ``kept`` (whether that
    is its own id) and its shard's ``audited_recall``. The search is approximate: links may be
    missed, but none is below ``threshold``.

    A row has no links and a null recall if its label is null or its vector is null, empty, zero or
    contains a null or non-finite value. Vectors of different dimensions never link. Duplicate rows
    link like any other identical vectors. Null ids sort last. Other columns are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the cosine threshold lies above 0 and at most at 1, not {threshold}"
        )
    vector = col("embedding").cast("array<double>")
    vec_id = col("vec_id").cast("long")
    is_finite = forall(vector, lambda value: F.abs(value) < float("inf"))
    is_valid = (
        col("label").isNotNull() & is_finite & exists(vector, lambda value: value != 0)
    )
    digest_fields = (
        xxhash64(lit(name), "label", vector).alias(name) for name in ("high", "low")
    )
    hashed_vectors = embeddings.select(
        vec_id.alias("vec_id"),
        when(is_valid, struct(*digest_fields)).alias("digest"),
        xxhash64("label", size(vector)).alias("space"),
        vector.alias("vector"),
    )
    min_id = F.min("vec_id")
    node = struct(
        min_id.isNull().alias("lacks_id"), coalesce(min_id, lit(0)).alias("id")
    )
    node = node.withField("high", col("digest.high")).withField(
        "low", col("digest.low")
    )
    first_values = [first(name).alias(name) for name in ("space", "vector")]
    unique_vectors = hashed_vectors.where(col("digest").isNotNull()).groupBy("digest")
    unique_vectors = checkpoint(
        unique_vectors.agg(node.alias("node"), count("*").alias("rows"), *first_values)
    )

    search = partial(_search, threshold, audit)
    shard_links = checkpoint(
        map_group_pairs(
            *_shard_pairs(_build_shards(unique_vectors, shard_size)),
            search,
            _LINKS_SCHEMA,
        )
    )
    components = connected_components(shard_links.select("node", "relative"))
    aggregations = (F.sum("links").alias("links"), F.min("recall").alias("recall"))
    link_stats = shard_links.groupBy("node").agg(*aggregations)
    clusters = unique_vectors.join(link_stats, "node").join(components, "node", "left")
    root = coalesce("component", "node")
    component_id = when(root.isNull(), col("vec_id")).when(
        ~root["lacks_id"], root["id"]
    )
    return hashed_vectors.join(clusters, "digest", "left").select(
        "vec_id",
        coalesce(col("links") + col("rows") - 1, lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        col("vec_id").eqNullSafe(component_id).alias("kept"),
        col("recall").alias("audited_recall"),
    )


@dataclass(frozen=True)
class _Shard:
    number: int
    nodes: pa.StructArray
    rows: np.ndarray
    vectors: np.ndarray
    norms: np.ndarray
    graph: Graph

    @classmethod
    def of(cls, table: pa.Table) -> "_Shard":
        fields = unpack(table["payload"][0].as_py())
        nodes = pa.StructArray.from_arrays(fields[:4], fields=list(_NODE_TYPE))
        row_counts, vectors, *layers = fields[4:]
        vectors = vectors.reshape(len(row_counts), -1)
        graph = Graph(
            _l2_normalize(vectors), [layer.reshape(-1, 2 * DEGREE) for layer in layers]
        )
        norms = np.linalg.norm(vectors, axis=1)
        return cls(table["shard"][0].as_py(), nodes, row_counts, vectors, norms, graph)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


def _build_shards(unique_vectors: DataFrame, shard_size: int) -> DataFrame:
    """Return one row per shard with its serialized vectors and HNSW graph."""

    def build_shard(_: int, members: pa.Table) -> pa.Table:
        members = members.take(
            np.argsort(members["node"].combine_chunks().field("low"))
        )
        vectors = Ragged.of_lists(members["vector"]).values.reshape(len(members), -1)
        # Scaling by a power of two preserves cosines and avoids overflow or underflow in the norms.
        vectors = np.ldexp(
            vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
        )
        fields = [
            column.to_numpy()
            for column in (*members["node"].flatten(), members["rows"])
        ]
        fields += [
            array.ravel()
            for array in (vectors, *Graph.build(_l2_normalize(vectors)).layers)
        ]
        return to_arrow_table(
            _SHARDS_SCHEMA,
            *members.select(_SHARDS_SCHEMA.names[:3])[:1].columns,
            [pack(fields)],
        )

    shard_counts = unique_vectors.groupBy("space").agg(
        ceil(count("*") / shard_size).alias("shards")
    )
    vectors_with_counts = join_skewed_aggregate(
        unique_vectors.drop("digest"), shard_counts, "space"
    )
    sharded_vectors = vectors_with_counts.withColumn(
        "shard", pmod("node.high", "shards")
    )
    return checkpoint(
        map_groups(
            sharded_vectors.groupBy("space", "shard"), build_shard, _SHARDS_SCHEMA
        )
    )


def _shard_pairs(shards: DataFrame) -> tuple[GroupedData, GroupedData]:
    """Return the queried and querying sides of each unordered shard pair within a label."""
    shard = col("shard")
    other_shard = col("other")
    sides = (
        (sequence(lit(0), shard), F.array("space", shard, other_shard)),
        (sequence(shard, col("shards") - 1), F.array("space", other_shard, shard)),
    )
    queried, querying = (
        shards.withColumn("other", explode(other_shards)).select(
            pair_key.alias("pair"), shard, "payload"
        )
        for other_shards, pair_key in sides
    )
    return queried.groupBy("pair"), querying.toDF(*querying.columns).groupBy("pair")


def _search(
    threshold: float,
    audit: RecallAudit,
    _: object,
    queried: pa.Table,
    querying: pa.Table,
) -> pa.Table:
    """Search a shard pair and return each node's link count and component representative."""
    target = _Shard.of(queried)
    source = _Shard.of(querying)
    is_same_shard = target.number == source.number
    queries = source.graph.vectors
    beam_width, recall = tune_beam_width(target.graph, queries, threshold, audit)
    batches = np.split(
        np.arange(len(queries)),
        range(_QUERY_BATCH_SIZE, len(queries), _QUERY_BATCH_SIZE),
    )
    adjacency = np.zeros((len(queries), len(target.rows)), bool)
    for batch in batches:
        query_nodes = batch if is_same_shard else None
        source_idx, target_idx = np.nonzero(
            _search_candidates(
                target.graph, queries[batch], threshold, beam_width, query_nodes
            )
        )
        source_idx = batch[source_idx]
        products = paired_dot_products(
            source.vectors, source_idx, target.vectors, target_idx
        )
        is_link = (
            products / (source.norms[source_idx] * target.norms[target_idx])
            >= threshold
        )
        if is_same_shard:
            source_idx, target_idx, is_link = *np.sort(
                [source_idx, target_idx], axis=0
            ), is_link & (source_idx != target_idx)
        adjacency[source_idx[is_link], target_idx[is_link]] = True

    shards = [target] if is_same_shard else [target, source]
    nodes = pa.concat_arrays([shard.nodes for shard in shards])
    row_counts = np.concatenate([shard.rows for shard in shards])
    source_offset = len(nodes) - len(queries)
    link_counts = np.zeros(len(nodes), np.int64)
    components = np.arange(len(nodes))
    for batch in batches:
        source_idx, target_idx = np.nonzero(adjacency[batch])
        source_idx = batch[source_idx] + source_offset
        np.add.at(link_counts, source_idx, row_counts[target_idx])
        np.add.at(link_counts, target_idx, row_counts[source_idx])
        components = union_components(components, source_idx, target_idx)
    result = to_arrow_table(
        _LINKS_SCHEMA,
        nodes,
        nodes.take(components),
        link_counts,
        np.full(len(nodes), recall),
    )
    return result if is_same_shard else result.filter(link_counts > 0)


def tune_beam_width(
    graph: Graph, queries: np.ndarray, threshold: float, audit: RecallAudit
) -> tuple[int, float]:
    """Return the first beam width that passes the audit and its mean recall on queries with links.

    Links are rare, so real queries alone might pass at any beam width. The audit therefore adds
    synthetic queries, each just within the similarity threshold of an indexed vector.
    """
    base_vectors = graph.vectors[-audit.queries :]
    noise = np.random.default_rng(0).standard_normal(base_vectors.shape)
    noise -= (noise * base_vectors).sum(axis=1, keepdims=True) * base_vectors
    noise /= np.maximum(np.linalg.norm(noise, axis=1, keepdims=True), 1e-3)
    cosine = min(threshold + _ROUNDING_TOLERANCE, 1)
    synthetic_queries = _l2_normalize(
        cosine * base_vectors + np.sqrt(1 - cosine**2) * noise
    )
    sample = np.vstack([queries[-audit.queries :], synthetic_queries])
    ground_truth = sample @ graph.vectors.T >= threshold - _ROUNDING_TOLERANCE / 2
    sample = sample[ground_truth.any(axis=1)]
    ground_truth = ground_truth[ground_truth.any(axis=1)]
    beam_width = INITIAL_BEAM_WIDTH
    while True:
        hits = _search_candidates(graph, sample, threshold, beam_width) & ground_truth
        recall = float(np.mean(hits.sum(axis=1) / ground_truth.sum(axis=1)))
        if recall >= audit.recall or beam_width >= len(graph.vectors):
            return beam_width, recall
        beam_width *= 2


def _search_candidates(
    graph: Graph,
    queries: np.ndarray,
    threshold: float,
    beam_width: int,
    query_nodes: np.ndarray | None = None,
) -> np.ndarray:
    """Return a query-by-node candidate mask, using brute force if the beam covers the shard."""
    if beam_width >= len(graph.vectors):
        return queries @ graph.vectors.T >= threshold - _ROUNDING_TOLERANCE
    return graph.within(
        queries, threshold - _ROUNDING_TOLERANCE, beam_width, query_nodes
    )
