"""Set similarity join over token sets that share a key, without a row per candidate pair.

Similar sets are grouped into cells of bounded size. The join runs on cells rather than sets, and
each task compares the members of two cells by matrix multiplication. Each pair of sets belongs to
exactly one cell pair, so a thousand near-duplicates produce a few rows instead of half a million.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    flatten,
    greatest,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type

from groundstop.llm.arrays import Ragged, union_components
from groundstop.llm.frames import map_batches, checkpoint, to_arrow_table
from groundstop.operators.components import connected_components
from groundstop.operators.tuning import join_skewed_aggregate

CELL_BYTES = 2**20
CELL_MEMBERS = 400

_MAX_MATRIX_ELEMENTS = 2**22


@dataclass(frozen=True)
class Members:
    """The sets in a cell. ``tokens`` may omit tokens unique to one set; ``sizes`` counts them."""

    sizes: np.ndarray
    tokens: Ragged
    keys: Ragged

    def __getitem__(self, rows: slice) -> "Members":
        return Members(self.sizes[rows], self.tokens[rows], self.keys[rows])


CandidateFilter = Callable[[Members, Members, np.ndarray, np.ndarray], np.ndarray]


def as_fraction(threshold: float) -> Fraction:
    """Convert a decimal similarity threshold to a fraction so that ties compare exactly."""
    if not 0 < threshold <= 1:
        raise ValueError(
            f"a similarity threshold lies above 0 and at most at 1, not {threshold}"
        )
    return Fraction(threshold).limit_denominator(10**6)


def link_similar_sets(
    sets: DataFrame, threshold: Fraction, narrow: CandidateFilter | None = None
) -> DataFrame:
    """Link sets that are identical, or that share a key and meet the Jaccard ``threshold``.

    ``sets`` has an orderable ``node``, ``size``, ``tokens`` (sorted 64-bit values as binary), the
    ``digest`` of the full set, ``keys``, and an ``anchor`` that similar sets tend to share.
    ``narrow(left, right, shared_keys, min_overlap)`` can prune candidates before verification.
    Returns one row per ``digest`` with at least one link: its ``component`` (the smallest node in
    its connected component) and ``n_links`` (the number of other rows each of its rows links to).
    """
    first_values = [
        first(name).alias(name) for name in ("size", "tokens", "keys", "anchor")
    ]
    distinct_sets = checkpoint(
        sets.groupBy("digest").agg(
            F.min("node").alias("node"), count("*").alias("rows"), *first_values
        )
    )
    node_type = to_arrow_type(distinct_sets.schema["node"].dataType)
    schema = pa.schema({"node": node_type, "relative": node_type, "links": pa.int64()})
    compare = partial(_compare_cell_pairs, threshold, narrow, schema)
    edges = checkpoint(
        map_batches(
            _build_cell_pairs(
                checkpoint(_build_salted_cells(distinct_sets)), threshold
            ),
            compare,
            schema,
        )
    )
    components = connected_components(edges.select("node", "relative"))
    link_counts = edges.groupBy("node").agg(F.sum("links").alias("links"))
    return (
        distinct_sets.join(link_counts, "node", "left")
        .join(components, "node", "left")
        .select(
            "digest",
            coalesce("component", "node").alias("component"),
            (coalesce("links", lit(0)) + col("rows") - 1).alias("n_links"),
        )
        .where("n_links > 0")
    )


def _build_salted_cells(sets: DataFrame) -> DataFrame:
    """Group sets into cells by anchor, salting to limit each cell's member count and byte size."""
    cell_fraction = greatest(octet_length("tokens") / CELL_BYTES, lit(1 / CELL_MEMBERS))
    salt_counts = sets.groupBy("anchor").agg(
        ceil(F.sum(cell_fraction.cast("decimal(18, 9)"))).alias("salts")
    )
    cell_id = xxhash64("anchor", pmod(xxhash64("node"), col("salts").cast("long")))
    member = struct("node", "rows", "size", "tokens", "keys")
    salted = join_skewed_aggregate(sets, salt_counts, "anchor").groupBy(
        cell_id.alias("cell")
    )
    return salted.agg(sort_array(collect_list(member)).alias("members"))


def _build_cell_pairs(cells: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the members of cell pairs that share a key. A self-pair has a null ``right``."""
    postings = cells.select(
        "cell",
        array_min("members.size").alias("least"),
        array_max("members.size").alias("most"),
        array_distinct(flatten("members.keys")).alias("keys"),
    ).select("cell", "least", "most", explode("keys").alias("key"))

    def passes_length_filter(alias: str, other_alias: str) -> Column:
        max_size = col(f"{alias}.most")
        min_size = col(f"{other_alias}.least")
        return max_size * threshold.denominator >= min_size * threshold.numerator

    pairs = (
        postings.alias("a")
        .join(postings.alias("b"), "key")
        .where(col("a.cell") < col("b.cell"))
        .where(passes_length_filter("a", "b") & passes_length_filter("b", "a"))
        .select(col("a.cell").alias("one"), col("b.cell").alias("other"))
        .distinct()
        .join(cells.toDF("one", "left"), "one")
        .join(cells.toDF("other", "right"), "other")
        .select("left", "right")
    )
    self_pairs = cells.where(size("members") > 1).select(col("members").alias("left"))
    return pairs.unionByName(self_pairs, allowMissingColumns=True)


def _compare_cell_pairs(
    threshold: Fraction,
    narrow: CandidateFilter | None,
    schema: pa.Schema,
    batch: pa.RecordBatch,
) -> Iterator[pa.Table]:
    """Yield each linked member's link count and component representative within each cell pair."""
    cells = pa.concat_arrays([batch["left"], batch["right"].cast(batch["left"].type)])
    flat = cells.flatten()
    offsets = np.concatenate(
        [[0], np.cumsum(cells.value_lengths().fill_null(0).to_numpy())]
    )
    tokens = Ragged.of_bytes(flat.field("tokens"), np.int64)
    members = Members(
        flat.field("size").to_numpy(), tokens, Ragged.of_lists(flat.field("keys"))
    )
    row_counts = flat.field("rows").to_numpy()
    link_counts = np.zeros(len(flat), np.int64)
    representatives = np.arange(len(flat))
    for i in range(len(batch)):
        left, right = (slice(*offsets[cell : cell + 2]) for cell in (i, i + len(batch)))
        right = left if right.start == right.stop else right
        src, dst = _find_verified_pairs(
            members[left], members[right], left == right, threshold, narrow
        )
        if len(src):
            src, dst = src + left.start, dst + right.start
            np.add.at(link_counts, src, row_counts[dst])
            np.add.at(link_counts, dst, row_counts[src])
            linked, endpoints = np.unique(np.stack([src, dst]), return_inverse=True)
            representatives[linked] = linked[
                union_components(np.arange(len(linked)), *endpoints)
            ]
    linked = np.flatnonzero(link_counts)
    nodes = flat.field("node")
    yield to_arrow_table(
        schema,
        nodes.take(linked),
        nodes.take(representatives[linked]),
        link_counts[linked],
    )


def _find_verified_pairs(
    left: Members,
    right: Members,
    is_self_pair: bool,
    threshold: Fraction,
    narrow: CandidateFilter | None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs that share a key, pass the filters and meet the minimum overlap."""
    left_sizes = left.sizes[:, None]
    right_sizes = right.sizes[None, :]
    numerator, denominator = threshold.as_integer_ratio()
    min_overlap = -(
        -(left_sizes + right_sizes) * numerator // (numerator + denominator)
    )
    shared_keys = _compute_intersection_sizes(left.keys, right.keys)
    candidates = (shared_keys > 0) & (
        np.minimum(left_sizes, right_sizes) >= min_overlap
    )
    if is_self_pair:
        candidates = np.triu(candidates, 1)
    if narrow and candidates.any():
        candidates &= narrow(left, right, shared_keys, min_overlap)
    rows = np.flatnonzero(candidates.any(1))
    columns = np.flatnonzero(candidates.any(0))
    if len(rows):
        submatrix = np.ix_(rows, columns)
        candidates[submatrix] &= (
            _compute_intersection_sizes(left.tokens[rows], right.tokens[columns])
            >= min_overlap[submatrix]
        )
    return np.nonzero(candidates)


def _compute_intersection_sizes(left: Ragged, right: Ragged) -> np.ndarray:
    """Compute pairwise left-right intersection sizes by multiplying incidence matrices."""
    values, inverse = np.unique(
        np.concatenate([left.values, right.values]), return_inverse=True
    )
    sides = list(zip((left, right), np.split(inverse, [len(left.values)]), strict=True))
    overlaps = np.zeros((len(left), len(right)), np.int64)
    chunk_size = max(1, _MAX_MATRIX_ELEMENTS // max(overlaps.shape))
    for start in range(0, len(values), chunk_size):
        matrices = []
        for sets, columns in sides:
            in_chunk = (columns >= start) & (columns < start + chunk_size)
            matrix = np.zeros(
                (len(sets), min(chunk_size, len(values) - start)), np.float32
            )
            matrix[sets.owners[in_chunk], columns[in_chunk] - start] = 1
            matrices.append(matrix)
        overlaps += (matrices[0] @ matrices[1].T).astype(np.int64)
    return overlaps
