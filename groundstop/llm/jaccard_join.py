"""Exact Jaccard similarity self-join on word shingles using prefix filtering.

The filters follow Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008).
With every set sorted by ascending shingle frequency, two similar sets must share a shingle within
short prefixes. Most documents have a prefix of shingles that occur in no other document, so they
are pruned before the join.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, size, when

from groundstop.llm.arrays import Ragged
from groundstop.llm.blocks import Block, TextBlocks
from groundstop.llm.frames import (
    is_same_document,
    checkpoint,
    checkpoint_and_cleanup,
    to_arrow_table,
)
from groundstop.llm.set_join import Members, as_fraction, link_similar_sets
from groundstop.llm.words import shingles, split_words
from groundstop.operators.tuning import broadcast_if_small

_PROFILES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "node": pa.struct(
            {"lacks_id": pa.bool_(), "id": pa.int64(), "row_hash": pa.int64()}
        ),
        "size": pa.int64(),
        "digest": pa.binary(),
        "tokens": pa.binary(),
        "keys": pa.list_(pa.int64()),
        "anchor": pa.int64(),
    }
)

# A token packs a shingle's frequency bucket above this many hash bits, so rare shingles sort first.
_HASH_BITS = 57
_SUFFIX_PARTS = 16


def cluster_by_jaccard(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Cluster documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Text is split on ASCII whitespace, with A-Z lower-cased; shingles are compared by hash. Returns
    one row per input row with ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id in its
    connected component) and ``n_links`` (the number of other rows linked directly).

    A text of fewer than ``width`` words is one shingle. A text that is null or has no words has no
    shingles or links. Long texts are not truncated. Duplicate rows link like any other identical
    texts, and rows that only share an id are separate documents. Null ids sort last, so
    ``component_id`` is null only if no member has an id. Other columns are ignored.
    """
    return _assign_components(docs, width, threshold).select(
        "doc_id",
        col("size").alias("n_shingles"),
        when(~col("component.lacks_id"), col("component.id")).alias("component_id"),
        "n_links",
    )


def deduplicate_by_jaccard(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the minimum id in each ``cluster_by_jaccard`` cluster, with all columns.

    Documents without words are not clustered and are always kept.
    """

    def find_duplicates() -> DataFrame:
        is_representative = (col("node") == col("component")).alias("is_first")
        linked_docs = _assign_components(docs, width, threshold).where("n_links > 0")
        grouped = linked_docs.groupBy(
            "doc_id", col("node.row_hash").alias("row_hash"), is_representative
        )
        return grouped.count().where("count > 1 OR NOT is_first")

    duplicates = checkpoint_and_cleanup(docs.sparkSession, find_duplicates)
    unique_docs = docs.join(
        broadcast_if_small(duplicates), is_same_document(docs, duplicates), "left_anti"
    )
    repeated_representatives = duplicates.where("is_first")
    if repeated_representatives.isEmpty():
        return unique_docs
    representative_copies = docs.join(
        broadcast_if_small(repeated_representatives),
        is_same_document(docs, repeated_representatives),
        "left_semi",
    )
    return unique_docs.union(representative_copies.dropDuplicates(["doc_id", "text"]))


def _assign_components(docs: DataFrame, width: int, threshold: float) -> DataFrame:
    exact_threshold = as_fraction(threshold)
    extract_shingles = partial(_shingle_sets, width)
    build_profiles = partial(_build_profiles, exact_threshold)
    profiles = checkpoint(
        TextBlocks(docs).map_with_counts(
            extract_shingles, build_profiles, _PROFILES_SCHEMA
        )
    )
    links = link_similar_sets(
        profiles.where(size("keys") > 0), exact_threshold, _positional_and_suffix_filter
    )
    return profiles.join(links, "digest", "left").select(
        "doc_id",
        "node",
        "size",
        coalesce("component", "node").alias("component"),
        coalesce("n_links", lit(0)).alias("n_links"),
    )


def _shingle_sets(width: int, block: Block) -> tuple[np.ndarray, Ragged]:
    sets = shingles(split_words(block.texts).hashes, width).as_sets()
    return sets.values, sets


def _build_profiles(
    threshold: Fraction, block: Block, sets: Ragged, frequencies: np.ndarray
) -> pa.Table:
    """Encode each document's shared shingles as tokens, using its prefix tokens as join keys.

    Shingles unique to a document sort first, so they only count towards the prefix length.
    """
    is_shared = frequencies > 1
    min_overlaps = -(-sets.sizes * threshold.numerator // threshold.denominator)
    prefix_sizes = sets.where(is_shared).sizes - min_overlaps + 1
    is_candidate = is_shared & np.repeat(prefix_sizes > 0, sets.sizes)
    candidate_shingles = sets.where(is_candidate)
    frequency_buckets = np.minimum(2 * np.log2(frequencies[is_candidate]), 63).astype(
        np.int64
    )
    token_values = frequency_buckets << _HASH_BITS | (
        candidate_shingles.values >> 64 - _HASH_BITS
    ).view(np.int64)
    tokens = Ragged(token_values, candidate_shingles.bounds).as_sets()
    prefix_ends = np.repeat(tokens.bounds[:-1] + prefix_sizes, tokens.sizes)
    node_fields = (block.lacks_id, block.ids, block.row_hashes)
    return to_arrow_table(
        _PROFILES_SCHEMA,
        block.doc_ids,
        pa.StructArray.from_arrays(
            node_fields, fields=list(_PROFILES_SCHEMA.field("node").type)
        ),
        sets.sizes,
        [xxhash.xxh3_128_digest(sets.row(i)) for i in range(len(sets))],
        tokens.to_bytes(),
        tokens.where(np.arange(len(tokens.values)) < prefix_ends).to_lists(),
        [_anchor_token(tokens.row(i)) for i in range(len(tokens))],
    )


def _anchor_token(tokens: np.ndarray) -> int:
    """Return the median frequency bucket's first token, which is robust to edits and boilerplate."""
    if not len(tokens):
        return 0
    median_bucket = tokens[len(tokens) // 2] >> _HASH_BITS
    return int(tokens[np.searchsorted(tokens, median_bucket << _HASH_BITS)])


def _positional_and_suffix_filter(
    left: Members, right: Members, in_prefixes: np.ndarray, needed: np.ndarray
) -> np.ndarray:
    """Return a mask of pairs that can still reach the required overlap, given their prefix overlap.

    Any further matches are in the suffix of the set whose prefix ends first. The positional filter
    bounds them by the length of that suffix. The suffix filter partitions both sets at the same
    pivots and sums the smaller token count of each partition.
    """
    last_prefix_tokens = [
        side.keys.values[side.keys.bounds[1:] - 1] for side in (left, right)
    ]
    left_ends_first = last_prefix_tokens[0][:, None] <= last_prefix_tokens[1][None, :]
    suffix_sizes = [side.tokens.sizes - side.keys.sizes for side in (left, right)]
    max_suffix_overlap = np.where(
        left_ends_first, suffix_sizes[0][:, None], suffix_sizes[1][None, :]
    )
    is_candidate = in_prefixes + max_suffix_overlap >= needed

    left_idx, right_idx = np.nonzero(is_candidate)
    sample_tokens = left.tokens.row(0)
    pivots = sample_tokens[
        np.arange(1, _SUFFIX_PARTS) * len(sample_tokens) // _SUFFIX_PARTS
    ]
    use_left_suffix = left_ends_first[left_idx, right_idx][:, None]
    left_counts = (
        _count_between_pivots(left.tokens, pivots)[left_idx]
        - use_left_suffix * _count_between_pivots(left.keys, pivots)[left_idx]
    )
    right_counts = (
        _count_between_pivots(right.tokens, pivots)[right_idx]
        - ~use_left_suffix * _count_between_pivots(right.keys, pivots)[right_idx]
    )
    max_overlap = in_prefixes[left_idx, right_idx] + np.minimum(
        left_counts, right_counts
    ).sum(axis=1)
    is_candidate[left_idx, right_idx] = max_overlap >= needed[left_idx, right_idx]
    return is_candidate


def _count_between_pivots(tokens: Ragged, pivots: np.ndarray) -> np.ndarray:
    """Count each row's tokens between consecutive pivots."""
    bin_idx = tokens.owners * _SUFFIX_PARTS + np.searchsorted(pivots, tokens.values)
    counts = np.bincount(bin_idx, minlength=len(tokens) * _SUFFIX_PARTS)
    return counts.astype(np.int32).reshape(-1, _SUFFIX_PARTS)
