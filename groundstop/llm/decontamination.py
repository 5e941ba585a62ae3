"""Detect benchmark contamination in documents using SimHash over item-sized sliding windows.

Fingerprints are matched by multi-index hashing (Norouzi et al., 2012). The 64 bits are split into
enough blocks that two fingerprints within the Hamming radius differ by at most two bits in at least
one block, and the index stores every such variant of every block. Candidates are verified with
exact weighted Jaccard similarity.
"""

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial, reduce
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from groundstop.llm.arrays import (
    Ragged,
    sizes_to_offsets,
    mix64,
    slice_by_size,
    expand_ranges,
)
from groundstop.llm.frames import (
    is_same_document,
    map_batches,
    row_hash,
    checkpoint,
    to_arrow_table,
    select_text_columns,
)
from groundstop.llm.set_join import as_fraction
from groundstop.llm.words import (
    STRIP_PUNCTUATION_TABLE,
    split_words,
    select_windows_within_rows,
    hash_windows,
)
from groundstop.operators.tuning import broadcast_if_small

# Approximate size in bytes of the index that is built and sent to the tasks at one time.
INDEX_BYTES = 64 * 2**20

_INDEX_BYTES_PER_ITEM = 8000
_INDEX_BYTES_PER_TEXT_BYTE = 8
_PREFILTER_BITS = 22
_MATCHES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "row_hash": pa.int64(),
        "item_id": pa.int64(),
        "first_word": pa.int64(),
        "similarity": pa.float64(),
    }
)


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    radius: int = 17,
) -> DataFrame:
    """Return the best matching window per document and benchmark item (``item_id``, ``text``).

    The result has ``doc_id``, ``row_hash``, ``item_id``, and the window's ``first_word`` and
    ``similarity``. Case and ASCII punctuation are ignored. A window has the same word count as the
    item, and matches if their fingerprints differ in at most ``radius`` bits and their
    ``width``-word shingles, weighted by length, reach the Jaccard ``threshold``. Exact copies are
    always found; with the defaults, recall is 99% for windows that barely reach the threshold.

    Texts that are null, empty or shorter than a shingle never match, on either side. Long texts
    are not truncated, and ties go to the earliest window. Null ids are preserved. Duplicate items
    count once; duplicate documents produce duplicate matches. Other columns are ignored. A
    benchmark too large for one index is partitioned and searched one partition at a time.
    """
    items = benchmark.select(col("item_id").cast("long"), col("text").cast("string"))
    items = items.where(col("text").isNotNull())
    estimated_bytes = (
        octet_length("text") * _INDEX_BYTES_PER_TEXT_BYTE + _INDEX_BYTES_PER_ITEM
    )
    num_partitions = math.ceil(
        (items.agg(F.sum(estimated_bytes)).first()[0] or 1) / INDEX_BYTES
    )
    hashed_docs = select_text_columns(docs).withColumn("row_hash", row_hash())
    matches = []
    for partition in range(num_partitions):
        partition_items = items.where(
            pmod(xxhash64("item_id", "text"), lit(num_partitions)) == partition
        )
        index = ItemIndex.of(partition_items.distinct().toArrow(), width, radius)
        search = partial(_search, index, as_fraction(threshold))
        matches.append(checkpoint(map_batches(hashed_docs, search, _MATCHES_SCHEMA)))
    return reduce(DataFrame.union, matches)


def drop_contaminated(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Drop the rows of ``docs`` matched by ``find_benchmark_matches``, preserving all columns."""
    return docs.join(
        broadcast_if_small(matches), is_same_document(docs, matches), "left_anti"
    )


def contamination_report(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Return ``doc_id``, a ``contaminated`` flag and the ``matches`` for every input row."""
    match = struct("item_id", "first_word", "similarity")
    doc_matches = matches.groupBy("doc_id", "row_hash").agg(
        collect_set(match).alias("matches")
    )
    docs = select_text_columns(docs)
    hinted_matches = broadcast_if_small(doc_matches, no_larger_than=matches)
    return docs.join(
        hinted_matches, is_same_document(docs, doc_matches), "left"
    ).select(
        docs["doc_id"],
        col("matches").isNotNull().alias("contaminated"),
        sort_array(coalesce("matches", array())).alias("matches"),
    )


def simhashes(
    hashes: np.ndarray, weights: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Compute the weighted SimHash of each shingle range using prefix sums of per-bit votes."""
    hashes = mix64(hashes).view(np.uint8)
    fingerprints = np.empty((len(starts), 8), np.uint8)
    votes = np.zeros((len(weights) + 1, 8), np.int64)
    for byte in range(8):
        bits = np.unpackbits(hashes[byte::8, None], axis=1)
        np.cumsum(
            np.where(bits, weights[:, None], -weights[:, None]), axis=0, out=votes[1:]
        )
        fingerprints[:, byte] = np.packbits(
            votes[starts + sizes] > votes[starts], axis=1
        )[:, 0]
    return fingerprints.view(np.uint64)[:, 0]


@dataclass(frozen=True)
class HammingIndex:
    """Index for finding all fingerprints with the same shingle count within ``radius`` bits."""

    radius: int
    prints: np.ndarray
    masks: list[np.uint64]
    keys: np.ndarray
    entries: np.ndarray

    @classmethod
    def of(
        cls, fingerprints: np.ndarray, sizes: np.ndarray, radius: int
    ) -> "HammingIndex":
        masks, keys = [], []
        for block in np.array_split(np.arange(64), radius // 3 + 1):
            bits = [0, *(1 << bit for bit in block.tolist())]
            flips = {a ^ b for a, b in combinations_with_replacement(bits, 2)}
            masks.append(np.uint64(sum(bits)))
            variants = fingerprints ^ np.array(sorted(flips), np.uint64)[:, None]
            keys.append(_block_keys(variants, sizes, masks[-1]).ravel())
        order = np.argsort(keys := np.concatenate(keys))
        entries = (order % max(len(fingerprints), 1)).astype(np.int32)
        return cls(radius, fingerprints, masks, keys[order], entries)

    def within_radius(self, fingerprints: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return the sorted, distinct (query index, stored index) pairs within the radius."""
        pairs = []
        for mask in self.masks:
            keys = _block_keys(fingerprints, sizes, mask)
            starts = np.searchsorted(self.keys, keys)
            counts = np.searchsorted(self.keys, keys, "right") - starts
            query_idx = np.repeat(np.arange(len(keys)), counts)
            stored_idx = self.entries[expand_ranges(starts, counts)]
            in_radius = (
                np.bitwise_count(fingerprints[query_idx] ^ self.prints[stored_idx])
                <= self.radius
            )
            pairs.append(np.column_stack([query_idx[in_radius], stored_idx[in_radius]]))
        return np.unique(np.concatenate(pairs), axis=0)


@dataclass(frozen=True)
class ItemIndex:
    """Index of the weighted shingles and SimHash fingerprints of benchmark items."""

    width: int
    item_ids: list[int | None]
    shingles: Ragged
    weights: Ragged
    vocabulary: np.ndarray
    prints: HammingIndex

    @classmethod
    def of(cls, items: pa.Table, width: int, radius: int) -> "ItemIndex":
        words, word_offsets = _hash_words(items["text"])
        shingles = select_windows_within_rows(
            hash_windows(words.values, width), words, width
        )
        weights = select_windows_within_rows(
            word_offsets[width:] - word_offsets[:-width], words, width
        )
        fingerprints = simhashes(
            shingles.values, weights.values, shingles.bounds[:-1], shingles.sizes
        )
        index = HammingIndex.of(fingerprints, shingles.sizes, radius)
        item_ids = items["item_id"].to_pylist()
        return cls(
            width, item_ids, shingles, weights, np.unique(shingles.values), index
        )

    def similarity(
        self, item_idx: int, hashes: np.ndarray, weights: np.ndarray
    ) -> Fraction:
        """Return the weighted Jaccard similarity of the item and window shingle multisets."""
        item_multiset = _weighted_multiset(
            self.shingles.row(item_idx), self.weights.row(item_idx)
        )
        window_multiset = _weighted_multiset(hashes, weights)
        overlap = (item_multiset & window_multiset).total()
        return Fraction(
            overlap, item_multiset.total() + window_multiset.total() - overlap
        )


def _weighted_multiset(hashes: np.ndarray, weights: np.ndarray) -> Counter:
    multiset: Counter = Counter()
    for shingle, weight in zip(hashes.tolist(), weights.tolist(), strict=True):
        multiset[shingle] += weight
    return multiset


def _block_keys(
    fingerprints: np.ndarray, sizes: np.ndarray, mask: np.uint64
) -> np.ndarray:
    return mix64(sizes.view(np.uint64) ^ mask) + (fingerprints & mask)


def _hash_words(texts: pa.Array | pa.ChunkedArray) -> tuple[Ragged, np.ndarray]:
    """Return the word hashes and the prefix sums of the word lengths."""
    words = split_words(Ragged.of_bytes(pc.utf8_lower(texts)), STRIP_PUNCTUATION_TABLE)
    return words.hashes, sizes_to_offsets(words.ends - words.starts)


def _search(
    index: ItemIndex, threshold: Fraction, batch: pa.RecordBatch
) -> Iterator[pa.Table]:
    prefilter = np.zeros(2**_PREFILTER_BITS, bool)
    prefilter[index.vocabulary >> 64 - _PREFILTER_BITS] = True
    for row_slice in slice_by_size(
        pc.binary_length(batch["text"]).fill_null(0).to_numpy(), 2**20
    ):
        chunk = batch[row_slice]
        if best_windows := _find_best_windows(
            index, threshold, prefilter, chunk["text"]
        ):
            doc_indices, item_indices = zip(*best_windows, strict=True)
            similarities, first_words = zip(*best_windows.values(), strict=True)
            key_columns = (
                chunk.select(["doc_id", "row_hash"]).take(list(doc_indices)).columns
            )
            item_ids = [index.item_ids[item_idx] for item_idx in item_indices]
            yield to_arrow_table(
                _MATCHES_SCHEMA,
                *key_columns,
                item_ids,
                first_words,
                [*map(float, similarities)],
            )


def _find_best_windows(
    index: ItemIndex, threshold: Fraction, prefilter: np.ndarray, texts: pa.Array
) -> dict[tuple[int, int], tuple[Fraction, int]]:
    """Map each matching (text, item) pair to its best window's similarity and first word index.

    A window can only pass verification if benchmark shingles make up at least ``threshold`` of its
    weight. Other windows are not fingerprinted, which skips nearly all the work for clean text.
    """
    words, word_offsets = _hash_words(texts)
    hashes = hash_windows(words.values, index.width)
    width = index.width
    hits = np.flatnonzero(prefilter[(hashes >> 64 - _PREFILTER_BITS).view(np.int64)])
    vocab_idx = np.searchsorted(index.vocabulary, hashes[hits], "right") - 1
    if not len(hits := hits[index.vocabulary[vocab_idx] == hashes[hits]]):
        return {}

    item_sizes = np.unique(index.shingles.sizes[index.shingles.sizes > 0])
    range_stops = np.minimum(hits + item_sizes[-1], len(hashes))
    range_starts = np.maximum(hits - item_sizes[-1] + 1, np.append(0, range_stops[:-1]))
    positions = expand_ranges(range_starts, range_stops - range_starts)
    hashes = hashes[positions]
    weights = word_offsets[positions + width] - word_offsets[positions]
    doc_indices = words.rows_at(positions)
    max_sizes = words.bounds[doc_indices + 1] - positions - width + 1
    margins = np.isin(positions, hits) * threshold.denominator - threshold.numerator
    margin_cumsum = sizes_to_offsets(weights * margins)
    candidate_starts = [
        np.flatnonzero(
            (margin_cumsum[size:] >= margin_cumsum[:-size])
            & (max_sizes[: len(max_sizes) - size + 1] >= size)
        )
        for size in item_sizes[item_sizes <= len(positions)]
    ]
    if not candidate_starts:
        return {}
    sizes = np.repeat(
        item_sizes[: len(candidate_starts)], [*map(len, candidate_starts)]
    )
    starts = np.concatenate(candidate_starts)
    is_contiguous = positions[starts + sizes - 1] - positions[starts] == sizes - 1
    starts = starts[is_contiguous]
    sizes = sizes[is_contiguous]

    best_windows: dict[tuple[int, int], tuple[Fraction, int]] = {}
    fingerprints = simhashes(hashes, weights, starts, sizes)
    for window_idx, item_idx in index.prints.within_radius(
        fingerprints, sizes
    ).tolist():
        start = starts[window_idx]
        doc_idx = int(doc_indices[starts[window_idx]])
        window = slice(start, start + sizes[window_idx])
        similarity = index.similarity(item_idx, hashes[window], weights[window])
        if (
            similarity >= threshold
            and similarity > best_windows.get((doc_idx, item_idx), (0, 0))[0]
        ):
            best_windows[doc_idx, item_idx] = (
                similarity,
                int(positions[start] - words.bounds[doc_idx]),
            )
    return best_windows
