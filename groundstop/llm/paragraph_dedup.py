"""Paragraph- and substring-level deduplication across documents.

Each line is treated as a paragraph. MinHash LSH generates candidate pairs, which are verified by
exact Jaccard similarity and grouped into connected components. Within a component, only the
paragraphs of the earliest document are kept.

Paragraph similarity misses a passage copied into the middle of an otherwise different paragraph.
To catch these, every run (a sliding window of words, of the minimum paragraph length) is also a
candidate, using a single MinHash as its only band. Colliding runs are verified by exact match.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    lit,
    octet_length,
    substring,
    when,
    zip_with,
)

from groundstop.llm.arrays import (
    Ragged,
    hash_bucket,
    look_up,
    mix64,
    is_run_start,
    expand_ranges,
)
from groundstop.llm.blocks import Block, TextBlocks
from groundstop.llm.frames import (
    is_same_document,
    map_groups,
    checkpoint,
    checkpoint_and_cleanup,
    to_arrow_table,
    select_text_columns,
)
from groundstop.llm.packets import PACKET_SCHEMA, Post, receive
from groundstop.llm.set_join import as_fraction, link_similar_sets
from groundstop.llm.words import (
    Words,
    doubling_steps,
    shingles,
    split_words,
    hash_windows,
)
from groundstop.operators.tuning import broadcast_if_small

_PARAGRAPHS_SCHEMA = pa.schema(
    {
        "to": pa.int64(),
        "node": pa.struct(
            {"id": pa.int64(), "row_hash": pa.int64(), "first": pa.int64()}
        ),
        "words": pa.int64(),
        "size": pa.int64(),
        "digest": pa.binary(),
        "tokens": pa.binary(),
        "keys": pa.list_(pa.int64()),
        "anchor": pa.int64(),
    }
)
_SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64()})
_REMOVALS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "row_hash": pa.int64(),
        "removed_words": pa.int64(),
        "spans": pa.list_(_SPAN_TYPE),
    }
)


@dataclass(frozen=True)
class Banding:
    """LSH parameters that split a MinHash signature into ``bands`` of ``rows`` hashes each."""

    bands: int
    rows: int

    @classmethod
    def tuned(cls, threshold: float, recall: float, max_hashes: int = 32) -> "Banding":
        """Pick the most selective banding within ``max_hashes`` with ``recall`` at ``threshold``."""
        if not 0 < recall < 1:
            raise ValueError(f"recall lies between 0 and 1, not at {recall}")
        for rows in range(max_hashes, 0, -1):
            log_miss_prob = (
                math.log1p(-(threshold**rows)) if threshold < 1 else -math.inf
            )
            bands = max(1, math.ceil(math.log1p(-recall) / log_miss_prob))
            if bands * rows <= max_hashes:
                break
        return cls(bands, rows)

    def keys(self, shingle_sets: Ragged) -> np.ndarray:
        """Compute one LSH key per band for each shingle set. Sets must be non-empty."""
        values = (mix64(shingle_sets.values) >> 32).astype(np.uint32)
        multipliers = (
            mix64(np.arange(1, self.bands * self.rows + 1)).astype(np.uint32) | 1
        )
        keys = np.empty((len(shingle_sets), self.bands), np.uint64)
        for band, band_multipliers in enumerate(
            multipliers.reshape(self.bands, self.rows)
        ):
            key = np.full(len(shingle_sets), band << 32, np.uint64)
            for multiplier in band_multipliers:
                key = mix64(
                    key
                    + np.minimum.reduceat(values * multiplier, shingle_sets.bounds[:-1])
                )
            keys[:, band] = key
        return keys


def find_duplicate_spans(
    docs: DataFrame,
    min_words: int = 50,
    width: int = 5,
    threshold: float = 0.8,
    recall: float = 0.999,
) -> DataFrame:
    """Find the duplicate text to remove from each document.

    Returns ``doc_id``, ``row_hash``, ``removed_words`` and ``spans`` (UTF-8 byte offsets).

    A paragraph of at least ``min_words`` is a duplicate if it matches, directly or transitively,
    one in a document with a lower id. A match requires a Jaccard similarity of ``threshold`` on
    shingles of ``width`` words, and is found with probability at least ``recall``. A run of
    ``min_words`` that appears verbatim in such a document is always a duplicate. Words are split on
    ASCII whitespace, with A-Z lowercased.

    Documents with nothing to remove, including null, empty and short texts, produce no row. Repeats
    within one document are kept. Long texts are not truncated. Null ids sort last, and ties on id
    are broken by a hash of the text. Rows with the same id and text count as one document. Other
    columns are ignored.
    """
    min_similarity = as_fraction(threshold)
    banding = Banding.tuned(threshold, recall)
    blocks = TextBlocks(docs)
    post = blocks.post

    def find_duplicate_paragraphs() -> DataFrame:
        hash_paragraphs = partial(_banded_paragraphs, min_words, width, banding)
        candidates = checkpoint(
            blocks.map_with_counts(
                hash_paragraphs, _colliding_paragraphs, _PARAGRAPHS_SCHEMA
            )
        )
        return (
            candidates.join(link_similar_sets(candidates, min_similarity), "digest")
            .where("node.id != component.id OR node.row_hash != component.row_hash")
            .select("to", "node.first", "words")
        )

    duplicate_paragraphs = checkpoint_and_cleanup(
        docs.sparkSession, find_duplicate_paragraphs
    )
    claim_runs = partial(_claim_runs, min_words, post)
    claims = blocks.map_with_counts(
        partial(_banded_runs, min_words), claim_runs, PACKET_SCHEMA
    )
    owners = map_groups(
        post.deliver(claims), partial(_resolve_run_owners, post), PACKET_SCHEMA
    )
    verdicts = post.route(owners).unionByName(
        duplicate_paragraphs, allowMissingColumns=True
    )
    return checkpoint(
        blocks.map_with(
            verdicts.groupBy("to"),
            partial(_compute_removals, min_words),
            _REMOVALS_SCHEMA,
        )
    )


def remove_spans(docs: DataFrame, removals: DataFrame) -> DataFrame:
    """Remove the spans found by ``find_duplicate_spans``, dropping rows that become blank."""
    joined = docs.join(
        broadcast_if_small(removals), is_same_document(docs, removals), "left"
    )
    columns = {name: docs[f"`{name}`"] for name in docs.columns}
    columns["text"] = _remove_text_spans(docs["text"], removals["spans"])
    filtered = joined.where(removals["spans"].isNull() | columns["text"].rlike(r"\S"))
    return filtered.select([column.alias(name) for name, column in columns.items()])


def span_removal_report(docs: DataFrame, removals: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, remaining ``text``, ``removed_words`` and removed ``spans``."""
    docs = select_text_columns(docs)
    return docs.join(
        broadcast_if_small(removals), is_same_document(docs, removals), "left"
    ).select(
        docs["doc_id"],
        _remove_text_spans(docs["text"], removals["spans"]).alias("text"),
        coalesce("removed_words", lit(0)).alias("removed_words"),
        coalesce("spans", F.array()).alias("spans"),
    )


def _remove_text_spans(text: Column, spans: Column) -> Column:
    starts = concat(F.array(lit(0)), spans["end"])
    ends = concat(spans["start"], F.array(octet_length(text)))

    def slice_bytes(start: Column, end: Column) -> Column:
        return substring(text.cast("binary"), start + 1, end - start).cast("string")

    remaining_text = concat_ws("", zip_with(starts, ends, slice_bytes))
    return when(spans.isNull(), text).otherwise(remaining_text)


def _line_bounds(texts: Ragged, words: Words) -> np.ndarray:
    """Return the first word index of each non-blank line, followed by the total word count."""
    line_breaks = np.searchsorted(
        words.starts, np.flatnonzero(texts.values == ord("\n"))
    )
    return np.union1d(line_breaks, words.hashes.bounds)


def _banded_paragraphs(
    min_words: int, width: int, banding: Banding, block: Block
) -> tuple[np.ndarray, tuple]:
    words = split_words(block.texts)
    lines = Ragged(words.hashes.values, _line_bounds(block.texts, words))
    long_lines = np.flatnonzero(lines.sizes >= min_words)
    starts = lines.bounds[long_lines]
    shingle_sets = shingles(lines[long_lines], width)
    keys = banding.keys(shingle_sets)
    doc_indices = words.hashes.rows_at(starts)
    return keys.ravel(), (
        doc_indices,
        starts,
        lines.sizes[long_lines],
        shingle_sets,
        keys,
    )


def _colliding_paragraphs(
    block: Block, paragraphs: tuple, counts: np.ndarray
) -> pa.Table:
    """Return paragraphs with an LSH collision, using each one's most frequent key as its anchor."""
    counts = counts.reshape(paragraphs[-1].shape)
    colliding = np.flatnonzero((counts > 1).any(axis=1))
    doc_indices, starts, lengths, shingle_sets, keys, counts = (
        array[colliding] for array in (*paragraphs, counts)
    )
    shingle_sets, keys, is_shared = (
        shingle_sets.as_sets(),
        keys.view(np.int64),
        counts > 1,
    )
    nodes = (block.ids[doc_indices], block.row_hashes[doc_indices], starts)
    return to_arrow_table(
        _PARAGRAPHS_SCHEMA,
        np.full(len(doc_indices), block.number),
        pa.StructArray.from_arrays(
            nodes, fields=list(_PARAGRAPHS_SCHEMA.field("node").type)
        ),
        lengths,
        shingle_sets.sizes,
        [xxhash.xxh3_128_digest(shingle_sets.row(i)) for i in range(len(shingle_sets))],
        shingle_sets.to_bytes(),
        Ragged.of_sizes(keys[is_shared], is_shared.sum(axis=1)).to_lists(),
        keys[np.arange(len(keys)), counts.argmax(axis=1)],
    )


def _run_starts(words: Ragged, length: int) -> np.ndarray:
    return expand_ranges(words.bounds[:-1], np.maximum(words.sizes - length + 1, 0))


def _banded_runs(length: int, block: Block) -> tuple[np.ndarray, tuple]:
    """Compute each run's MinHash over half-length shingles. Adjacent runs usually share it."""
    words = split_words(block.texts).hashes
    min_hashes = hash_windows(words.values, length - length // 2)
    for step in doubling_steps(length // 2 + 1):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
    starts = _run_starts(words, length)
    min_hashes = min_hashes[starts]
    group_offsets = np.flatnonzero(
        is_run_start(min_hashes, starts - np.arange(len(starts)))
    )
    return mix64(min_hashes[group_offsets]), (
        words,
        starts[group_offsets],
        np.diff(group_offsets, append=len(starts)),
    )


def _claim_runs(
    length: int, post: Post, block: Block, runs: tuple, counts: np.ndarray
) -> pa.Table:
    """Emit each colliding run's earliest document in the block, and whether another has it too."""
    words, group_starts, group_sizes = runs
    starts = expand_ranges(group_starts[counts > 1], group_sizes[counts > 1])
    doc_indices = words.rows_at(starts)
    claims = (
        hash_windows(words.values, length)[starts],
        block.ids[doc_indices],
        block.row_hashes[doc_indices],
    )
    winners, is_shared, _ = _select_winning_claims(*claims, np.zeros(len(starts), bool))
    hashes, ids, row_hashes = (column[winners] for column in claims)
    shards = hash_bucket(hashes, post.parties)
    return post.send(block.number, shards, hashes, ids, row_hashes, is_shared)


def _resolve_run_owners(post: Post, shard: int, packets: pa.Table) -> pa.Table:
    """Send each block the owner (earliest document) of its runs that span multiple documents."""
    blocks, hashes, ids, row_hashes, is_shared = receive(packets)
    winners, is_shared, run_indices = _select_winning_claims(
        hashes, ids, row_hashes, is_shared
    )
    needs_reply = is_shared[run_indices]
    return post.send(
        shard,
        blocks[needs_reply],
        hashes[needs_reply],
        row_hashes[winners[run_indices[needs_reply]]],
    )


def _select_winning_claims(
    hashes: np.ndarray, ids: np.ndarray, row_hashes: np.ndarray, is_shared: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Select the claim with the lowest (id, row hash) for each distinct run.

    Returns the winning claim's index per run, whether each run occurs in multiple documents, and
    the run index of each claim.
    """
    order = np.lexsort((row_hashes, ids, hashes))
    is_first = is_run_start(hashes[order])
    run_indices = np.empty(len(order), np.int64)
    run_indices[order], winners = np.cumsum(is_first) - 1, order[is_first]
    has_duplicate = is_shared | (row_hashes != row_hashes[winners[run_indices]])
    return (
        winners,
        np.bincount(run_indices[has_duplicate], minlength=len(winners)) > 0,
        run_indices,
    )


def _compute_removals(length: int, block: Block, verdicts: pa.Table) -> pa.Table:
    words = split_words(block.texts)
    paragraphs = verdicts.select(["first", "words"]).drop_null()
    starts, sizes = (column.to_numpy() for column in paragraphs.columns)
    if len(packets := verdicts.select(PACKET_SCHEMA.names).drop_null()):
        run_starts = _find_duplicate_runs(
            length, block, words.hashes, *receive(packets)[1:]
        )
        starts = np.append(starts, run_starts)
        sizes = np.append(sizes, np.full(len(run_starts), length))
    if not len(starts):
        return _REMOVALS_SCHEMA.empty_table()

    order = np.argsort(starts)
    starts, max_ends = starts[order], np.maximum.accumulate((starts + sizes)[order])
    doc_indices = words.hashes.rows_at(starts)
    is_span_start = is_run_start(doc_indices) | (starts > np.roll(max_ends, 1))
    doc_indices = doc_indices[is_span_start]
    starts = starts[is_span_start]
    ends = max_ends[np.roll(is_span_start, -1)]
    spans = pa.StructArray.from_arrays(
        _to_byte_spans(block, words, doc_indices, starts, ends), fields=[*_SPAN_TYPE]
    )
    doc_offsets = np.flatnonzero(is_run_start(doc_indices))
    removals = to_arrow_table(
        _REMOVALS_SCHEMA,
        block.doc_ids.take(doc_indices[doc_offsets]),
        block.row_hashes[doc_indices[doc_offsets]],
        np.add.reduceat(ends - starts, doc_offsets),
        pa.ListArray.from_arrays(np.append(doc_offsets, len(doc_indices)), spans),
    )
    return removals.filter(is_run_start(block.row_hashes[doc_indices[doc_offsets]]))


def _find_duplicate_runs(
    length: int,
    block: Block,
    words: Ragged,
    shared_hashes: np.ndarray,
    owners: np.ndarray,
) -> np.ndarray:
    """Return the starts of runs owned by another document. ``shared_hashes`` must be sorted."""
    starts = _run_starts(words, length)
    hashes = hash_windows(words.values, length)[starts]
    prefilter = np.zeros(2**22, bool)
    prefilter[shared_hashes >> 42] = True
    candidates = np.flatnonzero(prefilter[(hashes >> 42).view(np.int64)])
    starts = starts[candidates]
    is_shared, owners = look_up(
        hashes[candidates], shared_hashes, np.ones(len(owners), bool), owners
    )
    return starts[is_shared & (owners != block.row_hashes[words.rows_at(starts)])]


def _to_byte_spans(
    block: Block,
    words: Words,
    doc_indices: np.ndarray,
    span_starts: np.ndarray,
    span_ends: np.ndarray,
) -> list[np.ndarray]:
    """Convert word spans to byte offsets within their documents.

    Each span includes the adjacent whitespace on the side that preserves the remaining line breaks.
    """
    has_next_word = span_ends < words.hashes.bounds[doc_indices + 1]
    extend_right = (
        np.isin(span_starts, _line_bounds(block.texts, words)) & has_next_word
    )
    extend_left = ~extend_right & (span_starts > words.hashes.bounds[doc_indices])
    byte_starts = np.where(
        extend_left, words.ends[span_starts - 1], words.starts[span_starts]
    )
    byte_ends = np.where(
        extend_right, words.starts[span_ends * has_next_word], words.ends[span_ends - 1]
    )
    return [
        byte_starts - block.texts.bounds[doc_indices],
        byte_ends - block.texts.bounds[doc_indices],
    ]
