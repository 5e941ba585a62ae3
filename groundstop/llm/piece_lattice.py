"""SentencePiece encoding using a lattice built with DataFrame operations, plus decoding.

Each distinct word in the corpus is segmented once: its substrings are exploded and joined to the
piece table, the matches are grouped into the word's lattice, and Viterbi runs over the lattice
using Spark's ``aggregate``. Documents are then encoded by looking up the ids of their words.

Summing scores is only correct for unigram models. BPE greedily applies the best-ranked merge, even
if that prevents later merges, so its result is the path with the lexicographically smallest sorted
list of merges. Using these lists as costs, the same Viterbi pass reproduces the BPE ids exactly.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    element_at,
    explode,
    flatten,
    greatest,
    lit,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
)

from groundstop.llm.arrays import Ragged, hash_bucket, is_run_start, slice_by_size
from groundstop.llm.blocks import Block, TextBlocks
from groundstop.llm.frames import (
    map_group_pairs,
    map_groups,
    release_memory,
    to_arrow_table,
)
from groundstop.llm.packets import PACKET_SCHEMA, Post, receive
from groundstop.llm.piece_model import (
    ID_RANGE,
    PIECE_STEP,
    POSITIONS,
    UNKNOWN_CHAR_OFFSET,
    PieceModel,
)
from groundstop.llm.words import hash_strings
from groundstop.operators.tuning import broadcast_if_small

# Larger blocks mean fewer words repeated across blocks, and memory use per word is low here.
_BLOCK_BYTES = 10 * 2**20
_LATTICE_TASKS_PER_BLOCK = 3
_BYTES_AT_ONCE, _IDS_AT_ONCE = 2**19, 2**18

_WORDS_SCHEMA = pa.schema(
    {"shard": pa.int64(), "slot": pa.int32(), "word": pa.binary()}
)
_ENCODED_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "ids": pa.list_(pa.int32())}
)
_CHECKED_SCHEMA = pa.schema(
    [*_ENCODED_SCHEMA.remove(1), ("n_tokens", pa.int64()), ("restores", pa.bool_())]
)


def encode(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Tokenize each row, returning its ``doc_id``, ``text`` and SentencePiece token ``ids``.

    Null text yields null ids and empty text yields an empty list. Rows with a null ``doc_id`` and
    duplicate rows are encoded normally, and other columns are ignored. Texts are never truncated.
    Unsplittable sequences over 128 bytes, for which the Viterbi pass would take quadratic time,
    fall back to the ``sentencepiece`` package, which produces the same ids.
    """

    def build_encoded_table(block: Block, ids: Ragged) -> pa.Table:
        columns = _mask_null_texts(block, block.texts.to_bytes(), ids.to_lists())
        return to_arrow_table(_ENCODED_SCHEMA, block.doc_ids, *columns)

    return _map_encoded(docs, model, build_encoded_table, _ENCODED_SCHEMA)


def encode_and_check(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Like ``encode``, but replace ``text`` with ``n_tokens`` and a ``restores`` round-trip flag."""

    def check_round_trip(block: Block, ids: Ragged) -> pa.Table:
        round_trips = pc.equal(model.decoded(ids).to_bytes(), block.texts.to_bytes())
        columns = _mask_null_texts(block, ids.to_lists(), pa.array(ids.sizes))
        return to_arrow_table(_CHECKED_SCHEMA, block.doc_ids, *columns, round_trips)

    return _map_encoded(docs, model, check_round_trip, _CHECKED_SCHEMA)


def with_best_paths(words: DataFrame, model: PieceModel) -> DataFrame:
    """Add a ``path`` column with the piece ids of each word's best segmentation.

    Rows must be distinct and have a normalised, non-empty ``word``. An out-of-vocabulary character
    is encoded as its code point plus ``UNKNOWN_CHAR_OFFSET``.
    """
    pieces = broadcast_if_small(words.sparkSession.createDataFrame(model.piece_table()))
    max_piece_len = max(map(len, model.pieces))
    start = col("start")
    end = col("end")
    substrings = (
        words.withColumn("end", explode(sequence(lit(1), F.length("word"))))
        .withColumn(
            "start", explode(sequence(greatest(end - max_piece_len, lit(0)), end - 1))
        )
        .withColumn("piece", substring("word", start + 1, end - start))
    )
    unknown_char_id = F.ascii("piece") + UNKNOWN_CHAR_OFFSET
    if model.is_bpe:
        edge_fields = [
            coalesce("cost", array(unknown_char_id + lit(PIECE_STEP))).alias("cost")
        ]
    else:
        cost = coalesce("cost", lit(model.unknown_cost).cast("float"))
        edge_fields = [cost.alias("cost"), coalesce("id", unknown_char_id).alias("id")]
    lattices = (
        substrings.join(pieces, "piece", "left")
        .where(col("id").isNotNull() | (end - start == 1))
        .groupBy(*words.columns)
        .agg(collect_list(struct("start", "end", *edge_fields)).alias("edges"))
    )
    path = (_bpe_path if model.is_bpe else _unigram_path)(
        col("edges"), F.length("word")
    )
    return lattices.select(*words.columns, path.alias("path"))


def decode(ids: Column, model: PieceModel) -> Column:
    """Decode a list of token ids, recovering the original text up to normalisation.

    A null list decodes to null. Control ids are skipped, null and out-of-range ids decode to the
    unknown-piece marker, and invalid UTF-8 bytes decode to U+FFFD.
    """

    def decode_batch(id_lists: pa.ListArray) -> pa.Array:
        sizes = id_lists.value_lengths().fill_null(0).to_numpy()
        ids = Ragged.of_sizes(id_lists.flatten().fill_null(-1).to_numpy(), sizes)
        texts = [
            data.decode(errors="replace")
            for data in model.decoded(ids).to_bytes().tolist()
        ]
        return pa.array(
            texts, pa.string(), id_lists.is_null().to_numpy(zero_copy_only=False)
        )

    @arrow_udf("string")
    def decoded(id_lists: pa.Array) -> pa.Array:
        batches = slice_by_size(
            id_lists.value_lengths().fill_null(0).to_numpy(), _IDS_AT_ONCE
        )
        return pa.concat_arrays([decode_batch(id_lists[rows]) for rows in batches])

    return decoded(ids)


def _map_encoded(
    docs: DataFrame,
    model: PieceModel,
    func: Callable[[Block, Ragged], pa.Table],
    schema: pa.Schema,
) -> DataFrame:
    """Encode all documents and apply ``func`` to each batch of documents and their token ids."""
    blocks = TextBlocks(docs, _BLOCK_BYTES)
    post = blocks.post
    requests = post.deliver(
        blocks.map(partial(_request_paths, model, post), PACKET_SCHEMA)
    )
    words = map_groups(requests, _distinct_words, _WORDS_SCHEMA)
    words = words.withColumn("word", col("word").cast("string"))
    # The edges of a word stay in its partition, so grouping them needs no further shuffle.
    words = words.repartition(_LATTICE_TASKS_PER_BLOCK * blocks.count, "slot", "shard")
    paths = with_best_paths(words.select("slot", "shard", "word"), model).drop("word")
    respond = partial(_respond_with_paths, model, post)
    responses = map_group_pairs(
        requests, paths.groupBy("shard"), respond, PACKET_SCHEMA
    )

    def process_block(block: Block, responses: pa.Table) -> pa.Table:
        result = pa.concat_tables(
            starmap(func, _assemble_token_ids(model, post, block, responses))
        )
        release_memory()
        return result

    return blocks.map_with(post.deliver(responses), process_block, schema)


def _viterbi(
    edges: Column,
    length: Column,
    initial_path: Column,
    extend_path: Callable[[Column, Column], Column],
) -> Column:
    """Return the minimum-cost path through a word, tracking the best path to each position."""

    def advance(best_paths: Column, end: Column) -> Column:
        incoming_edges = F.filter(edges, lambda edge: edge["end"] == end)
        candidates = transform(
            incoming_edges, lambda edge: extend_path(best_paths[edge["start"]], edge)
        )
        return _concat_arrays(best_paths, array(array_min(candidates)))

    best_paths = aggregate(sequence(lit(1), length), array(initial_path), advance)
    return element_at(best_paths, -1)


def _bpe_path(edges: Column, length: Column) -> Column:
    """Return a word's BPE ids. Paths are compared as sorted lists of steps: merges, then pieces."""

    def extend_path(path: Column, edge: Column) -> Column:
        steps = transform(edge["cost"], lambda step: step + edge["start"] * ID_RANGE)
        return sort_array(_concat_arrays(path, steps))

    steps = _viterbi(edges, length, array().cast("array<long>"), extend_path)
    pieces = F.filter(steps, lambda step: step >= PIECE_STEP)
    return transform(pieces, lambda step: (step % ID_RANGE).cast("int"))


def _unigram_path(edges: Column, length: Column) -> Column:
    """Return a word's unigram ids.

    Paths are compared as (cost, start of last piece, ids), so ties go to the longer last piece.
    """

    def make_path(cost: Column, start: Column, ids: Column) -> Column:
        return struct(cost.alias("cost"), start.alias("start"), ids.alias("ids"))

    def extend_path(path: Column, edge: Column) -> Column:
        ids = _concat_arrays(path["ids"], array(edge["id"]))
        return make_path(path["cost"] + edge["cost"], edge["start"], ids)

    initial_path = make_path(lit(0).cast("float"), lit(0), array().cast("array<int>"))
    return _viterbi(edges, length, initial_path, extend_path)["ids"]


def _concat_arrays(left: Column, right: Column) -> Column:
    """Concatenate two arrays. Faster than ``concat`` inside a lambda, which Spark interprets."""
    return flatten(array(left, right))


def _assign_shards(words: Ragged, post: Post) -> np.ndarray:
    return hash_bucket(hash_strings(words), post.parties)


def _split_words(model: PieceModel, block: Block) -> tuple[Ragged, Ragged]:
    """Dictionary-encode a block, returning its distinct words and each text's word indices."""
    batches = (
        model.words(block.texts[rows])
        for rows in slice_by_size(block.texts.sizes, _BYTES_AT_ONCE)
    )
    words, counts = zip(
        *((batch.to_bytes(), np.diff(offsets)) for batch, offsets in batches),
        strict=True,
    )
    encoded = pa.concat_arrays(words).dictionary_encode()
    texts = Ragged.of_sizes(encoded.indices.to_numpy(), np.concatenate(counts))
    return Ragged.of_bytes(encoded.dictionary), texts


def _request_paths(model: PieceModel, post: Post, block: Block) -> pa.Table:
    unique_words, _ = _split_words(model, block)
    # Free memory before the lattice stage, which fills the JVM heap while Python workers are idle.
    release_memory()
    return post.send(block.number, _assign_shards(unique_words, post), unique_words)


def _distinct_words(shard: int, questions: pa.Table) -> pa.Table:
    unique_words, _ = receive(questions)[1].distinct_rows()
    slots = np.flatnonzero(unique_words.sizes <= POSITIONS)
    return to_arrow_table(
        _WORDS_SCHEMA, np.full(len(slots), shard), slots, unique_words[slots].to_bytes()
    )


def _respond_with_paths(
    model: PieceModel, post: Post, shard: int, questions: pa.Table, found: pa.Table
) -> pa.Table:
    requesters, words = receive(questions)
    unique_words, slots = words.distinct_rows()
    paths = Ragged.of_lists(found["path"])
    path_slots = found["slot"].to_numpy()
    fallbacks = {
        path_slots[i]: model.spelled_out(paths.row(i).tolist())
        for i in np.unique(paths.owners[paths.values >= UNKNOWN_CHAR_OFFSET])
    }
    if len(oversized_slots := np.flatnonzero(unique_words.sizes > POSITIONS)):
        processor = sentencepiece.SentencePieceProcessor(model_proto=model.bare_model)
        fallbacks |= {
            slot: processor.encode(unique_words.row(slot).tobytes())
            for slot in oversized_slots
        }
    path_indices = np.empty(len(unique_words), np.int64)
    path_indices[path_slots] = np.arange(len(paths))
    path_indices[list(fallbacks)] = len(paths) + np.arange(len(fallbacks))
    fallback_paths = Ragged.of_lists(
        pa.array(list(fallbacks.values()), pa.list_(pa.int32()))
    )
    return post.send(
        shard,
        requesters,
        Ragged.concatenate([paths, fallback_paths])[path_indices[slots]],
    )


def _assemble_token_ids(
    model: PieceModel, post: Post, block: Block, responses: pa.Table
) -> Iterator[tuple[Block, Ragged]]:
    """Yield a block's documents and their token ids in batches."""
    unique_words, texts = _split_words(model, block)
    paths = Ragged.of_sizes(np.zeros(0, np.int32), unique_words.sizes[:0])
    if len(responses):
        paths = receive(responses)[1][
            np.argsort(np.argsort(_assign_shards(unique_words, post), kind="stable"))
        ]
    for rows in slice_by_size(block.texts.sizes, _BYTES_AT_ONCE):
        ids_by_word = paths[texts[rows].values]
        ids = Ragged(ids_by_word.values, ids_by_word.bounds[texts[rows].bounds])
        if not model.byte_ids:
            # Collapse consecutive unknown characters into a single unknown piece.
            ids = ids.where(
                (ids.values != model.unknown_id) | is_run_start(ids.values, ids.owners)
            )
        yield block[rows], ids


def _mask_null_texts(block: Block, *columns: pa.Array) -> list[pa.Array]:
    """Set each column to null for documents whose text is null."""
    if not block.lacks_text.any():
        return list(columns)
    return [pc.if_else(~block.lacks_text, column, None) for column in columns]
