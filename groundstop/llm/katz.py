"""A word n-gram language model with Good-Turing discounts and Katz backoff.

Implements Katz, "Estimation of Probabilities from Sparse Data" (1987). The model is stored as
Parquet: a vocabulary, plus one table of counts and backoff weights per order. Each table is sharded
by a hash of the full n-gram, so frequent words or contexts do not cause skew. Nothing that grows
with the corpus is broadcast or collected.
"""

import json
from collections.abc import Callable, Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema

from groundstop.llm.arrays import (
    GOLDEN_GAMMA,
    distinct,
    hash_bucket,
    look_up,
    mix64,
    is_run_start,
    sort_hashes,
)
from groundstop.llm.blocks import TextBlocks
from groundstop.llm.frames import (
    map_batches,
    map_group_pairs,
    map_groups,
    checkpoint,
    checkpoint_and_cleanup,
    to_arrow_table,
)
from groundstop.llm.packets import (
    PACKET_SCHEMA,
    Post,
    pack,
    receive,
    unpack_single_packet,
    pack_single_packet,
    unpack,
)
from groundstop.llm.vocabulary import BOUNDARY, PretokenizedCorpus
from groundstop.storage.location import Location
from groundstop.storage.scratch import create_scratch_folder, scratch_scope

# Counts above this threshold are considered reliable and are not discounted.
DISCOUNT_LIMIT = 5

# Number of bins in the count-of-counts histogram. The last bin also holds all higher counts.
_SPECTRUM_SIZE = DISCOUNT_LIMIT + 3
_COUNTS_SCHEMA = pa.schema(
    [
        *PACKET_SCHEMA,
        ("holders", pa.binary()),
        ("tokens", pa.int64()),
        ("spectrum", pa.list_(pa.int64())),
    ]
)
_SCORES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_tokens": pa.int64(),
        "n_known": pa.int64(),
        "base_score": pa.float64(),
        "score": pa.float64(),
    }
)

NGrams = Sequence[np.ndarray]


@dataclass(frozen=True)
class ModelSummary:
    """Model metadata. ``discounts[order - 1][count]`` is the amount subtracted from a count."""

    shards: int
    tokens: int
    distinct_tokens: int
    discounts: list[list[float]]

    @property
    def order(self) -> int:
        return len(self.discounts)

    def discounted(self, order: int, counts: np.ndarray) -> np.ndarray:
        return (
            counts
            - np.array(self.discounts[order - 1])[
                np.minimum(counts, DISCOUNT_LIMIT + 1)
            ]
        )


@dataclass(frozen=True)
class RootContext:
    """The empty context: the unigram denominator and the probability mass of unseen words."""

    total: int
    unseen: float


@dataclass(frozen=True)
class _TrainingResult:
    """A trained model and, for each order, an index of which blocks contain each table entry."""

    summary: ModelSummary
    root: RootContext
    tables: dict[int, DataFrame]
    holders: dict[int, DataFrame]


class KatzModel:
    """A model saved to ``path`` by ``train_katz`` or ``train_and_score``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folder = Location(spark, path)
        metadata = json.loads((self._folder / "model.json").read_text())
        self.summary = ModelSummary(**metadata["summary"])
        self._root = RootContext(**metadata["root"])

    def score(self, docs: DataFrame, passes: int = 3) -> DataFrame:
        """Score the full text of each row: its words plus one end token.

        Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``base_score``
        (log10 probability under an add-one unigram model) and ``score`` (log10 probability under
        this model, which treats all unseen words as one token). Null or empty text consists of
        only the end token. Null IDs and duplicate rows are scored normally, and other columns are
        ignored.

        The corpus is processed in ``passes`` chunks, releasing shuffle files after each. This
        bounds disk usage at the cost of reading the tables once per pass.
        """
        summary = self.summary
        orders = range(1, self.summary.order + 1)
        tables = {order: self._table(f"ngrams/order={order}") for order in orders}
        blocks = TextBlocks(docs)
        output_dir = create_scratch_folder(docs.sparkSession)
        router = Post.among(max(blocks.count, summary.shards))

        def encode_corpus() -> DataFrame:
            return PretokenizedCorpus(blocks).numbered(
                self._table("vocabulary"), summary.shards
            )

        def score_pass(pass_filter: Column) -> DataFrame:
            pass_df = corpus.where(pass_filter)
            entries = _lookup_entries(
                pass_df, _extract_ngrams, tables, summary.shards, router
            )
            return _score_corpus(summary, self._root, pass_df, entries)

        with scratch_scope():
            corpus = checkpoint_and_cleanup(docs.sparkSession, encode_corpus)
            return _score_in_passes(score_pass, blocks.count, passes, output_dir)

    def _table(self, name: str) -> DataFrame:
        reader = self._folder.spark.read.schema(from_arrow_schema(PACKET_SCHEMA))
        return reader.parquet((self._folder / name).path)


def train_katz(
    docs: DataFrame, min_counts: Sequence[int] = (1, 1, 2), path: str | None = None
) -> KatzModel:
    """Train a model on all texts and save it to the new directory ``path`` (default: scratch).

    Text is split on ASCII whitespace, with A-Z lowercased. ``min_counts`` holds one count cutoff
    per order. N-grams below the cutoff still contribute to the discounts, but their mass goes to
    backoff, as Katz proposes for singleton trigrams. Null text is treated as empty, and rows are
    not deduplicated. Empty input produces a model with no vocabulary that scores every text as 0.
    """
    _check_min_counts(min_counts)
    spark = docs.sparkSession
    blocks = TextBlocks(docs)
    model_dir = Location(spark, path) if path else create_scratch_folder(spark)
    with scratch_scope():
        _build_ngram_tables(
            _build_vocabulary(blocks, model_dir), min_counts, blocks.post, model_dir
        )
    return KatzModel(spark, model_dir.path)


def train_and_score(
    docs: DataFrame,
    held_out: Column | bool = False,
    min_counts: Sequence[int] = (1, 1, 2),
    path: str | None = None,
    passes: int = 4,
) -> tuple[KatzModel, DataFrame]:
    """Train on the rows that are not ``held_out``, and return the model and scores for all rows.

    Equivalent to ``train_katz`` followed by ``score``, but each text is tokenized once and its
    n-grams are shuffled once: each table shard records which blocks contain its entries and sends
    the finalized entries back to them. Rows where ``held_out`` is null are used for training.
    """
    _check_min_counts(min_counts)
    spark = docs.sparkSession
    model_dir = Location(spark, path) if path else create_scratch_folder(spark)
    blocks = TextBlocks(docs, marked=held_out)
    output_dir = create_scratch_folder(spark)

    def score_pass(pass_filter: Column) -> DataFrame:
        entries = (
            reduce(DataFrame.union, routed_entries).where(pass_filter).groupBy("to")
        )
        return _score_corpus(
            training.summary, training.root, corpus.where(pass_filter), entries
        )

    with scratch_scope():
        corpus = _build_vocabulary(blocks, model_dir)
        entries_dir = create_scratch_folder(spark)
        with scratch_scope():
            training = _build_ngram_tables(corpus, min_counts, blocks.post, model_dir)
            routed_entries = [
                checkpoint(
                    _route_training_entries(training, order, blocks.post),
                    (entries_dir / str(order)).path,
                )
                for order in reversed(training.tables)
            ]
        return KatzModel(spark, model_dir.path), _score_in_passes(
            score_pass, blocks.count, passes, output_dir
        )


def good_turing_discounts(count_of_counts: Sequence[int]) -> list[float]:
    """Compute the amount to subtract from each count from 0 to ``DISCOUNT_LIMIT + 1``.

    Falls back to 0.5 when a small or repetitive corpus makes the estimate undefined or yields no
    valid discount.
    """
    limit, discounts = DISCOUNT_LIMIT, [0.0]
    correction = (
        (limit + 1) * count_of_counts[limit + 1] / count_of_counts[1]
        if count_of_counts[1]
        else 1.0
    )
    for count in range(1, limit + 1):
        ratio = 0.0
        if count_of_counts[count] and correction < 1:
            turing_ratio = (
                (count + 1)
                * count_of_counts[count + 1]
                / (count * count_of_counts[count])
            )
            ratio = (turing_ratio - correction) / (1 - correction)
        discounts.append(count * (1 - ratio) if 0 < ratio < 1 else 0.5)
    return [*discounts, 0.0]


def _check_min_counts(min_counts: Sequence[int]) -> None:
    if not min_counts or min_counts[0] != 1 or list(min_counts) != sorted(min_counts):
        raise ValueError("min_counts start at 1 and never fall")


def _build_vocabulary(blocks: TextBlocks, model_dir: Location) -> DataFrame:
    """Save the vocabulary of the training texts and return all texts encoded as token IDs."""

    def encode_corpus() -> DataFrame:
        pretokenized = PretokenizedCorpus(blocks)
        vocabulary = checkpoint(
            pretokenized.vocabulary(), (model_dir / "vocabulary").path
        )
        return pretokenized.numbered(vocabulary, blocks.count)

    return checkpoint_and_cleanup(model_dir.spark, encode_corpus)


def _build_ngram_tables(
    corpus: DataFrame, min_counts: Sequence[int], router: Post, model_dir: Location
) -> _TrainingResult:
    """Build and save the n-gram tables, excluding held-out texts. Metadata is written last."""
    index_dir = create_scratch_folder(model_dir.spark)
    with scratch_scope():
        count_tables = [
            checkpoint(_count_ngrams(corpus, order, cutoff, router))
            for order, cutoff in enumerate(min_counts, 1)
        ]
        summary, root = _summarise(count_tables, router.parties)
        tables = {
            order: table.select(PACKET_SCHEMA.names)
            for order, table in enumerate(count_tables, 1)
        }
        for order in tables:
            if order < summary.order:
                tables[order] = _with_backoffs(tables, order, summary, root, router)
            tables[order] = checkpoint(
                tables[order], (model_dir / f"ngrams/order={order}").path
            )
        block_indexes = {
            order: checkpoint(
                table.select("to", "holders"), (index_dir / str(order)).path
            )
            for order, table in enumerate(count_tables, 1)
        }
    metadata = {"summary": asdict(summary), "root": asdict(root)}
    (model_dir / "model.json").create_text(json.dumps(metadata))
    return _TrainingResult(summary, root, tables, block_indexes)


def _score_in_passes(
    score_pass: Callable[[Column], DataFrame],
    num_blocks: int,
    passes: int,
    output_dir: Location,
) -> DataFrame:
    """Score and checkpoint one range of blocks at a time, then union the results."""
    score_dfs = []
    for block_ids in np.array_split(np.arange(num_blocks), min(passes, num_blocks)):
        pass_filter = col("to").between(int(block_ids[0]), int(block_ids[-1]))
        score_dfs.append(
            checkpoint(score_pass(pass_filter), (output_dir / str(block_ids[0])).path)
        )
    return reduce(DataFrame.union, score_dfs)


def _hash_ngrams(ngrams: NGrams) -> np.ndarray:
    """Compute a multiplicative hash. Sharding and sorting rely on its well-mixed high bits."""
    hashes = ngrams[0].view(np.uint64) * GOLDEN_GAMMA
    for ids in ngrams[1:]:
        hashes += ids.view(np.uint64)
        hashes *= GOLDEN_GAMMA
    return hashes


def _has_context(ids: np.ndarray, order: int) -> np.ndarray:
    """Return a mask of tokens that end an n-gram. A boundary may only be its first or last token."""
    is_valid = np.ones(len(ids), bool)
    for lag in range(1, order - 1):
        is_valid &= np.roll(ids, lag) != BOUNDARY
    return is_valid


def _ngram_ends(ids: np.ndarray, order: int) -> np.ndarray | slice:
    return _has_context(ids, order) if order > 2 else slice(None)


def _extract_ngrams(block: list, order: int) -> NGrams:
    """Extract a block's n-grams. Its trailing boundary doubles as the first text's start token."""
    ids = block[-1].values
    ends = _ngram_ends(ids, order)
    padded = np.pad(ids, (order - 1, 0), constant_values=BOUNDARY)
    return [padded[offset : offset + len(ids)][ends] for offset in range(order)]


def _count_ngrams(
    corpus: DataFrame, order: int, min_count: int, router: Post
) -> DataFrame:
    """Count n-grams into shards of token IDs, count, pseudocount and log10 backoff weight.

    The last two are initialized to 0. N-grams from held-out texts do not contribute to the counts,
    but are still recorded in the block index.
    """

    def count_per_block(batch: pa.RecordBatch) -> Iterator[pa.Table]:
        for block_id, payload in zip(batch["to"], batch["payload"], strict=True):
            *_, is_held_out, tokens = block = unpack(payload.as_py())
            ngrams = _extract_ngrams(block, order)
            first_idx, inverse = distinct(_hash_ngrams(ngrams))
            is_training = np.repeat(~is_held_out, tokens.sizes)[
                _ngram_ends(tokens.values, order)
            ]
            counts = np.bincount(inverse[is_training], minlength=len(first_idx))
            unique_ngrams = [ids[first_idx] for ids in ngrams]
            shard_ids = hash_bucket(_hash_ngrams(unique_ngrams), router.parties)
            yield router.send(block_id.as_py(), shard_ids, *unique_ngrams, counts)

    def merge_counts(shard: int, packets: pa.Table) -> pa.Table:
        senders, *ngrams, counts = receive(packets)
        first_idx, inverse = distinct(_hash_ngrams(ngrams))
        counts = np.bincount(inverse, counts).astype(np.int64)
        count_of_counts = np.bincount(
            np.minimum(counts, _SPECTRUM_SIZE - 1), minlength=_SPECTRUM_SIZE
        )
        count_of_counts[0] = 0
        meets_cutoff = counts >= min_count
        metadata_columns = [
            [_encode_block_index(senders, inverse, meets_cutoff)],
            [counts.sum()],
            [count_of_counts],
        ]
        retained_idx = first_idx.compress(meets_cutoff)
        counts = counts.compress(meets_cutoff)
        placeholders = [np.zeros(len(retained_idx), bool), np.zeros(len(retained_idx))]
        packet = pack_single_packet(
            shard, [*(ids[retained_idx] for ids in ngrams), counts, *placeholders]
        )
        return to_arrow_table(_COUNTS_SCHEMA, *packet.columns, *metadata_columns)

    return map_groups(
        router.deliver(map_batches(corpus, count_per_block, PACKET_SCHEMA)),
        merge_counts,
        _COUNTS_SCHEMA,
    )


def _encode_block_index(
    senders: np.ndarray, inverse: np.ndarray, meets_cutoff: np.ndarray
) -> bytes:
    """Encode the source block and table entry, if any, of each n-gram a shard received.

    Entry indices are delta-encoded. Each block sends its n-grams in table order, so the deltas are
    small. They wrap around between blocks.
    """
    has_entry = meets_cutoff[inverse]
    entry_idx = (np.cumsum(meets_cutoff) - 1)[inverse.compress(has_entry)]
    deltas = np.diff(entry_idx, prepend=0)
    deltas[deltas < 0] += np.count_nonzero(meets_cutoff)
    run_starts = np.flatnonzero(is_run_start(senders))
    return pack(
        [
            senders[run_starts],
            np.diff(run_starts, append=len(senders)),
            has_entry,
            deltas,
        ]
    )


def _route_training_entries(
    training: _TrainingResult, order: int, router: Post
) -> DataFrame:
    """Use the block index to build the packets ``_lookup_entries`` would return for one order."""
    num_shards = training.summary.shards

    def build_responses(
        shard: int, block_index: pa.Table, stored: pa.Table
    ) -> pa.Table:
        block_ids, sizes, has_entry, deltas = unpack(block_index["holders"][0].as_py())
        columns = unpack_single_packet(stored)[order:]
        entry_idx = np.full(len(has_entry), -1)
        entry_idx[np.flatnonzero(has_entry)] = np.cumsum(deltas) % len(columns[0])
        values = [np.pad(column, (0, 1))[entry_idx] for column in columns]
        return router.send(
            order * num_shards + shard, np.repeat(block_ids, sizes), *values
        )

    index_df, ngram_df = (
        by_order[order] for by_order in (training.holders, training.tables)
    )
    return router.route(
        map_group_pairs(
            index_df.groupBy("to"),
            ngram_df.groupBy("to"),
            build_responses,
            PACKET_SCHEMA,
        )
    )


def _summarise(
    count_tables: Sequence[DataFrame], num_shards: int
) -> tuple[ModelSummary, RootContext]:
    agg_exprs = [
        F.sum("tokens"),
        *(F.sum(col("spectrum")[count]) for count in range(_SPECTRUM_SIZE)),
    ]
    stats = [
        [value or 0 for value in table.agg(*agg_exprs).first()]
        for table in count_tables
    ]
    discounts = [
        good_turing_discounts(count_of_counts) for _, *count_of_counts in stats
    ]
    n_tokens, *unigram_histogram = stats[0]
    reserved = float(np.dot(discounts[0], unigram_histogram[:-1]))
    root = (
        RootContext(n_tokens, reserved / n_tokens)
        if reserved
        else RootContext(n_tokens + 1, 1 / (n_tokens + 1))
    )
    return ModelSummary(num_shards, n_tokens, sum(unigram_histogram), discounts), root


def _lookup_entries(
    query_df: DataFrame,
    get_ngrams: Callable[[list, int], NGrams],
    tables: dict[int, DataFrame],
    num_shards: int,
    router: Post,
) -> GroupedData:
    """Look up the distinct n-grams of every order for each packet in ``query_df``."""

    def build_requests(order: int, batch: pa.RecordBatch) -> Iterator[pa.Table]:
        for requester, payload in zip(batch["to"], batch["payload"], strict=True):
            ngrams = get_ngrams(unpack(payload.as_py()), order)
            sort_idx, hashes = sort_hashes(_hash_ngrams(ngrams))
            run_starts = np.flatnonzero(is_run_start(hashes))
            first_idx, shard_ids = sort_idx[run_starts], hash_bucket(
                hashes[run_starts], num_shards
            )
            yield router.send(
                requester.as_py(), shard_ids, *(ids[first_idx] for ids in ngrams)
            )

    def build_responses(
        order: int, shard: int, requests: pa.Table, stored: pa.Table
    ) -> pa.Table:
        requesters, *ngrams = receive(requests)
        values = [
            np.zeros(len(requesters), dtype) for dtype in (np.int64, bool, np.float64)
        ]
        if len(stored):
            fields = unpack_single_packet(stored)
            values = look_up(
                _hash_ngrams(ngrams), _hash_ngrams(fields[:order]), *fields[order:]
            )
        return router.send(order * num_shards + shard, requesters, *values)

    responses = [
        map_group_pairs(
            router.deliver(
                map_batches(query_df, partial(build_requests, order), PACKET_SCHEMA)
            ),
            table.groupBy("to"),
            partial(build_responses, order),
            PACKET_SCHEMA,
        )
        for order, table in tables.items()
    ]
    return router.deliver(reduce(DataFrame.union, responses))


def _decode_lookup_responses(
    responses: list, num_shards: int, ngrams: NGrams
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return each n-gram's entry index, and each entry's count, context total and backoff weight."""
    senders, counts, pseudocounts, backoffs = responses
    rows = slice(
        *np.searchsorted(
            senders, [len(ngrams) * num_shards, (len(ngrams) + 1) * num_shards]
        )
    )
    return (
        distinct(_hash_ngrams(ngrams))[1],
        counts[rows],
        counts[rows] + pseudocounts[rows],
        backoffs[rows],
    )


def _with_backoffs(
    tables: dict[int, DataFrame],
    order: int,
    summary: ModelSummary,
    root: RootContext,
    router: Post,
) -> DataFrame:
    """Add backoff weights to one order's table so that each context's probabilities sum to 1.

    A context whose successors are all undiscounted would leave no mass for other words, so it gets
    a pseudocount of 1.
    """

    def get_lower_order_ngrams(higher_order: list, length: int) -> NGrams:
        return higher_order[1 : 1 + length]

    def sum_context_masses(shard: int, stored: pa.Table, packets: pa.Table) -> pa.Table:
        """Sum the discounted counts and lower-order probabilities of each context's successors."""
        if not len(packets):
            return PACKET_SCHEMA.empty_table()
        fields = unpack_single_packet(stored)
        responses = receive(packets)
        idx, counts, _, _ = _decode_lookup_responses(
            responses, summary.shards, get_lower_order_ngrams(fields, order)
        )
        lower_probs = summary.discounted(order, counts)[idx]
        if order > 1:
            idx, _, totals, _ = _decode_lookup_responses(
                responses, summary.shards, get_lower_order_ngrams(fields, order - 1)
            )
        lower_probs /= totals[idx] if order > 1 else root.total
        first_idx, inverse = distinct(hashes := _hash_ngrams(fields[:order]))
        discounted = summary.discounted(order + 1, fields[order + 1])
        sums = [np.bincount(inverse, values) for values in (discounted, lower_probs)]
        contexts = [ids[first_idx] for ids in fields[:order]]
        return router.send(
            shard, hash_bucket(hashes[first_idx], summary.shards), *contexts, *sums
        )

    def compute_backoffs(shard: int, stored: pa.Table, packets: pa.Table) -> pa.Table:
        *ngrams, counts, pseudocounts, backoffs = unpack_single_packet(stored)
        if len(packets):
            _, *contexts, discounted, lower_probs = receive(packets)
            idx = np.searchsorted(_hash_ngrams(ngrams), _hash_ngrams(contexts))
            discounted, lower_probs = (
                np.bincount(idx, values, len(counts))
                for values in (discounted, lower_probs)
            )
            pseudocounts = discounted >= counts
            backoffs = np.log10(
                (1 - discounted / (counts + pseudocounts)) / (1 - lower_probs)
            )
        return pack_single_packet(shard, [*ngrams, counts, pseudocounts, backoffs])

    lookup_tables = {length: tables[length] for length in (order - 1, order) if length}
    entries = _lookup_entries(
        tables[order + 1], get_lower_order_ngrams, lookup_tables, summary.shards, router
    )
    masses_df = map_group_pairs(
        tables[order + 1].groupBy("to"), entries, sum_context_masses, PACKET_SCHEMA
    )
    return map_group_pairs(
        tables[order].groupBy("to"),
        router.deliver(masses_df),
        compute_backoffs,
        PACKET_SCHEMA,
    )


def _score_corpus(
    summary: ModelSummary, root: RootContext, corpus: DataFrame, entries: GroupedData
) -> DataFrame:
    score_fn = partial(_score_block, summary, root)
    return map_group_pairs(corpus.groupBy("to"), entries, score_fn, _SCORES_SCHEMA)


def _score_block(
    summary: ModelSummary,
    root: RootContext,
    _: int,
    stored: pa.Table,
    packets: pa.Table,
) -> pa.Table:
    """Score a block's texts, vectorized over all tokens."""
    block = unpack_single_packet(stored)
    responses = receive(packets)
    doc_ids, is_null_id, _, tokens = block

    def decode_entries(order: int) -> list[np.ndarray]:
        """Decode one order's entries. Tokens without enough context map to an appended zero entry."""
        entry_idx, *values = _decode_lookup_responses(
            responses, summary.shards, _extract_ngrams(block, order)
        )
        padded_idx = np.full(len(tokens.values), -1)
        padded_idx[_has_context(tokens.values, order)] = entry_idx
        return [padded_idx, *(np.append(column, 0) for column in values)]

    entries_by_order = [decode_entries(order) for order in range(1, summary.order + 1)]
    entry_idx, counts, _, _ = entries_by_order[0]
    base_scores = np.log10(
        (counts + 1) / (summary.tokens + summary.distinct_tokens + 1)
    )
    scores = _log_probabilities(
        summary, root, entries_by_order, np.arange(len(tokens.values))
    )
    per_token = (np.sign(counts)[entry_idx], base_scores[entry_idx], scores)
    sums = [np.add.reduceat(values, tokens.bounds[:-1]) for values in per_token]
    return to_arrow_table(
        _SCORES_SCHEMA, pa.array(doc_ids, mask=is_null_id), tokens.sizes, *sums
    )


def _log_probabilities(
    summary: ModelSummary,
    root: RootContext,
    entries_by_order: Sequence[list[np.ndarray]],
    positions: np.ndarray,
) -> np.ndarray:
    """Compute log10 probabilities for the tokens at ``positions`` using recursive Katz backoff.

    A seen n-gram gets its discounted count divided by its context total. An unseen n-gram gets the
    context's backoff weight times its lower-order probability. ``entries_by_order`` holds the
    padded output of ``_decode_lookup_responses`` for each order.
    """
    if not entries_by_order:
        return np.full(len(positions), np.log10(root.unseen))
    *lower_orders, (entry_idx, counts, _, _) = entries_by_order
    is_seen = (counts := counts[entry_idx[positions]]) > 0
    seen = np.flatnonzero(is_seen)
    unseen = np.flatnonzero(~is_seen)
    total, backoff = root.total, 0.0
    if lower_orders:
        entry_idx, _, totals, backoffs = lower_orders[-1]
        total = totals[entry_idx[positions[seen] - 1]]
        backoff = backoffs[entry_idx[positions[unseen] - 1]]
    log_probs = np.empty(len(positions))
    log_probs[seen] = np.log10(
        summary.discounted(len(entries_by_order), counts[seen]) / total
    )
    log_probs[unseen] = backoff + _log_probabilities(
        summary, root, lower_orders, positions[unseen]
    )
    return log_probs
