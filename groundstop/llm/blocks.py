"""Partition a corpus into blocks of a few megabytes that a task processes one at a time.

Operations that need corpus-wide data make two passes over each block. The first sends lookup
requests for the block's distinct keys; the second joins the block with the responses. This avoids
skew: even a hot key found in a third of all documents is requested only once per block. The texts
are shuffled only once.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, octet_length

from groundstop.llm.arrays import (
    Ragged,
    distinct,
    hash_bucket,
    is_run_start,
    count_unique,
)
from groundstop.llm.frames import (
    map_batches,
    map_group_pairs,
    map_groups,
    row_hash,
    to_arrow_table,
    select_text_columns,
)
from groundstop.llm.packets import PACKET_SCHEMA, Post, pack, receive, unpack

BLOCK_BYTES = 6 * 2**20

_SMALLEST_BLOCK_BYTES = 2**19
_ROW_BYTES = 32
_MAX_ID = np.iinfo(np.int64).max

Parsed = TypeVar("Parsed")


@dataclass(frozen=True)
class Block:
    """Documents sorted by ``row_hashes``. Null ids are stored as the maximum int64 value."""

    number: int
    row_hashes: np.ndarray
    ids: np.ndarray
    lacks_id: np.ndarray
    lacks_text: np.ndarray
    is_marked: np.ndarray
    texts: Ragged

    def __getitem__(self, rows: slice | np.ndarray) -> "Block":
        flags = (self.lacks_id, self.lacks_text, self.is_marked)
        fields = (self.row_hashes, self.ids, *flags, self.texts)
        return Block(self.number, *(field[rows] for field in fields))

    @property
    def doc_ids(self) -> pa.Array:
        """The original document ids, with nulls restored."""
        return pa.array(self.ids, mask=self.lacks_id)


class TextBlocks:
    """Documents hash-partitioned into blocks by id and text.

    A block's content is independent of the input's partitioning and order, so a block recomputed
    after an executor failure still lines up with the responses to its original requests.
    Rows matching the ``marked`` condition are flagged; a null condition counts as false.
    """

    def __init__(
        self,
        docs: DataFrame,
        block_bytes: int = BLOCK_BYTES,
        marked: Column | bool = False,
    ) -> None:
        rows = select_text_columns(
            docs, lit(marked).eqNullSafe(True).alias("is_marked")
        )
        row_bytes = coalesce(octet_length("text"), lit(0)) + _ROW_BYTES
        total_bytes = rows.agg(F.sum(row_bytes)).first()[0] or 0
        parallelism = rows.sparkSession.sparkContext.defaultParallelism
        min_blocks = min(parallelism, total_bytes // _SMALLEST_BLOCK_BYTES + 1)
        self.count = max(min_blocks, math.ceil(total_bytes / block_bytes))
        self.post = Post.among(self.count)
        hashed = rows.withColumn("row_hash", row_hash())
        self._groups = map_batches(
            hashed, partial(_partition_into_blocks, self.count), PACKET_SCHEMA
        ).groupBy("to")

    def map(self, func: Callable[[Block], pa.Table], schema: pa.Schema) -> DataFrame:
        """Apply ``func`` to each block and return the results as a DataFrame."""
        return map_groups(
            self._groups,
            lambda block_id, packets: func(_decode_block(block_id, packets)),
            schema,
        )

    def map_with(
        self,
        other_groups: GroupedData,
        func: Callable[[Block, pa.Table], pa.Table],
        schema: pa.Schema,
    ) -> DataFrame:
        """Cogroup blocks with ``other_groups`` by block number and apply ``func`` to each pair."""

        def apply_to_block(
            block_id: int, packets: pa.Table, rows: pa.Table
        ) -> pa.Table:
            return func(_decode_block(block_id, packets), rows)

        return map_group_pairs(self._groups, other_groups, apply_to_block, schema)

    def map_with_counts(
        self,
        parse: Callable[[Block], tuple[np.ndarray, Parsed]],
        func: Callable[[Block, Parsed, np.ndarray], pa.Table],
        schema: pa.Schema,
    ) -> DataFrame:
        """Like ``map``, but also pass the corpus-wide count of each hash that ``parse`` returns.

        Hashes are compared only by bucket and low 32 bits, so collisions inflate about one count
        in 4,000. Counts are never too low, and equal hashes always get equal counts.
        """
        post = self.post

        def request_counts(block: Block) -> pa.Table:
            keys, counts = count_unique(parse(block)[0])
            shards = hash_bucket(keys, post.parties)
            return post.send(block.number, shards, keys.astype(np.uint32), counts)

        def aggregate_counts(shard: int, packets: pa.Table) -> pa.Table:
            senders, keys, counts = receive(packets)
            _, ranks = distinct(keys)
            return post.send(
                shard, senders, np.bincount(ranks, counts).astype(np.int64)[ranks]
            )

        def apply_with_counts(block: Block, responses: pa.Table) -> pa.Table:
            keys, parsed = parse(block)
            counts = (
                receive(responses)[1][distinct(keys)[1]]
                if len(keys)
                else np.zeros(0, np.int64)
            )
            return func(block, parsed, counts)

        responses = map_groups(
            post.deliver(self.map(request_counts, PACKET_SCHEMA)),
            aggregate_counts,
            PACKET_SCHEMA,
        )
        return self.map_with(post.deliver(responses), apply_with_counts, schema)


def _partition_into_blocks(blocks: int, batch: pa.RecordBatch) -> Iterator[pa.Table]:
    ids = batch["doc_id"]
    texts = batch["text"]
    hashes = batch["row_hash"].to_numpy()
    null_masks = [
        column.is_null().to_numpy(zero_copy_only=False) for column in (ids, texts)
    ]
    is_marked = batch["is_marked"].to_numpy(zero_copy_only=False)
    fields = [
        hashes,
        ids.fill_null(_MAX_ID).to_numpy(),
        *null_masks,
        is_marked,
        Ragged.of_bytes(texts),
    ]
    block_ids = hash_bucket(hashes.view(np.uint64), blocks)
    order = np.argsort(block_ids)
    starts = np.flatnonzero(is_run_start(block_ids[order]))
    payloads = [
        pack([field[rows] for field in fields]) for rows in np.split(order, starts)[1:]
    ]
    yield to_arrow_table(
        PACKET_SCHEMA, block_ids[order[starts]], np.zeros_like(starts), payloads
    )


def _decode_block(block_id: int, packets: pa.Table) -> Block:
    *columns, texts = zip(
        *(unpack(payload.as_py()) for payload in packets["payload"]), strict=True
    )
    block = Block(block_id, *map(np.concatenate, columns), Ragged.concatenate(texts))
    return block[np.argsort(block.row_hashes.view(np.uint64))]
