"""Map the words of a corpus to integer ids so that an n-gram fits in a few bytes."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from groundstop.llm.arrays import Ragged, distinct, hash_bucket, look_up
from groundstop.llm.blocks import Block, TextBlocks
from groundstop.llm.frames import (
    map_batches,
    map_group_pairs,
    map_groups,
    checkpoint,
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
from groundstop.llm.words import split_words

UNKNOWN, BOUNDARY = 0, 1

_INDEXED_BLOCK_SCHEMA = pa.schema([*PACKET_SCHEMA, ("words", pa.binary())])


class PretokenizedCorpus:
    """A corpus split into words once and dictionary-encoded per block."""

    def __init__(self, blocks: TextBlocks) -> None:
        self._blocks = blocks.count
        self._rows = checkpoint(blocks.map(_index_block, _INDEXED_BLOCK_SCHEMA))

    def vocabulary(self) -> DataFrame:
        """Build a vocabulary of sorted word hashes and their ids, with as many shards as blocks.

        Frequent words get smaller ids. Words that occur only in marked texts are excluded.
        """
        num_shards = self._blocks

        def assign_word_ids(shard: int, packets: pa.Table) -> pa.Table:
            _, hashes, counts = receive(packets)
            hashes = hashes[counts > 0]
            counts = counts[counts > 0]
            unique_idx, inverse = distinct(hashes)
            frequency_ranks = np.argsort(
                np.argsort(-np.bincount(inverse, counts), kind="stable")
            )
            return pack_single_packet(
                shard,
                [
                    hashes[unique_idx],
                    BOUNDARY + 1 + shard + frequency_ranks * num_shards,
                ],
            )

        return map_groups(
            self._words_by_shard(Post.among(num_shards), num_shards),
            assign_word_ids,
            PACKET_SCHEMA,
        )

    def numbered(self, vocabulary: DataFrame, num_shards: int) -> DataFrame:
        """Encode each block as a packet of document ids, null-id mask, marked-row mask and tokens.

        A text's tokens are its word ids followed by ``BOUNDARY``.
        """
        router = Post.among(max(self._blocks, num_shards))

        def look_up_word_ids(
            shard: int, requests: pa.Table, stored: pa.Table
        ) -> pa.Table:
            senders, hashes, _ = receive(requests)
            if not len(stored):
                return router.send(shard, senders, np.full(len(hashes), UNKNOWN))
            return router.send(
                shard, senders, *look_up(hashes, *unpack_single_packet(stored))
            )

        requests = self._words_by_shard(router, num_shards)
        responses = map_group_pairs(
            requests, vocabulary.groupBy("to"), look_up_word_ids, PACKET_SCHEMA
        )
        texts = self._rows.select(PACKET_SCHEMA.names).groupBy("to")
        return map_group_pairs(
            texts, router.deliver(responses), _encode_block, PACKET_SCHEMA
        )

    def _words_by_shard(self, router: Post, num_shards: int) -> GroupedData:
        def route_words(batch: pa.RecordBatch) -> Iterator[pa.Table]:
            for block_id, words in zip(batch["to"], batch["words"], strict=True):
                hashes, counts = unpack(words.as_py())
                yield router.send(
                    block_id.as_py(), hash_bucket(hashes, num_shards), hashes, counts
                )

        return router.deliver(
            map_batches(self._rows.select("to", "words"), route_words, PACKET_SCHEMA)
        )


def _index_block(block: Block) -> pa.Table:
    words = split_words(block.texts).hashes
    unique_idx, inverse = distinct(words.values)
    counts = np.bincount(
        inverse[np.repeat(~block.is_marked, words.sizes)], minlength=len(unique_idx)
    )
    texts = [block.ids, block.lacks_id, block.is_marked, Ragged(inverse, words.bounds)]
    packet = pack_single_packet(block.number, texts)
    return to_arrow_table(
        _INDEXED_BLOCK_SCHEMA,
        *packet.columns,
        [pack([words.values[unique_idx], counts])]
    )


def _encode_block(number: int, stored: pa.Table, answers: pa.Table) -> pa.Table:
    *metadata, word_indices = unpack_single_packet(stored)
    word_ids = receive(answers)[1] if len(answers) else np.zeros(0, np.int64)
    tokens = np.insert(word_ids[word_indices.values], word_indices.bounds[1:], BOUNDARY)
    return pack_single_packet(
        number, [*metadata, Ragged.of_sizes(tokens, word_indices.sizes + 1)]
    )
