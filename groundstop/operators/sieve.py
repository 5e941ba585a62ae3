"""Bloom pre-filtering to reduce shuffles when only some of a large table's keys are affected.

The affected keys are added to a Bloom filter of bounded size, which is broadcast as a table of
64-bit words. Rows that it rules out skip the shuffle. The rest go through the exact operation, so
a false positive costs time but never changes the result.

The input is read several times, so it must be deterministic and cheap to compute.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from groundstop.operators.keys import latest_per_key
from groundstop.operators.tuning import (
    BROADCAST_LIMIT_ROWS,
    disable_broadcast,
    scanned_bytes,
    with_column_no_pushdown,
)
from groundstop.storage.scratch import materialize

# Up to this total input file size, shuffling every row is cheaper than pre-filtering.
BULK_BYTES = 8 * 2**20

# The filter grows with the key count up to this many words. Beyond that, false positives increase.
MAX_WORDS = 2**19

_KEYS_PER_WORD, _WORD_BITS = 8, 64


def is_large_input(rows: DataFrame) -> bool:
    """Return whether the input files are large enough to justify a pre-filtering pass."""
    return scanned_bytes(rows) > BULK_BYTES


def split_duplicate_candidates(
    rows: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible duplicates and rows whose key is definitely unique."""
    counts = rows.groupBy(xxhash64(*key).alias("_hash")).count()
    duplicate_hashes = materialize(counts.where("count > 1").select("_hash"))
    return _split_by_bloom_filter(rows, key, duplicate_hashes, duplicate_hashes.count())


def latest_in_bulk(
    rows: DataFrame, key: Sequence[str], version: Sequence[str]
) -> DataFrame:
    """Apply ``latest_per_key``, sorting and shuffling only possible duplicates in large inputs."""
    if not is_large_input(rows):
        return latest_per_key(rows, key, version)
    candidates, unique_rows = split_duplicate_candidates(rows, key)
    return unique_rows.unionByName(latest_per_key(candidates, key, version))


def bloom_semi_join(rows: DataFrame, right: DataFrame, key: Sequence[str]) -> DataFrame:
    """Semi join ``rows`` to ``right`` on the key, shuffling only possible matches."""
    candidates, _, join_keys = _split_join_candidates(rows, right, key)
    return candidates.join(join_keys, list(key), "left_semi")


def bloom_anti_join(rows: DataFrame, right: DataFrame, key: Sequence[str]) -> DataFrame:
    """Anti join ``rows`` to ``right`` on the key, shuffling only possible matches."""
    candidates, unmatched, join_keys = _split_join_candidates(rows, right, key)
    return unmatched.unionByName(candidates.join(join_keys, list(key), "left_anti"))


def _split_join_candidates(
    rows: DataFrame, right: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return possible matches, definite non-matches and the join keys from ``right``."""
    join_keys = right.select(
        [col(name).try_cast(rows.schema[name].dataType) for name in key]
    )
    if (key_cnt := join_keys.count()) <= BROADCAST_LIMIT_ROWS:
        return rows, rows.limit(0), broadcast(join_keys)
    hashes = join_keys.select(xxhash64(*key).alias("_hash"))
    return *_split_by_bloom_filter(rows, key, hashes, key_cnt), disable_broadcast(
        join_keys
    )


def _split_by_bloom_filter(
    rows: DataFrame, key: Sequence[str], hashes: DataFrame, hash_cnt: int
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose key hash may be in ``hashes`` and definite non-matches."""
    if hash_cnt == 0:
        return rows.limit(0), rows
    if hash_cnt > MAX_WORDS * _WORD_BITS:
        return rows, rows.limit(0)
    word_cnt = min(hash_cnt // _KEYS_PER_WORD + 1, MAX_WORDS)
    word_index, bits = _bloom_positions(col("_hash"), word_cnt)
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    bloom_filter = broadcast(
        hashes.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    )

    def might_contain(key_hash: Column) -> list[Column]:
        word_index, bits = _bloom_positions(key_hash, word_cnt)
        return [
            word_index == col("_word"),
            *[col("_bits").bitwiseAND(bit) != 0 for bit in bits],
        ]

    # Few rows pass the filter. With no generator before the check, Spark computes the other
    # columns only for those rows.
    candidates = rows.join(bloom_filter, might_contain(xxhash64(*key)), "left_semi")
    hashed = with_column_no_pushdown(rows, "_hash", xxhash64(*key))
    return candidates, hashed.join(
        bloom_filter, might_contain(col("_hash")), "left_anti"
    ).drop("_hash")


def _bloom_positions(key_hash: Column, word_cnt: int) -> tuple[Column, list[Column]]:
    """Derive a word index from the hash's upper half and three bit masks from its lower half."""
    word_index = shiftright(shiftrightunsigned(key_hash, 32) * word_cnt, 32)
    bit_positions = [
        shiftright(key_hash, shift).bitwiseAND(_WORD_BITS - 1) for shift in (0, 6, 12)
    ]
    one = lit(1).cast("long")
    return word_index, [
        call_function("shiftleft", one, position.cast("int"))
        for position in bit_positions
    ]
