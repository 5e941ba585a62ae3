"""Token shards store each document's token IDs once, in an order set only by the shuffle key."""

import zlib
from itertools import islice

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from groundstop.llm.arrays import Ragged
from groundstop.llm.byte_bpe import SPLIT_PATTERN, ByteBpe
from groundstop.llm.permutation import FeistelPermutation
from groundstop.llm.queries import BYTE_BPE_RANKS, get_tokenizer_path
from groundstop.llm.token_shards import read_layout, read_sequences, write_token_shards
from tests.llm.corpora import EDGE_CASE_DOCS, to_multiset, create_df, random_words

DOCS = [(i, " ".join(random_words(i, i * 3))) for i in range(40)] + EDGE_CASE_DOCS
DOCS += [(50, " ".join(random_words(50, 3000))), (51, "it's  <|endoftext|> \n ok")]
TEXT_FRAGMENTS = ["a", "it", "'s", "'", " ", "  ", "\n", "\xa0", "é", "12", ".", "🙂"]


@pytest.fixture(scope="module")
def tokenizer(tokenizer_dir):
    return ByteBpe.load(get_tokenizer_path(BYTE_BPE_RANKS, tokenizer_dir))


@pytest.fixture(scope="module")
def plain(tokenizer):
    options = {
        "pat_str": SPLIT_PATTERN,
        "mergeable_ranks": tokenizer.ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding("plain", **options).encode_ordinary


def test_deduplicated_word_encoding_matches_tiktoken(tokenizer, plain):
    rng = np.random.default_rng(0)
    texts = ["".join(rng.choice(TEXT_FRAGMENTS, i % 15)) for i in range(3000)]
    ids = tokenizer.encode(Ragged.of_bytes(pa.array(texts)))
    assert ids.to_lists().to_pylist() == [plain(text) for text in texts]


@settings(max_examples=60, deadline=None, database=None, derandomize=True)
@given(st.integers(0, 3000), st.integers())
def test_permutation_is_bijective_and_round_trips(size, key):
    permutation = FeistelPermutation(size, key)
    slots = permutation.forward(np.arange(size))
    assert sorted(slots) == permutation.backward(slots).tolist() == list(range(size))


def test_different_keys_give_uncorrelated_permutations():
    orders = [
        FeistelPermutation(10_000, key).forward(np.arange(10_000)) for key in (0, 1)
    ]
    assert np.abs(np.corrcoef([np.arange(10_000), *orders]) - np.eye(3)).max() < 0.05


def test_shards_round_trip_documents(spark, tmp_path, tokenizer, plain, tiny_blocks):
    out_dir = str(tmp_path / "two words")
    index = write_token_shards(
        create_df(spark, DOCS), out_dir, tokenizer, 64, 50, key=7, passes=2
    )
    layout = read_layout(out_dir)
    stored = np.array(list(read_sequences(out_dir)))
    index = sorted(index.collect(), key=lambda row: row.slot)
    assert [(row.shard, row.slot, row.crc32) for row in index] == [
        (slot // 50, slot, zlib.crc32(ids)) for slot, ids in enumerate(stored)
    ]
    slots = layout.permutation.forward(np.arange(layout.sequences))
    assert [index[slot].sequence for slot in slots] == list(range(layout.sequences))
    assert sum(row.n_tokens for row in index) == layout.tokens
    assert {doc_id for row in index for doc_id in row.doc_ids} == {
        doc_id for doc_id, _ in DOCS
    }

    tokens, padding = np.split(stored[slots].ravel(), [layout.tokens])
    encoded_docs = np.split(tokens, np.flatnonzero(tokens == tokenizer.end_id)[:-1] + 1)
    assert to_multiset(ids[:-1] for ids in encoded_docs) == to_multiset(
        plain(text or "") for _, text in DOCS
    )
    assert set(padding) <= {tokenizer.end_id}
    assert np.array_equal(list(islice(read_sequences(out_dir, 98), 5)), stored[98:103])
    with pytest.raises(FileExistsError):
        write_token_shards(create_df(spark, DOCS), out_dir, tokenizer)


def test_shards_are_independent_of_partitioning_and_block_size(
    spark, tmp_path, tokenizer, monkeypatch
):
    write_token_shards(create_df(spark, DOCS), str(tmp_path / "a"), tokenizer, 64)
    monkeypatch.setattr("groundstop.llm.token_shards._BLOCK_BYTES", 9000)
    write_token_shards(
        create_df(spark, DOCS[::-1]).repartition(3), str(tmp_path / "b"), tokenizer, 64
    )
    shard_a, shard_b = (
        (tmp_path / name / "shard-000000.bin").read_bytes() for name in "ab"
    )
    assert shard_a == shard_b


@pytest.mark.parametrize("docs", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, tmp_path, tokenizer, docs):
    index_df = write_token_shards(create_df(spark, docs), str(tmp_path), tokenizer, 4)
    assert index_df.count() == len(docs)
    assert [*map(list, read_sequences(str(tmp_path)))] == [
        [tokenizer.end_id] * 4
    ] * len(docs)
