"""Test the array, word and packet helpers against plain Python equivalents."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, desc, least, lit, when

from groundstop.llm.arrays import Ragged, union_components, slice_by_size, sort_hashes
from groundstop.llm.frames import with_row_index
from groundstop.llm.packets import FAN_OUT, Post, pack, unpack
from groundstop.llm.words import shingles, split_words
from tests.llm.corpora import find_connected_components, shingle_set, words_of

fast_settings = settings(
    max_examples=60, deadline=None, database=None, derandomize=True
)
TEXT_FRAGMENTS = [
    "a",
    "A",
    "b",
    "é",
    "É",
    " ",
    "\t",
    "\n",
    "\x0b",
    "\x1c",
    "\xa0",
    "\0",
    "z" * 8,
    "y" * 70,
]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join)
)


@fast_settings
@given(TEXTS, st.integers(1, 7))
def test_shingle_hashing_preserves_set_overlap(texts, width):
    word_hashes = split_words(Ragged.of_bytes(pa.array(texts, pa.string()))).hashes
    shingle_hashes = shingles(word_hashes, width).as_sets()
    hash_sets = [set(shingle_hashes.row(i).tolist()) for i in range(len(texts))]
    text_sets = [shingle_set(words_of(text), width) for text in texts]
    actual, expected = (
        [len(a & b) for a in sets for b in sets] for sets in (hash_sets, text_sets)
    )
    assert actual == expected


@fast_settings
@given(
    st.lists(st.integers(-(2**63), 2**63 - 1)),
    st.lists(st.floats()),
    st.lists(st.binary()),
)
def test_packing_is_lossless(integers, floats, binaries):
    arrays = [
        np.array(integers, np.int64),
        np.array(floats),
        np.array(integers, np.int64) > 0,
    ]
    *unpacked, ragged = unpack(
        pack([*arrays, Ragged.of_bytes(pa.array(binaries, pa.binary()))])
    )
    assert [(a.dtype, a.tobytes()) for a in unpacked] == [
        (a.dtype, a.tobytes()) for a in arrays
    ]
    assert ragged.to_bytes().to_pylist() == binaries


@fast_settings
@given(st.lists(st.tuples(st.integers(0, 29), st.integers(0, 29))))
def test_components_are_labelled_by_smallest_node(edges):
    labels = union_components(
        np.arange(30), *np.array(edges, np.int64).reshape(-1, 2).T
    )
    assert labels.tolist() == [
        min(component) for component in find_connected_components(30, edges)
    ]


@fast_settings
@given(
    st.lists(
        st.integers(0, 9)
        | st.integers(2**64 - 9, 2**64 - 1)
        | st.integers(0, 2**64 - 1)
    )
)
def test_sorts_hashes_that_differ_only_in_low_bits(values):
    order, sorted_hashes = sort_hashes(np.array(values, np.uint64))
    assert [*zip(sorted_hashes.tolist(), order.tolist())] == sorted(
        zip(values, range(len(values)))
    )


def test_oversized_row_gets_its_own_slice():
    batches = slice_by_size(np.array([2, 2, 9, 0, 1, 3, 1]), 4)
    assert [(batch.start, batch.stop) for batch in batches] == [
        (0, 2),
        (2, 3),
        (3, 6),
        (6, 7),
    ]


@pytest.mark.parametrize("parties", [1, 256, 257, 70_000, 20_000_000])
def test_packet_count_is_bounded_by_fan_out(parties):
    destinations = np.random.default_rng(0).integers(parties, size=5000)
    assert len(Post.among(parties).send(3, destinations, destinations)) <= FAN_OUT


def test_row_index_is_contiguous_per_key_across_range_partitions(spark):
    key = when(col("id") % 10 > 0, least(col("id") % 10, lit(2)))
    df = spark.range(3000).select("id", key.alias("key"))
    rows = with_row_index(df, "key", [desc("id")], "position").collect()
    for value in (None, 1, 2):
        key_rows = sorted((row for row in rows if row.key == value), reverse=True)
        assert [row.position for row in key_rows] == list(range(len(key_rows)))
    assert len(rows) == 3000
