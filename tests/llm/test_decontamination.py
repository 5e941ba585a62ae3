"""Test indexed benchmark matching against a brute-force sliding-window search."""

import re
import string
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from groundstop.llm.decontamination import (
    HammingIndex,
    find_benchmark_matches,
    contamination_report,
    drop_contaminated,
)
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    to_multiset,
    apply_random_edits,
    create_df,
    random_words,
)

ITEMS_SCHEMA = pa.schema({"item_id": pa.int64(), "text": pa.string()})
EDGE_CASE_ITEMS = [(901, None), (902, ""), (903, "one"), (904, "?! ... --")]


def tokenize(text):
    return re.sub(
        f"[{re.escape(string.punctuation)}]", " ", (text or "").lower()
    ).split()


def compute_weights(words):
    weights = Counter()
    for i in range(len(words) - 4):
        weights[tuple(words[i : i + 5])] += len("".join(words[i : i + 5]).encode())
    return weights


def brute_force_window_matches(docs, items):
    for doc_id, text in docs:
        words = tokenize(text)
        for item_id, item_text in items:
            item_weights, window_size = compute_weights(tokenize(item_text)), len(
                tokenize(item_text)
            )
            if not item_weights & compute_weights(words):
                continue
            windows = [
                compute_weights(words[i : i + window_size])
                for i in range(len(words) - window_size + 1)
            ]
            scores = [
                (item_weights & window).total() / (item_weights | window).total()
                for window in windows
            ]
            if max(scores, default=0) >= 0.8:
                yield doc_id, item_id, scores.index(max(scores)), max(scores)


@pytest.mark.parametrize("index_bytes", [2**26, 80_000])
def test_matches_agree_with_brute_force(spark, monkeypatch, index_bytes):
    monkeypatch.setattr("groundstop.llm.decontamination.INDEX_BYTES", index_bytes)
    texts = [random_words(f"item{i}", 5 + 6 * i) for i in range(12)] + [["ha"] * 9]
    items = [*enumerate(map(" ".join, texts)), *EDGE_CASE_ITEMS]
    docs = [
        (
            i,
            " ".join(
                random_words(i, i % 40)
                + apply_random_edits(texts[i % 13], i, i % 3)
                + random_words(-i, i % 5)
            ),
        )
        for i in range(120)
    ]
    docs += [
        (200, " ".join(texts[5][:30])),
        (201, " ".join(texts[5][30:])),
        (202, "ha " * 30),
    ]
    matches_df = find_benchmark_matches(
        create_df(spark, docs + EDGE_CASE_DOCS),
        create_df(spark, items * 2, ITEMS_SCHEMA),
    )
    expected = to_multiset(brute_force_window_matches(docs, items))
    assert to_multiset(matches_df.drop("row_hash")) == expected
    assert sum(similarity < 1 for *_, similarity in expected) > 10


def test_drops_only_contaminated_rows(spark):
    item_text = "Quelle est l'Étoile la plus proche du Soleil, en années-lumière ?"
    contaminated_docs = [
        (None, f"Q: {item_text.upper()}"),
        (9008, item_text.replace(" ", "\n").replace(",", "")),
        (1, " ".join(random_words(1, 300_000)) + f" ({item_text})"),
    ]
    docs_df = create_df(
        spark, contaminated_docs + contaminated_docs[:1] + EDGE_CASE_DOCS
    )
    matches_df = find_benchmark_matches(
        docs_df, create_df(spark, [(None, item_text), *EDGE_CASE_ITEMS], ITEMS_SCHEMA)
    )
    clean_df = drop_contaminated(docs_df, matches_df)
    assert clean_df.columns == docs_df.columns
    assert to_multiset(clean_df.select("doc_id", "text")) == to_multiset(EDGE_CASE_DOCS)
    report = contamination_report(docs_df, matches_df).collect()
    assert Counter((row.contaminated, len(row.matches)) for row in report) == {
        (True, 1): 4,
        (False, 0): len(EDGE_CASE_DOCS),
    }


def test_empty_inputs_return_no_matches(spark):
    items_df = create_df(spark, [(1, "the same row is here twice over")], ITEMS_SCHEMA)
    assert find_benchmark_matches(create_df(spark, []), items_df).collect() == []
    assert (
        find_benchmark_matches(
            create_df(spark, EDGE_CASE_DOCS), items_df.limit(0)
        ).collect()
        == []
    )


@pytest.mark.parametrize("radius", [0, 2, 3, 8, 17])
def test_hamming_index_finds_all_fingerprints_within_radius(radius):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(2**64, size=50, dtype=np.uint64)
    sizes = np.arange(2000) % 2
    flip_masks = [
        sum(1 << int(bit) for bit in rng.permutation(64)[: i % 21]) for i in range(2000)
    ]
    queries = np.tile(fingerprints, 40) ^ np.array(flip_masks, np.uint64)
    is_match = (np.bitwise_count(queries[:, None] ^ fingerprints) <= radius) & (
        sizes[:, None] == sizes[:50]
    )
    actual = HammingIndex.of(fingerprints, sizes[:50], radius).within_radius(
        queries, sizes
    )
    assert actual.tolist() == np.argwhere(is_match).tolist()
