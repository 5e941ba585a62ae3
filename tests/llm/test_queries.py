"""Test the queries on the sample corpus against plain Python reference implementations."""

import zlib
from collections import Counter, defaultdict
from math import log10

import pyarrow.parquet as pq
import pytest

from groundstop.llm import queries
from tests.llm.corpora import brute_force_clusters, to_multiset, shingle_set, words_of


@pytest.fixture(scope="module")
def texts(sample_dir):
    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    return dict(zip(docs["doc_id"], docs["text"], strict=True))


def count_repeated_ngrams(texts):
    long_docs = (words for words in map(words_of, texts) if len(words) >= 50)
    counts = Counter(
        hash(ngram) for words in long_docs for ngram in shingle_set(words, 50)
    )
    return sum(count > 1 for count in counts.values())


def test_near_duplicate_clusters_match_brute_force(spark, sample_dir, texts):
    clusters_df = queries.near_duplicate_classes(spark, sample_dir)
    assert to_multiset(clusters_df) == to_multiset(
        brute_force_clusters(list(texts.items()), 4, 0.85)
    )


def test_backoff_predicts_held_out_text_better_than_unigrams(spark, sample_dir, texts):
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    tokens = {doc_id: [*words_of(text), " "] for doc_id, text in texts.items()}
    counts = Counter(
        token for doc_id in texts.keys() - held_out_ids for token in tokens[doc_id]
    )
    total = counts.total()
    rows = queries.language_model_scores(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for doc_id, *stats, base_score, _ in rows:
        train_counts = [counts[token] for token in tokens[doc_id]]
        assert stats == [
            doc_id in held_out_ids,
            len(train_counts),
            sum(map(bool, train_counts)),
            total,
        ]
        expected = sum(
            log10((count + 1) / (total + len(counts) + 1)) for count in train_counts
        )
        assert base_score == pytest.approx(expected, rel=1e-12)
    assert sum(row.score > row.base_score for row in rows if row.held_out) > 0.9 * len(
        held_out_ids
    )


def test_removes_duplicate_passages_across_documents(spark, sample_dir, texts):
    rows = queries.deduplicated_passages(spark, sample_dir).collect()
    assert (
        count_repeated_ngrams(texts.values())
        > 0
        == count_repeated_ngrams(row.text for row in rows)
    )
    unchanged_rows = [row for row in rows if not row.removed_words]
    assert all(row.text == texts[row.doc_id] for row in unchanged_rows)
    assert len(rows) == len(texts) and len(unchanged_rows) > 0.8 * len(texts)


def test_documents_with_a_benchmark_item_are_contaminated(spark, sample_dir, texts):
    items = pq.read_table(f"{sample_dir}/benchmark.parquet")["text"].to_pylist()
    expected_flags = {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }
    report_df = queries.benchmark_contamination(spark, sample_dir)
    assert (
        any(expected_flags.values())
        and dict(report_df.drop("matches").collect()) == expected_flags
    )


def test_shards_are_balanced_and_colocate_identical_texts(spark, sample_dir, texts):
    bytes_by_shard = Counter()
    bytes_by_text = Counter()
    shards_by_text = defaultdict(set)
    for row in queries.balanced_shards(spark, sample_dir).collect():
        bytes_by_shard[row.shard] += row.size
        bytes_by_text[texts[row.doc_id]] += row.size
        shards_by_text[texts[row.doc_id]].add(row.shard)
    mean_shard_bytes = sum(len(text.encode()) + 16 for text in texts.values()) / 40
    assert all(
        abs(bytes_by_shard[shard] - mean_shard_bytes) <= max(bytes_by_text.values())
        for shard in range(40)
    )
    assert {len(shards) for shards in shards_by_text.values()} == {1}
