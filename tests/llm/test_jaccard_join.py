"""Test that the Jaccard similarity join exactly matches a brute-force pairwise comparison."""

import pytest

from groundstop.llm.jaccard_join import deduplicate_by_jaccard, cluster_by_jaccard
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    brute_force_clusters,
    to_multiset,
    apply_random_edits,
    create_df,
    random_words,
)


def make_corpus():
    texts = [
        apply_random_edits(
            random_words(group, 30 + 7 * group), f"{group} {variant}", variant // 2
        )
        for group in range(25)
        for variant in range(8)
    ]
    texts += [
        apply_random_edits(random_words("crowd", 90), variant, variant % 3)
        for variant in range(90)
    ]
    texts += [
        random_words("footer", 60) + random_words(seed, seed) for seed in range(14)
    ]
    texts += [random_words(seed, 40, vocabulary=2) for seed in range(25)]
    texts += [
        random_words("long", 60_000),
        apply_random_edits(random_words("long", 60_000), 1, 500),
    ]
    # Jaccard similarities of 17/20 and 16/20 fall exactly on the tested thresholds.
    texts += [random_words("tie", length) for length in (20, 23, 24)]
    return [
        ((i * 37) % 1009, " ".join(text)) for i, text in enumerate(texts)
    ] + EDGE_CASE_DOCS


def test_clusters_and_degrees_match_brute_force(spark):
    docs = make_corpus()
    assert to_multiset(
        cluster_by_jaccard(create_df(spark, docs), 4, 0.85)
    ) == to_multiset(brute_force_clusters(docs, 4, 0.85))


def test_salting_and_packet_relaying_preserve_all_edges(
    spark, tiny_blocks, monkeypatch
):
    monkeypatch.setattr("groundstop.llm.set_join.CELL_MEMBERS", 5)
    docs = make_corpus()
    assert to_multiset(cluster_by_jaccard(create_df(spark, docs))) == to_multiset(
        brute_force_clusters(docs, 5, 0.8)
    )


def test_deduplication_keeps_one_full_row_per_cluster(spark):
    words = random_words(1, 100)
    duplicates = [
        (None, " ".join(words)),
        (5, " ".join(words[1:])),
        (4, " ".join(words).upper()),
    ]
    docs_df = create_df(spark, duplicates + EDGE_CASE_DOCS)
    deduped_df = deduplicate_by_jaccard(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert to_multiset(deduped_df.select("doc_id", "text")) == to_multiset(
        {duplicates[2], *EDGE_CASE_DOCS} - {(9005, "ONE")}
    )


def test_empty_input_returns_no_clusters(spark):
    assert cluster_by_jaccard(create_df(spark, [])).collect() == []


@pytest.mark.parametrize("threshold", [0, 1.5])
def test_rejects_out_of_range_threshold(spark, threshold):
    with pytest.raises(ValueError, match="threshold"):
        cluster_by_jaccard(create_df(spark, []), threshold=threshold)
