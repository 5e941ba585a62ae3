"""Test the persisted Katz backoff model against a plain Python reference implementation."""

import random
from collections import Counter, defaultdict
from functools import cache
from math import log10

import pytest
from pyspark.sql.functions import col

from groundstop.llm.katz import (
    KatzModel,
    good_turing_discounts,
    train_and_score,
    train_katz,
)
from tests.llm.corpora import EDGE_CASE_DOCS, create_df, words_of

BOUNDARY_TOKEN = " "


def fit_reference_model(texts, min_counts):
    """Return the unigram counts and a function that computes P(word | context)."""
    counts = Counter()
    for text in texts:
        tokens = [BOUNDARY_TOKEN, *words_of(text), BOUNDARY_TOKEN]
        for stop in range(2, len(tokens) + 1):
            starts = range(max(stop - len(min_counts), 0), stop)
            counts.update(tuple(tokens[start:stop]) for start in starts)
    successors = defaultdict(dict)
    for order, min_count in enumerate(min_counts, 1):
        order_counts = {
            ngram: count for ngram, count in counts.items() if len(ngram) == order
        }
        discounts = good_turing_discounts(Counter(order_counts.values()))
        for ngram, count in order_counts.items():
            if count >= min_count:
                successors[ngram[:-1]][ngram[-1]] = count - discounts[min(count, 6)]
    unigrams = {ngram[0]: count for ngram, count in counts.items() if len(ngram) == 1}

    @cache
    def probability(word, context):
        discounted_counts = successors[context]
        total = counts[context] if context else sum(unigrams.values())
        total += sum(discounted_counts.values()) >= total
        if word in discounted_counts:
            return discounted_counts[word] / total
        backoff_mass = 1 - sum(discounted_counts.values()) / total
        if not context:
            return backoff_mass
        lower_order_mass = sum(
            probability(successor, context[1:]) for successor in discounted_counts
        )
        return backoff_mass * probability(word, context[1:]) / (1 - lower_order_mass)

    return unigrams, probability


def random_sentences(seed, count):
    rng = random.Random(seed)
    words = [f"W{rank}" for rank in range(400)]
    weights = [1 / (rank + 1) ** 1.2 for rank in range(400)]
    texts = [rng.choices(words, weights, k=rng.randrange(40)) for _ in range(count)]
    return [
        (i, " ".join(text + ["always", "thus"] * (i % 2)))
        for i, text in enumerate(texts)
    ]


def expected_scores(train_docs, docs, min_counts):
    unigrams, probability = fit_reference_model(
        [text for _, text in train_docs], min_counts
    )
    denominator = sum(unigrams.values()) + len(unigrams) + 1
    for doc_id, text in docs:
        tokens = (BOUNDARY_TOKEN, *words_of(text), BOUNDARY_TOKEN)
        positions = range(1, len(tokens))
        contexts = [
            tokens[max(pos - len(min_counts) + 1, 0) : pos] for pos in positions
        ]
        yield (
            doc_id,
            len(tokens) - 1,
            sum(token in unigrams for token in tokens[1:]),
            sum(
                log10((unigrams.get(token, 0) + 1) / denominator)
                for token in tokens[1:]
            ),
            sum(map(log10, map(probability, tokens[1:], contexts))),
        )


def assert_scores(scores_df, expected):
    def sort_scores(rows):
        return sorted(map(tuple, rows), key=lambda row: (str(row[:3]), row[4]))

    for actual_row, expected_row in zip(
        sort_scores(scores_df.collect()), sort_scores(expected), strict=True
    ):
        assert actual_row[:3] == expected_row[:3] and actual_row[3:] == pytest.approx(
            expected_row[3:], rel=1e-9
        )


@pytest.mark.parametrize("min_counts", [(1,), (1, 1, 2), (1, 1, 1, 1)])
def test_scores_match_reference_model(spark, min_counts):
    train_docs = random_sentences(1, 150) + EDGE_CASE_DOCS
    long_doc = (7777, " ".join(text for _, text in random_sentences(3, 1500)))
    docs = train_docs[::3] + random_sentences(2, 40) + EDGE_CASE_DOCS + [long_doc]
    scores_df = train_katz(create_df(spark, train_docs), min_counts).score(
        create_df(spark, docs)
    )
    assert_scores(scores_df, expected_scores(train_docs, docs, min_counts))


def test_sharded_model_can_be_reloaded(spark, tiny_blocks, tmp_path):
    train_docs = random_sentences(1, 70)
    docs = random_sentences(2, 25)
    train_katz(create_df(spark, train_docs), path=str(tmp_path / "model"))
    model = KatzModel(spark, str(tmp_path / "model"))
    assert model.summary.shards > 1
    assert_scores(
        model.score(create_df(spark, docs)),
        expected_scores(train_docs, docs, (1, 1, 2)),
    )


def test_held_out_rows_are_scored_but_excluded_from_training(spark, tiny_blocks):
    docs = (
        random_sentences(1, 90)
        + EDGE_CASE_DOCS
        + [(3000, "words of a held out text alone " * 3)]
    )
    train_docs = [
        (doc_id, text) for doc_id, text in docs if doc_id is None or doc_id % 3
    ]
    model, scores_df = train_and_score(create_df(spark, docs), col("doc_id") % 3 == 0)
    assert model.summary.shards > 1
    assert_scores(scores_df, expected_scores(train_docs, docs, (1, 1, 2)))


def test_holding_out_every_row_gives_an_empty_model(spark):
    model, scores_df = train_and_score(
        create_df(spark, [(1, "a b"), (2, None)]), held_out=True
    )
    assert (model.summary.tokens, model.summary.distinct_tokens) == (0, 0)
    assert_scores(scores_df, [(1, 3, 0, 0.0, 0.0), (2, 1, 0, 0.0, 0.0)])
    assert train_and_score(create_df(spark, []))[1].collect() == []


def test_conditional_probabilities_sum_to_one():
    unigrams, probability = fit_reference_model(
        [text for _, text in random_sentences(1, 150)], (1, 1, 2)
    )
    for context in [
        (),
        (BOUNDARY_TOKEN,),
        ("w0", "w1"),
        ("w0", "always"),
        ("new", "w3"),
        ("w3", "new"),
    ]:
        assert sum(
            probability(word, context) for word in [*unigrams, "new"]
        ) == pytest.approx(1)


def test_total_discount_equals_singleton_count():
    count_of_counts = [0, 1000, 300, 140, 80, 50, 35]
    discounts = good_turing_discounts(count_of_counts)
    assert discounts[1] == pytest.approx(1 - (0.6 - 0.21) / (1 - 0.21))
    assert sum(a * b for a, b in zip(discounts, count_of_counts)) == pytest.approx(1000)


def test_empty_inputs_give_an_empty_model_and_no_scores(spark):
    model = train_katz(create_df(spark, []))
    assert model.score(create_df(spark, [])).collect() == []
    assert_scores(model.score(create_df(spark, [(1, "a b")])), [(1, 3, 0, 0.0, 0.0)])
