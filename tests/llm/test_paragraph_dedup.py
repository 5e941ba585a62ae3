"""Test that deduplication removes only later occurrences of paragraphs and passages."""

from itertools import combinations

import pytest

from groundstop.llm.paragraph_dedup import (
    Banding,
    span_removal_report,
    find_duplicate_spans,
    remove_spans,
)
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    to_multiset,
    find_connected_components,
    apply_random_edits,
    create_df,
    random_words,
    shingle_set,
    words_of,
)


def brute_force_deduplicate(docs):
    """Deduplicate by comparing all paragraphs and 50-word windows. ``docs`` must be sorted by id."""
    paragraphs = []
    first_doc_by_ngram = {}
    removed = set()
    for doc_id, text in docs:
        words, offset = words_of(text), 0
        for line in map(words_of, text.split("\n")):
            if len(line) >= 50:
                paragraphs.append(
                    (doc_id, range(offset, offset + len(line)), shingle_set(line, 5))
                )
            offset += len(line)
        for start in range(len(words) - 49):
            if (
                first_doc_by_ngram.setdefault(tuple(words[start : start + 50]), doc_id)
                != doc_id
            ):
                removed.update((doc_id, pos) for pos in range(start, start + 50))
    edges = [
        (i, j)
        for (i, (*_, left)), (j, (*_, right)) in combinations(enumerate(paragraphs), 2)
        if 9 * len(left & right) >= 4 * (len(left) + len(right))
    ]
    for (doc_id, positions, _), component in zip(
        paragraphs, find_connected_components(len(paragraphs), edges)
    ):
        if paragraphs[min(component)][0] != doc_id:
            removed.update((doc_id, pos) for pos in positions)
    return {
        doc_id: [
            word
            for pos, word in enumerate(words_of(text))
            if (doc_id, pos) not in removed
        ]
        for doc_id, text in docs
    }


def test_span_removal_matches_brute_force(spark, tiny_blocks, monkeypatch):
    monkeypatch.setattr("groundstop.llm.set_join.CELL_MEMBERS", 4)
    docs = []
    for i in range(90):
        passage_line = (
            random_words(i, i % 7)
            + random_words(f"p{i % 9}", 46 + i % 9)
            + random_words(-i, 30 + i % 50)
        )
        lines = [
            random_words("header", 12),
            apply_random_edits(random_words(f"f{i % 4}", 70), i, i % 3),
            passage_line,
        ]
        docs.append((i, "\n".join(" ".join(line) for line in lines[i % 2 :])))
    docs.append(
        (90, " ".join(random_words("long", 40_000) + random_words("p8", 54) + ["end"]))
    )
    docs_df = create_df(spark, docs[::-1])
    report = span_removal_report(docs_df, find_duplicate_spans(docs_df)).collect()
    expected = brute_force_deduplicate(docs)
    assert {row.doc_id: words_of(row.text) for row in report} == expected
    removed_counts = {
        doc_id: len(words_of(text)) - len(expected[doc_id]) for doc_id, text in docs
    }
    assert {row.doc_id: row.removed_words for row in report} == removed_counts
    assert removed_counts[0] == 0 and removed_counts[90] == 54


def test_span_removal_preserves_line_breaks_and_other_rows_and_columns(spark):
    passage = " ".join(random_words(1, 50))
    other_passage = " ".join(random_words(2, 60))
    cases = [
        (1, f"the {passage} first", None),
        (2, f"é {passage.upper()} ü", "é ü"),
        (3, f"above\n{passage}\nbelow", "above\nbelow"),
        (4, f"over\n{passage} rest", "over\nrest"),
        (5, f"lead {passage}\nunder", "lead\nunder"),
        (6, passage.replace(" ", "\n"), ""),
        (6, passage.replace(" ", "\n"), ""),
        (None, f"{passage} tail", "tail"),
        (7, " ".join(random_words(1, 49)), None),
        (8, f"{other_passage}\n{other_passage}", None),
        (8, f"{other_passage}\n{other_passage}", None),
        *[(doc_id, text, None) for doc_id, text in EDGE_CASE_DOCS],
    ]
    docs_df = create_df(spark, cases)
    deduped_df = remove_spans(docs_df, find_duplicate_spans(docs_df, threshold=1))
    assert deduped_df.columns == docs_df.columns
    assert to_multiset(deduped_df.select("doc_id", "text", "spans")) == to_multiset(
        (doc_id, before if after is None else after, "extra")
        for doc_id, before, after in cases
        if after != ""
    )


def test_empty_input_returns_no_duplicate_spans(spark):
    assert find_duplicate_spans(create_df(spark, [])).collect() == []


@pytest.mark.parametrize("threshold", [0.1, 0.5, 0.8, 0.95, 1])
def test_tuned_lsh_banding_meets_target_recall(threshold):
    banding = Banding.tuned(threshold, 0.999)
    assert 1 - (1 - threshold**banding.rows) ** banding.bands >= 0.999
