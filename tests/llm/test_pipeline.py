"""Test that each corpus pipeline stage processes the previous stage's output."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from groundstop.llm.queries import PIECE_MODEL, get_tokenizer_path
from tests.llm.corpora import (
    DOCS_SCHEMA,
    EDGE_CASE_DOCS,
    to_multiset,
    create_df,
    random_words,
)

DOCUMENTS_SCHEMA = pa.schema(
    [*DOCS_SCHEMA, ("lang", pa.string()), ("source", pa.string()), ("n_chars", "int64")]
)
FIRST, SECOND, THIRD, PASSAGE, ITEM = (
    " ".join(random_words(seed, 80)) for seed in range(5)
)


@pytest.fixture
def data_dir(tmp_path, tokenizer_dir):
    pq.write_table(
        pa.table({"item_id": [1], "text": [ITEM]}), tmp_path / "benchmark.parquet"
    )
    return str(tmp_path)


def create_documents_df(spark, docs):
    return create_df(
        spark, [(*doc, "en", None, None) for doc in docs], DOCUMENTS_SCHEMA
    )


def test_only_clean_text_is_encoded(spark, data_dir):
    docs = [
        (1, f"{FIRST} {PASSAGE}"),
        (2, f"{FIRST} {PASSAGE} and a little more"),
        (3, f"{SECOND} {PASSAGE} the end"),
        (4, f"{THIRD} {ITEM}"),
        (5, "1 2 3 4 5 6"),
    ]
    create_documents_df(spark, docs + EDGE_CASE_DOCS).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    processor = SentencePieceProcessor(model_file=get_tokenizer_path(PIECE_MODEL))
    rows = corpus_pipeline.run(spark, data_dir).collect()
    expected_edge_cases = {
        doc for doc in EDGE_CASE_DOCS if doc[0] not in (9001, 9002, 9003, 9005)
    }
    assert to_multiset(
        (row.doc_id, processor.decode(row.ids)) for row in rows
    ) == to_multiset([docs[0], (3, f"{SECOND} the end"), *expected_edge_cases])


def test_passage_removal_updates_n_chars_and_drops_only_emptied_docs(spark, data_dir):
    docs_df = create_documents_df(
        spark, [(1, PASSAGE), (2, f"é\n{PASSAGE}"), (3, PASSAGE), (4, None), (5, "")]
    )
    deduped_df = corpus_pipeline.cut_repeated_passages(spark, docs_df, data_dir)
    assert deduped_df.dtypes == docs_df.dtypes
    n_chars = dict(deduped_df.select("doc_id", "n_chars").collect())
    assert n_chars == {1: len(PASSAGE), 2: 1, 4: None, 5: 0}


def test_empty_input_passes_through_every_stage(spark, data_dir):
    create_documents_df(spark, []).write.parquet(f"{data_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, data_dir).collect() == []
