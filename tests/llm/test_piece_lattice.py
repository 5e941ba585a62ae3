"""Test that lattice token ids match ``sentencepiece`` and decode back to the original text."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from groundstop.llm.piece_lattice import (
    with_best_paths,
    decode,
    encode,
    encode_and_check,
)
from groundstop.llm.piece_model import load_piece_model
from groundstop.llm.queries import PIECE_MODEL, get_tokenizer_path
from tests.llm.corpora import EDGE_CASE_DOCS, to_multiset, create_df
from tests.support import get_physical_plan


@pytest.fixture(scope="module")
def model_file(tokenizer_dir):
    return get_tokenizer_path(PIECE_MODEL, tokenizer_dir)


def random_texts(pieces, count):
    """Generate texts from concatenated pieces and repeated fragments likely to cause merge ties."""
    rng = random.Random(0)
    fragments = [
        "a",
        "b",
        "ab",
        " ",
        "=",
        "-",
        ".",
        "\n",
        "é",
        "語",
        "🙂",
        "\U000e0041",
        "▁",
        "0",
    ]
    texts = ["".join(rng.choices(pieces, k=12)) for _ in range(count)]
    texts += [
        "".join(
            fragment * rng.randrange(1, 8) for fragment in rng.choices(fragments, k=6)
        )
        for _ in range(count)
    ]
    texts += [
        " " * 17,
        " " * 40 + "x",
        "a" * 127,
        "a" * 128,
        "ab" * 5000,
        "<s> <unk> <0x41> </s>",
    ]
    return list(enumerate(texts))


def assert_matches_sentencepiece(spark, model_path, docs):
    processor = SentencePieceProcessor(model_file=model_path)
    rows = encode(create_df(spark, docs), load_piece_model(model_path)).collect()
    assert to_multiset((row.doc_id, row.text) for row in rows) == to_multiset(docs)
    for row in rows:
        assert row.ids == (
            None if row.text is None else processor.encode(row.text)
        ), row.text


def test_bpe_ids_match_sentencepiece(spark, model_file, sample_dir, tiny_blocks):
    texts = pq.read_table(f"{sample_dir}/documents.parquet")["text"].to_pylist()
    docs = random_texts(list(load_piece_model(model_file).pieces), 500) + EDGE_CASE_DOCS
    assert_matches_sentencepiece(
        spark, model_file, [*docs, (0, "\n".join(texts[:100]))]
    )


def test_unigram_ids_match_sentencepiece(spark, model_file, tmp_path):
    # Build a synthetic unigram model from the existing pieces, with random scores and no byte fallback.
    proto = ModelProto.FromString(Path(model_file).read_bytes())
    rng = random.Random(1)
    proto.trainer_spec.model_type, proto.trainer_spec.byte_fallback = (
        TrainerSpec.UNIGRAM,
        False,
    )
    proto.normalizer_spec.remove_extra_whitespaces = True
    del proto.pieces[3:259]
    for piece in proto.pieces[3:]:
        piece.score = -rng.randrange(16, 200) / 16
    (model_path := tmp_path / "unigram.model").write_bytes(proto.SerializeToString())
    docs = random_texts([piece.piece for piece in proto.pieces], 200) + EDGE_CASE_DOCS
    assert_matches_sentencepiece(spark, str(model_path), docs)


def test_edge_case_texts_round_trip(spark, model_file):
    rows = encode_and_check(
        create_df(spark, EDGE_CASE_DOCS), load_piece_model(model_file)
    ).collect()
    assert [row.restores for row in rows] == [True] * len(EDGE_CASE_DOCS)
    assert {(9001, None), (9002, 0), (9004, 1)} <= {
        (row.doc_id, row.n_tokens) for row in rows
    }


def test_decode_handles_null_special_and_invalid_ids(spark, model_file):
    hello_ids = SentencePieceProcessor(model_file=model_file).encode("Hello")
    cases = [(None, None), ([], ""), ([1, *hello_ids, 2], "Hello"), ([258], "�")]
    cases += [
        ([*hello_ids, token_id], "Hello ⁇ ") for token_id in (0, None, -1, 32_000)
    ]
    df = spark.createDataFrame(cases, "ids array<int>, text string")
    rows = df.select("text", decode(col("ids"), load_piece_model(model_file))).collect()
    assert [decoded for _, decoded in rows] == [text for text, _ in rows]


@pytest.mark.parametrize("docs", [[], [(1, None), (2, "")]])
def test_encodes_input_with_no_words(spark, model_file, docs):
    encoded_df = encode_and_check(create_df(spark, docs), load_piece_model(model_file))
    expected = [(1, None, None, True), (2, [], 0, True)]
    assert sorted(map(tuple, encoded_df.collect())) == expected[: len(docs)]


def test_lattice_plan_has_no_python_udf_or_extra_shuffle(spark, model_file):
    words_df = (
        spark.range(9)
        .select(col("id").cast("string").alias("word"))
        .repartition("word")
    )
    plan = get_physical_plan(with_best_paths(words_df, load_piece_model(model_file)))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "Python" not in plan and "InArrow" not in plan
