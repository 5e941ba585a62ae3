"""Corpus pipeline: language identification, deduplication, decontamination and tokenization.

Each stage takes the session, the previous stage's output, and the data folder. All but the last
preserve the input columns. See the operators' docstrings for how nulls, empty and long texts and
duplicate rows are handled; empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from groundstop.llm.decontamination import find_benchmark_matches, drop_contaminated
from groundstop.llm.frames import checkpoint
from groundstop.llm.jaccard_join import deduplicate_by_jaccard
from groundstop.llm.language_id import filter_by_language_score, train_language_model
from groundstop.llm.paragraph_dedup import find_duplicate_spans, remove_spans
from groundstop.llm.piece_lattice import encode_and_check
from groundstop.llm.piece_model import load_piece_model
from groundstop.llm.queries import PIECE_MODEL, read_table, get_tokenizer_path
from groundstop.storage.scratch import create_scratch_folder, scratch_scope


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on labelled documents and drop texts with a low language score.

    Null texts and texts without letters are dropped. If no document has a label, the rest are kept.
    """
    return filter_by_language_score(docs, train_language_model(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first of each group of documents that share 80% of their five-word shingles."""
    return deduplicate_by_jaccard(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans seen in earlier documents, drop emptied texts and recompute ``n_chars``."""
    deduplicated_df = remove_spans(docs, find_duplicate_spans(docs))
    return deduplicated_df.withColumn("n_chars", length("text").cast("long"))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the data folder's benchmark table."""
    return drop_contaminated(
        docs, find_benchmark_matches(docs, read_table(spark, sf_dir, "benchmark"))
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document and flag whether it round-trips through decoding."""
    return encode_and_check(docs, load_piece_model(get_tokenizer_path(PIECE_MODEL)))


STAGES = [
    ("language_id", identify_languages),
    ("jaccard_join", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", decontaminate),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the folder's documents, checkpointing each to shared scratch storage."""
    docs = read_table(spark, sf_dir, "documents")
    checkpoint_dir = create_scratch_folder(spark)
    for name, stage in STAGES:
        with scratch_scope():
            docs = checkpoint(stage(spark, docs, sf_dir), (checkpoint_dir / name).path)
    return docs
