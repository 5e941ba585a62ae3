"""Queries that run each LLM operator on its full input table in a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit, log1p

from groundstop.llm.byte_bpe import ByteBpe
from groundstop.llm.decontamination import find_benchmark_matches, contamination_report
from groundstop.llm.embedding_dedup import cluster_embeddings
from groundstop.llm.jaccard_join import cluster_by_jaccard
from groundstop.llm.katz import train_and_score
from groundstop.llm.kd_sharding import assign_kd_shards
from groundstop.llm.language_id import train_language_model
from groundstop.llm.paragraph_dedup import span_removal_report, find_duplicate_spans
from groundstop.llm.piece_lattice import encode_and_check
from groundstop.llm.piece_model import load_piece_model
from groundstop.llm.token_shards import write_token_shards
from groundstop.sources.tables import table_path
from groundstop.storage.scratch import create_scratch_folder

# Vocabulary files in the directory set by the TOKENIZER_DIR environment variable.
PIECE_MODEL = "piece_bpe_32k.model"
BYTE_BPE_RANKS = "byte_bpe_50k.tiktoken"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(table_path(data_dir, name))


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    if not (tokenizer_dir := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(tokenizer_dir, name)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents with a Jaccard similarity of at least 0.85 on four-word shingles."""
    return cluster_by_jaccard(
        read_table(spark, data_dir, "documents"), width=4, threshold=0.85
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-document log10 probabilities with a Katz trigram model trained on a 6/7 split."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _is_in_fold(2, 7)
    model, scores = train_and_score(docs, is_held_out)
    return scores.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.summary.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove paragraphs and passages that already appear in an earlier document."""
    docs = read_table(spark, data_dir, "documents")
    return span_removal_report(docs, find_duplicate_spans(docs))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings within each label at a cosine similarity threshold of 0.98."""
    return cluster_embeddings(read_table(spark, data_dir, "embeddings"), threshold=0.98)


def sentence_piece_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document with SentencePiece and check that it decodes to the original text."""
    model = load_piece_model(get_tokenizer_path(PIECE_MODEL, tokenizer_dir))
    return encode_and_check(read_table(spark, data_dir, "documents"), model)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the benchmark items found in each document."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return contamination_report(docs, find_benchmark_matches(docs, benchmark))


def training_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents as token shards and return the shard index.

    The shards are temporary and exist only for the lifetime of the Spark application.
    """
    tokenizer = ByteBpe.load(get_tokenizer_path(BYTE_BPE_RANKS, tokenizer_dir))
    docs = read_table(spark, data_dir, "documents")
    return write_token_shards(docs, create_scratch_folder(spark).path, tokenizer)


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition documents by language, source and length into 40 shards of equal byte size."""
    docs = read_table(spark, data_dir, "documents")
    return assign_kd_shards(
        docs, ["lang", "source", log1p("n_chars")], shards=40
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on two thirds of the documents."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _is_in_fold(1, 3)
    prediction = train_language_model(docs.where(~is_held_out)).predict(col("text"))
    return docs.select(
        "doc_id", is_held_out.alias("held_out"), prediction.alias("found")
    ).select("doc_id", "held_out", col("found.lang").alias("lang_pred"), "found.score")


def _is_in_fold(fold: int, num_folds: int) -> Column:
    """Return whether a document is in the held-out fold. Always false for a null ``doc_id``."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)
