"""Convert raw documents to token ids: quality filtering, line dedup, near dedup, decontamination and encoding.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes the full output of the
previous stage. Every stage except the last preserves its input columns, regardless of their names. All stages accept
an empty table. See each stage's operator for how it handles nulls, ties and duplicate rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardwake import llm
from shardwake.llm.corpus import read_table, unique_column_name
from shardwake.llm.queries import PIECE_MODEL, tokenizer_path
from shardwake.session import materialize_as_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have null text or fail the fixed rules or the rules learned from the labelled documents."""
    rules = llm.learn_quality_rules(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return llm.drop_low_quality(docs, rules)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate three-line windows, keeping the first, and update ``n_chars``. Drop documents this leaves blank."""
    spans_column = unique_column_name(docs, "removed_lines")
    cleaned = llm.remove_repeated_lines(docs, spans_column=spans_column)
    is_unchanged = F.size(spans_column) == 0
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        cleaned = cleaned.withColumn(
            "n_chars", F.when(is_unchanged, F.col("n_chars")).otherwise(length)
        )
    return cleaned.where(is_unchanged | F.col("text").rlike(r"\S")).drop(spans_column)


def keep_one_per_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest id in each cluster of exact and near duplicates."""
    return llm.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a ``benchmark`` item, or contain a shorter item in full."""
    return llm.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids and verify them by decoding."""
    return llm.encode_and_verify(
        docs, llm.UnigramModel.load(tokenizer_path(PIECE_MODEL))
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", cut_repeated_lines),
    ("near_dedup", keep_one_per_class),
    ("decontamination", drop_benchmark_leaks),
    ("piece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_as_table(stage(spark, docs, sf_dir))
    return docs
