"""Corpus operators with their production settings, each exposed as a function of ``(spark, data_dir)``.

A data directory contains the Parquet tables ``documents`` (``doc_id``, ``text``), ``pages`` (``page_id``, ``url``,
``html``), ``benchmark`` (``item_id``, ``text``) and ``labels`` (``doc_id``, ``quality``).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardwake.llm.corpus import read_table
from shardwake.llm.decontamination import find_contamination
from shardwake.llm.line_dedup import remove_repeated_lines
from shardwake.llm.near_dedup import near_duplicate_classes
from shardwake.llm.quality import judge_quality, learn_quality_rules
from shardwake.llm.spans import covered_length
from shardwake.llm.substring_dedup import remove_repeated_substrings
from shardwake.llm.token_counts import count_tokens
from shardwake.llm.unigram import UnigramModel, encode_and_verify
from shardwake.llm.url_filter import (
    ALLOW,
    BLOCK,
    host_word_rule,
    judge_urls,
    site_rules,
)
from shardwake.llm.warc import read_warc, resolve_revisits, write_warc
from shardwake.session import new_shared_path

PIECE_MODEL = "piece_bpe_32k.model"
COUNTING_TOKENIZER = "byte_bpe_50k.json"
CONTEXT_TOKENS = 512
PASSAGE_WORDS = 51

SITE_RULES = site_rules(
    [
        (ALLOW, "com/"),
        (BLOCK, "example.com/en/"),
        (ALLOW, "www.example.com/en/"),
        (BLOCK, "net/es/"),
        (BLOCK, "net/fr/"),
    ]
)
# Fallback for URLs that match no site rule: block hosts by keyword.
CATEGORY_RULES = [
    host_word_rule("adult", BLOCK, ["adult", "porn", "xxx"]),
    host_word_rule("advertising", BLOCK, ["ads", "adserver", "tracker"]),
    host_word_rule("gambling", BLOCK, ["bets", "betting", "casino", "poker"]),
    host_word_rule("spam", BLOCK, ["pills", "spam", "warez"]),
]


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove three-line windows that occur earlier in the corpus, and report the lines removed from each document."""
    cleaned = remove_repeated_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return cleaned.withColumn("n_removed_lines", covered_length(F.col("removed_lines")))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by ten-word windows from the benchmark, and summarize the matched items."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the fixed rules and those learned from the labels."""
    docs = read_table(spark, data_dir, "documents")
    verdicts = judge_quality(
        docs, learn_quality_rules(docs, read_table(spark, data_dir, "labels"))
    )
    stat_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return verdicts.select("doc_id", *stat_cols, "base_failed", "kept", "rejected_by")


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC files in the shared directory, then read back each page's record metadata."""
    manifest = write_warc(
        read_table(spark, data_dir, "pages"), new_shared_path(spark, "warc")
    )
    records = resolve_revisits(read_warc(manifest, with_payloads=False))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes covered by repeated 400-byte substrings, and hash the remaining bytes.

    Also count its words in passages of over 50 words shared with another document, whether or not they are removed.
    """
    return remove_repeated_substrings(
        read_table(spark, data_dir, "documents"), passage_words=PASSAGE_WORDS
    ).select(
        "doc_id",
        "n_bytes",
        covered_length(F.col("removed_spans")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
        covered_length(F.col("shared_passages")).alias("n_shared_words"),
        (F.size("shared_passages") > 0).alias("shares_passage"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a weighted similarity threshold of 0.8 over five-word shingles."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents"))


def piece_encoding(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and check whether they decode to the original text."""
    model = UnigramModel.load(tokenizer_path(PIECE_MODEL, tokenizer_dir))
    return encode_and_verify(read_table(spark, data_dir, "documents"), model)


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and byte-level BPE tokens, and flag documents over the 512-token context limit."""
    counts = count_tokens(
        read_table(spark, data_dir, "documents"),
        tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir),
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the longest matching site ``rule``, falling back to its host's ``category``."""
    verdicts = judge_urls(
        read_table(spark, data_dir, "pages").select("page_id", "url"),
        SITE_RULES + CATEGORY_RULES,
    )
    is_site_rule = F.col("rule").isin([rule.name for rule in SITE_RULES])
    return verdicts.select(
        "page_id",
        "host",
        "path",
        F.when(is_site_rule, F.col("rule")).alias("rule"),
        "verdict",
        F.when(~is_site_rule, F.col("rule")).alias("category"),
    )
