"""Readers for record archives stored as JSON Lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardwake.sources.schemas import ARCHIVE_LINES_SCHEMA


def read_line_export(spark: SparkSession, path: str) -> DataFrame:
    """Read a JSON Lines export in which each row wraps an archived line with its ID, stream and shard."""
    return spark.read.json(path, schema=ARCHIVE_LINES_SCHEMA, mode="FAILFAST")


def read_line_folders(spark: SparkSession, path: str) -> DataFrame:
    """Read raw records, one per line, from files partitioned as ``stream_arn=<stream>/shard_id=<shard>``.

    These lines have no ID, so ``line_id`` is a hash of the file path and text, used as a deterministic tiebreaker.
    """
    lines = spark.read.schema("value string, stream_arn string, shard_id string").text(
        path
    )
    line_id = F.xxhash64("_metadata.file_path", "value")
    return lines.select(
        line_id.alias("line_id"),
        "stream_arn",
        "shard_id",
        F.col("value").alias("raw_line"),
    )
