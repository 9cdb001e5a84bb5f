"""Access to the input tables in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shardwake.sources.schemas import TABLE_SCHEMAS


class Tables:
    """Exposes input tables as attributes. Each access rereads ``<folder>/<name>.parquet`` with its declared schema."""

    change_records: DataFrame
    archive_lines: DataFrame
    stream_descriptions: DataFrame
    readers: DataFrame
    saved_positions: DataFrame
    reader_statuses: DataFrame
    shard_pulls: DataFrame
    record_pages: DataFrame
    replica_items: DataFrame
    scanned_items: DataFrame
    tail_readers: DataFrame
    tail_polls: DataFrame
    tail_pulls: DataFrame
    tail_pages: DataFrame

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLE_SCHEMAS:
            raise AttributeError(f"no input table is called {name!r}")
        return self._spark.read.schema(TABLE_SCHEMAS[name]).parquet(
            f"{self._folder}/{name}.parquet"
        )
