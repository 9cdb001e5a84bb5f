"""Helpers for reading a corpus, building document keys, and joining results back to documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from shardwake.session import SizedDataFrame, prepare_lookup
from shardwake.sinks.files import stored_bytes

WIDE_HASH_FIELDS = ["hash_high", "hash_low"]

_MIN_SPLIT_BYTES = 4 << 20


def read_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    """Read ``<directory>/<name>.parquet``. A single file too small to split is repartitioned across all cores."""
    path = f"{directory}/{name}.parquet"
    df = spark.read.parquet(path)
    parallelism = spark.sparkContext.defaultParallelism
    if (
        len(df.inputFiles()) == 1
        and stored_bytes(spark, path) < parallelism * _MIN_SPLIT_BYTES
    ):
        return df.repartition(parallelism)
    return df


def document_key() -> Column:
    """Build the key that identifies and sorts documents: ``doc_id`` (nulls first), then a hash of ``text``.

    The key is never null, so rows with a null id need no special handling. Rows that share an id but differ in text
    are distinct documents. Duplicate rows have the same key and get the same result.
    """
    return F.struct(
        F.col("doc_id").alias("doc_id"), F.xxhash64("text").alias("fingerprint")
    )


def text_or_empty(column: str | Column = "text") -> Column:
    """Cast the column to string, replacing nulls with the empty string."""
    return F.coalesce(
        (F.col(column) if isinstance(column, str) else column).cast("string"), F.lit("")
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select only ``key`` and ``text``, so other input columns cannot collide with an operator's internal columns."""
    return docs.select(document_key().alias("key"), text_or_empty().alias("text"))


def build_keyed_schema(keyed_df: DataFrame, fields_ddl: str) -> StructType:
    """Build a schema with the ``key`` field of ``keyed_df`` followed by the fields in ``fields_ddl``."""
    return StructType(
        [
            StructField("key", keyed_df.schema["key"].dataType),
            *StructType.fromDDL(fields_ddl),
        ]
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it no longer collides with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def join_by_key(docs: DataFrame, results: DataFrame, how: str) -> DataFrame:
    """Join ``docs`` to ``results`` on its ``key``. Texts are shuffled only if ``results`` is too large to broadcast."""
    join_key = unique_column_name(docs, "key")
    lookup = prepare_lookup(results.withColumnRenamed("key", join_key))
    return (
        docs.withColumn(join_key, document_key())
        .join(lookup, join_key, how)
        .drop(join_key)
    )


def deduplicate_by_key(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Keep one row of ``df`` per ``key``. ``keys`` is a cheap-to-scan table with the same row count per key.

    Only rows with duplicate keys are shuffled. Each task deduplicates locally first, which avoids sending every row
    of a hot key to a single task.
    """
    duplicate_keys = SizedDataFrame(
        keys.groupBy("key").count().where(F.col("count") > 1).select("key")
    )
    if duplicate_keys.rows.isEmpty():
        return df
    unique_df, duplicates_df = (
        df.join(duplicate_keys.join_side(), "key", how)
        for how in ("left_anti", "left_semi")
    )
    return unique_df.unionByName(duplicates_df.dropDuplicates(["key"]))


def wide_hash(*columns: Column) -> Column:
    """Compute a 128-bit hash as a struct of ``WIDE_HASH_FIELDS``. A 64-bit hash would collide at 10^12 values."""
    return F.struct(
        *(F.xxhash64(F.lit(name), *columns).alias(name) for name in WIDE_HASH_FIELDS)
    )


def once(expression: Column) -> Column:
    """Evaluate an expensive expression once, so downstream filters and projections reuse it instead of inlining it."""
    return F.explode(F.array(expression))
