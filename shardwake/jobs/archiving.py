"""Jobs that write, load, merge and apply retention to log archives."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardwake.operators.envelopes import decode_lines, with_line_seq_key
from shardwake.operators.records import (
    RECORD_KEY,
    SHARD_KEY,
    deduplicate_with_counts,
    deduplicate_records,
    first_per_key,
    invalid_deliveries,
    invalid_record_reason,
    deduplicate_wide_records,
    shard_positions,
    valid_deliveries,
)
from shardwake.plans.progress import retention_decisions
from shardwake.session import run_concurrently, materialize
from shardwake.sinks.archive import ShardArchive, write_archives
from shardwake.sinks.tables import Journal, publish, publish_all
from shardwake.sources.schemas import RECORD_FIELDS


def clean_log(deliveries: DataFrame, destination: str) -> DataFrame:
    """Write deduplicated records and quarantine invalid deliveries."""
    outputs = publish_all(
        destination,
        records=deduplicate_with_counts(deliveries),
        quarantine=invalid_deliveries(deliveries),
    )
    return outputs["records"]


def archive_log(
    deliveries: DataFrame,
    destination: str,
    file_formats: Sequence[str] = ("parquet",),
    buckets: int | None = None,
) -> dict[str, ShardArchive]:
    """Write every record to one ``ShardArchive`` per format (parquet, json), overwriting existing content."""
    spark = deliveries.sparkSession
    archives = {
        fmt: ShardArchive(spark, f"{destination}/{fmt}", fmt) for fmt in file_formats
    }
    run_concurrently(
        spark,
        lambda: write_archives(
            deduplicate_wide_records(deliveries), list(archives.values()), buckets
        ),
        lambda: publish(invalid_deliveries(deliveries), f"{destination}/quarantine"),
    )
    return archives


def copy_archive_lines(lines: DataFrame, destination: str) -> DataFrame:
    """Copy archive lines unchanged and store the highest position per shard."""
    copied = publish(with_line_seq_key(lines), f"{destination}/lines")
    publish(shard_positions(copied), f"{destination}/positions")
    return copied


def load_archive_lines(lines: DataFrame, destination: str) -> DataFrame:
    """Decode archive lines into a records table and quarantine lines that are not JSON objects."""
    is_object = F.col("is_object")
    decoded = materialize(
        decode_lines(lines).withColumn(
            "raw_line", F.when(~is_object, F.col("raw_line"))
        )
    )
    records = decoded.where(is_object).drop("raw_line", "is_object")
    quarantine = decoded.where(~is_object).select(lines.columns)
    return publish_all(destination, records=records, quarantine=quarantine)["records"]


def backfill_log(
    deliveries: DataFrame, lines: DataFrame, destination: str
) -> DataFrame:
    """Write the log to a table, backfill missing records from the archive, and return the table with ``found_in``."""
    spark = deliveries.sparkSession
    columns = [*RECORD_KEY, *RECORD_FIELDS]
    target = Journal(spark, f"{destination}/records")
    log_records = deduplicate_records(deliveries).select(
        *columns, "delivery_id", "landed_at"
    )
    reason = F.when(~F.col("is_object"), "malformed").otherwise(invalid_record_reason())
    validated = decode_lines(lines).withColumn("reason", reason)
    validated = validated.withColumn(
        "raw_line", F.when(F.col("reason").isNotNull(), F.col("raw_line"))
    )
    decoded, _ = run_concurrently(
        spark,
        lambda: materialize(validated),
        lambda: target.write(log_records, number=0),
    )

    valid = valid_deliveries(decoded)
    existing = target.read()
    invalid = decoded.dropna(subset="reason").select(*lines.columns, "reason")
    missing = (
        first_per_key(valid, RECORD_KEY, "line_id")
        .join(existing, RECORD_KEY, "left_anti")
        .to(existing.schema)
    )
    run_concurrently(
        spark,
        lambda: target.write(missing),
        lambda: publish(invalid, f"{destination}/quarantine"),
    )

    archive_keys = valid.select(*RECORD_KEY, F.lit(True).alias("in_archive")).distinct()
    found_in = (
        F.when(F.col("delivery_id").isNull(), "archive")
        .when(F.col("in_archive"), "both")
        .otherwise("log")
    )
    return (
        target.read()
        .join(archive_keys, RECORD_KEY, "left")
        .withColumn("found_in", found_in)
        .drop("in_archive")
    )


def apply_retention(
    deliveries: DataFrame,
    pages: DataFrame,
    readers: DataFrame,
    saves: DataFrame,
    destination: str,
) -> DataFrame:
    """Archive the log except trimmed shards that no reader needs, list the dropped shards, and return the decisions."""
    decisions = materialize(retention_decisions(deliveries, pages, readers, saves))
    dropped_shards = publish(
        decisions.where(F.col("action") == "drop"), f"{destination}/dropped_shards"
    )
    retained_records = deduplicate_records(
        deliveries.join(dropped_shards, SHARD_KEY, "left_anti")
    )
    write_archives(
        retained_records,
        [ShardArchive(deliveries.sparkSession, f"{destination}/archive")],
    )
    return decisions
