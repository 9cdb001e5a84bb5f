"""Change log maintenance: deduplication, archiving, loading, backfill and retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardwake.jobs import archiving
from shardwake.operators.records import RECORD_KEY, SHARD_KEY, with_item_key
from shardwake.session import new_shared_path
from shardwake.sources.lines import read_line_export
from shardwake.sources.tables import Tables


def drop_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the change log to one row per record, with delivery counts.

    All values come from the first delivery. ``n_deliveries`` counts distinct deliveries, while ``n_rows`` also
    includes exact duplicates. Deliveries without a valid sequence number are quarantined.
    """
    records = archiving.clean_log(
        Tables(spark, data_dir).change_records,
        new_shared_path(spark, "drop_redeliveries"),
    )
    delivery_columns = [
        "delivery_id",
        "event_id",
        "event_name",
        "new_image",
        "landed_at",
    ]
    return records.select(*RECORD_KEY, *delivery_columns, "n_deliveries", "n_rows")


def write_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the log as Parquet and JSON Lines, then read both back and return control totals per shard.

    The two formats must match. Both support reading a single shard in sequence order.
    """
    log = Tables(spark, data_dir).change_records
    destination = new_shared_path(spark, "write_changes")
    archives = archiving.archive_log(log, destination, file_formats=("parquet", "json"))
    parquet_records, json_records = (
        archive.read().withColumn("file_format", F.lit(name))
        for name, archive in archives.items()
    )
    by_shard = parquet_records.unionByName(json_records).groupBy(
        "file_format", *SHARD_KEY
    )
    return by_shard.agg(
        F.count("*").alias("n_records"),
        F.min("seq_key").alias("first_seq_key"),
        F.max("seq_key").alias("last_seq_key"),
        F.coalesce(F.sum("size_bytes"), F.lit(0)).alias("total_bytes"),
        F.count("new_image").alias("n_new_images"),
        F.coalesce(F.sum(F.length("new_image")), F.lit(0)).alias("image_chars"),
    )


def raw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy archived lines without decoding them, adding each line's position.

    Malformed lines are kept with a null ``seq_key``. The highest position per shard is also
    stored.
    """
    return archiving.copy_archive_lines(
        Tables(spark, data_dir).archive_lines, new_shared_path(spark, "raw_records")
    )


def decode_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the line archive to JSON Lines files and load them into a records table.

    A field of the wrong type becomes null without affecting the other fields. Lines that are not JSON objects
    are quarantined.
    """
    destination = new_shared_path(spark, "decode_records")
    Tables(spark, data_dir).archive_lines.write.json(f"{destination}/export")
    return archiving.load_archive_lines(
        read_line_export(spark, f"{destination}/export"), destination
    )


def archive_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the log from the older line archive, deduplicating records present in both.

    ``found_in`` is ``log``, ``archive`` or ``both``; the log takes precedence. Lines without a valid sequence
    number are quarantined.
    """
    tables = Tables(spark, data_dir)
    merged = archiving.backfill_log(
        tables.change_records,
        tables.archive_lines,
        new_shared_path(spark, "archive_backfill"),
    )
    return with_item_key(merged).select(
        *RECORD_KEY, "found_in", "event_id", "event_name", "item_key"
    )


def archive_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shard's retention action: drop it if it is trimmed and no reader needs it, otherwise keep it.

    ``n_waiting`` counts the readers with unread records in the shard. Retained records are written to a new
    archive and dropped shards are listed separately; the input is not modified.
    """
    tables = Tables(spark, data_dir)
    destination = new_shared_path(spark, "archive_retention")
    return archiving.apply_retention(
        tables.change_records,
        tables.stream_descriptions,
        tables.readers,
        tables.saved_positions,
        destination,
    )
