"""Queries that run streaming jobs by replaying stored tables in micro-batches."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardwake.functions.times import timestamp_ntz_lit
from shardwake.operators.descriptions import listing_pages
from shardwake.operators.parsers import Parser, typed_parser
from shardwake.operators.records import ITEM_KEY, RECORD_KEY, SHARD_KEY, with_item_key
from shardwake.queries.item_schemas import STATUS_AND_AMOUNT_SCHEMA, DEFAULT_ITEM_SCHEMA
from shardwake.session import new_shared_path
from shardwake.sources.landing import LandingFolder
from shardwake.sources.tables import Tables
from shardwake.streaming.discovery import ShardFollower
from shardwake.streaming.lineage import LineageReader
from shardwake.streaming.monitors import ProgressLog, ReaderHealth, ThroughputMonitor
from shardwake.streaming.parents_first import ParentsFirstReader
from shardwake.streaming.readers import (
    AtMostOnceReader,
    ContinuousReader,
    ErrorRouter,
    LogCopier,
)
from shardwake.streaming.replicas import LiveReplica, LiveTotals

RESTART_AT = datetime(2025, 3, 4)
LATENESS = timedelta(hours=1)


def stream_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream decoded records to each reader as they arrive, starting from its checkpoint.

    Shard listings are not used, so new shards are discovered from their first record. Late records are
    delivered and redeliveries are dropped. Undecodable records are delivered and reported.
    """
    tables = Tables(spark, data_dir)
    destination = new_shared_path(spark, "stream_changes")
    job = ContinuousReader(
        spark,
        destination,
        tables.readers,
        tables.change_records,
        typed_parser(DEFAULT_ITEM_SCHEMA),
    )
    job.replay(tables.change_records, "delivery_id")
    return job.records.read().select(
        "reader_id",
        "shard_id",
        "seq_key",
        "stream_arn",
        "event_name",
        "item_key",
        "new_item.status",
        "new_item.amount",
    )


def stream_lineage_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream records from each reader's shard lineage, adding descendants as new polls list them.

    ``added_at`` is the time of the poll that added a record's shard. Records already in the shard are delivered too.
    """
    tables = Tables(spark, data_dir)
    destination = new_shared_path(spark, "stream_lineage_read")
    job = LineageReader(spark, destination, tables.readers, tables.change_records)
    job.replay_together(_log_and_pages(tables))
    return job.records.read().select(
        "reader_id",
        "shard_id",
        "seq_key",
        "stream_arn",
        "added_at",
        "event_name",
        "key_attrs",
        "new_image",
    )


def resume_stream(
    spark: SparkSession, data_dir: str, restart_at: datetime = RESTART_AT
) -> DataFrame:
    """Stop and restart a streaming read, returning each record exactly once with the run that wrote it.

    The first run processes records that landed before ``restart_at``. The second is a new job on the same
    destination that resumes from the stored progress.
    """
    log = Tables(spark, data_dir).change_records
    destination = new_shared_path(spark, "resume_stream")
    landing = LandingFolder(spark, f"{destination}/landing", log.schema)
    is_before_restart = F.col("landed_at") < timestamp_ntz_lit(restart_at)
    for run_no, arrivals in enumerate(
        (log.where(is_before_restart), log.where(~is_before_restart)), start=1
    ):
        landing.land(arrivals)
        job = LogCopier(
            spark, destination, parser=_literal_column_parser("run_no", run_no)
        )
        job.catch_up(landing.stream())
    return job.records.read().select(*RECORD_KEY, "run_no")


def route_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every archived line, quarantining undecodable lines without failing the stream.

    The ``verdict`` is ``blank``, ``malformed``, ``bad_sequence``, ``bad_value`` or ``ok``. The result is
    read back from the records and quarantine outputs.
    """
    job = ErrorRouter(spark, new_shared_path(spark, "route_errors"))
    job.replay(Tables(spark, data_dir).archive_lines, "line_id")
    columns = ["line_id", *SHARD_KEY, "verdict"]
    return (
        job.records.read()
        .select(columns)
        .unionByName(job.quarantine.read().select(columns))
    )


def follow_new_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover shards from incoming stream descriptions and report the records read from each.

    The log is replayed alongside them, and pages from incomplete polls are included. ``at_start`` distinguishes
    shards in a stream's first poll from those discovered later.
    """
    tables = Tables(spark, data_dir)
    job = ShardFollower(spark, new_shared_path(spark, "follow_new_shards"))
    job.replay_together(_log_and_pages(tables))
    return job.known_shards()


def stream_at_most_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each shard's records at most once, in increasing sequence order.

    Intended for consumers with side effects. Redeliveries, and records that arrive after a higher sequence number
    in their shard, are reported as skipped. ``emit_no`` numbers the emitted records within each shard.
    """
    job = AtMostOnceReader(spark, new_shared_path(spark, "stream_at_most_once"))
    job.replay(Tables(spark, data_dir).change_records, "delivery_id")
    return job.records.read().select(
        *RECORD_KEY, "delivery_id", "emit_no", "event_name"
    )


def stream_parents_first(
    spark: SparkSession, data_dir: str, lateness: timedelta = LATENESS
) -> DataFrame:
    """Emit all records in parent-first order, buffering child shards until their parents finish.

    Release depends on ``lateness`` and the polls observed so far; the buffer is flushed at the end of the log.
    ``release_no`` numbers each stream's records and ``release_step`` is the step that emitted them. ``is_late`` flags
    records reported as exceeding the allowed lateness, for which ordering is not guaranteed.
    """
    tables = Tables(spark, data_dir)
    destination = new_shared_path(spark, "stream_parents_first")
    job = ParentsFirstReader(
        spark, destination, lambda: tables.stream_descriptions, lateness
    )
    job.replay(tables.change_records, "delivery_id")
    job.flush()
    released = with_item_key(job.released()).join(
        job.late.read().select(*RECORD_KEY, "is_overtaken"), RECORD_KEY, "left"
    )
    order_columns = ["stream_arn", "release_no", "release_step", "shard_id", "seq_key"]
    return released.select(
        *order_columns,
        "event_name",
        "item_key",
        "landed_at",
        F.isnotnull("is_overtaken").alias("is_late"),
    )


def stream_replica(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a typed replica that handles late and duplicate records and keeps tombstones for deleted items.

    Each item reflects the change with the highest position, regardless of arrival time.
    """
    job = LiveReplica(
        spark, new_shared_path(spark, "stream_replica"), STATUS_AND_AMOUNT_SCHEMA
    )
    job.replay(Tables(spark, data_dir).change_records, "delivery_id")
    return job.items.read().select(
        *ITEM_KEY, "seq_key", "changed_at", "is_deleted", "item.status", "item.amount"
    )


def stream_status_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running counts and amount totals per stream and item status.

    Each item is counted only under its latest status. Deleted items are excluded, and groups that become
    empty are removed.
    """
    destination = new_shared_path(spark, "stream_status_totals")
    job = LiveTotals(
        spark, destination, STATUS_AND_AMOUNT_SCHEMA, group_by="status", amount="amount"
    )
    job.replay(Tables(spark, data_dir).change_records, "delivery_id")
    return job.totals.read().withColumn(
        "total_amount", F.col("total_amount").cast("decimal(28,2)")
    )


def stream_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each stream's hourly write volume and how much of it arrived more than ten minutes late.

    Windows use event time, so a late record counts toward the hour in which its change was made.
    """
    job = ThroughputMonitor(spark, new_shared_path(spark, "stream_throughput"))
    job.replay(Tables(spark, data_dir).change_records, "delivery_id")
    return job.hours.read()


def progress_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report a streaming read's ingested volume and position per shard and hour.

    Windows use arrival time. ``n_records`` includes redeliveries, and ``n_rejected`` counts deliveries without a
    valid sequence number.
    """
    job = ProgressLog(spark, new_shared_path(spark, "progress_log"))
    job.replay(Tables(spark, data_dir).change_records, "landed_at")
    return job.progress()


def stream_reader_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each reader's latest status, position and error counts.

    Timeouts indicate an idle reader and are counted separately from errors. ``position_key`` comes from the latest
    report with a valid sequence number.
    """
    job = ReaderHealth(spark, new_shared_path(spark, "stream_reader_health"))
    job.replay(Tables(spark, data_dir).reader_statuses, "status_id")
    return job.health()


def _log_and_pages(tables: Tables) -> dict[str, DataFrame]:
    return {
        "delivery_id": tables.change_records,
        "observed_at": listing_pages(tables.stream_descriptions),
    }


def _literal_column_parser(name: str, value: int) -> Parser:
    return lambda records: records.withColumn(name, F.lit(value))
