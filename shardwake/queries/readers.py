"""Reader queries: checkpoint validation, shard selection, and progress tracking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardwake.jobs.positions import store_positions
from shardwake.operators.descriptions import listed_shards
from shardwake.operators.reports import split_into_runs
from shardwake.plans import progress, selection
from shardwake.plans.checkpoints import (
    NUMBERED_KINDS,
    validate_readers,
    rejection_reports,
    valid_readers,
)
from shardwake.session import new_shared_path
from shardwake.sinks.tables import publish
from shardwake.sources.tables import Tables


def validate_checkpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each reader's checkpoint and fill in its default options.

    The verdict is ``ok``, ``unknown_kind``, ``missing_number``, ``bad_number`` or ``unknown_stream``. Each
    rejection is also written as a ``before-start`` report.
    """
    tables = Tables(spark, data_dir)
    validated = validate_readers(tables.readers, tables.stream_descriptions)
    publish(rejection_reports(validated), new_shared_path(spark, "rejected_readers"))
    return validated.drop("stream_arn")


def locate_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the shard whose range contains each reader's sequence number.

    Parallel shards have overlapping ranges, so ``n_holding`` counts the matching shards and the first one
    listed is returned. A sequence number in a gap between ranges matches no shard.
    """
    tables = Tables(spark, data_dir)
    sequence_readers = valid_readers(tables.readers, *NUMBERED_KINDS)
    located = selection.locate_checkpoints(
        sequence_readers, listed_shards(tables.stream_descriptions)
    )
    return located.select(
        "reader_id",
        "checkpoint_key",
        F.col("anchor_shard_id").alias("shard_id"),
        "n_holding",
    )


def select_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the shards each reader needs, in read order, for both the lineage and stream scopes.

    The two scopes differ only for sequence number checkpoints; see ``plans.selection``.
    """
    tables = Tables(spark, data_dir)
    return selection.reading_orders(
        valid_readers(tables.readers), listed_shards(tables.stream_descriptions)
    )


def new_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shards each reader needs after a refresh but has neither queued nor processed.

    A reader's queues and position come from its latest status report that includes any. ``queue_order`` sorts
    the new shards with parents before children.
    """
    tables = Tables(spark, data_dir)
    shards = listed_shards(tables.stream_descriptions)
    return selection.unqueued_shards(
        valid_readers(tables.readers), tables.reader_statuses, shards
    )


def last_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Advance each reader's saved position per shard to the last record delivered to it.

    ``saved_key`` is the previous position and ``position_key`` is the new one; positions never move backwards.
    The new positions are merged into a table.
    """
    tables = Tables(spark, data_dir)
    destination = new_shared_path(spark, "last_position")
    return store_positions(
        tables.change_records, tables.readers, tables.saved_positions, destination
    )


def shard_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each reader's shards as pending or processed, and flag those that are ready to read.

    A shard is processed once it is closed and has no unread records. A pending shard is ready when none of its
    ancestors are pending for that reader.
    """
    tables = Tables(spark, data_dir)
    return progress.shard_states(
        tables.change_records,
        tables.stream_descriptions,
        tables.readers,
        tables.saved_positions,
    )


def reader_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each reader's lag, including how much of its backlog has expired from the service.

    Reports the backlog's record count, shard count, bytes and oldest change. ``n_expired`` counts unread records
    in trimmed shards, which are now available only in the landed change log.
    """
    tables = Tables(spark, data_dir)
    return progress.lag_by_reader(
        tables.change_records,
        tables.stream_descriptions,
        tables.readers,
        tables.saved_positions,
    )


def checkpoint_scope_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records a reader would miss by following only its checkpoint's lineage.

    ``n_stream`` and ``n_lineage`` are the record counts for the two scopes, and ``first_missed_key`` identifies
    the first missed record.
    """
    tables = Tables(spark, data_dir)
    return progress.scope_loss(
        tables.change_records, tables.stream_descriptions, tables.readers
    )


def reader_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize reader status reports into runs and summarize each run's activity and outcome.

    A run whose last report is not a terminal status is ``unfinished``. Timeouts and errors are counted separately.
    """
    return split_into_runs(Tables(spark, data_dir).reader_statuses)
