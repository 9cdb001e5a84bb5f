"""Per-reader status reports for ``ServiceTail``, in the schema that the status report jobs consume."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shardwake import statuses
from shardwake.functions.sequence import to_sequence_number, seq_key
from shardwake.functions.times import timestamp_ntz_lit, utc_now


def reader_states(
    readers: DataFrame,
    cursors: DataFrame,
    delivered: DataFrame,
    prev_reports: DataFrame | None,
) -> DataFrame:
    """Return each reader's position, shards and idle refresh count after a poll, building on ``prev_reports``."""

    def collect_shard_ids(flag_column: str) -> Column:
        return F.sort_array(
            F.collect_list(F.when(F.col(flag_column), F.col("shard_id")))
        )

    combined = readers.select(
        "reader_id",
        "stream_arn",
        F.col("checkpoint_key").alias("seq_key"),
        F.lit(0).alias("idle"),
    )
    inputs = [
        cursors.drop("stream_arn"),
        delivered.select("reader_id", "seq_key", "delivery_no"),
    ]
    if prev_reports is not None:
        position = seq_key(F.col("sequence_number")).alias("seq_key")
        inputs.append(
            prev_reports.select(
                "reader_id", position, F.col("idle_refreshes").alias("idle")
            )
        )
    for df in inputs:
        combined = combined.unionByName(df, allowMissingColumns=True)
    return combined.groupBy("reader_id").agg(
        F.max("stream_arn").alias("stream_arn"),
        to_sequence_number(F.max("seq_key")).alias("sequence_number"),
        collect_shard_ids("is_pending").alias("pending_shard_ids"),
        collect_shard_ids("is_processed").alias("processed_shard_ids"),
        F.when(F.count("delivery_no") > 0, 0)
        .otherwise(F.max("idle") + 1)
        .alias("idle_refreshes"),
        F.count("delivery_no").alias("n_records"),
    )


def poll_reports(
    states: DataFrame, descriptions: DataFrame, failures: DataFrame, is_first_poll: bool
) -> DataFrame:
    """Build each reader's refresh report, plus one read report per failed shard (or a single one if none failed)."""
    refresh_errors = descriptions.groupBy("stream_arn").agg(
        F.max("error_text").alias("error_text")
    )
    refresh_states = states.join(refresh_errors, "stream_arn", "left").withColumn(
        "shard_id", F.lit(None).cast("string")
    )
    refresh_reports = _with_report_metadata(
        refresh_states,
        F.lit(statuses.START if is_first_poll else statuses.UPDATE_STREAM_DESCRIPTION),
    )
    error_or_timeout = F.coalesce(
        "error_text", F.when(F.col("n_records") == 0, statuses.TIMEOUT)
    )
    read_states = states.join(failures, "reader_id", "left").withColumn(
        "error_text", error_or_timeout
    )
    return refresh_reports.unionByName(
        _with_report_metadata(read_states, F.lit(statuses.READ_IN))
    )


def final_reports(last_poll_reports: DataFrame, was_stopped: bool) -> DataFrame:
    """Build each reader's final report. A reader is ``exhausted`` only if it was not stopped and has no pending shards."""
    is_unfinished = F.lit(not was_stopped) & (
        (F.size("pending_shard_ids") > 0) | F.isnotnull("error_text")
    )
    states = last_poll_reports.where(F.col("status") != statuses.READ_IN)
    error = F.when(is_unfinished, statuses.UNFINISHED)
    states = states.withColumns(
        {"error_text": error, "n_records": F.lit(0).cast("bigint")}
    )
    is_exhausted = F.lit(not was_stopped) & F.isnull("error_text")
    return _with_report_metadata(
        states,
        F.when(is_exhausted, statuses.EXHAUSTED).otherwise(statuses.SHUTTING_DOWN),
    )


def invalid_reader_reports(rejected_readers: DataFrame) -> DataFrame:
    """Build status reports for invalid readers, each with a timestamp and an ID."""
    return _with_report_metadata(
        rejected_readers.withColumn("shard_id", F.lit(None).cast("string")),
        F.col("status"),
    )


def _with_report_metadata(reports: DataFrame, status: Column) -> DataFrame:
    timestamped = reports.withColumns(
        {"status": status, "reported_at": timestamp_ntz_lit(utc_now())}
    )
    return timestamped.withColumn(
        "status_id", F.xxhash64("reader_id", "reported_at", "status", "shard_id")
    )
