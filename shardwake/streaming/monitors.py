"""Streaming jobs that maintain monitoring tables for streams and their readers."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shardwake.functions.times import floor_hours
from shardwake.operators.records import INSERT, MODIFY, REMOVE, SHARD_KEY, with_seq_key
from shardwake.operators.reports import combine_summaries, with_summary_columns
from shardwake.sinks.tables import KeyedTable
from shardwake.streaming.job import (
    DELIVERY_COLUMNS,
    DeduplicatingJob,
    RecordJob,
    filter_valid_records,
)


class ProgressLog(DeduplicatingJob):
    """Counts deliveries per shard and arrival hour, and tracks the highest sequence key seen."""

    columns = (*DELIVERY_COLUMNS, "landed_at")
    row_id = "delivery_id"

    def __init__(self, spark: SparkSession, destination: str) -> None:
        super().__init__(spark, destination)
        self._hours = KeyedTable(spark, f"{destination}/progress", self._add_up)

    def process(self, rows: DataFrame, batch_id: int) -> None:
        seq_key = F.col("seq_key")
        delivery_metrics = with_seq_key(rows).select(
            *SHARD_KEY,
            floor_hours(F.col("landed_at")).alias("hour_start"),
            seq_key.isNotNull().cast("bigint").alias("n_records"),
            seq_key.isNull().cast("bigint").alias("n_rejected"),
            seq_key.alias("last_seq_key"),
        )
        self._hours.upsert(delivery_metrics, batch_id)

    def progress(self) -> DataFrame:
        """Return one row per shard and hour. ``last_seq_key`` is a running maximum, so it never decreases."""
        # The window covers only one row per shard and hour, regardless of the shard's record count.
        running_window = Window.partitionBy(*SHARD_KEY).orderBy("hour_start")
        return self._hours.read().withColumn(
            "last_seq_key", F.max("last_seq_key").over(running_window)
        )

    @staticmethod
    def _add_up(hourly_metrics: DataFrame) -> DataFrame:
        counts = (F.sum(name).alias(name) for name in ("n_records", "n_rejected"))
        return hourly_metrics.groupBy(*SHARD_KEY, "hour_start").agg(
            *counts, F.max("last_seq_key").alias("last_seq_key")
        )


class ThroughputMonitor(RecordJob):
    """Maintains ``hours``: record counts by event type, total bytes and late arrivals per stream and event-time hour."""

    KEY = ("stream_arn", "hour_start")
    columns = (*DELIVERY_COLUMNS, "event_name", "size_bytes", "changed_at", "landed_at")

    def __init__(
        self,
        spark: SparkSession,
        destination: str,
        late_threshold: timedelta = timedelta(minutes=10),
    ) -> None:
        super().__init__(spark, destination)
        self.hours = KeyedTable(spark, f"{destination}/hours", self._add_up)
        self._late_after = late_threshold

    def process(self, rows: DataFrame, batch_id: int) -> None:
        event_name = F.col("event_name")
        changed_at = F.col("changed_at")
        metrics = {
            "n_records": F.lit(1),
            "n_inserts": event_name == INSERT,
            "n_modifies": event_name == MODIFY,
            "n_removes": event_name == REMOVE,
            "total_bytes": F.col("size_bytes"),
            "n_late": F.col("landed_at") - changed_at > self._late_after,
        }
        metric_columns = (
            F.coalesce(value.cast("bigint"), F.lit(0)).alias(name)
            for name, value in metrics.items()
        )
        records = filter_valid_records(rows).where(changed_at.isNotNull())
        self.hours.upsert(
            records.select(
                "stream_arn",
                floor_hours(changed_at).alias("hour_start"),
                *metric_columns,
            ),
            batch_id,
        )

    def _add_up(self, hourly_metrics: DataFrame) -> DataFrame:
        sums = (
            F.sum(name).alias(name)
            for name in hourly_metrics.columns
            if name not in self.KEY
        )
        return hourly_metrics.groupBy(*self.KEY).agg(*sums)


class ReaderHealth(DeduplicatingJob):
    """Tracks each reader's latest status, position and error counts. Status reports may arrive out of order."""

    row_id = "status_id"

    def __init__(self, spark: SparkSession, destination: str) -> None:
        super().__init__(spark, destination)
        self._readers = KeyedTable(spark, f"{destination}/readers", combine_summaries)

    def process(self, rows: DataFrame, batch_id: int) -> None:
        self._readers.upsert(combine_summaries(with_summary_columns(rows)), batch_id)

    def health(self) -> DataFrame:
        """Return one health summary row per reader."""
        latest_columns = (
            f"latest.{name}"
            for name in (
                "status",
                "error_text",
                "reported_at",
                "idle_refreshes",
                "n_pending",
            )
        )
        position = F.col("position.seq_key").alias("position_key")
        return self._readers.read().select(
            "reader_id", *latest_columns, position, "n_timeouts", "n_errors"
        )
