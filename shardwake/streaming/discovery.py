"""Discovery of new shards while a stream is being read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardwake.operators.descriptions import (
    LISTING_ORDER,
    POLL_KEY,
    listing_pages,
    shard_entries,
)
from shardwake.operators.records import SHARD_KEY, first_per_key
from shardwake.session import run_concurrently, prepare_lookup
from shardwake.sinks.tables import Journal, KeyedTable
from shardwake.streaming.job import (
    RecordJob,
    filter_valid_records,
    filter_rejected_deliveries,
)
from shardwake.streaming.memory import IndexedBatchStore


class ShardFollower(RecordJob):
    """Reads a ``with_pages`` stream and registers each shard the first time a description page lists it.

    Records from known shards are written to ``records`` exactly once, in arrival order. Records from unknown shards
    are buffered in ``inbox``, and only the buffered batches that contain a newly discovered shard are reread.
    """

    takes_other_rows = True

    def __init__(self, spark: SparkSession, destination: str) -> None:
        super().__init__(spark, destination)
        self.shards = Journal(spark, f"{destination}/shards")
        self.records = Journal(spark, f"{destination}/records")
        self.quarantine = Journal(spark, f"{destination}/quarantine")
        self.inbox = IndexedBatchStore(
            spark, f"{destination}/inbox", SHARD_KEY, "seq_key"
        )
        self._counts = KeyedTable(spark, f"{destination}/counts", _add_up)
        self._first_polls = KeyedTable(
            spark, f"{destination}/first_polls", _earliest_polls
        )

    def process(self, df: DataFrame, batch_id: int) -> None:
        records = filter_valid_records(df)
        new_shards = self.shards.write(
            self._new_shards(listing_pages(df), batch_id), batch_id
        ).select(SHARD_KEY)
        known = (
            new_shards.unionByName(self._counts.parts(batch_id - 1).select(SHARD_KEY))
            if batch_id > 0
            else new_shards
        )
        unknown = prepare_lookup(
            records.select(SHARD_KEY).distinct().join(known, SHARD_KEY, "left_anti")
        )
        run_concurrently(
            self.spark,
            lambda: self._deliver(
                records.join(unknown, SHARD_KEY, "left_anti"), new_shards, batch_id
            ),
            lambda: self.inbox.keep(
                records.join(unknown, SHARD_KEY, "left_semi"), batch_id
            ),
            lambda: self.quarantine.write(filter_rejected_deliveries(df), batch_id),
        )

    def known_shards(self) -> DataFrame:
        """Return every shard discovered so far, with its delivered record count."""
        return self.shards.read().join(self._counts.read(), SHARD_KEY)

    def _deliver(
        self, records: DataFrame, new_shards: DataFrame, batch_id: int
    ) -> None:
        backlog = self.inbox.recall(
            new_shards.withColumn("first_key", F.lit("")), batch_id
        )
        delivered = self.records.write(
            records if backlog is None else records.unionByName(backlog), batch_id
        )
        counts = delivered.select(*SHARD_KEY, F.lit(1).alias("n_records")).union(
            new_shards.withColumn("n_records", F.lit(0))
        )
        self._counts.upsert(counts, batch_id)

    def _new_shards(self, pages: DataFrame, batch_id: int) -> DataFrame:
        self._first_polls.upsert(pages.select(POLL_KEY), batch_id)
        first_polls = self._first_polls.read(batch_id).withColumnRenamed(
            "observed_at", "first_poll_at"
        )
        discovered = first_per_key(
            shard_entries(pages), SHARD_KEY, F.struct("observed_at", *LISTING_ORDER)
        )
        if batch_id > 0:
            discovered = discovered.join(
                self._counts.parts(batch_id - 1), SHARD_KEY, "left_anti"
            )
        return discovered.join(first_polls, "stream_arn").select(
            *SHARD_KEY,
            F.col("observed_at").alias("discovered_at"),
            "parent_shard_id",
            (F.col("observed_at") == F.col("first_poll_at")).alias("at_start"),
        )


def _add_up(counts: DataFrame) -> DataFrame:
    return counts.groupBy(SHARD_KEY).agg(F.sum("n_records").alias("n_records"))


def _earliest_polls(polls: DataFrame) -> DataFrame:
    return polls.groupBy("stream_arn").agg(F.min("observed_at").alias("observed_at"))
