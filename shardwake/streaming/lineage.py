"""Continuous reads restricted to each reader's shard lineage."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardwake.functions.times import timestamp_ntz_lit
from shardwake.operators.descriptions import (
    POLL_KEY,
    latest_complete_polls,
    listing_pages,
)
from shardwake.operators.lineage import SUBTREE_BOUNDS, with_marked_ancestor
from shardwake.operators.ordered import lead_struct, with_running_aggregates
from shardwake.operators.parsers import Parser, plain_parser
from shardwake.operators.records import SHARD_KEY
from shardwake.plans.checkpoints import UNKNOWN_STREAM, rejection_reports
from shardwake.plans.selection import READER_SHARD_KEY, membership_in_polls
from shardwake.session import run_concurrently, materialize, materialize_with_metric
from shardwake.sinks.tables import KeyedTable, Table
from shardwake.streaming.job import Consumer
from shardwake.streaming.memory import IndexedBatchStore
from shardwake.streaming.readers import ContinuousReader, RecordsAndCursors

ADDED_SHARDS_SCHEMA = (
    "reader_id bigint, stream_arn string, shard_id string, added_at timestamp_ntz"
)


class LineageReader(ContinuousReader):
    """A ``ContinuousReader`` over a ``with_pages`` stream that restricts each reader to the shards in its lineage.

    A reader processes its stream's complete polls, starting from the latest one at or before its start time, or the
    earliest if there is none. Each poll adds to ``shards`` those selected by the ``lineage`` scope, plus any listed
    descendants of a previously added shard, even a trimmed one. Shards are never removed, and records that arrive
    before their shard is added are buffered and delivered once it is.

    A reader's initial poll is only known once a later page arrives or a backfill ends, so the reader waits until
    then. Readers whose stream has no complete poll yet are listed in ``undescribed``.
    """

    takes_other_rows = True

    def __init__(
        self,
        spark: SparkSession,
        destination: str,
        readers: DataFrame,
        history: DataFrame,
        parser: Parser = plain_parser,
        consumer: Consumer | None = None,
    ) -> None:
        super().__init__(spark, destination, readers, history, parser, consumer)
        self.shards = KeyedTable(spark, f"{destination}/shards", _earliest_additions)
        self.undescribed = Table(spark, f"{destination}/undescribed")
        self._pages = KeyedTable(spark, f"{destination}/pages", _drop_outdated_pages)
        self._inbox = IndexedBatchStore(
            spark, f"{destination}/inbox", SHARD_KEY, "seq_key"
        )

    def _offers(
        self, df: DataFrame, records: DataFrame, batch_id: int
    ) -> list[RecordsAndCursors]:
        new_pages = listing_pages(df)
        pages = new_pages.withColumn("is_new", F.lit(True))
        if batch_id > 0:
            pages = materialize(
                pages.unionByName(
                    self._pages.read(batch_id - 1).withColumn("is_new", F.lit(False))
                )
            )
        known = (
            self.shards.read(batch_id - 1)
            if batch_id > 0
            else self.spark.createDataFrame([], ADDED_SHARDS_SCHEMA)
        )
        unmatched_readers = self._readers.join(
            latest_complete_polls(pages), "stream_arn", "left_anti"
        )
        rejections = rejection_reports(
            unmatched_readers.withColumn("verdict", F.lit(UNKNOWN_STREAM))
        )
        added, *_ = run_concurrently(
            self.spark,
            lambda: _find_new_shards(
                membership_in_polls(self._polls_due(pages, batch_id), pages), known
            ),
            lambda: self._pages.upsert(new_pages, batch_id),
            lambda: self._inbox.keep(records, batch_id),
            lambda: self.undescribed.write(rejections, batch_id),
        )
        self.shards.upsert(added, batch_id)

        def build_cursors(shards: DataFrame) -> DataFrame:
            return self._cursors(
                shards.join(self._readers.drop("stream_arn"), "reader_id"), "added_at"
            )

        active = known.unionByName(added).join(
            records.select(SHARD_KEY).distinct(), SHARD_KEY, "left_semi"
        )
        backlog = self._inbox.recall(
            added.select(*SHARD_KEY, F.lit("").alias("first_key")).distinct(), batch_id
        )
        return [
            (records, build_cursors(active)),
            *([] if backlog is None else [(backlog, build_cursors(added))]),
        ]

    def _polls_due(self, pages: DataFrame, batch_id: int) -> DataFrame:
        """Return each reader with the ``observed_at`` of every poll it should process in this batch."""
        observed_at = F.col("observed_at")
        started_at = F.col("started_at")
        max_timestamps = pages.agg(
            F.max(F.when(~F.col("is_new"), observed_at)), F.max(observed_at)
        ).first()
        previous_max_ts, current_max_ts = (
            timestamp_ntz_lit(ts or datetime.min) for ts in max_timestamps
        )
        polls = pages.groupBy(POLL_KEY).agg(
            F.bool_or(F.isnull("last_evaluated_shard_id")).alias("is_complete"),
            F.bool_or("is_new").alias("is_new"),
        )
        polls = with_running_aggregates(
            polls.where("is_complete"),
            ["stream_arn"],
            ["observed_at"],
            next_poll=lead_struct("observed_at"),
        )
        has_started = (started_at < current_max_ts) | F.lit(
            self._ends_backfill(batch_id)
        )
        is_outdated = (F.col("next_poll.observed_at") <= started_at).eqNullSafe(True)
        is_due = (
            has_started
            & ~is_outdated
            & (F.col("is_new") | (started_at >= previous_max_ts))
        )
        return materialize(
            self._readers.join(polls, "stream_arn")
            .where(is_due)
            .select(*self._readers.columns, observed_at)
        )


def _find_new_shards(membership: DataFrame, known: DataFrame) -> DataFrame:
    """Return the shards that the polls add to ``known``. Each iteration extends the lineage by at least one poll."""
    lineage_cols = ["observed_at", "parent_shard_id", *SUBTREE_BOUNDS]
    listed = materialize(
        membership.select("reader_id", *SHARD_KEY, *lineage_cols, "in_lineage")
    )
    is_child = F.col("added_at") < F.col("observed_at")
    selected = listed.where("in_lineage")
    n_previous = None
    while True:
        candidates = selected.select(
            "reader_id", *SHARD_KEY, F.col("observed_at").alias("added_at")
        )
        candidates, n_candidates = materialize_with_metric(candidates, F.count("*"))
        if n_candidates == n_previous:
            return materialize(
                _earliest_additions(candidates).join(
                    known, READER_SHARD_KEY, "left_anti"
                )
            )
        parents = _earliest_additions(known.unionByName(candidates)).withColumnRenamed(
            "shard_id", "parent_shard_id"
        )
        joined = listed.join(
            parents.drop("stream_arn"), ["reader_id", "parent_shard_id"], "left"
        )
        flagged = with_marked_ancestor(
            joined, ["reader_id", "observed_at"], is_child, "is_below"
        )
        selected = flagged.where(F.col("in_lineage") | is_child | F.col("is_below"))
        n_previous = n_candidates


def _earliest_additions(added: DataFrame) -> DataFrame:
    return added.groupBy("reader_id", *SHARD_KEY).agg(
        F.min("added_at").alias("added_at")
    )


def _drop_outdated_pages(pages: DataFrame) -> DataFrame:
    latest_polls = latest_complete_polls(pages).withColumnRenamed(
        "observed_at", "current_at"
    )
    is_outdated = (F.col("observed_at") < F.col("current_at")).eqNullSafe(True)
    return (
        pages.join(latest_polls, "stream_arn", "left")
        .where(~is_outdated)
        .drop("current_at")
    )
