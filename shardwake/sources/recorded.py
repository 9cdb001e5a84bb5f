"""A stream service that replays recorded API responses."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shardwake.functions.sequence import seq_key
from shardwake.operators.chains import traverse_chains
from shardwake.operators.records import SHARD_KEY, first_per_key
from shardwake.plans.checkpoints import LATEST, NUMBERED_KINDS, is_kind
from shardwake.sources.tables import Tables


@dataclass(frozen=True)
class RecordedService:
    """A ``StreamService`` backed by tables of recorded API calls.

    Retries are simulated by taking the next recorded call for the same iterator, so each iterator resolves to its
    first successful call. Pages are looked up with joins, which distributes even one long pull across many tasks.

    With ``by_position``, an open request only matches a pull with the same iterator type and sequence number or,
    for ``latest``, one opened at the request's ``observed_at``. Otherwise it matches any pull of the shard.
    """

    calls: DataFrame
    openings: DataFrame
    descriptions: DataFrame
    by_position: bool = False

    @classmethod
    def of(cls, tables: Tables) -> RecordedService:
        """Create a service from the recorded calls in a data folder."""
        return cls(tables.record_pages, tables.shard_pulls, tables.stream_descriptions)

    @classmethod
    def of_tail(cls, tables: Tables) -> RecordedService:
        """Create a service from a data folder's ``tail_`` tables, matching requests by position."""
        return cls(
            tables.tail_pages, tables.tail_pulls, tables.tail_polls, by_position=True
        )

    def describe(self, streams: DataFrame) -> DataFrame:
        pages = streams.select("stream_arn").join(
            self.descriptions, "stream_arn", "left"
        )
        return pages.withColumn(
            "error_text", F.when(F.col("observed_at").isNull(), "stream not found")
        )

    def open(self, requests: DataFrame) -> DataFrame:
        has_failed = F.col("first_iterator").isNull()
        key = [*SHARD_KEY, "position"]
        recorded = self.openings.withColumn("position", self._position("opened_at"))
        deduped = first_per_key(recorded, key, F.struct(has_failed, "pull_id"))
        responses = deduped.select(
            *key,
            "first_iterator",
            F.when(has_failed, "could not be opened").alias("error_text"),
        )
        keyed_requests = requests.select(
            "pull_id", *SHARD_KEY, self._position("observed_at").alias("position")
        )
        return keyed_requests.join(responses, key, "left").drop(*key)

    def follow(self, pulls: DataFrame, max_pages: int | None = None) -> DataFrame:
        successes_first = F.struct(F.col("error_text").isNotNull(), "call_id")
        responses = first_per_key(
            self.calls,
            ["shard_iterator"],
            successes_first,
            n_failed_calls=F.count("error_text"),
        )
        responses = responses.withColumn("is_answered", F.col("error_text").isNull())
        start_nodes = (
            pulls.select("pull_id", "first_iterator").dropna().toDF("origin", "node")
        )
        edges = (
            responses.where("is_answered")
            .select("shard_iterator", "next_iterator")
            .toDF("node", "next")
        )

        visited = traverse_chains(start_nodes, edges)
        join_cond = F.col("node") == F.col("shard_iterator")
        if max_pages is not None:
            visited = visited.where(F.col("step") <= max_pages)
            join_cond = join_cond & (F.col("step") < max_pages)
        is_answered = F.col("is_answered").eqNullSafe(True)
        return visited.join(responses, join_cond, "left").select(
            F.col("origin").alias("pull_id"),
            (F.col("step") + 1).alias("page_no"),
            F.col("node").alias("iterator"),
            is_answered.alias("is_answered"),
            F.when(is_answered, F.col("next_iterator")).alias("next_iterator"),
            F.coalesce("n_failed_calls", F.lit(0)).alias("n_failed_calls"),
            "error_text",
            "fetched_at",
            F.when(is_answered, F.col("records")).alias("records"),
        )

    def _position(self, time_col: str) -> Column:
        if not self.by_position:
            return F.lit("")
        start_key = F.when(
            is_kind(*NUMBERED_KINDS), seq_key(F.col("initial_sequence_number"))
        )
        return F.struct(
            "iterator_type",
            start_key.alias("key"),
            F.when(is_kind(LATEST), F.col(time_col)).alias("time"),
        )
