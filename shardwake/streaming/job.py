"""Base classes for streaming jobs: query lifecycle, status reporting and input deduplication."""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce
from itertools import zip_longest
from typing import Any

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shardwake import statuses
from shardwake.defaults import DEFAULT_TIMEOUT_MS
from shardwake.functions.sequence import seq_key
from shardwake.operators.descriptions import LISTING_COLUMNS, listing_pages
from shardwake.operators.records import (
    SHARD_KEY,
    first_per_key,
    invalid_deliveries,
    with_seq_key,
)
from shardwake.session import (
    BATCH_ROWS,
    SHUFFLE_PARTITIONS,
    run_concurrently,
    fixed_parallelism,
    prepare_lookup,
    settings,
    get_size_limit,
)
from shardwake.sinks.tables import Table
from shardwake.sources.landing import compute_split_bounds, split_at_bounds
from shardwake.streaming.backfill import Backfill
from shardwake.streaming.memory import IndexedBatchStore
from shardwake.streaming.status_log import RunListener, StatusLog

DELIVERY_COLUMNS = ("delivery_id", *SHARD_KEY, "sequence_number")
DEDUP_KEY = ["_scope", "_key"]
# IDs increase monotonically, so a block of about a million behaves like a shard: written for a while, then closed.
ID_BLOCK_BITS = 20

# Callback invoked with a batch's records and ID after they are written. A batch may be redelivered after a failure.
Consumer = Callable[[DataFrame, int], None]


class StreamJob(ABC):
    """A streaming query that resumes from its checkpoint when restarted with the same destination.

    Spark may retry a batch after a failure. To stay idempotent, ``process`` versions its writes by ``batch_id`` and
    reads state only as of the previous batch. Spark cannot prune columns based on what ``process`` uses, so a job
    that needs only a subset lists them in ``columns``.
    """

    columns: Sequence[str] = ("*",)

    def __init__(self, spark: SparkSession, destination: str) -> None:
        self.spark = spark
        self.destination = destination
        self.statuses = StatusLog(spark, f"{destination}/statuses")
        self._running: tuple[StreamingQuery, RunListener] | None = None
        self._backfill: Backfill | None = None
        self._is_stopping = False
        self._n_batches = self._n_batches_at_launch = 0
        self._idle_after: int | None = None

    @abstractmethod
    def process(self, df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch."""

    def start(
        self, source: DataFrame, interval_ms: int = DEFAULT_TIMEOUT_MS
    ) -> StreamingQuery:
        """Run the query in the background, triggering every ``interval_ms``, until ``stop`` is called."""
        with settings(
            self.spark,
            {"spark.sql.streaming.noDataProgressEventInterval": f"{interval_ms}ms"},
        ):
            query = self._launch(source, processingTime=f"{interval_ms} milliseconds")
        listener = RunListener(query.runId, self._report_idle, self._report_failure)
        self.spark.streams.addListener(listener)
        self._running = query, listener
        return query

    def stop(self) -> None:
        """Stop the query launched by ``start``. An interrupted batch is reprocessed on restart."""
        if self._running:
            (query, listener), self._running, self._is_stopping = (
                self._running,
                None,
                True,
            )
            query.stop()
            self.spark.streams.removeListener(listener)
            self.statuses.report(statuses.SHUTTING_DOWN)

    def catch_up(self, source: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self._drain(
            self._launch(source, availableNow=True), StreamingQuery.awaitTermination
        )

    def replay(self, table: DataFrame, order: str, n_batches: int = 3) -> None:
        """Backfill from a stored table, split into consecutive ranges of the ``order`` column.

        Uses ``n_batches`` splits, or more if needed to limit each to about ``spark.shardwake.batchRows`` rows. Each
        destination supports only one backfill. Calling this again resumes an interrupted one.
        """
        self.replay_together({order: table.select(*self.columns)}, n_batches)

    def replay_together(
        self, tables: Mapping[str, DataFrame], n_batches: int = 3
    ) -> None:
        """Replay several tables, keyed by their order columns. Each batch contains the next split of every table."""
        n_rows = sum(table.count() for table in tables.values())
        n_batches = max(
            n_batches, math.ceil(n_rows / get_size_limit(self.spark, BATCH_ROWS))
        )
        splits = [
            split_at_bounds(
                table,
                self._fix(
                    f"bounds/{order}", compute_split_bounds(table, order, n_batches)
                ),
            )
            for order, table in tables.items()
        ]
        union = partial(DataFrame.unionByName, allowMissingColumns=True)
        empty_df = reduce(union, tables.values()).limit(0)
        batches = [
            reduce(union, (df for df in dfs if df is not None), empty_df)
            for dfs in zip_longest(*splits)
        ]
        self._backfill = Backfill(f"{self.destination}/landing", batches)
        query = self._launch(self._backfill.stream(), processingTime="0 seconds")
        self._drain(query, StreamingQuery.processAllAvailable)

    def _ends_backfill(self, batch_id: int) -> bool:
        return self._backfill is not None and batch_id == len(self._backfill.parts) - 1

    def _drain(
        self, query: StreamingQuery, wait: Callable[[StreamingQuery], Any]
    ) -> None:
        try:
            wait(query)
        except StreamingQueryException as error:
            self._report_failure(str(error))
            raise
        finally:
            query.stop()
        if self._n_batches == self._n_batches_at_launch:
            self._report_idle()
        self.statuses.report(statuses.EXHAUSTED)

    def _fix(self, name: str, df: DataFrame) -> DataFrame:
        """Snapshot ``df`` the first time the destination is used, and return that snapshot on every call."""
        return Table(self.spark, f"{self.destination}/{name}").write(df, number=0)

    def _select(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Select the rows of a batch to pass to ``process``."""
        return batch

    def _side_steps(self, batch: DataFrame, batch_id: int) -> list[Callable[[], Any]]:
        """Return tasks that prepare for later batches and can run concurrently with this one."""
        return (
            []
            if self._backfill is None
            else [lambda: self._backfill.land(batch_id + 1)]
        )

    def _launch(self, source: DataFrame, **trigger: Any) -> StreamingQuery:
        self._n_batches_at_launch, self._is_stopping = self._n_batches, False
        self.statuses.report(statuses.START)
        try:
            writer = source.select(*self.columns).writeStream.foreachBatch(
                self._run_batch
            )
            with settings(
                self.spark, {SHUFFLE_PARTITIONS: str(fixed_parallelism(self.spark))}
            ):
                return writer.trigger(**trigger).start(
                    checkpointLocation=f"{self.destination}/checkpoint"
                )
        except Exception as error:
            self.statuses.report(statuses.BEFORE_START, str(error))
            raise

    def _run_batch(self, batch: DataFrame, batch_id: int) -> None:
        def process_batch() -> int:
            df = self._select(batch, batch_id).persist()
            try:
                n_rows = df.count()
                self.process(df, batch_id)
                return n_rows
            finally:
                df.unpersist()

        # Streaming queries may disable adaptive query execution, but batch processing needs it for skewed joins.
        with settings(batch.sparkSession, {"spark.sql.adaptive.enabled": "true"}):
            try:
                n_rows, *_ = run_concurrently(
                    self.spark, process_batch, *self._side_steps(batch, batch_id)
                )
            except Exception as error:
                self.statuses.report(statuses.READ_IN, str(error), batch_id=batch_id)
                raise
        self._n_batches += 1
        self.statuses.report(statuses.READ_IN, batch_id=batch_id, n_rows=n_rows)

    def _report_failure(self, error_text: str) -> None:
        self.statuses.report(statuses.SHUTTING_DOWN, error_text)

    def _report_idle(self) -> None:
        """Report an idle status once per idle period."""
        if self._idle_after != self._n_batches:
            self._idle_after = self._n_batches
            self.statuses.report(statuses.READ_IN, statuses.TIMEOUT)


class DeduplicatingJob(StreamJob):
    """A job that deduplicates its input by ``identity`` across all batches, keeping the row with the lowest ``row_id``.

    Duplicates can arrive arbitrarily late, so there is no watermark. There is no per-row state entry either: an
    identity is a key within a scope, and the state holds each scope's high-water marks. Keys above those marks are
    new and need no lookup. Other keys are looked up only in the batches whose high-water mark reaches them.
    """

    row_id: str
    # Whether the stream also has rows with a null ``row_id``, which are passed through to ``process`` unchanged.
    takes_other_rows = False

    def __init__(self, spark: SparkSession, destination: str) -> None:
        super().__init__(spark, destination)
        self.seen = IndexedBatchStore(spark, f"{destination}/seen", ["_scope"], "_key")

    def identity(self) -> tuple[Column, Column]:
        """Return the scope and key expressions used for deduplication."""
        return F.shiftright(self.row_id, ID_BLOCK_BITS), F.col(self.row_id)

    def _identified(self, batch: DataFrame) -> DataFrame:
        return batch.dropna(subset=self.row_id).withColumns(
            dict(zip(DEDUP_KEY, self.identity(), strict=True))
        )

    def _side_steps(self, batch: DataFrame, batch_id: int) -> list[Callable[[], Any]]:
        keys = self._identified(batch).select(DEDUP_KEY)
        return [
            *super()._side_steps(batch, batch_id),
            lambda: self.seen.keep(keys, batch_id),
        ]

    def _select(self, batch: DataFrame, batch_id: int) -> DataFrame:
        keyed = self._identified(batch)
        seen = self.seen.recall(
            keyed.groupBy("_scope").agg(F.min("_key").alias("first_key")), batch_id
        )
        unseen = (
            keyed
            if seen is None
            else keyed.join(prepare_lookup(seen), DEDUP_KEY, "left_anti")
        )
        deduped = self._firsts(unseen).select(batch.columns)
        return (
            deduped.unionByName(batch.where(F.isnull(self.row_id)))
            if self.takes_other_rows
            else deduped
        )

    def _firsts(self, df: DataFrame) -> DataFrame:
        """Return the first row per deduplication key, evenly partitioned for downstream processing."""
        return first_per_key(df, DEDUP_KEY, self.row_id)


class RecordJob(DeduplicatingJob):
    """A job that deduplicates deliveries by shard and ``seq_key``, or by ``delivery_id`` if ``seq_key`` is null."""

    row_id = "delivery_id"

    def identity(self) -> tuple[Column, Column]:
        key = seq_key(F.col("sequence_number"))
        block, delivery_id = (column.cast("string") for column in super().identity())
        return F.when(key.isNull(), block).otherwise(
            F.to_json(F.array(*SHARD_KEY))
        ), F.coalesce(key, delivery_id)

    def _select(self, batch: DataFrame, batch_id: int) -> DataFrame:
        return with_seq_key(super()._select(batch, batch_id))


def with_pages(deliveries: DataFrame, descriptions: DataFrame) -> DataFrame:
    """Union deliveries and description pages into one stream, for jobs that consume both."""
    return deliveries.unionByName(listing_pages(descriptions), allowMissingColumns=True)


def filter_valid_records(df: DataFrame) -> DataFrame:
    """Return the records in a ``RecordJob`` batch that have a valid sequence number."""
    return df.where(F.col("seq_key").isNotNull()).drop("observed_at", *LISTING_COLUMNS)


def filter_rejected_deliveries(df: DataFrame) -> DataFrame:
    """Return the deliveries in a ``RecordJob`` batch that lack a valid sequence number, with a ``reason`` column."""
    return invalid_deliveries(
        df.dropna(subset="delivery_id").drop("observed_at", *LISTING_COLUMNS)
    )
