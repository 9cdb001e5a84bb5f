"""A streaming reader that releases records from parent shards before those from their children."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shardwake.functions.times import EPOCH, from_epoch_seconds, timestamp_ntz_lit
from shardwake.operators.delivery import number_records
from shardwake.operators.descriptions import latest_complete_polls, latest_shard_entries
from shardwake.operators.lineage import with_depth
from shardwake.operators.records import RECORD_KEY, SHARD_KEY, deduplicate_wide_rows
from shardwake.session import SizedDataFrame, run_concurrently, prepare_lookup
from shardwake.sinks.tables import Journal, KeyedTable, Table
from shardwake.streaming.job import (
    DEDUP_KEY,
    RecordJob,
    filter_valid_records,
    filter_rejected_deliveries,
)

SHARD_BATCH_KEY = [*SHARD_KEY, "batch_id"]
RELEASE_LIMIT_COLUMNS = ["open_to_key", "ancestors_key", "depth", "parent_shard_id"]
RELEASE_ORDER = ["release_step", "release_key", "depth", "seq_key", "shard_id"]
# Sorts above every seq_key.
MAX_KEY_SENTINEL = "~"


class ParentsFirstReader(RecordJob):
    """Buffers each record until all records that must precede it have been released.

    Shards have no end marker, so ``allowed_lateness`` bounds the delay between a change and its arrival. The
    watermark is the latest arrival time minus that delay. A shard is *settled* up to the highest sequence number
    that arrived by the watermark, and *finished* once it is closed or trimmed and fully settled. Settled records
    are released when all ancestors of their shard are finished. Shards not yet listed in ``load_descriptions()``
    stay buffered. Polls observed after the latest arrival time are ignored.

    Records that exceed the allowed lateness are still released, and are reported in ``late``. ``is_overtaken`` means
    that a later record from the same shard, or any record from a child, was already released. Wrap the input stream
    in ``with_heartbeat`` to advance the watermark while the log is idle.

    Records are buffered in an append-only inbox. The job tracks state only per *shard batch* (the records of one
    shard in one batch), and rereads a batch only to release records from it.
    """

    takes_other_rows = True

    def __init__(
        self,
        spark: SparkSession,
        destination: str,
        load_descriptions: Callable[[], DataFrame],
        allowed_lateness: timedelta,
    ) -> None:
        super().__init__(spark, destination)
        self.quarantine = Journal(spark, f"{destination}/quarantine")
        self.late = Journal(spark, f"{destination}/late")
        self._passed = KeyedTable(spark, f"{destination}/passed", _max_released_keys)
        self._inbox = Journal(spark, f"{destination}/inbox")
        self._lots = Table(spark, f"{destination}/lots")
        self._released = Journal(spark, f"{destination}/records")
        self._descriptions = load_descriptions
        self._lateness = allowed_lateness

    def process(self, rows: DataFrame, batch_id: int) -> None:
        records = filter_valid_records(rows).withColumn("batch_id", F.lit(batch_id))
        new_shard_batches = records.groupBy(SHARD_BATCH_KEY).agg(
            F.lit("").alias("floor_key"),
            F.min("seq_key").alias("first_key"),
            F.max("seq_key").alias("last_key"),
            F.max_by("landed_at", "seq_key").alias("last_landed_at"),
        )
        # Prefer delivery timestamps to the heartbeat, since the job may be processing a backlog.
        landed_at = F.when(F.isnotnull("delivery_id"), F.col("landed_at"))
        latest_arrival_at, heartbeat_at = rows.agg(
            F.max(landed_at), F.max("landed_at")
        ).first()
        now = timestamp_ntz_lit(latest_arrival_at or heartbeat_at or EPOCH)
        is_settled = F.col("last_landed_at") <= now - self._lateness
        pages = self._descriptions().where(F.col("observed_at") <= now)
        # Batches use even step numbers, reserving the odd step after each for a flush.
        step = 2 * batch_id
        pending = (
            new_shard_batches.unionByName(self._held_before(step))
            if step
            else new_shard_batches
        )
        shard_batches, *_ = run_concurrently(
            self.spark,
            lambda: self._lots.write(
                self._with_gates(pending, pages, is_settled, is_final=False), step
            ),
            lambda: self._inbox.write(records, batch_id),
            lambda: self.quarantine.write(filter_rejected_deliveries(rows), batch_id),
            lambda: self.late.write(self._late_records(records, batch_id), batch_id),
        )
        releasable = _releasable_shard_batches(shard_batches)
        own_keys = releasable.select(
            *SHARD_KEY, F.col("open_to_key").alias("passed_key")
        )
        parent_keys = releasable.select(
            "stream_arn", "parent_shard_id", F.lit(MAX_KEY_SENTINEL)
        ).dropna()
        released_keys = own_keys.union(parent_keys)
        run_concurrently(
            self.spark,
            lambda: self._release(shard_batches, step),
            lambda: self._passed.upsert(released_keys, batch_id),
        )

    def flush(self) -> None:
        """Release all buffered records, parents first. Call this once the log has ended and the job has caught up."""
        step = self._released.next_number()
        if step % 2:
            shard_batches = self._with_gates(
                self._held_before(step),
                self._descriptions(),
                F.lit(True),
                is_final=True,
            )
            self._release(self._lots.write(shard_batches, step), step)

    def released(self) -> DataFrame:
        """Return the released records, with ``release_no`` giving the 1-based release order within each stream."""
        return number_records(
            self._released.read(), ["stream_arn"], RELEASE_ORDER, "release_no"
        )

    def _firsts(self, rows: DataFrame) -> DataFrame:
        # This job only stores records, so they need no repartitioning, and they compress best in arrival order.
        return deduplicate_wide_rows(rows, DEDUP_KEY, self.row_id)

    def _late_records(self, records: DataFrame, batch_id: int) -> DataFrame:
        is_out_of_order = F.lit(False)
        if batch_id > 0:
            released_keys = self._passed.read(batch_id - 1).join(
                records.select(SHARD_KEY).distinct(), SHARD_KEY, "left_semi"
            )
            records = records.join(prepare_lookup(released_keys), SHARD_KEY, "left")
            is_out_of_order = (F.col("seq_key") < F.col("passed_key")).eqNullSafe(True)
        late = records.where(
            is_out_of_order
            | (F.col("landed_at") - F.col("changed_at") > self._lateness)
        )
        return late.select(
            *RECORD_KEY,
            "changed_at",
            "landed_at",
            is_out_of_order.alias("is_overtaken"),
        )

    def _held_before(self, step: int) -> DataFrame:
        """Return the shard batches that still had unreleased records after the last completed step."""
        shard_batches = self._lots.read(
            step - 1 if self._released.folders(step - 1) else step - 2
        )
        remaining = shard_batches.withColumn(
            "floor_key", F.greatest("floor_key", "open_to_key")
        )
        return remaining.where(F.col("last_key") > F.col("floor_key")).drop(
            *RELEASE_LIMIT_COLUMNS
        )

    def _with_gates(
        self,
        shard_batches: DataFrame,
        pages: DataFrame,
        is_settled: Column,
        is_final: bool,
    ) -> DataFrame:
        """Add each shard's release limit, its depth, and the highest key buffered in its ancestors."""
        batch_keys = shard_batches.select(
            *SHARD_KEY,
            "last_key",
            F.when(is_settled, F.col("last_key")).alias("settled_key"),
        )
        shard_info = _shard_metadata(pages).unionByName(
            batch_keys, allowMissingColumns=True
        )
        shards = shard_info.groupBy(SHARD_KEY).agg(
            *(
                F.max(name).alias(name)
                for name in shard_info.columns
                if name not in SHARD_KEY
            )
        )

        is_finished = F.lit(is_final) | (
            ~F.col("takes_writes") & F.col("last_key").eqNullSafe(F.col("settled_key"))
        )
        lineage = with_depth(
            shards,
            inherit=F.when(is_finished, F.col("last_key")).otherwise(MAX_KEY_SENTINEL),
        )
        has_lineage = F.col("takes_writes").isNotNull() & F.col("depth").isNotNull()
        is_releasable = F.lit(is_final) | (
            has_lineage & ~F.col("inherited").eqNullSafe(MAX_KEY_SENTINEL)
        )
        release_limits = lineage.select(
            *SHARD_KEY,
            F.when(is_releasable, F.col("settled_key")).alias("open_to_key"),
            F.when(has_lineage, F.col("inherited")).alias("ancestors_key"),
            "depth",
            "parent_shard_id",
        )
        return shard_batches.join(release_limits, SHARD_KEY)

    def _release(self, shard_batches: DataFrame, step: int) -> None:
        floor_key = F.col("floor_key")
        release_limit = F.col("open_to_key")
        seq_key = F.col("seq_key")
        releasable = SizedDataFrame(
            _releasable_shard_batches(shard_batches).select(
                *SHARD_BATCH_KEY, floor_key, release_limit, "ancestors_key", "depth"
            )
        )
        batch_ids = {
            row.batch_id
            for row in releasable.rows.select("batch_id").distinct().collect()
        } or {step // 2}
        buffered = self._inbox.read(batch_ids)
        if not releasable.is_small:
            buffered = _prefilter_by_shard_batch(buffered, releasable.rows)
        released = buffered.join(releasable.join_side(), SHARD_BATCH_KEY).where(
            (seq_key > floor_key) & (seq_key <= release_limit)
        )
        order_columns = [
            "depth",
            F.lit(step).alias("release_step"),
            F.greatest(seq_key, "ancestors_key").alias("release_key"),
        ]
        self._released.write(released.select(*buffered.columns, *order_columns), step)


def with_heartbeat(deliveries: DataFrame) -> DataFrame:
    """Add a timestamp-only heartbeat row to the stream on every trigger, so that a batch runs even when it is idle."""
    heartbeats = (
        deliveries.sparkSession.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )
    now = from_epoch_seconds(F.unix_seconds(F.current_timestamp()))
    return deliveries.unionByName(
        heartbeats.select(now.alias("landed_at")), allowMissingColumns=True
    )


def max_arrival_delay(deliveries: DataFrame) -> timedelta:
    """Return the maximum delay from change to arrival in a stored log, which is a safe ``allowed_lateness`` for it."""
    max_delay = deliveries.agg(F.max(F.col("landed_at") - F.col("changed_at"))).first()[
        0
    ]
    return max(max_delay or timedelta(0), timedelta(0))


def _releasable_shard_batches(shard_batches: DataFrame) -> DataFrame:
    release_limit = F.col("open_to_key")
    return shard_batches.where(
        (release_limit > F.col("floor_key")) & (release_limit >= F.col("first_key"))
    )


def _prefilter_by_shard_batch(
    records: DataFrame, shard_batches: DataFrame
) -> DataFrame:
    """Filter records by shard batch hash at scan time, so that one straggler does not shuffle its whole batch."""
    shard_batch_hash = F.xxhash64(*SHARD_KEY, F.col("batch_id").cast("bigint"))
    hashes = SizedDataFrame(shard_batches.select(shard_batch_hash.alias("_lot")))
    return (
        records.join(hashes.join_side(), shard_batch_hash == F.col("_lot"), "left_semi")
        if hashes.is_small
        else records
    )


def _max_released_keys(passed: DataFrame) -> DataFrame:
    return passed.groupBy(SHARD_KEY).agg(F.max("passed_key").alias("passed_key"))


def _shard_metadata(pages: DataFrame) -> DataFrame:
    """Return each polled shard's parent and whether it accepts writes. Shards seen only as a parent count as closed."""
    latest_polls = latest_complete_polls(pages).withColumnRenamed(
        "observed_at", "current_at"
    )
    is_trimmed = (F.col("observed_at") < F.col("current_at")).eqNullSafe(True)
    entries = latest_shard_entries(pages).join(latest_polls, "stream_arn", "left")
    shards = entries.select(
        *SHARD_KEY,
        "parent_shard_id",
        (F.col("is_open") & ~is_trimmed).alias("takes_writes"),
    )
    parents = shards.dropna(subset="parent_shard_id").select(
        "stream_arn", "parent_shard_id", F.lit(None), F.lit(False)
    )
    return shards.union(parents)
