"""Per-shard read positions for each reader.

A *cursor* is a row with a reader, a shard and a ``floor_key``, the exclusive lower bound on the records
still to be read from that shard. Every checkpoint kind and saved position resolves to such a bound.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shardwake.functions.sequence import exclusive_lower_bound
from shardwake.operators.delivery import prefilter_by_floor
from shardwake.operators.ordered import (
    max_before,
    min_after,
    with_aggregates_as_of,
    sum_after,
)
from shardwake.operators.records import (
    RECORD_KEY,
    SHARD_KEY,
    first_per_key,
    last_per_key,
    shard_positions,
    valid_deliveries,
)
from shardwake.plans.checkpoints import AT_SEQUENCE_NUMBER, LATEST, is_kind
from shardwake.plans.selection import READER_SHARD_KEY
from shardwake.session import SizedDataFrame

CURSOR_COLUMNS = ["reader_id", *SHARD_KEY, "floor_key"]
TIP_COLUMNS = [*READER_SHARD_KEY, "tip_key"]


def shard_tips(deliveries: DataFrame, readers: DataFrame) -> DataFrame:
    """Return ``tip_key``, the highest sequence key landed as of ``started_at``, per ``latest`` reader and shard.

    If all of a shard's records had landed by then, this is its maximum key. The row-level as-of lookup
    runs only for shards that were still receiving records when the reader started.
    """
    arrivals = valid_deliveries(deliveries).select(*RECORD_KEY, "landed_at")
    shard_stats = arrivals.groupBy(SHARD_KEY).agg(
        F.min("landed_at").alias("first_at"),
        F.max("landed_at").alias("last_at"),
        F.max("seq_key").alias("tip_key"),
    )
    start_times = readers.where(is_kind(LATEST)).select(
        "reader_id", "stream_arn", "started_at"
    )
    needs_lookup = F.col("started_at") < F.col("last_at")
    reader_shards = shard_stats.join(start_times, "stream_arn").where(
        F.col("first_at") <= F.col("started_at")
    )
    # An empty floor_key keeps all rows of a shard; a null floor_key filters them all out.
    cursors = SizedDataFrame(
        reader_shards.withColumn("floor_key", F.when(needs_lookup, ""))
    )
    arrivals = prefilter_by_floor(arrivals, cursors)

    as_of_tips = with_aggregates_as_of(
        last_per_key(arrivals, [*SHARD_KEY, "landed_at"], "seq_key"),
        cursors.rows.where(needs_lookup).select(
            "reader_id", *SHARD_KEY, F.col("started_at").alias("landed_at")
        ),
        SHARD_KEY,
        "landed_at",
        probe_id="reader_id",
        sample_from=arrivals,
        tip_key=max_before(F.col("seq_key")),
    )
    return as_of_tips.select(TIP_COLUMNS).unionByName(
        cursors.rows.where(~needs_lookup).select(TIP_COLUMNS)
    )


def max_saved_positions(saved_positions: DataFrame) -> DataFrame:
    """Return ``saved_key``, the highest valid saved position per reader and shard, regardless of save time."""
    return (
        valid_deliveries(saved_positions)
        .groupBy(READER_SHARD_KEY)
        .agg(F.max("seq_key").alias("saved_key"))
    )


def checkpoint_floor() -> Column:
    """Return the checkpoint's exclusive lower bound for all shards, or ``""`` (unbounded) without a sequence number."""
    key = F.col("checkpoint_key")
    return F.coalesce(
        F.when(is_kind(AT_SEQUENCE_NUMBER), exclusive_lower_bound(key)), key, F.lit("")
    )


def with_floor(
    reader_shards: DataFrame,
    tips: DataFrame | None = None,
    saved: DataFrame | None = None,
) -> DataFrame:
    """Add ``floor_key`` to each reader-shard pair. ``tips`` is required if any reader starts at ``latest``."""
    lower_bound = checkpoint_floor()
    for positions, key in ((tips, "tip_key"), (saved, "saved_key")):
        if positions is not None:
            reader_shards = reader_shards.join(positions, READER_SHARD_KEY, "left")
            lower_bound = F.greatest(lower_bound, key)
    return reader_shards.withColumn("floor_key", lower_bound)


def open_cursors(
    deliveries: DataFrame,
    readers: DataFrame,
    tips: DataFrame,
    saved: DataFrame | None = None,
) -> DataFrame:
    """Return cursors with unread records across all shards in the log, including unlisted shards.

    Each cursor also includes the shard's highest position, ``last_seq_key``.
    """
    shards = shard_positions(valid_deliveries(deliveries)).select(
        *SHARD_KEY, "last_seq_key"
    )
    return with_floor(readers.join(shards, "stream_arn"), tips, saved).where(
        F.col("last_seq_key") > F.col("floor_key")
    )


def with_backlog(cursors: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Add backlog metrics to each cursor: ``n_unread``, ``unread_bytes``, ``oldest_unread_at`` and ``next_key``."""
    delivery_metadata = valid_deliveries(deliveries).select(
        *RECORD_KEY, "delivery_id", "size_bytes", "changed_at"
    )
    sized_cursors = SizedDataFrame(cursors)
    candidates = prefilter_by_floor(delivery_metadata, sized_cursors)
    order_columns = {"floor_key": F.col("seq_key")}
    return with_aggregates_as_of(
        first_per_key(candidates, RECORD_KEY, "delivery_id").withColumns(order_columns),
        sized_cursors.rows,
        SHARD_KEY,
        "floor_key",
        probe_id="reader_id",
        sample_from=candidates.withColumns(order_columns),
        n_unread=sum_after(F.col("seq_key").isNotNull().cast("int")),
        unread_bytes=sum_after(F.col("size_bytes")),
        oldest_unread_at=min_after(F.col("changed_at")),
        next_key=min_after(F.col("seq_key")),
    )
