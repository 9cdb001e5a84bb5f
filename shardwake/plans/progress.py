"""Reader progress, consumer lag and shard retention."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardwake.operators.descriptions import listed_shards, trimmed_shards
from shardwake.operators.lineage import (
    SUBTREE_BOUNDS,
    with_marked_ancestor,
    with_subtrees,
)
from shardwake.operators.records import SHARD_KEY, deduplicate_records, shard_positions
from shardwake.plans.checkpoints import NUMBERED_KINDS, valid_readers
from shardwake.plans.cursors import (
    CURSOR_COLUMNS,
    max_saved_positions,
    open_cursors,
    shard_tips,
    with_backlog,
    with_floor,
)
from shardwake.plans.selection import (
    READER_SHARD_KEY,
    in_stream_scope,
    locate_checkpoints,
    scope_membership,
)
from shardwake.session import materialize

PENDING, PROCESSED = "pending", "processed"


def unread_cursors(
    deliveries: DataFrame, readers: DataFrame, saved_positions: DataFrame
) -> DataFrame:
    """Return a cursor per valid reader and shard with records left after applying its checkpoint and saved position."""
    valid = valid_readers(readers)
    return open_cursors(
        deliveries,
        valid,
        shard_tips(deliveries, valid),
        max_saved_positions(saved_positions),
    )


def advance_positions(
    deliveries: DataFrame, readers: DataFrame, saved_positions: DataFrame
) -> DataFrame:
    """Return each valid reader's position per shard before and after reading all records from its checkpoint."""
    valid = valid_readers(readers)
    delivered = open_cursors(deliveries, valid, shard_tips(deliveries, valid)).select(
        *READER_SHARD_KEY, "last_seq_key"
    )
    saved = max_saved_positions(saved_positions).join(valid, "reader_id", "left_semi")
    position = F.greatest("saved_key", "last_seq_key")
    return saved.join(delivered, READER_SHARD_KEY, "full").select(
        *READER_SHARD_KEY,
        "saved_key",
        position.alias("position_key"),
        (~position.eqNullSafe(F.col("saved_key"))).alias("advanced"),
    )


def shard_states(
    deliveries: DataFrame,
    pages: DataFrame,
    readers: DataFrame,
    saved_positions: DataFrame,
) -> DataFrame:
    """Classify each reader's shards as pending or processed. A pending shard is ready once no ancestor is pending."""
    valid = valid_readers(readers)
    reader_shards = valid.join(with_subtrees(listed_shards(pages)), "stream_arn").where(
        in_stream_scope()
    )
    cursors = with_floor(
        reader_shards,
        shard_tips(deliveries, valid),
        max_saved_positions(saved_positions),
    )
    backlog = materialize(
        with_backlog(
            cursors.select(*CURSOR_COLUMNS, *SUBTREE_BOUNDS, "is_open"), deliveries
        )
    )
    is_pending = F.col("is_open") | (F.col("n_unread") > 0)
    return with_marked_ancestor(backlog, ["reader_id"], is_pending, "must_wait").select(
        *READER_SHARD_KEY,
        "n_unread",
        F.when(is_pending, PENDING).otherwise(PROCESSED).alias("state"),
        (is_pending & ~F.col("must_wait")).alias("is_ready"),
    )


def lag_by_reader(
    deliveries: DataFrame,
    pages: DataFrame,
    readers: DataFrame,
    saved_positions: DataFrame,
) -> DataFrame:
    """Return each valid reader's backlog size, oldest unread change time, and unread count in trimmed shards."""
    cursors = (
        unread_cursors(deliveries, readers, saved_positions)
        .select(CURSOR_COLUMNS)
        .join(trimmed_shards(pages), SHARD_KEY, "left")
    )
    backlog = with_backlog(cursors, deliveries)
    totals = backlog.groupBy("reader_id").agg(
        F.sum("n_unread").alias("n_unread"),
        F.count("*").alias("n_shards"),
        F.sum("unread_bytes").alias("unread_bytes"),
        F.sum(F.when(F.col("is_trimmed"), F.col("n_unread"))).alias("n_expired"),
        F.min("oldest_unread_at").alias("oldest_unread_at"),
    )
    return (
        valid_readers(readers)
        .select("reader_id")
        .join(totals, "reader_id", "left")
        .fillna(0)
    )


def scope_loss(
    deliveries: DataFrame, pages: DataFrame, readers: DataFrame
) -> DataFrame:
    """Count the ``stream`` scope records that the ``lineage`` scope misses, per valid sequence-number reader."""
    shards = materialize(listed_shards(pages))
    located_readers = locate_checkpoints(
        valid_readers(readers, *NUMBERED_KINDS), shards
    )
    cursors = with_floor(
        scope_membership(located_readers, shards).where("in_stream")
    ).select(*CURSOR_COLUMNS, "in_lineage")
    in_lineage = F.col("in_lineage")
    backlog = with_backlog(cursors, deliveries)
    totals = backlog.groupBy("reader_id").agg(
        F.sum("n_unread").alias("n_stream"),
        F.sum(F.when(in_lineage, F.col("n_unread"))).alias("n_lineage"),
        F.sum(F.when(~in_lineage, F.col("n_unread"))).alias("n_missed"),
        F.min(F.when(~in_lineage, F.col("next_key"))).alias("first_missed_key"),
    )
    return (
        located_readers.select("reader_id", "anchor_shard_id")
        .join(totals, "reader_id", "left")
        .fillna(0)
    )


def retention_decisions(
    deliveries: DataFrame,
    pages: DataFrame,
    readers: DataFrame,
    saved_positions: DataFrame,
) -> DataFrame:
    """Mark each shard in the log ``drop`` if it is trimmed and no valid reader has a backlog in it, else ``keep``."""
    pending_reader_counts = (
        unread_cursors(deliveries, readers, saved_positions)
        .groupBy(SHARD_KEY)
        .agg(F.count("*").alias("n_waiting"))
    )
    shards = (
        shard_positions(deduplicate_records(deliveries))
        .select(*SHARD_KEY, "n_records")
        .join(pending_reader_counts, SHARD_KEY, "left")
        .join(trimmed_shards(pages), SHARD_KEY, "left")
        .fillna({"n_waiting": 0, "is_trimmed": False})
    )
    can_drop = F.col("is_trimmed") & (F.col("n_waiting") == 0)
    return shards.withColumn("action", F.when(can_drop, "drop").otherwise("keep"))
