"""Shard selection for each reader.

``trim-horizon`` selects all listed shards and ``latest`` selects the open ones. For a sequence-number
checkpoint, the selection depends on the scope:

``lineage``
    The *anchor* (the first listed shard whose range contains the sequence number) and its descendants.
    This is correct for a stream with a single shard lineage, but misses any parallel lineages.
``stream``
    Every shard that had not ended before the sequence number.

The functions take the output of ``valid_readers`` and ``listed_shards``.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shardwake.functions.sequence import seq_key
from shardwake.operators.descriptions import LISTING_ORDER, POLL_KEY, listed_shards
from shardwake.operators.lineage import (
    SUBTREE_BOUNDS,
    number_topologically,
    filter_readable_shards,
    with_depth,
    with_subtrees,
)
from shardwake.operators.records import last_per_key
from shardwake.plans.checkpoints import LATEST, NUMBERED_KINDS, is_kind
from shardwake.session import run_concurrently, materialize

LINEAGE, STREAM = SCOPES = ("lineage", "stream")
READER_SHARD_KEY = ["reader_id", "shard_id"]


def in_stream_scope() -> Column:
    """Return a predicate matching the reader-shard pairs in the ``stream`` scope."""
    ends_before_checkpoint = (F.col("end_key") < F.col("checkpoint_key")).eqNullSafe(
        True
    )
    return F.when(is_kind(LATEST), F.col("is_open")).otherwise(~ends_before_checkpoint)


def locate_checkpoints(readers: DataFrame, shards: DataFrame) -> DataFrame:
    """Add each reader's ``anchor_shard_id``, if any, and ``n_holding``, the count of ranges containing its checkpoint."""
    checkpoint_key = F.col("checkpoint_key")
    in_range = (F.col("start_key") <= checkpoint_key) & (
        F.col("is_open") | (checkpoint_key <= F.col("end_key"))
    )
    matching_shards = readers.join(shards, "stream_arn").where(in_range)
    anchors = matching_shards.groupBy("reader_id").agg(
        F.min_by("shard_id", F.struct(*LISTING_ORDER)).alias("anchor_shard_id"),
        F.count("*").cast("int").alias("n_holding"),
    )
    return readers.join(anchors, "reader_id", "left").fillna({"n_holding": 0})


def scope_membership(readers: DataFrame, shards: DataFrame) -> DataFrame:
    """Join ``locate_checkpoints`` output to each stream's readable shards, adding ``in_lineage`` and ``in_stream``."""
    readers, tree = run_concurrently(
        shards.sparkSession,
        partial(materialize, readers),
        partial(with_subtrees, shards),
    )
    anchors = tree.select(
        "stream_arn",
        F.col("shard_id").alias("anchor_shard_id"),
        F.struct(*SUBTREE_BOUNDS).alias("anchor"),
    )
    reader_shards = readers.join(
        anchors, ["stream_arn", "anchor_shard_id"], "left"
    ).join(tree, "stream_arn")
    in_anchor_subtree = (
        F.col("entered")
        .between(F.col("anchor.entered"), F.col("anchor.left"))
        .eqNullSafe(True)
    )
    in_lineage = F.when(is_kind(*NUMBERED_KINDS), in_anchor_subtree).otherwise(
        in_stream_scope()
    )
    return reader_shards.withColumns(
        {"in_lineage": in_lineage, "in_stream": in_stream_scope()}
    ).drop("anchor")


def membership_in_polls(readers: DataFrame, pages: DataFrame) -> DataFrame:
    """Compute ``scope_membership`` as of the complete poll in ``observed_at``. A reader may reference several polls."""
    # Use composite keys to treat each poll as a separate stream and each reader-poll pair as a separate reader.
    poll_id = F.concat(F.col("observed_at").cast("string"), F.lit("|"), "stream_arn")
    poll_pages = pages.join(readers, POLL_KEY, "left_semi").withColumn(
        "stream_arn", poll_id
    )
    shards = materialize(listed_shards(poll_pages).drop("observed_at"))
    reader_polls = readers.withColumns(
        {"reader_id": F.struct("reader_id", *POLL_KEY), "stream_arn": poll_id}
    )
    membership = scope_membership(locate_checkpoints(reader_polls, shards), shards)
    return membership.withColumns(
        {name: F.col("reader_id")[name] for name in ("reader_id", "stream_arn")}
    )


def required_shards(
    readers: DataFrame, shards: DataFrame, scope: str = STREAM
) -> DataFrame:
    """Return one row per reader and required shard, with the columns of both and the shard's ``depth``."""
    if scope == STREAM:
        return readers.join(
            filter_readable_shards(with_depth(shards)), "stream_arn"
        ).where(in_stream_scope())
    if scope == LINEAGE:
        return scope_membership(locate_checkpoints(readers, shards), shards).where(
            "in_lineage"
        )
    raise ValueError(f"scope must be one of {SCOPES}, not {scope!r}")


def reading_orders(readers: DataFrame, shards: DataFrame) -> DataFrame:
    """Return the required shards per reader and ``scope``, with their topological order in ``read_order``."""
    scopes = F.array_compact(
        F.array(*(F.when(F.col(f"in_{scope}"), scope) for scope in SCOPES))
    )
    membership = scope_membership(locate_checkpoints(readers, shards), shards)
    selected = membership.select(
        "reader_id", F.explode(scopes).alias("scope"), "shard_id", "depth"
    )
    return number_topologically(selected, ["reader_id", "scope"], "read_order")


def unqueued_shards(
    readers: DataFrame, reports: DataFrame, shards: DataFrame
) -> DataFrame:
    """Return the shards each reader needs from its last reported position but has not queued or processed."""
    reports_with_state = reports.where(F.col("pending_shard_ids").isNotNull())
    latest_states = last_per_key(
        reports_with_state, ["reader_id"], F.struct("reported_at", "status_id")
    )
    current_key = F.coalesce(
        F.when(is_kind(*NUMBERED_KINDS), seq_key(F.col("sequence_number"))),
        "checkpoint_key",
    )
    updated_readers = (
        readers.join(latest_states, "reader_id")
        .withColumn("checkpoint_key", current_key)
        .select(readers.columns)
    )
    known_ids = F.concat(
        "pending_shard_ids", F.coalesce("processed_shard_ids", F.array())
    )
    known_shards = latest_states.select(
        "reader_id", F.explode(known_ids).alias("shard_id")
    )
    new_shards = required_shards(updated_readers, shards, LINEAGE).join(
        known_shards, READER_SHARD_KEY, "left_anti"
    )
    return number_topologically(new_shards, ["reader_id"], "queue_order").select(
        *READER_SHARD_KEY, "queue_order"
    )
