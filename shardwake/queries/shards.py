"""Shard queries: stream descriptions, shard listings, and shard lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardwake.jobs.listings import validate_shard_tree, update_catalog
from shardwake.operators import descriptions, lineage
from shardwake.operators.records import SHARD_KEY
from shardwake.session import new_shared_path
from shardwake.sinks.tables import publish
from shardwake.sources.landing import compute_split_bounds, split_at_bounds
from shardwake.sources.tables import Tables


def describe_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stream's current description and the time it was observed.

    Incomplete polls are ignored. Each row contains the stream's attributes, its hash and range key names, and
    the number of pages and shards listed.
    """
    streams = descriptions.describe_streams(Tables(spark, data_dir).stream_descriptions)
    return publish(streams, new_shared_path(spark, "streams"))


def list_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per listed shard of each stream, with its listing position and sequence number bounds.

    Shards are deduplicated by keeping the first occurrence. Invalid bounds become null, and a blank end bound
    means that the shard is open.
    """
    shards = descriptions.with_listing_position(_load_listed_shards(spark, data_dir))
    columns = [
        *SHARD_KEY,
        "listing_pos",
        "parent_shard_id",
        "start_key",
        "end_key",
        "is_open",
    ]
    return publish(shards.select(columns), new_shared_path(spark, "shards"))


def open_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shards that still accept writes. A read from ``latest`` starts at these shards."""
    return (
        _load_listed_shards(spark, data_dir)
        .where("is_open")
        .select(*SHARD_KEY, "parent_shard_id", "start_key", "observed_at")
    )


def shard_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each listed shard to its parent and flag root and open shards.

    The child of a trimmed shard is a root. Shards in cycles are included without special handling.
    """
    linked = lineage.link_shards(_load_listed_shards(spark, data_dir))
    return linked.select(
        *SHARD_KEY, "listed_parent_id", "is_root", "is_open", "n_children"
    )


def shard_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each stream's shards in topological order, parents before children.

    Shards are ranked by depth, then by id. Those in or below a cycle have no depth or rank and are reported as errors.
    """
    return lineage.rank_shards(_load_shard_tree(spark, data_dir)).select(
        *SHARD_KEY, "depth", "shard_rank"
    )


def shard_descendants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shard's descendants and their distance from it.

    One row per shard and descendant, following listed links only. Shards in or below a cycle are reported instead.
    """
    return lineage.descendants(_load_shard_tree(spark, data_dir))


def shard_ancestors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listed ancestors that must be read before each shard.

    ``ancestor_ids`` is ordered from root to parent. Shards in or below a cycle are reported instead.
    """
    ancestors = lineage.ancestors(_load_shard_tree(spark, data_dir))
    return ancestors.withColumn("ancestor_ids", F.array_join("ancestor_ids", ","))


def shard_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a catalog of every shard ever listed, recording when it appeared, closed and was trimmed.

    The older half of the polls initializes the stored catalog, and the newer half is merged into it.
    """
    pages = Tables(spark, data_dir).stream_descriptions
    destination = new_shared_path(spark, "shard_catalog")
    for batch in split_at_bounds(pages, compute_split_bounds(pages, "observed_at", 2)):
        catalog = update_catalog(batch, destination)
    return catalog


def _load_listed_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    return descriptions.listed_shards(Tables(spark, data_dir).stream_descriptions)


def _load_shard_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate_shard_tree(
        Tables(spark, data_dir).stream_descriptions,
        new_shared_path(spark, "shard_tree"),
    )
