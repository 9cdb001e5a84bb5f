"""Validate and store shard metadata from the stream service."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from shardwake.operators import descriptions
from shardwake.operators.lineage import cycle_errors, with_depth
from shardwake.sinks.tables import Table, publish

logger = logging.getLogger(__name__)


def validate_shard_tree(pages: DataFrame, destination: str) -> DataFrame:
    """Return the listed shards with their depth. Shards with no depth due to a cycle are written to ``cycle_errors``."""
    tree = with_depth(descriptions.listed_shards(pages))
    if not publish(cycle_errors(tree), f"{destination}/cycle_errors").isEmpty():
        logger.warning(
            "some shards are in or below a cycle and cannot be read; see %s/cycle_errors",
            destination,
        )
    return tree


def update_catalog(pages: DataFrame, destination: str) -> DataFrame:
    """Merge complete polls into the shard catalog and return it. Shards trimmed by the service stay in the catalog.

    The merge is idempotent and independent of poll order.
    """
    spark = pages.sparkSession
    polls = Table(spark, f"{destination}/polls").merge(
        descriptions.complete_polls(pages), lambda df: df.distinct()
    )

    def merge_shards(observations: DataFrame) -> DataFrame:
        return descriptions.with_trim_time(
            descriptions.merge_observations(observations), polls
        )

    return Table(spark, f"{destination}/shards").merge(
        descriptions.shard_observations(pages), merge_shards
    )
