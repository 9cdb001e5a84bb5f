"""Connected components of a graph stored as an edge list.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardwake.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each key to the minimum key in its component, given edges from a ``key`` to a smaller ``root``.

    The minimum key itself has no output row. The number of iterations is logarithmic in the component size. A key's
    neighbours are only aggregated and joined, never collected.
    """
    edges = materialize(edges.distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)).distinct())
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every key that has a root must appear in exactly one edge."""
    endpoints = F.array(
        F.struct(F.col("key").alias("end"), F.lit(True).alias("has_root")),
        F.struct(F.col("root").alias("end"), F.lit(False).alias("has_root")),
    )
    unresolved = F.bool_or("has_root") & (F.count("*") > 1)
    return (
        edges.select(F.inline(endpoints))
        .groupBy("end")
        .agg(unresolved.alias("tangled"))
        .where("tangled")
        .isEmpty()
    )


def _get_min_roots(edges: DataFrame, name: str) -> DataFrame:
    """Return the minimum root per key, with the key column aliased to ``name``.

    The result is materialized so the downstream join gets its own shuffle, where AQE can split skewed partitions.
    """
    return materialize(
        edges.groupBy(F.col("key").alias(name)).agg(F.min("root").alias("lowest"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Run the large-star step: redirect each edge to its root's minimum root, if there is one."""
    joined = edges.join(_get_min_roots(edges, "root"), "root", "left")
    return joined.select("key", F.coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Run the small-star step: connect each key and its other roots to its minimum root."""
    new_key = F.when(F.col("root") == F.col("lowest"), F.col("key")).otherwise(
        F.col("root")
    )
    return edges.join(_get_min_roots(edges, "key"), "key").select(
        new_key.alias("key"), F.col("lowest").alias("root")
    )
