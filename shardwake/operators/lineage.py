"""Parent-child lineage of a stream's shards.

A shard closes after some hours and is succeeded by its children, so an item's changes are in order
only if parents are read first. A shard is a *root* if its parent is null or not listed. Its *depth*
is its distance from its root; shards in or below a cycle have a null depth and are never read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shardwake.operators.chains import climb, traverse_chains
from shardwake.operators.ordered import (
    lead_struct,
    max_before,
    number_rows,
    lag_struct,
    with_running_aggregates,
)
from shardwake.operators.records import SHARD_KEY
from shardwake.session import run_concurrently, materialize

READ_ORDER = ["depth", "shard_id"]
SUBTREE_BOUNDS = ["entered", "left"]


def link_shards(shards: DataFrame) -> DataFrame:
    """Add each shard's ``listed_parent_id``, ``parent_end_key``, ``is_root`` and ``n_children``."""
    parents = shards.select(
        "stream_arn",
        F.col("shard_id").alias("parent_shard_id"),
        F.col("shard_id").alias("listed_parent_id"),
        F.col("end_key").alias("parent_end_key"),
    )
    child_counts = shards.groupBy(
        "stream_arn", F.col("parent_shard_id").alias("shard_id")
    ).count()
    joined = shards.join(parents, ["stream_arn", "parent_shard_id"], "left").join(
        child_counts, SHARD_KEY, "left"
    )
    return joined.withColumns(
        {
            "is_root": F.col("listed_parent_id").isNull(),
            "n_children": F.coalesce("count", F.lit(0)).cast("int"),
        }
    ).drop("count")


def with_depth(
    shards: DataFrame, inherit: Column | None = None, within: str = "stream_arn"
) -> DataFrame:
    """Add ``depth`` and, if ``inherit`` is given, ``inherited``: its maximum over a shard's ancestors.

    ``within`` names the column that identifies each tree; override it when shards are repeated per reader.
    """
    return climb(shards, within, "shard_id", "parent_shard_id", inherit)


def with_subtrees(shards: DataFrame) -> DataFrame:
    """Return the readable shards with their ``depth`` and Euler tour positions ``entered`` and ``left``.

    A shard descends from another if and only if its ``entered`` lies between the other's two positions. Each stream's
    tree is therefore resolved once, and any number of readers can test ancestry with a range comparison.
    """
    shards = materialize(shards)
    tree, tours = run_concurrently(
        shards.sparkSession, lambda: with_depth(shards), lambda: _euler_tours(shards)
    )
    return materialize(filter_readable_shards(tree).join(tours, SHARD_KEY))


def with_marked_ancestor(
    shards: DataFrame, group: list[str], is_marked: Column, name: str
) -> DataFrame:
    """Add the flag ``name`` to ``with_subtrees`` output: whether an ancestor in the same group is marked."""
    with_max_exit = with_running_aggregates(
        shards,
        group,
        ["entered"],
        **{name: max_before(F.when(is_marked, F.col("left")))},
    )
    return with_max_exit.withColumn(
        name, (F.col(name) > F.col("entered")).eqNullSafe(True)
    )


def filter_readable_shards(tree: DataFrame) -> DataFrame:
    """Filter ``with_depth`` output to shards with a non-null depth."""
    return tree.where(F.col("depth").isNotNull())


def cycle_errors(tree: DataFrame) -> DataFrame:
    """Return a stream error for each shard with a null depth in ``with_depth`` output."""
    error = F.lit("the shard is in or below a cycle of parents")
    return tree.where(F.col("depth").isNull()).select(
        *SHARD_KEY, "parent_shard_id", error.alias("error_text")
    )


def number_topologically(shards: DataFrame, group: list[str], name: str) -> DataFrame:
    """Add the int column ``name``, numbering each group's shards from 1 by depth and then shard ID."""
    return number_rows(shards, group, READ_ORDER, name).withColumn(
        name, F.col(name).cast("int")
    )


def rank_shards(tree: DataFrame) -> DataFrame:
    """Add ``shard_rank``, a shard's position in its stream's read order; null if its depth is null."""
    ranked = number_topologically(
        filter_readable_shards(tree), ["stream_arn"], "shard_rank"
    )
    return ranked.unionByName(
        tree.where(F.col("depth").isNull()), allowMissingColumns=True
    )


def descendants(tree: DataFrame) -> DataFrame:
    """Return one row per shard and descendant, with their ``distance`` and whether the descendant is open."""
    pairs = _paths_to_root(tree).where(F.col("step") > 0)
    return pairs.select(
        "node.stream_arn",
        "node.shard_id",
        F.col("origin.shard_id").alias("descendant_id"),
        F.col("step").alias("distance"),
        F.col("origin.is_open").alias("descendant_open"),
    )


def ancestors(tree: DataFrame) -> DataFrame:
    """Return one row per shard with its root and ``ancestor_ids``, an array ordered from root to parent."""
    path_from_root = F.sort_array(
        F.collect_list(F.struct("step", "node.shard_id")), asc=False
    )["shard_id"]
    paths = (
        _paths_to_root(tree)
        .groupBy("origin")
        .agg(path_from_root.alias("path"), F.max("step").alias("n_ancestors"))
    )
    return paths.select(
        "origin.stream_arn",
        "origin.shard_id",
        F.col("path")[0].alias("root_shard_id"),
        "n_ancestors",
        F.slice("path", 1, F.col("n_ancestors")).alias("ancestor_ids"),
    )


def _euler_tours(shards: DataFrame) -> DataFrame:
    """Compute Euler tour positions by linking each step to its predecessor and ranking the steps with ``climb``.

    A step's predecessor depends only on its ``family``: a parent shard followed by its children. Roots with the
    same unlisted parent share a tour.
    """

    def build_step_id(suffix: str, shard_col: str | Column) -> Column:
        # A shard's entry and exit steps sort together, so most edges stay within one block of ``climb``.
        return F.concat(shard_col, F.lit(suffix))

    def build_edge(shard_col: str, suffix: str, prev_step: Column) -> Column:
        return F.struct(
            F.col(shard_col).alias("shard_id"),
            build_step_id(suffix, shard_col).alias("step"),
            prev_step.alias("before"),
        )

    parents = shards.select(
        "stream_arn",
        F.col("shard_id").alias("family"),
        F.lit(None).cast("string").alias("child"),
    )
    adjacency = parents.union(
        shards.select("stream_arn", "parent_shard_id", "shard_id")
    )
    with_siblings = with_running_aggregates(
        adjacency,
        ["stream_arn", "family"],
        ["child"],
        elder=lag_struct("child"),
        younger=lead_struct("child"),
    )

    def get_last_step(child_col: str) -> Column:
        return F.coalesce(build_step_id("<", child_col), build_step_id(">", "family"))

    entry_edge = build_edge(
        "child", ">", F.when(F.isnotnull("elder"), get_last_step("elder.child"))
    )
    exit_edge = F.when(
        F.isnull("younger"), build_edge("family", "<", get_last_step("child"))
    )
    steps = with_siblings.select(
        "stream_arn", F.inline(F.array(entry_edge, exit_edge))
    ).dropna(subset="step")
    tour_id = F.when(F.col("before").isNull(), F.md5("step"))
    ranked_steps = climb(steps, "stream_arn", "step", "before", inherit=tour_id)
    position = F.concat(
        F.coalesce("inherited", tour_id), F.lpad(F.hex("depth"), 8, "0")
    )
    return ranked_steps.groupBy(SHARD_KEY).agg(
        F.min(position).alias("entered"), F.max(position).alias("left")
    )


def _paths_to_root(tree: DataFrame) -> DataFrame:
    shard = F.struct(*SHARD_KEY).alias("node")
    parent = F.struct("stream_arn", F.col("parent_shard_id").alias("shard_id")).alias(
        "next"
    )
    start_nodes = filter_readable_shards(tree).select(
        F.struct(*SHARD_KEY, "is_open").alias("origin"), shard
    )
    return traverse_chains(
        start_nodes, tree.where(F.col("depth") > 0).select(shard, parent)
    )
