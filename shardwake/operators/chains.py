"""Traverse chains of arbitrary length that may contain cycles.

Shards reference their parents and pages reference their successors. Following one edge per join would
take as many joins as there are edges in the longest chain. Both functions here use pointer jumping to
multiply the distance covered in each pass, so the number of passes is logarithmic in the chain length.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import count

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shardwake.session import (
    BLOCK_ROWS,
    SizedDataFrame,
    materialize_as_table,
    materialize_with_metric,
    get_size_limit,
)

HOPS_PER_PASS = 3
PASSES_PER_TABLE = 4
# Each traversal pass broadcasts its edges twice, and 16 passes cover any step count that fits in an int.
MAX_BROADCASTS_PER_TRAVERSAL = 32


def climb(
    nodes: DataFrame, group: str, node: str, parent: str, inherit: Column | None = None
) -> DataFrame:
    """Add each node's ``depth`` and, optionally, ``inherited``: the maximum ``inherit`` over its ancestors.

    Nodes must be unique within their group. A node whose parent is not in the group is a root, with
    depth 0. Nodes in a cycle and their descendants get a null depth. The result is materialized.

    Nodes are sorted into blocks of bounded size, and the edges within each block are resolved in memory.
    Chains that cross blocks are then resolved with joins, so a group may be of any size.
    """

    def build_composite_key(name: str) -> Column:
        return F.concat(
            F.length(F.col(group).cast("string")),
            F.lit(":"),
            F.col(group).cast("string"),
            F.col(name),
        )

    node_value = F.lit(0) if inherit is None else inherit
    initial = nodes.repartitionByRange(group, node).sortWithinPartitions(group, node)
    initial = initial.withColumns(
        {
            "_id": build_composite_key(node),
            "_own": node_value,
            "_up": build_composite_key(parent),
        }
    )
    initial = initial.withColumns(
        {"depth": F.lit(0), "inherited": F.when(F.lit(False), node_value)}
    )
    resolve = partial(
        _resolve_blocks, block_rows=get_size_limit(nodes.sparkSession, BLOCK_ROWS)
    )
    state, n_unresolved = materialize_with_metric(
        initial.mapInArrow(resolve, initial.schema.toNullable()), F.count("_up")
    )

    # Each pass resolves at least one chain that leads to a root, so once progress stops only cyclic chains remain.
    prev_n_unresolved, pass_counter = None, count(1)
    while n_unresolved not in (0, prev_n_unresolved):
        prev_n_unresolved = n_unresolved
        state, n_unresolved = materialize_with_metric(
            _reset_size_estimate(_jump_pointers(state), next(pass_counter)),
            F.count("_up"),
        )
    depth = F.when(F.col("_up").isNull(), F.col("depth")).alias("depth")
    return state.select(
        *nodes.columns, depth, *([] if inherit is None else ["inherited"])
    )


def traverse_chains(start_nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``(origin, node, step)`` for every node reachable from each start node, which is itself step 0.

    ``start_nodes`` holds ``(origin, node)`` and ``edges`` holds ``(node, next)``, at most one per node. A traversal
    stops at a node with no outgoing edge, or before revisiting a node. The result is materialized.
    """
    visited = start_nodes.select("origin", "node", F.lit(0).alias("step"))
    pointers = edges.select("node", "next").dropna()
    stride = 1
    for pass_no in count(1):
        sized_pointers = SizedDataFrame(pointers, MAX_BROADCASTS_PER_TRAVERSAL)
        # Without the hint, Spark would estimate from the compressed input size and broadcast a large edge table anyway.
        join_side = (
            sized_pointers.join_side()
            if sized_pointers.is_small
            else sized_pointers.rows.hint("merge")
        )
        pointers = sized_pointers.rows
        lookup = join_side.toDF("here", "there")
        frontier = visited
        for _ in range(HOPS_PER_PASS):
            frontier = _advance_pointer(frontier, "node", lookup).withColumn(
                "step", F.col("step") + stride
            )
            visited = visited.unionByName(frontier)
        first_visits = visited.groupBy("origin", "node").agg(
            F.min("step").alias("step")
        )
        visited, max_step = materialize_with_metric(first_visits, F.max("step"))
        stride *= HOPS_PER_PASS + 1
        if max_step < stride - 1:
            return visited
        for _ in range(HOPS_PER_PASS):
            pointers = _advance_pointer(pointers, "next", lookup)
        pointers = _reset_size_estimate(pointers, pass_no)


def _reset_size_estimate(df: DataFrame, pass_no: int) -> DataFrame:
    """Periodically materialize ``df`` as a table to reset the planner's size estimate.

    Each self-join multiplies the estimate, until computing it takes longer than the join itself.
    """
    return materialize_as_table(df) if pass_no % PASSES_PER_TABLE == 0 else df


def _advance_pointer(df: DataFrame, column: str, lookup: DataFrame) -> DataFrame:
    """Advance ``column`` by one hop through ``lookup``, dropping rows with no match."""
    return (
        df.join(lookup, F.col(column) == F.col("here"))
        .withColumn(column, F.col("there"))
        .drop("here", "there")
    )


def _jump_pointers(state: DataFrame) -> DataFrame:
    """Run one pointer-jumping pass, merging into each node the state of its next unvisited ancestor ``_up``."""
    ancestors = state.select(
        F.col("_id").alias("_above"),
        F.col("_up").alias("_next"),
        (F.col("depth") + 1).alias("_gain"),
        F.greatest("_own", "inherited").alias("_offer"),
    )
    updated = state.where(F.col("_up").isNotNull()).join(
        ancestors, F.col("_up") == F.col("_above"), "left"
    )
    updated = updated.withColumns(
        {
            "_up": F.col("_next"),
            "depth": F.col("depth")
            + F.when(F.col("_above").isNull(), 0).otherwise(F.col("_gain")),
            "inherited": F.greatest("inherited", "_offer"),
        }
    )
    return updated.select(state.columns).unionByName(state.where(F.col("_up").isNull()))


def _resolve_blocks(
    batches: Iterator[pa.RecordBatch], block_rows: int
) -> Iterator[pa.RecordBatch]:
    buffer, n_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_rows += len(batch)
        if n_rows >= block_rows:
            yield _resolve_block(pa.concat_batches(buffer))
            buffer, n_rows = [], 0
    if buffer:
        yield _resolve_block(pa.concat_batches(buffer))


def _resolve_block(block: pa.RecordBatch) -> pa.RecordBatch:
    """Repeat the ``_jump_pointers`` step in memory until every chain ends, leaves the block or is found to be cyclic."""
    ancestor_ids = block["_up"]
    depth = block["depth"]
    inherited = block["inherited"]
    ancestor_idx = pc.index_in(ancestor_ids, block["_id"])
    for _ in range(len(block).bit_length()):
        if ancestor_idx.null_count == len(block):
            break
        in_block = ancestor_idx.is_valid()
        depth = pc.if_else(
            in_block,
            pc.add(pc.add(depth, depth.take(ancestor_idx)), pa.scalar(1, depth.type)),
            depth,
        )
        inherited = pc.max_element_wise(
            inherited, inherited.take(ancestor_idx), block["_own"].take(ancestor_idx)
        )
        ancestor_ids = pc.if_else(
            in_block, ancestor_ids.take(ancestor_idx), ancestor_ids
        )
        ancestor_idx = ancestor_idx.take(ancestor_idx)
    is_cyclic = ancestor_idx.is_valid()
    updates = {
        "_up": pc.if_else(is_cyclic, None, ancestor_ids),
        "depth": pc.if_else(is_cyclic, None, depth),
        "inherited": inherited,
    }
    return pa.record_batch(
        {name: updates.get(name, block[name]) for name in block.schema.names}
    )
