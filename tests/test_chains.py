import random

import pytest
from pyspark.sql import functions as F

from shardwake.operators.chains import climb, traverse_chains
from tests.support.rows import create_df, values


def make_cyclic_graph():
    """Build a parent map with a 300-node chain, a 50-node cycle with a tail, a self-loop and random edges."""
    rng = random.Random(3)
    names = [f"n{n}" for n in rng.sample(range(1000), 460)]
    parents = dict(zip(names[:300], ["unlisted", *names[:299]], strict=True))
    parents |= dict(zip(names[300:360], [names[349], *names[300:359]], strict=True))
    return (
        parents
        | {name: rng.choice([None, *names]) for name in names[360:]}
        | {"self": "self"}
    )


def trace_path(node, edges):
    path = [node]
    while edges.get(path[-1]) is not None and edges[path[-1]] not in path:
        path.append(edges[path[-1]])
    return path


@pytest.mark.parametrize("is_strained", [False, True])
def test_depth_and_inherited_values_match_reference(
    spark, strained_session, is_strained
):
    parents = make_cyclic_graph()
    rows = [
        {"g": g, "node": node, "parent": parent}
        for node, parent in parents.items()
        for g in ("a", "ab")
    ]
    nodes = create_df(
        strained_session() if is_strained else spark,
        "g string, node string, parent string",
        rows,
    )
    actual = climb(nodes, "g", "node", "parent", inherit=F.col("node")).collect()
    assert len(actual) == len(rows)
    for row in actual:
        path = [node for node in trace_path(row.node, parents) if node in parents]
        if parents[path[-1]] in parents:
            assert row.depth is None
        else:
            assert (row.depth, row.inherited) == (
                len(path) - 1,
                max(path[1:], default=None),
            )


def test_composite_keys_with_same_concatenation_do_not_collide(spark):
    rows = [{"g": "a", "node": "bc"}, {"g": "ab", "node": "d", "parent": "c"}]
    nodes = create_df(spark, "g string, node string, parent string", rows)
    assert values(climb(nodes, "g", "node", "parent"), "depth") == [0, 0]


def test_traversal_scales_to_long_chains(spark):
    edges = spark.range(70_000).select(
        F.col("id").alias("node"), (F.col("id") + 1).alias("next")
    )
    visited = traverse_chains(
        edges.where("node = 0").withColumn("origin", F.lit(0)), edges
    )
    assert visited.where("step = node").count() == 70_001


def test_traversal_matches_reference(spark):
    edges = make_cyclic_graph()
    starts = [*list(edges)[::23], "self", "unknown", list(edges)[299], list(edges)[359]]
    visited = traverse_chains(
        create_df(
            spark,
            "origin int, node string",
            ({"origin": n, "node": node} for n, node in enumerate(starts)),
        ),
        create_df(
            spark,
            "node string, next string",
            ({"node": src, "next": dst} for src, dst in edges.items()),
        ),
    )
    assert values(visited, "origin", "step", "node") == [
        (origin, step, node)
        for origin, start in enumerate(starts)
        for step, node in enumerate(trace_path(start, edges))
    ]
