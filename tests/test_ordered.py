import random

import pytest
from pyspark.sql import functions as F

from shardwake.operators import ordered
from shardwake.session import SLICE_ROWS
from tests.support.rows import create_df, values
from tests.support.world import group_by


def make_skewed_rows():
    """Generate rows with two hot keys (one null), each about a third of the data, and many small groups.

    Some values are null.
    """
    rng = random.Random(7)
    return [
        {
            "g": rng.choice(["hot", None, f"g{n % 40}"]),
            "place": position,
            "v": rng.choice([None, rng.randint(-9, 99)]),
        }
        for n, position in enumerate(rng.sample(range(10_000), 600))
    ]


@pytest.fixture(params=["whole groups", "sliced groups"])
def session(request, spark, strained_session):
    return spark if request.param == "whole groups" else strained_session()


def test_running_aggregates_match_reference(session):
    rows = make_skewed_rows()
    actual = ordered.with_running_aggregates(
        create_df(session, "g string, place int, v int", rows),
        ["g"],
        ["place"],
        before=ordered.sum_before(F.col("v")),
        after=ordered.sum_after(F.col("v")),
        highest=ordered.max_before(F.col("v")),
        lowest=ordered.min_after(F.col("v")),
        left=ordered.lag_struct("place", "v"),
        right=ordered.lead_struct("place", "v"),
    )
    expected = {}
    for group in group_by(rows, lambda row: row["g"]).values():
        pairs = sorted((row["place"], row["v"]) for row in group)
        for n, (position, _) in enumerate(pairs):
            earlier, later = (
                [v for _, v in frame if v is not None]
                for frame in (pairs[:n], pairs[n + 1 :])
            )
            extremes = max(earlier, default=None), min(later, default=None)
            expected[position] = (
                sum(earlier),
                sum(later),
                *extremes,
                [None, *pairs][n],
                [*pairs, None][n + 1],
            )
    assert {row.place: tuple(row[3:]) for row in actual.collect()} == expected


def test_as_of_aggregates_include_facts_at_or_before_probe_position(session):
    facts = [row for row in make_skewed_rows() if row["g"]]
    probes = [
        {"id": n, "g": row["g"], "place": row["place"] - n % 2}
        for n, row in enumerate(facts[:60])
    ]
    probes += [{"id": 100 + n, "g": "hot", "place": 5000} for n in range(100)] + [
        {"id": 999, "g": "none", "place": 0}
    ]
    actual = ordered.with_aggregates_as_of(
        create_df(session, "g string, place int, v int", facts),
        create_df(session, "id bigint, g string, place int", probes),
        ["g"],
        "place",
        probe_id="id",
        total=ordered.sum_before(F.col("v")),
    )
    assert values(actual, "id", "total") == [
        (
            probe["id"],
            sum(
                f["v"] or 0
                for f in facts
                if f["g"] == probe["g"] and f["place"] <= probe["place"]
            ),
        )
        for probe in probes
    ]


def test_skewed_group_is_distributed_across_partitions(spark):
    session = spark.newSession()
    session.conf.set(SLICE_ROWS[0], "500")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    numbered = ordered.number_rows(
        session.range(30_000).withColumn("g", F.col("id") < 0), ["g"], ["id"], "n"
    )
    partitions = numbered.groupBy(F.spark_partition_id()).agg(
        F.count("*"), F.count_if(F.col("n") != F.col("id") + 1)
    )
    assert all(
        n_rows < 30_000 / 4 and n_mismatches == 0
        for _, n_rows, n_mismatches in partitions.collect()
    )
