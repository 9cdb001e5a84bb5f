"""Tests for optimizations that skip work without changing results. All rows and malformed images are synthetic."""

import json
import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from shardwake.functions import nested, tagged
from shardwake.jobs.archiving import archive_log
from shardwake.jobs.replication import write_backups
from shardwake.operators import records
from shardwake.operators.chains import traverse_chains
from shardwake.session import BROADCAST_BYTES, SizedDataFrame
from shardwake.streaming.parents_first import ParentsFirstReader
from tests.support.rows import (
    make_delivery,
    descriptions,
    create_df,
    log,
    collect_sequence_numbers,
    poll,
    values,
)


@pytest.fixture
def session(spark):
    return spark.newSession()


@pytest.fixture
def redelivered(session):
    """Return a change log of twenty records, one of which is delivered twice."""
    rows = [
        *(make_delivery(n, "a", n) for n in range(1, 21)),
        make_delivery(21, "a", "007"),
    ]
    return log(session, *rows).withColumn("is_watched", F.lit(True))


@pytest.fixture
def compared(monkeypatch):
    """Record how many ``redelivered`` rows enter each deduplication aggregation."""
    counts, original_reduce = [], records._reduce

    def reduce_spy(df, key, *args):
        if "is_watched" in df.columns and "item_key" not in key:
            counts.append(df.count())
        return original_reduce(df, key, *args)

    monkeypatch.setattr(records, "_reduce", reduce_spy)
    return counts


@pytest.mark.parametrize("limit", ["0", "1000000"])
def test_removes_duplicates_with_and_without_broadcast(session, limit):
    session.conf.set(BROADCAST_BYTES[0], limit)
    expected = [
        (None, None, 1),
        (None, "x", 2),
        ("x", None, 3),
        ("x", "x", 4),
        ("y", "x", 5),
    ]
    df = session.createDataFrame(
        [(None, None, 7), ("x", "x", 4), *expected], "a string, b string, n int"
    )
    assert values(records.deduplicate_wide_rows(df, ["a", "b"], "n")) == expected


def test_archive_deduplicates_only_redelivered_records(redelivered, compared, tmp_path):
    archived = archive_log(redelivered, str(tmp_path))["parquet"].read()
    assert (
        collect_sequence_numbers(archived)
        == values(archived, "delivery_id")
        == list(range(1, 21))
    )
    assert compared == [2]


def test_buffered_records_are_deduplicated_only_if_redelivered(
    session, redelivered, compared, tmp_path
):
    # Large enough to broadcast the hashes of the record groups, but not the groups themselves.
    session.conf.set(BROADCAST_BYTES[0], "64")
    pages = descriptions(session, poll(0, ("a", None, 1, None)))
    job = ParentsFirstReader(session, str(tmp_path), lambda: pages, timedelta(0))
    job.replay(redelivered, "delivery_id", n_batches=1)
    assert collect_sequence_numbers(job.released(), "release_no") == list(range(1, 21))
    assert compared == [2]


def test_chain_traversal_iterations_share_broadcast_limit(session, monkeypatch):
    session.conf.set(BROADCAST_BYTES[0], "1000")
    broadcast_flags = []
    original_join_side = SizedDataFrame.join_side

    def join_side_spy(sized_df):
        broadcast_flags.append(
            sized_df.is_small and sized_df.rows.sparkSession is session
        )
        return original_join_side(sized_df)

    monkeypatch.setattr(SizedDataFrame, "join_side", join_side_spy)
    edges = session.range(30).selectExpr("id AS node", "id + 1 AS next")
    visited_nodes = traverse_chains(
        session.range(1).selectExpr("id AS origin", "id AS node"), edges
    )
    assert values(visited_nodes, "node", "step") == [(n, n) for n in range(31)]
    assert not any(broadcast_flags)


def test_string_and_number_fast_path_matches_generic_serializer(monkeypatch):
    raw_values = [
        "0",
        "-0",
        "-0.5",
        "10",
        "010",
        "1.50",
        "1.",
        ".5",
        "+1",
        "1e3",
        "1\n",
        "",
        "9" * 60,
        'é"',
        1,
        None,
    ]
    for value in [
        *({tag: raw_value} for tag in "SNsn" for raw_value in raw_values),
        {"N": "1", "S": "x"},
        {},
        "x",
    ]:
        item = {"b": value, "a": {"BOOL": True}}
        assert nested._serialize_item(item) == nested._serialize_value(
            {"M": item}, by_meaning=False
        )
    assert json.loads(
        nested._serialize_item({"s": {"S": "x"}, "n": {"N": "-1.5"}})
    ) == {"n": -1.5, "s": "x"}


def test_image_and_key_fast_paths_agree_with_full_parsing(session):
    keys = [
        {"b": {"S": "x y"}, "a": {"N": "07"}},
        {"a": {"B": "AA=="}, "é": {"S": ""}},
        {"": {"S": "x"}},
    ]
    item = {
        "n": {"NS": ["1", "-2e3"]},
        "l": {"L": [{"M": {"t": {"BOOL": True}}}, {"NULL": True}]},
        "e": {"M": {}},
    }
    valid_images = [
        json.dumps(image, separators=(",", ":"), ensure_ascii=False)
        for image in [*keys, item]
    ] + [json.dumps(item)]
    rng = random.Random(1)

    def mutate_text(text):
        position = rng.randrange(len(text) + 1)
        return (
            text[:position]
            + rng.choice(["", *'{}[],:" \\\n1x'])
            + text[position + rng.randrange(2) :]
        )

    images = [
        *valid_images,
        *(mutate_text(image) for image in valid_images for _ in range(600)),
    ]
    text_col = F.col("text")
    results = create_df(
        session, "text string", ({"text": image} for image in images)
    ).select(
        text_col,
        tagged.matches_valid_image_pattern(text_col),
        nested.is_valid_image(text_col),
        F.map_entries(tagged.parse_key_values(text_col)),
        F.map_entries(tagged._parse_json_key_values(text_col)),
    )
    for (
        image,
        matches_pattern,
        is_valid,
        fast_path_keys,
        parsed_keys,
    ) in results.collect():
        assert (image in valid_images) <= matches_pattern <= is_valid
        assert fast_path_keys == parsed_keys


def test_backup_deduplicates_only_redelivered_records(redelivered, compared, tmp_path):
    backup = write_backups(redelivered, str(tmp_path))
    assert (collect_sequence_numbers(backup), values(backup, "n_changes")) == (
        [20],
        [20],
    )
    assert compared == [2]
