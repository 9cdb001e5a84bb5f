"""Physical plan tests for performance at scale: predicate pushdown, pruning, shuffle counts and skew handling."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from shardwake.jobs.archiving import archive_log
from shardwake.jobs.reading import plan_read
from shardwake.operators.delivery import (
    fetch_records,
    number_deliveries,
    read_one_shard,
)
from shardwake.operators.parsers import plain_parser
from shardwake.plans.checkpoints import NUMBERED_KINDS, valid_readers
from shardwake.plans.cursors import CURSOR_COLUMNS
from shardwake.queries import decoding, reads
from shardwake.session import (
    BROADCAST_BYTES,
    SHARED_FOLDER_SETTING,
    prepare_lookup,
    new_shared_path,
    settings,
)
from shardwake.sources.tables import Tables
from tests.support.rows import get_query_plan


def test_narrow_read_prunes_image_columns(spark, sample_dir, capsys):
    plan = get_query_plan(reads.after_sequence(spark, sample_dir), capsys)
    assert "ReadSchema" in plan and "image" not in plan
    assert len(re.findall(r"\(\d+\) Exchange", plan)) == 1
    assert "NestedLoop" not in plan and "Cartesian" not in plan


@pytest.mark.parametrize(
    "name",
    ["decode_scalars", "decode_numbers", "decode_binary", "decode_sets", "new_images"],
)
def test_decoding_adds_no_python_udf_or_extra_shuffle(spark, sample_dir, capsys, name):
    plan = get_query_plan(getattr(decoding, name)(spark, sample_dir), capsys)
    assert "Python" not in plan and "partial_min_by" in plan
    assert len(re.findall(r"\(\d+\) Exchange", plan)) == 1


def test_single_shard_filter_is_pushed_down_to_scan(
    spark, hostile_dir, tmp_path, capsys
):
    deliveries = Tables(spark, hostile_dir).change_records
    assert re.search(
        r"PushedFilters.*EqualTo\(shard_id,a\)",
        get_query_plan(read_one_shard(deliveries, "hot", "a"), capsys),
    )
    archive = archive_log(deliveries, str(tmp_path))["parquet"]
    assert re.search(
        r"PartitionFilters.*bucket",
        get_query_plan(archive.read_shard("hot", "a"), capsys),
    )


@pytest.mark.parametrize(("limit", "is_broadcast"), [("20000", True), ("10000", False)])
def test_lookup_is_broadcast_only_when_measured_size_is_within_limit(
    strained_session, capsys, limit, is_broadcast
):
    session = strained_session()
    session.conf.set(BROADCAST_BYTES[0], limit)
    lookup = prepare_lookup(
        session.range(100).withColumn("text", F.repeat(F.lit("x"), 100))
    )
    assert (
        "BroadcastHashJoin"
        in get_query_plan(session.range(1000).join(lookup, "id"), capsys)
    ) == is_broadcast


def test_skew_join_splits_hot_shard_when_too_large_to_broadcast(
    strained_session, capsys
):
    session = strained_session()
    skew_conf = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    deliveries = session.range(40_000).select(
        F.col("id").alias("delivery_id"),
        F.lit("one").alias("stream_arn"),
        F.when(F.col("id") % 2 == 0, 0)
        .otherwise(F.col("id") % 999)
        .cast("string")
        .alias("shard_id"),
        F.col("id").cast("string").alias("sequence_number"),
    )
    with settings(session, skew_conf):
        records = fetch_records(
            deliveries, deliveries.select("stream_arn", "shard_id").distinct()
        )
        assert len(records.collect()) == 40_000
    assert "skew=true" in get_query_plan(records, capsys)


@pytest.mark.parametrize("limit", ["0", "100000000"])
def test_images_are_filtered_before_parsing_and_shuffled_only_by_record_key(
    strained_session, sample_dir, capsys, limit
):
    session = strained_session()
    session.conf.set(BROADCAST_BYTES[0], limit)
    tables = Tables(session, sample_dir)
    sequence_readers = valid_readers(tables.readers, *NUMBERED_KINDS)
    cursors = plan_read(
        tables.change_records, tables.stream_descriptions, sequence_readers
    )
    records = fetch_records(
        tables.change_records,
        cursors.select(*CURSOR_COLUMNS, "depth"),
        plain_parser,
        number_deliveries,
    )
    tree, details = get_query_plan(records, capsys).split("\n\n", 1)
    assert (
        tree.index("ArrowEvalPython")
        < tree.index("LeftSemi")
        < tree.index("Scan parquet")
    )
    image_shuffles = re.findall(
        r"\(\d+\) Exchange\nInput.*(?:_image|valueWithExtremum).*\nArguments: (.*)",
        details,
    )
    assert 1 <= len(image_shuffles) <= 2 and all(
        "seq_key" in partitioning for partitioning in image_shuffles
    )


def test_min_sequence_bound_is_pushed_down_to_archive_scan(
    spark, hostile_dir, tmp_path, capsys
):
    archive = archive_log(Tables(spark, hostile_dir).change_records, str(tmp_path))[
        "parquet"
    ]
    cursors = spark.createDataFrame(
        [("hot", "a", "05")], "stream_arn string, shard_id string, floor_key string"
    )
    assert re.search(
        r"PushedFilters.*GreaterThan\(seq_key,05\)",
        get_query_plan(fetch_records(archive.read(), cursors), capsys),
    )


def test_cluster_requires_configured_shared_folder():
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=lambda folder: None,
    )
    configured_session = SimpleNamespace(
        sparkContext=context, conf={SHARED_FOLDER_SETTING: "hdfs://cluster/shared/"}
    )
    assert new_shared_path(configured_session, "job").startswith(
        "hdfs://cluster/shared/shardwake/job-"
    )
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        new_shared_path(SimpleNamespace(sparkContext=context, conf={}), "job")
