import json

import pytest
from pyspark.sql import functions as F

from shardwake.jobs import archiving, replication
from shardwake.jobs.listings import update_catalog
from shardwake.operators.items import restore_backups
from shardwake.operators.records import deduplicate_records
from shardwake.sinks.archive import ShardArchive
from shardwake.sinks.tables import Journal, KeyedTable, Table
from shardwake.sources.lines import read_line_folders
from shardwake.sources.schemas import (
    ARCHIVE_LINES_SCHEMA,
    REPLICA_ITEMS_SCHEMA,
    SAVED_POSITIONS_SCHEMA,
)
from shardwake.sources.tables import Tables
from tests.support.rows import (
    STREAM,
    at,
    make_delivery,
    descriptions,
    create_df,
    key,
    log,
    collect_sequence_numbers,
    poll,
    readers,
    values,
)


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = Table(spark, f"{tmp_path}/a [table]")
    with pytest.raises(FileNotFoundError):
        table.read()
    table.write(spark.range(2))
    with pytest.raises(Exception, match="lost power"):
        table.write(
            spark.range(9).where(F.assert_true(F.col("id") < 8, "lost power").isNull())
        )
    assert values(table.read()) == [0, 1]
    table.write(spark.range(5, 6))
    assert (values(table.read()), values(table.read(0))) == ([5], [0, 1])


def test_journal_write_is_idempotent_per_version(spark, tmp_path):
    journal = Journal(spark, str(tmp_path))
    for version, start in ((0, 1), (1, 2), (1, 3)):
        journal.write(spark.range(start, start + 1), version)
    assert values(journal.read()) == [1, 2]


def test_keyed_table_reads_are_consistent_across_compactions(spark, tmp_path):
    def sum_by_id(df):
        return df.groupBy("id").agg(F.sum("n").alias("n"))

    table = KeyedTable(spark, str(tmp_path), sum_by_id, compact_every=3)
    for batch_id in range(5):
        table.upsert(
            spark.range(batch_id, batch_id + 2).withColumn("n", F.lit(1)), batch_id
        )
    assert values(table.read()) == [(0, 1), (1, 2), (2, 2), (3, 2), (4, 2), (5, 1)]
    assert values(table.read(1)) == [(0, 1), (1, 2), (2, 1)]
    assert len({path.rsplit("/", 1)[0] for path in table.read().inputFiles()}) == 2


def test_archive_round_trip_preserves_records(spark, hostile_dir, tmp_path):
    deliveries = Tables(spark, hostile_dir).change_records
    archiving.archive_log(deliveries, str(tmp_path), ["json"], buckets=2)
    archiving.archive_log(deliveries, str(tmp_path), ["parquet", "json"], buckets=5)
    records = deduplicate_records(deliveries)
    for file_format in ("parquet", "json"):
        archive = ShardArchive(spark, f"{tmp_path}/{file_format}", file_format)
        assert values(archive.read()) == values(records)
        assert values(archive.read_shard("hot", "a")) == values(
            records.where("stream_arn = 'hot' and shard_id = 'a'")
        )
    for path in (tmp_path / "json").rglob("part-*.json"):
        lines = map(json.loads, path.read_bytes().splitlines())
        sort_keys = [
            (line["stream_arn"], line["shard_id"], line["seq_key"]) for line in lines
        ]
        assert sort_keys == sorted(sort_keys)


def test_backfill_from_raw_lines_in_shard_partitions_is_idempotent(spark, tmp_path):
    partition_dir = tmp_path / "lines" / f"stream_arn={STREAM}" / "shard_id=007"
    partition_dir.mkdir(parents=True)
    # The last line is deliberately malformed test data.
    texts = [
        json.dumps(
            {"eventID": "old", "dynamodb": {"SequenceNumber": n, "SizeBytes": 4}}
        )
        for n in "122"
    ]
    (partition_dir / "part.json").write_text("\n".join([*texts, "cut off"]))
    lines = read_line_folders(spark, f"{tmp_path}/lines")
    deliveries = log(spark, make_delivery(1, "007", 2), make_delivery(2, "007", 3))
    for _ in range(2):
        merged = archiving.backfill_log(deliveries, lines, f"{tmp_path}/merged")
        assert values(merged, "seq_key", "found_in", "event_id", "size_bytes") == [
            (key(1), "archive", "old", 4),
            (key(2), "both", None, None),
            (key(3), "log", None, None),
        ]
    quarantine = Table(spark, f"{tmp_path}/merged/quarantine").read()
    assert values(quarantine, "raw_line", "reason") == [("cut off", "malformed")]


def test_invalid_deliveries_are_quarantined_with_reason(spark, tmp_path):
    invalid = [
        make_delivery(2, "a", None),
        make_delivery(3, "a", 3, key_attrs="{}"),
        make_delivery(4, "a", 4, event_name="modify"),
    ]
    deliveries = log(spark, make_delivery(1, "a", 1), *invalid)
    archiving.clean_log(deliveries, f"{tmp_path}/log")
    replication.build_replica(deliveries, f"{tmp_path}/replica")
    reasons = ["missing_sequence_number", "no_item_key", "unknown_event_name"]
    assert (
        values(Table(spark, f"{tmp_path}/log/quarantine").read(), "reason")
        == reasons[:1]
    )
    assert (
        values(Table(spark, f"{tmp_path}/replica/quarantine").read(), "reason")
        == reasons
    )


def test_copy_tracks_positions_and_load_quarantines_invalid_lines(spark, tmp_path):
    texts = [
        '{"dynamodb":{"SequenceNumber":"10"}}',
        '{"dynamodb":{"SequenceNumber":"9"}}',
        "[]",
    ]
    lines = create_df(
        spark,
        ARCHIVE_LINES_SCHEMA,
        ({"line_id": n, "shard_id": "a", "raw_line": t} for n, t in enumerate(texts)),
    )
    archiving.copy_archive_lines(lines, str(tmp_path))
    archiving.load_archive_lines(lines, str(tmp_path))
    assert values(
        Table(spark, f"{tmp_path}/positions").read(), "shard_id", "last_seq_key"
    ) == [("a", key(10))]
    assert values(Table(spark, f"{tmp_path}/quarantine").read(), "raw_line") == ["[]"]


def test_retention_keeps_shards_with_unread_records(spark, tmp_path):
    shards = [
        ("done", None, 1, 9),
        ("needed", "done", 10, 19),
        ("listed", "needed", 20, None),
    ]
    deliveries = log(
        spark,
        *(make_delivery(start, shard_id, start) for shard_id, _, start, _ in shards),
    )
    pages = descriptions(spark, poll(0, *shards), poll(1, shards[2]))
    positions = create_df(
        spark,
        SAVED_POSITIONS_SCHEMA,
        [{"reader_id": 0, "shard_id": "done", "sequence_number": "1"}],
    )
    archiving.apply_retention(
        deliveries,
        pages,
        readers(spark, ("trim-horizon", None)),
        positions,
        str(tmp_path),
    )
    assert collect_sequence_numbers(
        ShardArchive(spark, f"{tmp_path}/archive").read()
    ) == [10, 20]
    assert values(Table(spark, f"{tmp_path}/dropped_shards").read(), "shard_id") == [
        "done"
    ]


def test_backup_rerun_overwrites_only_selected_period(spark, tmp_path):
    newer = make_delivery(1, "a", 9)
    late = make_delivery(400, "a", 5, new_image="late")
    replication.write_backups(
        log(spark, newer, late, make_delivery(401, "a", 6, "mistake")), str(tmp_path)
    )
    backups = replication.write_backups(
        log(spark, newer, late, make_delivery(402, "a", 9)),
        str(tmp_path),
        periods=[at(360)],
    )
    assert values(backups, "period_start", "seq_key") == [
        (at(0), key(9)),
        (at(360), key(5)),
    ]
    assert values(restore_backups(backups), "item_key", "seq_key", "n_changes") == [
        ("id=x", key(9), 2)
    ]
    assert {path.name for path in tmp_path.glob("*/*/period=*")} == {
        "period=20250303T000000",
        "period=20250303T060000",
    }


def test_replica_merge_is_idempotent(spark, tmp_path):
    replica_items = [
        make_delivery(0, "a", 5, item) | {"copy_id": n, "image": "{}"}
        for n, item in enumerate(["x", "y", "z"])
    ]
    replication.load_replica(
        create_df(spark, REPLICA_ITEMS_SCHEMA, [*replica_items, {"copy_id": 9}]),
        str(tmp_path),
    )
    remove_event = make_delivery(2, "a", 7, "y", event_name="REMOVE")
    deliveries = log(
        spark, make_delivery(1, "a", 6), remove_event, make_delivery(3, "a", 8, "n")
    )
    merged = values(replication.update_replica(deliveries, str(tmp_path)))
    assert [(row[1], row[-1]) for row in merged] == [
        ("id=n", "inserted"),
        ("id=x", "updated"),
        ("id=z", "kept"),
    ]
    assert values(replication.update_replica(deliveries, str(tmp_path))) == merged
    assert values(Table(spark, f"{tmp_path}/quarantine").read(), "copy_id") == [9]


def test_catalog_merge_is_independent_of_poll_order(spark, tmp_path):
    polls = [
        poll(0, ("a", None, 1, None)),
        poll(1, ("a", None, 1, 9), ("b", "a", 10, None)),
        poll(2),
        poll(3),
    ]
    full_load = update_catalog(descriptions(spark, *polls), f"{tmp_path}/once")
    for poll_indices in ([3, 1], [0], [2, 1]):
        incremental_load = update_catalog(
            descriptions(spark, *(polls[n] for n in poll_indices)), f"{tmp_path}/steps"
        )
    assert values(incremental_load) == values(full_load)
    assert values(full_load, "shard_id", "closed_seen_at", "trimmed_at") == [
        ("a", at(1), at(2)),
        ("b", None, at(2)),
    ]
