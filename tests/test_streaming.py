import re
import time
from datetime import timedelta
from unittest.mock import ANY

import pytest
from pyspark.errors import AnalysisException, StreamingQueryException
from pyspark.sql import functions as F

from shardwake.operators.parsers import raw_parser, find_parser_failures
from shardwake.queries.continuous import stream_parents_first
from shardwake.queries.item_schemas import STATUS_AND_AMOUNT_SCHEMA
from shardwake.session import BATCH_ROWS, settings
from shardwake.sources.landing import (
    LandingFolder,
    compute_split_bounds,
    split_at_bounds,
)
from shardwake.sources.schemas import ARCHIVE_LINES_SCHEMA, READER_STATUSES_SCHEMA
from shardwake.sources.tables import Tables
from shardwake.streaming.discovery import ShardFollower
from shardwake.streaming.job import with_pages
from shardwake.streaming.lineage import LineageReader
from shardwake.streaming.monitors import ProgressLog, ReaderHealth
from shardwake.streaming.parents_first import (
    ParentsFirstReader,
    max_arrival_delay,
    with_heartbeat,
)
from shardwake.streaming.readers import (
    AtMostOnceReader,
    ContinuousReader,
    ErrorRouter,
    LogCopier,
)
from shardwake.streaming.replicas import LiveTotals
from tests.support.expected import load_reference_dataset
from tests.support.rows import (
    at,
    make_delivery,
    descriptions,
    create_df,
    image,
    key,
    log,
    collect_sequence_numbers,
    get_query_plan,
    poll,
    readers,
    values,
)
from tests.support.world import group_by


@pytest.fixture
def feed(spark, tmp_path):
    """Return a helper that writes each batch to the landing folder and runs a new job instance on it.

    With ``crash``, the last batch fails before its checkpoint commit and is reprocessed on restart.
    """

    def run(job_class, batches, *job_args, crash=False):
        landing = LandingFolder(spark, f"{tmp_path}/landing", batches[0].schema)
        for batch_df in batches:
            landing.land(batch_df)
            if crash and batch_df is batches[-1]:
                with pytest.raises(StreamingQueryException, match="lost power"):
                    make_crashing_job_class(job_class)(
                        spark, f"{tmp_path}/job", *job_args
                    ).catch_up(landing.stream())
            job = job_class(spark, f"{tmp_path}/job", *job_args)
            job.catch_up(landing.stream())
        return job

    return run


def make_crashing_job_class(job_class):
    class CrashingJob(job_class):
        def process(self, batch_df, batch_id):
            super().process(batch_df, batch_id)
            raise OSError("lost power")

    return CrashingJob


def reports(job):
    return [
        row[1:]
        for row in values(job.statuses.read(), "reported_at", "status", "error_text")
    ]


def corrupt_parquet_files(folder):
    """Corrupt all Parquet files under ``folder`` so that any later attempt to read them fails the test."""
    files = list(folder.rglob("*.parquet"))
    assert files
    for file in files:
        file.write_bytes(b"spoiled")


def wait_until(condition):
    deadline = time.monotonic() + 120
    while not condition():
        assert time.monotonic() < deadline
        time.sleep(0.2)


def test_restart_does_not_lose_or_duplicate_records(spark, feed, tmp_path):
    duplicates = [
        make_delivery(2, "a", 5, event_id="again"),
        make_delivery(1, "a", "05", event_id="first"),
    ]
    first_df = log(spark, *duplicates, make_delivery(3, "a", "x"))
    second_df = log(
        spark,
        make_delivery(3, "a", "x"),
        make_delivery(4, "a", 5),
        make_delivery(5, "a", 2),
        make_delivery(6, "new", 5),
    )
    job = feed(LogCopier, [first_df, second_df], crash=True)
    job.catch_up(LandingFolder(spark, f"{tmp_path}/landing").stream())
    assert values(job.records.read(), "delivery_id", "event_id") == [
        (1, "first"),
        (5, None),
        (6, None),
    ]
    assert values(job.quarantine.read(), "delivery_id") == [3]
    assert reports(job) == [
        *[("start", None), ("read-in", None), ("exhausted", None)],
        *[("start", None), ("read-in", "lost power"), ("shutting-down", ANY)],
        *[("start", None), ("read-in", None), ("exhausted", None)],
        *[("start", None), ("read-in", "timeout"), ("exhausted", None)],
    ]


def test_recomputed_batch_produces_same_records(spark, feed):
    class CacheEvictingCopier(LogCopier):
        """Unpersists the cached batch to simulate executor loss."""

        def process(self, batch_df, batch_id):
            self.records.write(batch_df.unpersist(blocking=True).select("*"), batch_id)

    job = feed(
        CacheEvictingCopier,
        [
            log(spark, make_delivery(1, "a", 5)),
            log(spark, make_delivery(2, "a", 5), make_delivery(3, "a", 6)),
        ],
    )
    assert values(job.records.read(), "delivery_id") == [1, 3]


def test_continuous_reader_discovers_new_shards_until_stopped(spark, tmp_path):
    landing = LandingFolder(spark, f"{tmp_path}/landing")
    landing.land(log(spark, make_delivery(1, "a", 5)))
    readers_df = readers(spark, ("latest", None), started=1)
    consumed = []
    job = ContinuousReader(
        spark,
        f"{tmp_path}/job",
        readers_df,
        landing.read(),
        consumer=lambda df, _: consumed.extend(collect_sequence_numbers(df)),
    )
    query = job.start(landing.stream(), interval_ms=100)
    try:
        wait_until(lambda: ("read-in", "timeout") in reports(job))
        landing.land(
            log(
                spark,
                make_delivery(2, "a", 4),
                make_delivery(3, "a", 6),
                make_delivery(4, "b", 1),
                make_delivery(5, "b", None),
            )
        )
        query.processAllAvailable()
    finally:
        job.stop()
    assert not query.isActive and reports(job)[-1] == ("shutting-down", None)
    assert values(job.positions.read(), "shard_id", "n_records", "last_seq_key") == [
        ("a", 1, key(6)),
        ("b", 1, key(1)),
    ]
    assert sorted(consumed) == [1, 6]
    assert values(job.errors.read(), "reason") == ["missing_sequence_number"]


def test_live_totals_handle_group_changes_deletes_and_late_updates(spark, feed, capsys):
    first_df = log(
        spark,
        make_delivery(1, "a", 10, "moves", new_image=image("open", "5")),
        make_delivery(2, "a", 20, "gone", event_name="REMOVE"),
        make_delivery(3, "a", 30, "grows", new_image=image("paid", "1")),
    )
    second_df = log(
        spark,
        make_delivery(4, "b", 40, "moves", new_image=image("paid", "7")),
        make_delivery(5, "a", 15, "gone", new_image=image("void", "9")),
        make_delivery(6, "b", 50, "grows", new_image=image("paid", "2.5")),
    )
    job = feed(
        LiveTotals,
        [first_df, second_df],
        STATUS_AND_AMOUNT_SCHEMA,
        "status",
        "amount",
        crash=True,
    )
    assert values(job.totals.read(), "status", "n_items", "total_amount") == [
        ("paid", 2, 9.5)
    ]
    assert values(job.items.read().where("is_deleted"), "item_key", "seq_key") == [
        ("id=gone", key(20))
    ]
    assert re.search(
        r"PushedFilters.*In\(bucket",
        get_query_plan(job.stored_versions(job.items.read(), 2), capsys),
    )


def test_reader_positions_are_preserved_on_batch_retry(spark, feed):
    first_df = log(spark, make_delivery(1, "a", 5), make_delivery(2, "a", 4))
    second_df = log(
        spark,
        make_delivery(3, "a", 5),
        make_delivery(4, "a", None),
        make_delivery(5, "a", 6),
    )
    job = feed(AtMostOnceReader, [first_df, second_df], crash=True)
    assert values(job.records.read(), "emit_no", "delivery_id") == [(1, 1), (2, 5)]
    assert values(job.skipped.read(), "delivery_id", "reason") == [
        (2, "not_above_position"),
        (3, "not_above_position"),
        (4, "missing_sequence_number"),
    ]


def test_progress_is_not_counted_twice(spark, feed):
    first_df = log(spark, make_delivery(1, "a", 9))
    second_df = log(
        spark,
        make_delivery(1, "a", 9),
        make_delivery(2, "a", ""),
        make_delivery(70, "a", 3),
    )
    progress_df = feed(ProgressLog, [first_df, second_df], crash=True).progress()
    assert values(
        progress_df, "hour_start", "n_records", "n_rejected", "last_seq_key"
    ) == [
        (at(0), 1, 1, key(9)),
        (at(60), 1, 0, key(9)),
    ]


def test_reader_health_handles_out_of_order_and_duplicate_reports(spark, feed):
    newer = {
        "status_id": 2,
        "reader_id": 1,
        "reported_at": at(9),
        "status": "read-in",
        "error_text": "timeout",
    }
    older = {
        "status_id": 1,
        "reader_id": 1,
        "reported_at": at(1),
        "status": "start",
        "sequence_number": "7",
    }
    job = feed(
        ReaderHealth,
        [
            create_df(spark, READER_STATUSES_SCHEMA, rows)
            for rows in ([newer], [older, newer])
        ],
    )
    assert values(job.health(), "status", "position_key", "n_timeouts") == [
        ("read-in", key(7), 1)
    ]


def test_error_router_routes_each_line_exactly_once(spark, feed):
    # The malformed line is synthetic test data.
    batches = [
        [{"line_id": 1, "raw_line": "{"}],
        [{"line_id": 2, "raw_line": "{}"}, {"line_id": 3}],
    ]
    job = feed(
        ErrorRouter,
        [create_df(spark, ARCHIVE_LINES_SCHEMA, rows) for rows in batches],
        crash=True,
    )
    assert values(job.records.read(), "line_id") == [2]
    assert values(job.quarantine.read(), "line_id", "raw_line", "verdict") == [
        (1, "{", "malformed"),
        (3, None, "blank"),
    ]


def test_interrupted_backfill_resumes_to_completion(spark, tmp_path):
    lines_df = create_df(
        spark,
        ARCHIVE_LINES_SCHEMA,
        ({"line_id": n, "raw_line": "{}"} for n in range(6)),
    )
    with pytest.raises(StreamingQueryException):
        make_crashing_job_class(ErrorRouter)(spark, str(tmp_path)).replay(
            lines_df, "line_id", n_batches=2
        )
    job = ErrorRouter(spark, str(tmp_path))
    job.replay(lines_df, "line_id", n_batches=5)
    assert values(job.records.read(), "line_id") == list(range(6))
    assert values(
        job.statuses.read().dropna(subset="n_rows"), "batch_id", "n_rows"
    ) == [(0, 3), (1, 3)]


def test_backfill_ignores_uncommitted_files_and_limits_batch_size(spark, tmp_path):
    lines_df = create_df(
        spark,
        ARCHIVE_LINES_SCHEMA,
        ({"line_id": n, "raw_line": "{}"} for n in range(6)),
    )
    lines_df.write.parquet(f"{tmp_path}/landing/0000000000/crashed")
    (tmp_path / "landing/0000000000/crashed/_SUCCESS").unlink()
    job = ErrorRouter(spark, str(tmp_path))
    with settings(spark, {BATCH_ROWS[0]: "2"}):
        job.replay(lines_df, "line_id", n_batches=1)
    assert values(job.records.read(), "line_id") == list(range(6))
    assert values(job.statuses.read().dropna(subset="n_rows"), "n_rows") == [2, 2, 2]
    assert reports(job).count(("start", None)) == 1


def test_dedup_index_has_one_row_per_shard_and_skips_key_lookup_for_increasing_sequences(
    spark, feed, tmp_path
):
    first_df, second_df = (
        log(spark, *(make_delivery(n, "ab"[n % 2], n) for n in ids))
        for ids in (range(50), range(50, 99))
    )
    feed(LogCopier, [first_df])
    corrupt_parquet_files(tmp_path / "job/seen/rows/0000000000")
    job = feed(
        LogCopier,
        [
            second_df,
            log(spark, make_delivery(99, "a", 98), make_delivery(100, "a", 51)),
        ],
    )
    assert values(job.records.read(), "delivery_id") == [*range(99), 100]
    assert (
        job.seen.index.read().count() == 2
        and not (tmp_path / "job/checkpoint/state").exists()
    )


def test_rejects_new_reader_on_restart(spark, tmp_path):
    ContinuousReader(spark, str(tmp_path), readers(spark, ("latest", None)), log(spark))
    ContinuousReader(
        spark, str(tmp_path), readers(spark, ("latest", None), started=9), log(spark)
    )
    with pytest.raises(ValueError, match="reader 1 is new"):
        ContinuousReader(
            spark,
            str(tmp_path),
            readers(spark, ("latest", None), ("trim-horizon", None)),
            log(spark),
        )


def test_records_with_decode_or_parse_errors_are_delivered_and_reported(spark, feed):
    def failing_parser(df):
        return df.withColumn("share", 6 / (F.col("delivery_id") - 4))

    # The invalid amount and the truncated image are synthetic test data.
    malformed_rows = [
        make_delivery(2, "a", 2, new_image=image(amount="x")),
        make_delivery(3, "a", 3, old_image='{"a":'),
    ]
    batch_df = log(
        spark, make_delivery(1, "a", 1), *malformed_rows, make_delivery(4, "a", 4)
    )
    job = feed(
        ContinuousReader,
        [batch_df],
        readers(spark, ("trim-horizon", None)),
        log(spark),
        failing_parser,
    )
    assert values(job.records.read(), "delivery_id", "share") == [
        (1, -2),
        (2, -3),
        (3, -6),
        (4, None),
    ]
    assert values(job.errors.read(), "delivery_id", "reason") == [
        (2, "undecodable"),
        (3, "undecodable"),
    ]
    [(failed_id, error)] = values(job.parser_errors.read(), "delivery_id", "error_text")
    assert failed_id == 4 and "DIVIDE_BY_ZERO" in error


def test_reader_continues_after_many_parser_failures_in_one_batch(spark, feed):
    def failing_parser(df):
        return df.withColumn(
            "share", 6 / F.greatest(F.col("delivery_id") - 18, F.lit(0))
        )

    batch_df = log(spark, *(make_delivery(n, "a", n) for n in range(1, 22)))
    job = feed(
        ContinuousReader,
        [batch_df],
        readers(spark, ("trim-horizon", None)),
        log(spark),
        failing_parser,
    )
    unparsed = [(n, None) for n in range(1, 19)]
    assert values(job.records.read(), "delivery_id", "share") == [
        *unparsed,
        (19, 6),
        (20, 3),
        (21, 2),
    ]
    errors = values(job.parser_errors.read(), "delivery_id", "error_text")
    assert [n for n, _ in errors] == list(range(1, 19)) and all(
        "DIVIDE_BY_ZERO" in error for _, error in errors
    )


def test_data_independent_parser_error_is_propagated(spark):
    with pytest.raises(AnalysisException, match="no_such_column"):
        find_parser_failures(
            log(spark, make_delivery(1, "a", 1)), lambda df: df.select("no_such_column")
        )


def test_shard_follower_queues_shards_once_and_emits_records_once_including_late_arrivals(
    spark, feed, tmp_path
):
    polls = [
        poll(0, ("a", None, 1, None)),
        poll(5, ("a", None, 1, 9), ("b", "a", 10, None)),
    ]
    first_df = with_pages(
        log(spark, make_delivery(1, "a", 5), make_delivery(2, "b", 11)),
        descriptions(spark, polls[0]),
    )
    second_df = with_pages(
        log(spark, make_delivery(3, "b", 11)), descriptions(spark, polls[1])
    )
    feed(ShardFollower, [first_df, second_df], crash=True)
    # A batch with no new shards must not read earlier input or the inbox.
    corrupt_parquet_files(tmp_path / "landing")
    corrupt_parquet_files(tmp_path / "job/inbox/rows")
    job = feed(
        ShardFollower,
        [
            with_pages(
                log(spark, make_delivery(4, "a", 3), make_delivery(5, "a", 6)),
                descriptions(spark),
            )
        ],
    )
    assert values(job.known_shards(), "shard_id", "at_start", "n_records") == [
        ("a", True, 3),
        ("b", False, 1),
    ]
    assert collect_sequence_numbers(job.records.read()) == [3, 5, 6, 11]


def test_lineage_reader_adds_descendants_of_trimmed_shard_across_restarts(spark, feed):
    polls = [
        poll(1, ("a", None, 1, None), ("other", None, 1, None)),
        poll(2, ("b", "a", 10, 19), ("c", "b", 20, None)),
    ]
    initial_rows = [
        make_delivery(1, "a", 4),
        make_delivery(2, "a", 6),
        make_delivery(3, "b", 11),
        make_delivery(4, "other", 7),
    ]
    rows_by_batch = [initial_rows, [make_delivery(5, "c", 20)]]
    batches = [
        with_pages(log(spark, *rows), descriptions(spark, page))
        for rows, page in zip(rows_by_batch, polls)
    ]
    job = feed(
        LineageReader,
        batches,
        readers(spark, ("at-sequence-number", "5")),
        log(spark),
        raw_parser,
        crash=True,
    )
    assert values(job.records.read(), "seq_key", "added_at") == [
        (key(6), at(1)),
        (key(11), at(2)),
        (key(20), at(2)),
    ]


def test_child_shard_is_buffered_until_parent_closes_and_allowed_lateness_elapses(
    spark, feed
):
    pages = [
        poll(0, ("z", None, 1, None), ("a", "z", 10, None), ("other", None, 1, None))
    ]
    job_args = (lambda: descriptions(spark, *pages), timedelta(minutes=10))

    first_df = log(
        spark,
        make_delivery(1, "a", 11),
        make_delivery(2, "z", 1),
        make_delivery(3, "unlisted", 30),
        make_delivery(20, "other", 7),
    )
    assert collect_sequence_numbers(
        feed(ParentsFirstReader, [first_df], *job_args).released()
    ) == [1]

    pages.append(
        poll(25, ("z", None, 1, 9), ("a", "z", 10, None), ("other", None, 1, None))
    )
    second_df = log(
        spark,
        make_delivery(21, "z", 3),
        make_delivery(39, "z", 2),
        make_delivery(40, "a", 12),
    )
    job = feed(ParentsFirstReader, [second_df], *job_args, crash=True)
    assert collect_sequence_numbers(job.released(), "release_no") == [1, 2, 3, 7, 11]

    job.flush()
    job.flush()
    assert collect_sequence_numbers(job.released(), "release_no") == [
        1,
        2,
        3,
        7,
        11,
        12,
        30,
    ]


def test_parents_first_reports_late_parent_record_and_ignores_future_polls(spark, feed):
    pages_df = descriptions(
        spark,
        poll(0, ("z", None, 1, 9), ("a", "z", 10, None)),
        poll(99, ("later", None, 1, None)),
    )
    first_df = log(
        spark,
        make_delivery(1, "z", 1),
        make_delivery(2, "a", 11),
        make_delivery(3, "later", 5),
        make_delivery(20, "other", 7),
    )
    second_df = log(
        spark,
        make_delivery(21, "z", 2, changed_at=at(1)),
        make_delivery(40, "other", 13),
    )
    job = feed(
        ParentsFirstReader,
        [first_df, second_df],
        lambda: pages_df,
        timedelta(minutes=10),
    )
    assert collect_sequence_numbers(job.released(), "release_no") == [1, 11, 2]
    assert values(job.late.read(), "shard_id", "seq_key", "is_overtaken") == [
        ("z", key(2), True)
    ]


def test_heartbeat_releases_buffered_records_when_stream_is_idle(spark, tmp_path):
    landing = LandingFolder(spark, f"{tmp_path}/landing")
    pages_df = descriptions(spark, poll(0, ("a", None, 1, None)))
    landing.land(log(spark, make_delivery(1, "a", 1)))
    job = ParentsFirstReader(
        spark, f"{tmp_path}/job", lambda: pages_df, timedelta(minutes=10)
    )
    query = job.start(with_heartbeat(landing.stream()), interval_ms=100)
    try:
        wait_until(lambda: len(query.recentProgress) >= 2 or not query.isActive)
    finally:
        job.stop()
    assert collect_sequence_numbers(job.released()) == [1]


def test_parents_first_flags_records_released_after_descendants_as_late(
    spark, sample_dir
):
    reference = load_reference_dataset(sample_dir)
    released = stream_parents_first(spark, sample_dir).collect()
    assert (
        len(released) == len(reference.records)
        and sum(r.is_late for r in released) < len(released) / 5
    )
    rows_by_shard = group_by(released, lambda r: (r.stream_arn, r.shard_id))
    for stream, listed_shards in reference.listed.items():
        for shard_id, shard in listed_shards.items():
            ancestor_release_nos = [
                r.release_no
                for ancestor in (shard.line or [])[1:]
                for r in rows_by_shard[stream, ancestor]
                if not r.is_late
            ]
            assert all(
                r.release_no > max(ancestor_release_nos, default=0)
                for r in rows_by_shard[stream, shard_id]
            )


def test_parents_first_releases_records_exactly_once_and_in_order_per_item(
    spark, sample_dir
):
    reference = load_reference_dataset(sample_dir)
    lateness = max_arrival_delay(Tables(spark, sample_dir).change_records)
    released = (
        stream_parents_first(spark, sample_dir, lateness)
        .orderBy("stream_arn", "release_no")
        .collect()
    )
    assert sorted((r.stream_arn, r.shard_id, r.seq_key) for r in released) == sorted(
        r.id for r in reference.records
    )
    assert len({r.release_step for r in released}) > 1

    rows_by_shard = group_by(released, lambda r: (r.stream_arn, r.shard_id))
    for stream, listed_shards in reference.listed.items():
        for shard_id, shard in listed_shards.items():
            ancestor_release_nos = [
                r.release_no
                for ancestor in (shard.line or [])[1:]
                for r in rows_by_shard[stream, ancestor]
            ]
            assert all(
                r.release_no > max(ancestor_release_nos, default=0)
                for r in rows_by_shard[stream, shard_id]
            )
    for changes in group_by(
        (r for r in released if r.item_key), lambda r: (r.stream_arn, r.item_key)
    ).values():
        # A duplicate assigned to the wrong shard repeats a sequence number, so compare first occurrences only.
        seq_keys = list(dict.fromkeys(r.seq_key for r in changes))
        assert seq_keys == sorted(seq_keys)


def test_split_at_bounds_keeps_equal_values_together(spark):
    df = spark.range(90).select((F.floor(F.col("id") / 9) + 2**60).alias("place"))
    splits = [
        values(split_df)
        for split_df in split_at_bounds(df, compute_split_bounds(df, "place", 3))
    ]
    assert (
        sum(splits, []) == values(df) and sum(len(set(rows)) for rows in splits) == 10
    )
