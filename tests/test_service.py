import time
from datetime import UTC, datetime
from itertools import pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shardwake.functions.typed import decode_image
from shardwake.jobs.live_reading import read_live, read_live_stream
from shardwake.jobs.pulling import pull_shards
from shardwake.operators.descriptions import (
    describe_streams,
    listed_shards,
    with_listing_position,
)
from shardwake.operators.paging import summarize_pulls
from shardwake.operators.parsers import raw_parser
from shardwake.operators.reports import split_into_runs
from shardwake.queries.service import live_service_tail
from shardwake.sinks.tables import Journal, Table
from shardwake.sources.live import LiveService
from shardwake.sources.recorded import RecordedService
from shardwake.sources.schemas import (
    READER_STATUSES_SCHEMA,
    RECORD_PAGES_SCHEMA,
    SHARD_PULLS_SCHEMA,
)
from shardwake.streaming.tail import ServiceTail
from tests.support.client import FakeStreamsClient, records
from tests.support.hostile import write_tables
from tests.support.rows import (
    STREAM,
    at,
    descriptions,
    create_df,
    key,
    collect_sequence_numbers,
    poll,
    readers,
    values,
)

SHARD_LINEAGE = [("p", None, 1, 9), ("c", "p", 10, 19), ("b", "c", 20, None)]


def make_service(*args, failures=None, **kwargs):
    return LiveService(
        FakeStreamsClient(*args, failures=failures), first_pause_s=0, **kwargs
    )


def make_pull_rows(*iterators):
    return [
        {
            "pull_id": n,
            "stream_arn": STREAM,
            "shard_id": iterator,
            "first_iterator": iterator,
        }
        for n, iterator in enumerate(iterators)
    ]


def pulls(spark, *iterators):
    return create_df(spark, SHARD_PULLS_SCHEMA, make_pull_rows(*iterators))


def make_pages_with_empty_prefix(shard, n_empty, last_records, next_iterator):
    iterators = [shard, *(f"{shard}-{n}" for n in range(n_empty))]
    return {
        iterator: ([], successor) for iterator, successor in pairwise(iterators)
    } | {iterators[-1]: (last_records, next_iterator)}


def make_call_rows(pages):
    return [
        {
            "call_id": n,
            "shard_iterator": iterator,
            "next_iterator": next_iterator,
            "records": [
                {"sequence_number": record["dynamodb"]["SequenceNumber"]}
                for record in page
            ],
        }
        for n, (iterator, (page, next_iterator)) in enumerate(pages.items())
    ]


def test_pull_follows_pagination_and_returns_decodable_records(spark, tmp_path):
    def make_record(page, name):
        item = {
            "id": {"N": f"{page}{name}"},
            "name": {"S": name},
            "raw": {"B": b"\x00\xff"},
        }
        return {
            "dynamodb": {
                "NewImage": item,
                "ApproximateCreationDateTime": datetime(2025, 3, 3, tzinfo=UTC),
            }
        }

    chain = {"10": "20", "20": "30", "30": None}
    pages = {
        page: ([make_record(page, name) for name in "789"], next_iterator)
        for page, next_iterator in chain.items()
    }
    pulled_records = pull_shards(
        make_service([], pages), pulls(spark, "10"), str(tmp_path)
    )
    item = decode_image(
        F.col("new_image"),
        StructType.fromDDL("id decimal(38,0), name string, raw binary"),
    )
    actual = values(
        pulled_records.withColumn("item", item),
        "record_no",
        "page_no",
        "item",
        "changed_at",
    )
    assert len(actual) == 9
    assert (actual[0], actual[-1]) == (
        (1, 1, (107, "7", b"\x00\xff"), at(0)),
        (9, 3, (309, "9", b"\x00\xff"), at(0)),
    )


def test_pagination_continues_after_empty_page(spark, tmp_path):
    pages = {
        "a": ([{}] * 10, "b"),
        "b": ([], "c"),
        "c": ([{"dynamodb": {}}] * 9, "d"),
        "d": ([{}], None),
    }
    assert (
        pull_shards(make_service([], pages), pulls(spark, "a"), str(tmp_path)).count()
        == 20
    )


def test_calls_are_retried_and_unfinished_pulls_reported(spark, tmp_path):
    pages = {
        "flaky": (records(1, 2, 3), None),
        "down": ([], None),
        "open": ([], "open2"),
        "open2": ([], "open3"),
    }
    service = make_service(
        [], pages, failures={"flaky": 3, "down": 99}, page_size=2, max_empty_pages=2
    )
    assert collect_sequence_numbers(
        pull_shards(service, pulls(spark, "flaky", "down", "open", None), str(tmp_path))
    ) == [1, 2]
    unfinished = Table(spark, f"{tmp_path}/unfinished_pulls").read()
    assert values(
        unfinished, "pull_id", "outcome", "resume_iterator", "n_failed_calls"
    ) == [
        (1, "failed", "down", 4),
        (2, "waiting", "open3", 0),
        (3, "not_opened", None, 0),
    ]


@pytest.mark.parametrize("max_pages", [None, 2])
def test_recorded_service_matches_live_service(spark, max_pages):
    pages = {
        "a": (records(1), "b"),
        "b": ([], "c"),
        "c": (records(2, 3), None),
        "x": (records(7), "y"),
        "y": ([], "x"),
    }
    pages |= make_pages_with_empty_prefix("e", 50, records(8), None)
    shard_pulls = pulls(spark, "a", "c", "x", "e", None)
    recorded_service = RecordedService(
        create_df(spark, RECORD_PAGES_SCHEMA, make_call_rows(pages)),
        shard_pulls,
        descriptions(spark),
    )
    live_summary, recorded_summary = (
        summarize_pulls(shard_pulls, s.follow(shard_pulls, max_pages))
        for s in (make_service([], pages), recorded_service)
    )
    assert values(live_summary) == values(recorded_summary)


def test_describe_fetches_all_pages(spark):
    pages = make_service(SHARD_LINEAGE, endpoint="http://localhost:1").describe(
        pulls(spark, "a")
    )
    assert values(describe_streams(pages), "table_name", "n_pages", "n_shards") == [
        ("http://localhost:1", 2, 3)
    ]
    shards = with_listing_position(listed_shards(pages))
    assert values(shards, "listing_pos", "shard_id", "parent_shard_id", "is_open") == [
        (0, "p", None, False),
        (1, "c", "p", False),
        (2, "b", "c", True),
    ]


def test_child_shards_are_blocked_while_parent_read_fails(spark, tmp_path):
    pages = {
        "p": (records(1, 2), "p2"),
        "p2": (records(3), None),
        "c": (records(10), None),
        "b": (records(20), "b2"),
    }
    reader = readers(spark, ("after-sequence-number", "1"))

    def poll_once(**failures):
        tail = ServiceTail(
            spark,
            str(tmp_path),
            make_service(SHARD_LINEAGE, pages, failures=failures),
            reader,
            raw_parser,
        )
        return collect_sequence_numbers(tail.poll(), "delivery_no"), tail

    assert poll_once(p2=99)[0] == [2]
    assert poll_once(describe=99)[0] == [3, 10, 20]
    # Iterator b2 has expired, so the shard is reopened after its last delivered record.
    pages["b/AFTER_SEQUENCE_NUMBER/20"] = (records(21, 21), None)
    delivered, tail = poll_once()
    assert delivered == [21]
    assert values(
        tail.reader_statuses.read().dropna(subset="error_text"),
        "poll_no",
        "status",
        "error_text",
    ) == [
        (0, "read-in", "ConnectionError: rate exceeded"),
        (1, "read-in", "LookupError: iterator expired"),
        (1, "update-stream-description", "ConnectionError: rate exceeded"),
    ]


def test_single_pass_reads_past_empty_pages_and_reports_persistent_errors(
    spark, tmp_path
):
    service = make_service(
        SHARD_LINEAGE[:2],
        {"p": ([], "p2"), "p2": (records(3), None)},
        failures={"open c": 99},
        max_empty_pages=1,
    )
    errors = []
    tail = ServiceTail(
        spark,
        str(tmp_path),
        service,
        readers(spark, ("trim-horizon", None)),
        raw_parser,
    )
    assert collect_sequence_numbers(tail.run_until_idle(errors.append)) == [3]
    assert [str(error) for error in errors] == [
        "reader 0, c: ConnectionError: rate exceeded"
    ]


def test_tail_from_latest_reads_new_shard_from_start_and_stops_on_request(
    spark, tmp_path
):
    pages = {"b": (records(20, 21), None), "b/LATEST/": ([], None)}
    reader = readers(spark, ("latest", None))
    ServiceTail(
        spark, str(tmp_path), make_service(SHARD_LINEAGE[:2], pages), reader
    ).poll()

    tail = ServiceTail(spark, str(tmp_path), make_service(SHARD_LINEAGE, pages), reader)
    query = tail.start(tail.ticks(), interval_ms=3_600_000_000)
    while query.isActive and query.lastProgress is None:
        time.sleep(0.1)
    tail.stop()
    assert not query.isActive and collect_sequence_numbers(tail.records.read()) == [
        20,
        21,
    ]
    assert values(
        tail.reader_statuses.read(),
        "poll_no",
        "status",
        "error_text",
        "processed_shard_ids",
    ) == [
        (0, "read-in", "timeout", []),
        (0, "start", None, []),
        (1, "read-in", None, ["b"]),
        (1, "update-stream-description", None, ["b"]),
    ]
    runs = split_into_runs(
        tail.reports().to(StructType.fromDDL(READER_STATUSES_SCHEMA))
    )
    assert values(runs, "outcome", "n_reports", "n_timeouts", "last_seq_key") == [
        ("shutting-down", 5, 1, key(21))
    ]
    assert (
        values(tail.statuses.read(), "reported_at", "status")[-1][1] == "shutting-down"
    )


def test_tailing_recorded_service_delivers_parent_shards_first(spark, tmp_path):
    pages = {
        "b": (records(20), None),
        "c": (records(11, "x", 12), "c2"),
        "c2": (records(12), None),
        "k": (records(5), None),
    }
    checkpoints = [
        ("trim-horizon", None),
        ("at-sequence-number", "12"),
        ("oldest", None),
    ]
    tables = {
        "stream_descriptions": [poll(0, *SHARD_LINEAGE, ("k", "k", 1, None))] * 2,
        "shard_pulls": make_pull_rows("b", "c", "c", "k"),
        "record_pages": make_call_rows(pages),
        "readers": [row.asDict() for row in readers(spark, *checkpoints).collect()],
    }
    delivered = values(
        live_service_tail(spark, write_tables(tmp_path, tables)),
        "reader_id",
        "delivery_no",
        "seq_key",
    )
    assert [(reader_id, int(seq_key)) for reader_id, _, seq_key in delivered] == [
        (0, 11),
        (0, 12),
        (0, 20),
        (1, 12),
        (1, 20),
    ]


@pytest.mark.parametrize("max_pages", [1, 10])
def test_single_pass_terminates_on_pagination_cycle(spark, tmp_path, max_pages):
    def assert_within_poll_limit(records, poll_no):
        assert poll_no < 3

    service = make_service(
        SHARD_LINEAGE[:1], {"p": (records(1), "p2"), "p2": ([], "p")}
    )
    reader = readers(spark, ("trim-horizon", None))
    tail = ServiceTail(
        spark,
        str(tmp_path),
        service,
        reader,
        raw_parser,
        assert_within_poll_limit,
        max_pages,
    )
    assert collect_sequence_numbers(tail.run_until_idle()) == [1]


def test_pull_drains_closed_shard_and_resumes_paused_open_shard(spark, tmp_path):
    pages = make_pages_with_empty_prefix(
        "p", 50, records(1, 2), None
    ) | make_pages_with_empty_prefix("b", 12, records(20, 21), None)
    service = make_service(SHARD_LINEAGE, pages, max_empty_pages=10)
    shard_pulls = pulls(spark, "p", "b")
    unfinished = Table(spark, f"{tmp_path}/unfinished_pulls")
    assert collect_sequence_numbers(
        pull_shards(service, shard_pulls, str(tmp_path))
    ) == [1, 2]
    assert values(unfinished.read(), "shard_id", "outcome", "resume_iterator") == [
        ("b", "waiting", "b-9")
    ]
    assert values(
        pull_shards(service, shard_pulls, str(tmp_path)), "page_no", "record_no"
    ) == [(13, 1), (13, 2)]
    assert (
        unfinished.read().isEmpty()
        and pull_shards(service, shard_pulls, str(tmp_path)).isEmpty()
    )
    assert collect_sequence_numbers(Journal(spark, f"{tmp_path}/records").read()) == [
        1,
        2,
        20,
        21,
    ]


def test_catch_up_reads_past_page_limit_and_reports_unfinished_shards(spark, tmp_path):
    pages = make_pages_with_empty_prefix(
        "p", 50, records(1, "x"), None
    ) | make_pages_with_empty_prefix("b", 12, records(20), None)
    service = make_service(
        [SHARD_LINEAGE[0], ("b", "p", 20, None)], pages, max_empty_pages=10
    )
    reader = readers(spark, ("trim-horizon", None))
    tail = ServiceTail(spark, str(tmp_path), service, reader, raw_parser, max_pages=30)
    tail.catch_up(tail.ticks())
    assert collect_sequence_numbers(tail.records.read()) == [1]
    assert values(tail.quarantine.read(), "sequence_number", "reason") == [
        ("x", "invalid_sequence_number")
    ]
    assert values(tail.unfinished(), "shard_id", "first_iterator") == [("b", "b-9")]
    assert "exhausted" not in values(tail.statuses.read(), "status") + values(
        tail.reports(), "status"
    )

    assert collect_sequence_numbers(tail.run_until_idle()) == [1, 20]
    assert values(split_into_runs(tail.reports()), "run_no", "outcome") == [
        (1, "shutting-down"),
        (2, "exhausted"),
    ]


def test_latest_reader_skips_records_before_start_time_when_iterator_expires(
    spark, tmp_path
):
    pages = {
        "b/LATEST/": ([], "expires"),
        "b": (records(20, 21, made_at=at(0)) + records(22, made_at=at(5)), None),
    }
    reader = readers(spark, ("latest", None), started=5)
    tail = ServiceTail(
        spark, str(tmp_path), make_service(SHARD_LINEAGE, pages), reader, raw_parser
    )
    assert collect_sequence_numbers(tail.run_until_idle()) == [22]


def test_open_shard_without_recorded_pull_stays_pending(spark, tmp_path):
    recorded_service = RecordedService(
        create_df(spark, RECORD_PAGES_SCHEMA, []),
        pulls(spark),
        descriptions(spark, poll(0, *SHARD_LINEAGE)),
    )
    tail = ServiceTail(
        spark,
        str(tmp_path),
        recorded_service,
        readers(spark, ("trim-horizon", None)),
        raw_parser,
    )
    errors = []
    tail.run_until_idle(errors.append)
    assert values(tail.unfinished(), "shard_id") == ["b"] and list(
        map(str, errors)
    ) == ["reader 0, b: not_opened"]


def test_single_pass_shares_pulls_uses_reader_page_size_and_leaves_active_shard_unfinished(
    spark, tmp_path
):
    class RequestCountingService(LiveService):
        def open(self, requests):
            request_counts.append(requests.count())
            return delegate.open(requests)

        def follow(self, *args):
            return delegate.follow(*args)

        def describe(self, streams):
            return delegate.describe(streams)

    future_time = datetime(2999, 1, 1)
    pages = {"p": (records(2, 1, 3), None), "c": ([], None)}
    pages |= {"b": (records(20, made_at=future_time), "b2"), "b2": (records(21), "b3")}
    delegate = make_service(SHARD_LINEAGE, pages)
    request_counts = []
    batch_size_override = F.when(F.col("reader_id") == 0, 2)
    readers_df = readers(spark, *[("trim-horizon", None)] * 3).withColumn(
        "record_batch_size", batch_size_override
    )
    result = read_live(RequestCountingService(), readers_df, str(tmp_path), pytest.fail)
    delivered = [
        collect_sequence_numbers(
            result.records.where(F.col("reader_id") == n), "delivery_no"
        )
        for n in range(3)
    ]
    assert delivered == [
        [2, 1, 20],
        [2, 1, 3, 20],
        [2, 1, 3, 20],
    ] and request_counts == [6]
    assert values(result.outcomes, "outcome") == ["unfinished"] * 3
    assert (
        values(result.waiting_shards, "shard_id", "resume_iterator")
        == [("b", "b2")] * 3
    )


def test_single_pass_reports_describe_failure_to_error_handler(spark, tmp_path):
    errors = []
    service = make_service(SHARD_LINEAGE, failures={"describe": 99})
    result = read_live_stream(
        spark, service, STREAM, "latest", str(tmp_path), errors.append
    )
    assert values(result.outcomes, "outcome") == ["before-start"]
    assert list(map(str, errors)) == [
        "reader 0 of orders: ConnectionError: rate exceeded"
    ]
