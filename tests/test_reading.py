import pytest
from pyspark.sql import functions as F

from shardwake.jobs import reading
from shardwake.jobs.positions import catch_up, store_positions
from shardwake.operators import lineage
from shardwake.operators.chains import climb
from shardwake.operators.delivery import first_records, read_one_shard
from shardwake.operators.descriptions import listed_shards, with_listing_position
from shardwake.operators.lineage import ancestors, cycle_errors, with_depth
from shardwake.operators.parsers import raw_parser
from shardwake.plans.checkpoints import Checkpoint, valid_readers
from shardwake.plans.selection import LINEAGE, STREAM, required_shards, reading_orders
from shardwake.queries.item_schemas import STATUS_AND_AMOUNT_SCHEMA
from shardwake.session import BROADCAST_BYTES, settings
from shardwake.sinks.tables import Journal, Table
from shardwake.sources.schemas import SAVED_POSITIONS_SCHEMA
from tests.support import rows
from tests.support.rows import (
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

# Sequence numbers this large overflow a bigint, and adjacent values are indistinguishable as doubles.
BASE_SEQUENCE_NUMBER = 123_456_700_000_000_000_000_000_000
# A linear chain of seven shards. The first shard's parent has been trimmed and the last shard is open.
SHARD_CHAIN = [
    (
        f"s{n}",
        f"s{n - 1}",
        BASE_SEQUENCE_NUMBER + 10 * n,
        BASE_SEQUENCE_NUMBER + 10 * n + 1 if n < 7 else "",
    )
    for n in range(1, 8)
]
# Two independent lineages; z splits into two child shards whose IDs sort before their parent's.
SHARD_FOREST = [
    ("z", None, 10, 19),
    ("y", None, 10, 29),
    ("a", "z", 20, None),
    ("b", "z", 20, None),
]


@pytest.fixture
def forest(spark):
    positions = [
        ("b", 22),
        ("a", 25),
        ("z", 12),
        ("y", 16),
        ("z", 15),
        ("a", 21),
        ("z", "015"),
        ("z", "1x"),
    ]
    deliveries = log(
        spark,
        *(
            make_delivery(n, shard, sequence_number)
            for n, (shard, sequence_number) in enumerate(positions)
        ),
    )
    return deliveries, descriptions(spark, poll(0, *SHARD_FOREST))


def test_shard_listing_preserves_order_across_pages(spark):
    pages = descriptions(
        spark,
        poll(0, *SHARD_CHAIN[:1], page_no=1),
        poll(0, *SHARD_CHAIN[:0:-1], last_evaluated_shard_id="s2"),
    )
    listing = values(
        with_listing_position(listed_shards(pages)),
        "listing_pos",
        "shard_id",
        "parent_shard_id",
    )
    assert listing == [
        (position, *shard[:2]) for position, shard in enumerate(reversed(SHARD_CHAIN))
    ]


def test_selects_required_shards_in_chain_for_each_checkpoint(spark):
    shards = listed_shards(descriptions(spark, poll(0, *SHARD_CHAIN)))
    cases = {
        ("trim-horizon", None): "s1 s2 s3 s4 s5 s6 s7",
        ("latest", None): "s7",
        ("at-sequence-number", str(BASE_SEQUENCE_NUMBER + 31)): "s3 s4 s5 s6 s7",
        ("after-sequence-number", str(BASE_SEQUENCE_NUMBER + 999)): "s7",
        ("at-sequence-number", "0"): "",
        ("at-sequence-number", str(BASE_SEQUENCE_NUMBER + 55)): "",
    }
    orders = reading_orders(valid_readers(readers(spark, *cases)), shards)
    order_rows = values(orders, "scope", "reader_id", "read_order", "shard_id")

    def get_selected_shards(scope, reader_id):
        return " ".join(row[3] for row in order_rows if row[:2] == (scope, reader_id))

    assert [get_selected_shards(LINEAGE, n) for n in range(6)] == list(cases.values())
    assert [get_selected_shards(STREAM, 4), get_selected_shards(STREAM, 5)] == [
        "s1 s2 s3 s4 s5 s6 s7",
        "s6 s7",
    ]


def test_ancestors_exclude_trimmed_parents_and_cycles(spark):
    shards_with_cycle = [("p", "q", 1, 2), ("q", "p", 3, 4), ("r", "q", 5, 6)]
    tree = with_depth(
        listed_shards(
            descriptions(spark, poll(0, *SHARD_CHAIN[:2], *shards_with_cycle))
        )
    )
    assert values(ancestors(tree), "shard_id", "ancestor_ids") == [
        ("s1", []),
        ("s2", ["s1"]),
    ]
    assert values(cycle_errors(tree), "shard_id") == ["p", "q", "r"]


def test_single_pass_reads_past_empty_shard_with_inverted_range(spark, tmp_path):
    chain = [
        (shard_id, parent, start, start - 5 if shard_id == "s4" else end)
        for shard_id, parent, start, end in SHARD_CHAIN
    ]
    deliveries = log(
        spark,
        *(make_delivery(-n, s[0], s[2]) for n, s in enumerate(chain) if s[0] != "s4"),
    )
    pages = descriptions(spark, poll(0, *chain))
    result = reading.read_stream(
        deliveries, pages, rows.STREAM, "trim-horizon", str(tmp_path)
    )
    assert collect_sequence_numbers(result.records, "delivery_no") == [
        BASE_SEQUENCE_NUMBER + 10 * n for n in (1, 2, 3, 5, 6, 7)
    ]
    assert result.records.select("keys", "new_item").first() == (
        {"id": "x"},
        '{"amount":1,"status":"open"}',
    )
    assert values(result.statuses, "status", "n_records", "last_seq_key") == [
        ("exhausted", 6, key(BASE_SEQUENCE_NUMBER + 70))
    ]


@pytest.mark.parametrize(
    ("checkpoint", "scope", "expected"),
    [
        (("at-sequence-number", 15), STREAM, [16, 15, 21, 25, 22]),
        ("after-sequence-number:15", LINEAGE, [21, 25, 22]),
    ],
)
def test_scope_controls_whether_parallel_lineages_are_read(
    forest, tmp_path, checkpoint, scope, expected
):
    result = reading.read_stream(
        *forest, rows.STREAM, checkpoint, str(tmp_path), scope=scope, parser=raw_parser
    )
    assert collect_sequence_numbers(result.records, "delivery_no") == expected
    assert "new_item" not in result.records.columns


def test_read_quarantines_invalid_input_and_reports_positions(
    spark, forest, tmp_path, caplog
):
    checkpoints = [
        ("oldest", None),
        ("at-sequence-number", None),
        ("at-sequence-number", "3"),
        ("latest", None),
    ]
    result = reading.read_once(
        *forest,
        readers(spark, *checkpoints, started=2),
        str(tmp_path),
        parser=raw_parser,
    )
    assert values(result.rejected_readers, "reader_id", "status", "error_text") == [
        (0, "before-start", "unknown_kind"),
        (1, "before-start", "missing_number"),
    ]
    assert values(result.quarantine, "sequence_number", "reason") == [
        ("1x", "invalid_sequence_number")
    ]
    assert values(result.positions, "shard_id", "last_seq_key") == [
        (shard, key(sequence_number))
        for shard, sequence_number in (("a", 25), ("b", 22), ("y", 16), ("z", 15))
    ]
    assert values(result.statuses.dropna(subset="warning"), "reader_id") == [2]
    assert "older than every listed shard" in caplog.text


@pytest.mark.parametrize(
    "wrong",
    [
        "oldest",
        "at-sequence-number",
        "at-sequence-number:",
        ("after-sequence-number", -1),
    ],
)
def test_invalid_checkpoint_is_reported_to_error_handler(forest, tmp_path, wrong):
    with pytest.raises(ValueError):
        Checkpoint.of(wrong)
    errors = []
    assert (
        reading.read_stream(*forest, rows.STREAM, wrong, str(tmp_path), errors.append)
        is None
    )
    assert [type(error) for error in errors] == [ValueError]
    assert not list(tmp_path.iterdir())


def test_parser_must_preserve_position_columns(spark, forest, tmp_path):
    with pytest.raises(ValueError, match="lost seq_key"):
        reading.read_retained(
            *forest, str(tmp_path), lambda records: records.drop("seq_key")
        )
    reading.read_retained(
        *forest,
        str(tmp_path),
        lambda records: records.select("stream_arn", "shard_id", "seq_key"),
    )
    assert ("a", key(25)) in values(
        Table(spark, f"{tmp_path}/positions").read(), "shard_id", "last_seq_key"
    )


def test_batches_span_shards_and_preserve_order(spark, forest, tmp_path):
    mixed_readers = readers(
        spark, ("after-sequence-number", "12"), ("trim-horizon", None), ("oldest", None)
    )
    batches = reading.read_image_batches(
        *forest,
        mixed_readers,
        str(tmp_path),
        STATUS_AND_AMOUNT_SCHEMA,
        2,
        ["after-sequence-number"],
    )
    assert values(Table(spark, f"{tmp_path}/rejected_readers").read(), "reader_id") == [
        2
    ]
    assert values(batches, "batch_no", "batch.seq_key") == [
        (0, [key(16), key(15)]),
        (1, [key(21), key(25)]),
        (2, [key(22)]),
    ]


def test_oldest_records_come_from_first_shards(forest):
    assert collect_sequence_numbers(first_records(*forest)) == [16]
    assert collect_sequence_numbers(first_records(*forest, count=2)) == [12, 16]


def test_single_shard_read_is_paginated(forest):
    paged_records = read_one_shard(forest[0], rows.STREAM, "z", page_size=1)
    assert values(paged_records, "page_no", "seq_key") == [(1, key(12)), (2, key(15))]
    with pytest.raises(ValueError, match="at least 1"):
        read_one_shard(forest[0], rows.STREAM, "z", page_size=0)


def test_undecodable_record_stops_only_its_own_stream(spark, tmp_path):
    # The truncated images are synthetic test data.
    malformed_rows = [make_delivery(n, "z", n, old_image='{"a":') for n in (12, 13)]
    valid_rows = [
        make_delivery(1, "z", 11),
        make_delivery(2, "a", 21),
        make_delivery(3, "z", 14, stream_arn="other"),
    ]
    deliveries = log(spark, *valid_rows, *malformed_rows)
    pages = descriptions(
        spark, poll(0, *SHARD_FOREST), poll(0, *SHARD_FOREST, stream_arn="other")
    )
    errors = []
    reading.read_until_error(deliveries, pages, str(tmp_path), errors.append)
    assert [(error.stream_arn, error.shard_id, error.seq_key) for error in errors] == [
        (rows.STREAM, "z", key(12))
    ]
    assert collect_sequence_numbers(Table(spark, f"{tmp_path}/records").read()) == [
        11,
        14,
    ]


def test_catch_up_delivers_each_record_exactly_once_after_failure(
    spark, forest, tmp_path
):
    saved_positions = create_df(
        spark,
        SAVED_POSITIONS_SCHEMA,
        [{"reader_id": 0, "shard_id": "z", "sequence_number": "12"}],
    )
    job_args = (readers(spark, ("trim-horizon", None)), saved_positions, str(tmp_path))
    # Create a file at the positions directory path to make the write fail.
    (tmp_path / "positions").touch()
    with pytest.raises(Exception, match="positions"):
        catch_up(forest[0].where(F.col("shard_id") == "z"), *job_args)
    (tmp_path / "positions").unlink()

    assert collect_sequence_numbers(catch_up(forest[0], *job_args)) == [15]
    assert collect_sequence_numbers(catch_up(forest[0], *job_args)) == [16, 21, 22, 25]
    assert collect_sequence_numbers(catch_up(forest[0], *job_args)) == []
    assert collect_sequence_numbers(Journal(spark, f"{tmp_path}/records").read()) == [
        15,
        16,
        21,
        22,
        25,
    ]


def test_stored_positions_never_go_backwards(spark, forest, tmp_path):
    job_args = (
        readers(spark, ("trim-horizon", None)),
        create_df(spark, SAVED_POSITIONS_SCHEMA, []),
        str(tmp_path),
    )
    table = Table(spark, f"{tmp_path}/positions")
    store_positions(forest[0], *job_args)
    stored_positions = values(table.read())
    store_positions(forest[0].where(F.col("delivery_id") == 2), *job_args)
    assert values(table.read()) == stored_positions and len(stored_positions) == 4


@pytest.mark.parametrize("broadcast_bytes", ["0", "100", "1000000"])
def test_parser_receives_only_selected_records_at_any_broadcast_limit(
    spark, forest, tmp_path, broadcast_bytes
):
    def strict_parser(records):
        is_selected = (F.col("seq_key") > key(15)) & (F.col("shard_id") != "unlisted")
        assert values(records.where(~is_selected)) == []
        return records

    deliveries = forest[0].union(log(spark, make_delivery(99, "unlisted", 30)))
    with settings(spark, {BROADCAST_BYTES[0]: broadcast_bytes}):
        checkpoint = "after-sequence-number:15"
        result = reading.read_stream(
            deliveries,
            forest[1],
            rows.STREAM,
            checkpoint,
            str(tmp_path),
            parser=strict_parser,
        )
    assert collect_sequence_numbers(result.records, "delivery_no") == [16, 21, 25, 22]


def test_unknown_stream_is_reported_to_error_handler(spark, forest, tmp_path):
    errors = []
    assert (
        reading.read_stream(
            *forest, "mistyped", "trim-horizon", str(tmp_path), errors.append
        )
        is None
    )
    assert [type(error) for error in errors] == [reading.UnknownStreamError]
    statuses = Table(spark, f"{tmp_path}/statuses").read()
    assert values(statuses, "status", "error_text") == [
        ("before-start", "unknown_stream")
    ]


def test_deep_lineage_traversal_is_shared_across_many_readers(spark, monkeypatch):
    def climb_spy(nodes, *args, **kwargs):
        node_counts.append(nodes.count())
        return climb(nodes, *args, **kwargs)

    node_counts = []
    monkeypatch.setattr(lineage, "climb", climb_spy)
    chain = [(f"s{n}", f"s{n - 1}", 10 * n, 10 * n + 9) for n in range(100)]
    shards = listed_shards(descriptions(spark, poll(0, *chain)))
    sequence_readers = valid_readers(
        readers(spark, *(("at-sequence-number", str(n)) for n in range(1000)))
    )
    assert required_shards(sequence_readers, shards, LINEAGE).count() == 10 * sum(
        range(101)
    )
    assert sum(node_counts) <= 301
