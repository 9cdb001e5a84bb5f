import pytest

from shardwake.cli import main
from shardwake.queries.catalog import QUERIES
from shardwake.sinks.tables import Journal, Table
from shardwake.sources.landing import LandingFolder
from tests.support.hostile import write_tables
from tests.support.rows import (
    STREAM,
    make_delivery,
    log,
    collect_sequence_numbers,
    poll,
)

DELIVERIES = [make_delivery(number, "a", number) for number in (1, 2, 3)]
POLLS = [poll(0, ("a", None, 1, None))]
READER_ARGS = ["--stream", STREAM, "--checkpoint", "after-sequence-number:1"]


def test_list_prints_all_queries(capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )
    main(["list", "reader_lag"])
    assert "n_expired" in capsys.readouterr().out


def test_run_and_read_process_data_folder(spark, tmp_path, capsys):
    data_dir = write_tables(
        tmp_path, {"change_records": DELIVERIES, "stream_descriptions": POLLS}
    )
    main(["run", "sequence_key", data_dir, "--output", f"{tmp_path}/keys"])
    assert collect_sequence_numbers(spark.read.parquet(f"{tmp_path}/keys")) == [1, 2, 3]
    main(["read", data_dir, *READER_ARGS, "--destination", f"{tmp_path}/read"])
    assert collect_sequence_numbers(
        Table(spark, f"{tmp_path}/read/records").read()
    ) == [2, 3]
    assert "exhausted" in capsys.readouterr().out


def test_follow_reads_landing_folder(spark, tmp_path):
    LandingFolder(spark, f"{tmp_path}/landing").land(log(spark, *DELIVERIES))
    main(
        [
            "follow",
            f"{tmp_path}/landing",
            *READER_ARGS,
            "--destination",
            f"{tmp_path}/out",
            "--once",
        ]
    )
    assert collect_sequence_numbers(
        Journal(spark, f"{tmp_path}/out/records").read()
    ) == [2, 3]


def test_pull_ingests_recorded_pages(spark, hostile_dir, tmp_path, capsys):
    main(["pull", hostile_dir, "--recorded", "--destination", str(tmp_path)])
    n_landed = Journal(spark, f"{tmp_path}/records").read().count()
    n_unfinished = Table(spark, f"{tmp_path}/unfinished_pulls").read().count()
    assert n_landed > 0 and n_unfinished > 0
    assert capsys.readouterr().out.startswith(
        f"{n_landed} records landed\n{n_unfinished} pulls are unfinished"
    )


def test_invalid_checkpoint_exits_with_error_message(capsys):
    with pytest.raises(SystemExit):
        main(
            [
                "read",
                "data",
                "--stream",
                STREAM,
                "--destination",
                "out",
                "--checkpoint",
                "at-sequence-number",
            ]
        )
    assert "needs a number" in capsys.readouterr().err
