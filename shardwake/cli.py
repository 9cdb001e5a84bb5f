"""Read, follow and query sharded change streams with Spark."""

from __future__ import annotations

import argparse
import inspect
import logging
import signal
import threading
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from shardwake.defaults import DEFAULT_PAGE_SIZE, DEFAULT_TIMEOUT_MS
from shardwake.jobs.pulling import pull_shards
from shardwake.jobs.reading import read_stream
from shardwake.operators.parsers import notice_parser, plain_parser, raw_parser
from shardwake.plans.checkpoints import TRIM_HORIZON, Checkpoint, single_reader
from shardwake.plans.selection import SCOPES, STREAM
from shardwake.queries.catalog import QUERIES
from shardwake.session import build_session
from shardwake.sinks.tables import Table
from shardwake.sources.landing import LandingFolder
from shardwake.sources.live import LiveService
from shardwake.sources.recorded import RecordedService
from shardwake.sources.tables import Tables
from shardwake.streaming.job import StreamJob
from shardwake.streaming.readers import ContinuousReader
from shardwake.streaming.tail import ServiceTail

PARSERS = {"plain": plain_parser, "raw": raw_parser, "notice": notice_parser}


def main(argv: Sequence[str] | None = None) -> None:
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    options = _build_argument_parser().parse_args(argv)
    options.command(options)


def _list_queries(options: argparse.Namespace) -> None:
    """List the built-in queries, or describe one."""
    if options.query:
        print(inspect.getdoc(QUERIES[options.query]))
        return
    for name, query in QUERIES.items():
        print(f"{name:24} {query.__doc__.splitlines()[0]}")


def _run(options: argparse.Namespace) -> None:
    """Run a built-in query on a data directory."""
    result = QUERIES[options.query](build_session(), options.data_dir)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()


def _read_stream(options: argparse.Namespace) -> None:
    """Read one stream from a data directory as a batch."""
    tables = Tables(build_session(), options.data_dir)
    result = read_stream(
        tables.change_records,
        tables.stream_descriptions,
        options.stream,
        options.checkpoint,
        options.destination,
        scope=options.scope,
        parser=PARSERS[options.parser],
    )
    result.statuses.show(truncate=False, vertical=True)


def _follow(options: argparse.Namespace) -> None:
    """Read one stream from a landing folder until interrupted."""
    spark = build_session()
    landing = LandingFolder(spark, options.landing_dir)
    reader = single_reader(spark, options.stream, options.checkpoint)
    job = ContinuousReader(
        spark, options.destination, reader, landing.read(), PARSERS[options.parser]
    )
    _run_until_stopped(job, landing.stream(), options)


def _tail_stream(options: argparse.Namespace) -> None:
    """Read one stream from the live service until interrupted."""
    spark = build_session()
    service = LiveService(endpoint=options.endpoint, page_size=options.page_size)
    reader = single_reader(spark, options.stream, options.checkpoint)
    job = ServiceTail(
        spark, options.destination, service, reader, PARSERS[options.parser]
    )
    _run_until_stopped(job, job.ticks(), options)
    if options.once:
        print(
            job.unfinished().count(),
            "shards are unfinished; the next run continues them",
        )


def _pull(options: argparse.Namespace) -> None:
    """Page through the opened shards listed in a data directory and ingest their records."""
    spark = build_session()
    tables = Tables(spark, options.data_dir)
    if options.recorded:
        service = RecordedService.of(tables)
    else:
        service = LiveService(endpoint=options.endpoint, page_size=options.page_size)
    print(
        pull_shards(service, tables.shard_pulls, options.destination).count(),
        "records landed",
    )
    unfinished = Table(spark, f"{options.destination}/unfinished_pulls").read()
    print(
        unfinished.count(),
        "pulls are unfinished; the next run continues those that can be",
    )


def _run_until_stopped(
    job: StreamJob, source: DataFrame, options: argparse.Namespace
) -> None:
    if options.once:
        job.catch_up(source)
        return
    stop_requested = threading.Event()
    for signum in (signal.SIGINT, signal.SIGTERM):
        signal.signal(signum, lambda *_: stop_requested.set())
    query = job.start(source, options.interval_ms)
    try:
        while not (stop_requested.is_set() or query.awaitTermination(1)):
            continue
    finally:
        job.stop()


def _parse_checkpoint(text: str) -> Checkpoint:
    try:
        return Checkpoint.of(text)
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _build_argument_parser() -> argparse.ArgumentParser:
    root_parser = argparse.ArgumentParser(prog="shardwake", description=__doc__)
    subparsers = root_parser.add_subparsers(required=True)

    def add_command(
        name: str, command: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        parser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__, parents=parents
        )
        parser.set_defaults(command=command)
        return parser

    reader_args = argparse.ArgumentParser(add_help=False)
    reader_args.add_argument("--stream", required=True)
    reader_args.add_argument("--destination", required=True)
    reader_args.add_argument(
        "--checkpoint",
        type=_parse_checkpoint,
        default=TRIM_HORIZON,
        metavar="KIND[:NUMBER]",
    )
    reader_args.add_argument("--parser", choices=PARSERS, default="plain")
    streaming_args = argparse.ArgumentParser(add_help=False)
    streaming_args.add_argument("--interval-ms", type=int, default=DEFAULT_TIMEOUT_MS)
    streaming_args.add_argument(
        "--once", action="store_true", help="take what is there, then stop"
    )
    service_args = argparse.ArgumentParser(add_help=False)
    service_args.add_argument("--endpoint")
    service_args.add_argument("--page-size", type=int, default=DEFAULT_PAGE_SIZE)

    add_command("list", _list_queries).add_argument(
        "query", nargs="?", choices=QUERIES, metavar="query"
    )
    run_parser = add_command("run", _run)
    run_parser.add_argument("query", choices=QUERIES, metavar="query")
    run_parser.add_argument("data_dir")
    run_parser.add_argument(
        "--output",
        help="a new folder for the result; without it the first rows are shown",
    )
    read_parser = add_command("read", _read_stream, reader_args)
    read_parser.add_argument("data_dir")
    read_parser.add_argument("--scope", choices=SCOPES, default=STREAM)
    add_command("follow", _follow, reader_args, streaming_args).add_argument(
        "landing_dir"
    )
    add_command("tail", _tail_stream, reader_args, streaming_args, service_args)
    pull_parser = add_command("pull", _pull, service_args)
    pull_parser.add_argument("data_dir")
    pull_parser.add_argument("--destination", required=True)
    pull_parser.add_argument(
        "--recorded",
        action="store_true",
        help="use the folder's recorded pages, not the service",
    )
    return root_parser
