"""One-time reads from the stream service, covering the shards listed when the read starts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardwake.functions.sequence import to_sequence_number
from shardwake.jobs.pulling import build_dedup_key, open_and_paginate
from shardwake.jobs.reading import ErrorHandler
from shardwake.operators.delivery import number_records
from shardwake.operators.descriptions import complete_polls
from shardwake.operators.lineage import READ_ORDER
from shardwake.operators.paging import (
    FAILED,
    WAITING,
    explode_page_records,
    summarize_pulls,
)
from shardwake.operators.parsers import Parser, apply_parser, plain_parser
from shardwake.operators.records import (
    RECORD_KEY,
    SHARD_KEY,
    first_per_key,
    invalid_deliveries,
)
from shardwake.plans.checkpoints import (
    UNKNOWN_STREAM,
    Checkpoint,
    rejected_readers,
    single_reader,
    valid_readers,
)
from shardwake.plans.cursors import checkpoint_floor
from shardwake.plans.selection import membership_in_polls
from shardwake.session import prepare_lookup, materialize
from shardwake.sinks.tables import publish_all
from shardwake.sources.schemas import RECORD_FIELDS
from shardwake.sources.service import ServiceError, StreamService
from shardwake.statuses import BEFORE_START, EXHAUSTED, UNFINISHED

REQUEST_COLUMNS = [
    *SHARD_KEY,
    "iterator_type",
    "initial_sequence_number",
    "observed_at",
    "is_open",
    "page_size",
    "timeout_ms",
]


@dataclass(frozen=True)
class LiveReadResult:
    """Output tables of a live read."""

    records: DataFrame
    outcomes: DataFrame
    waiting_shards: DataFrame
    quarantine: DataFrame


def read_live(
    service: StreamService,
    readers: DataFrame,
    destination: str,
    on_error: ErrorHandler,
    parser: Parser = plain_parser,
) -> LiveReadResult:
    """Read each reader's shard lineage, as listed by the first complete poll at or after its start time.

    Shards are ordered parents first. A reader continues past a shard that is exhausted, or open and waiting; any other
    outcome stops it after the pages fetched from that shard. All shards are pulled in parallel, and readers at the
    same position share a pull. A reader's ``outcome`` is ``before-start`` if it is invalid or its stream is not
    described, ``failed`` if it was stopped, ``unfinished`` if a shard is waiting, and ``exhausted`` otherwise.
    ``on_error`` is called once per ``before-start`` or ``failed`` reader, after all outputs are written. The parser
    must preserve ``reader_id`` and ``delivery_no``.
    """
    readers_and_pages = _describe_at_first_poll(
        service, valid_readers(readers, with_options=True)
    )
    reader_shards, pages = _pull_lineages(service, *readers_and_pages)

    is_waiting = F.col("outcome") == WAITING
    can_continue = (F.col("outcome") == EXHAUSTED) | (is_waiting & F.col("is_open"))
    reason = F.concat_ws(
        ": ", "shard_id", F.coalesce("open_error", "last_error", "outcome")
    ).alias("error_text")
    sort_key = F.struct(*READ_ORDER)
    end_states = reader_shards.groupBy("reader_id").agg(
        F.min(F.when(~can_continue, F.struct(sort_key.alias("place"), reason))).alias(
            "stop"
        ),
        F.bool_or(is_waiting).alias("is_waiting"),
    )
    consumed_shards = materialize(
        reader_shards.join(end_states, "reader_id").where(
            F.isnull("stop") | (sort_key <= F.col("stop.place"))
        )
    )

    pulled = explode_page_records(
        pages.join(consumed_shards, "pull_id", "left_semi").select(
            "pull_id", "page_no", "records"
        )
    )
    deduplicated = first_per_key(
        pulled.dropna(subset="seq_key"),
        ["pull_id", "seq_key"],
        F.struct("page_no", "place"),
    )
    reader_lookup = prepare_lookup(
        consumed_shards.select("pull_id", "reader_id", *SHARD_KEY, "depth", "floor_key")
    )
    deliverable = deduplicated.join(reader_lookup, "pull_id").where(
        F.col("seq_key") > F.col("floor_key")
    )
    numbered = number_records(
        deliverable, ["reader_id"], [*READ_ORDER, "page_no", "place"], "delivery_no"
    )
    outputs = publish_all(
        destination,
        records=apply_parser(
            numbered.select("reader_id", "delivery_no", *RECORD_KEY, *RECORD_FIELDS),
            parser,
        ),
        outcomes=_build_reader_outcomes(
            readers, readers_and_pages[0].join(end_states, "reader_id", "left")
        ),
        waiting_shards=consumed_shards.where(is_waiting).select(
            "reader_id", *SHARD_KEY, "resume_iterator"
        ),
        quarantine=invalid_deliveries(pulled)
        .join(reader_lookup, "pull_id")
        .drop("pull_id", "depth", "floor_key"),
    )
    for row in outputs["outcomes"].dropna(subset="error_text").toLocalIterator():
        on_error(
            ServiceError(
                f"reader {row.reader_id} of {row.stream_arn}: {row.error_text}"
            )
        )
    return LiveReadResult(**outputs)


def read_live_stream(
    spark: SparkSession,
    service: StreamService,
    stream_arn: str,
    checkpoint: Checkpoint | str | tuple[str, str | int],
    destination: str,
    on_error: ErrorHandler,
    parser: Parser = plain_parser,
) -> LiveReadResult:
    """Run ``read_live`` for a single stream and checkpoint, starting now."""
    return read_live(
        service,
        single_reader(spark, stream_arn, checkpoint),
        destination,
        on_error,
        parser,
    )


def _describe_at_first_poll(
    service: StreamService, readers: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the readers with their poll's ``observed_at`` or a ``describe_error``, and the description pages."""
    responses = service.describe(readers.select("stream_arn").distinct())
    pages = responses.where(F.col("error_text").isNull())
    eligible_polls = readers.join(complete_polls(pages), "stream_arn").where(
        F.col("observed_at") >= F.col("started_at")
    )
    first_polls = eligible_polls.groupBy("reader_id").agg(
        F.min("observed_at").alias("observed_at")
    )
    errors = responses.groupBy("stream_arn").agg(
        F.max("error_text").alias("describe_error")
    )
    return (
        materialize(
            readers.join(first_polls, "reader_id", "left").join(
                errors, "stream_arn", "left"
            )
        ),
        pages,
    )


def _pull_lineages(
    service: StreamService, readers: DataFrame, descriptions: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Pull each reader's shards. Return the shards with their pull outcomes, and the fetched pages."""
    lineage_shards = membership_in_polls(
        readers.dropna(subset="observed_at"), descriptions
    ).where("in_lineage")
    lineage_shards = lineage_shards.withColumn(
        "initial_sequence_number", to_sequence_number(F.col("checkpoint_key"))
    )
    reader_columns = ["reader_id", "depth", checkpoint_floor().alias("floor_key")]
    reader_shards = materialize(
        lineage_shards.select(
            *reader_columns,
            build_dedup_key(*REQUEST_COLUMNS).alias("pull_id"),
            *REQUEST_COLUMNS,
        )
    )
    requests = reader_shards.select(
        "pull_id", *REQUEST_COLUMNS, F.lit(None).cast("string").alias("first_iterator")
    )
    pulls, pages = open_and_paginate(service, requests)
    pages = materialize(pages)
    return (
        materialize(
            reader_shards.join(
                summarize_pulls(pulls.select("pull_id", "open_error"), pages), "pull_id"
            )
        ),
        pages,
    )


def _build_reader_outcomes(readers: DataFrame, end_states: DataFrame) -> DataFrame:
    is_undescribed = F.col("observed_at").isNull()
    describe_error = F.coalesce("describe_error", F.lit(UNKNOWN_STREAM))
    outcome = (
        F.when(F.isnotnull("stop"), FAILED)
        .when(F.col("is_waiting"), UNFINISHED)
        .otherwise(EXHAUSTED)
    )
    valid_outcomes = end_states.select(
        "reader_id",
        "stream_arn",
        F.when(is_undescribed, BEFORE_START).otherwise(outcome).alias("outcome"),
        F.when(is_undescribed, describe_error)
        .otherwise(F.col("stop.error_text"))
        .alias("error_text"),
    )
    return valid_outcomes.unionByName(
        rejected_readers(readers).withColumnRenamed("status", "outcome")
    )
