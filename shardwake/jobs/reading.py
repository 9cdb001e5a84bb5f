"""Bounded reads of the ingested log."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shardwake.functions.typed import decode_image
from shardwake.operators import delivery
from shardwake.operators.attributes import with_new_image
from shardwake.operators.descriptions import latest_complete_polls, listed_shards
from shardwake.operators.parsers import Parser, plain_parser
from shardwake.operators.records import (
    RECORD_KEY,
    first_per_key,
    invalid_deliveries,
    shard_positions,
)
from shardwake.plans.checkpoints import (
    KINDS,
    LATEST,
    UNKNOWN_STREAM,
    Checkpoint,
    is_kind,
    rejected_readers,
    single_reader,
    valid_readers,
)
from shardwake.plans.cursors import CURSOR_COLUMNS, open_cursors, shard_tips, with_floor
from shardwake.plans.selection import READER_SHARD_KEY, STREAM, required_shards
from shardwake.session import run_concurrently, prepare_lookup, materialize
from shardwake.sinks.tables import publish, publish_all
from shardwake.statuses import BEFORE_START, EXHAUSTED

logger = logging.getLogger(__name__)

ErrorHandler = Callable[[Exception], None]


class UndecodableRecordError(ValueError):
    """A stream read stopped at a record with invalid keys or images."""

    def __init__(self, stream_arn: str, shard_id: str, seq_key: str) -> None:
        super().__init__(
            f"record {seq_key} in shard {shard_id} of {stream_arn} cannot be decoded"
        )
        self.stream_arn = stream_arn
        self.shard_id = shard_id
        self.seq_key = seq_key


class UnknownStreamError(LookupError):
    """No complete poll describes the stream."""


@dataclass(frozen=True)
class ReadResult:
    """Output tables of a read."""

    records: DataFrame
    positions: DataFrame
    statuses: DataFrame
    rejected_readers: DataFrame
    quarantine: DataFrame


def plan_read(
    deliveries: DataFrame, pages: DataFrame, readers: DataFrame, scope: str = STREAM
) -> DataFrame:
    """Build a cursor for each reader and each listed shard it requires. ``readers`` must already be validated."""

    def get_shard_tips() -> DataFrame | None:
        return (
            None
            if readers.where(is_kind(LATEST)).isEmpty()
            else prepare_lookup(shard_tips(deliveries, readers))
        )

    def get_required_shards() -> DataFrame:
        return required_shards(readers, listed_shards(pages), scope)

    return with_floor(
        *run_concurrently(pages.sparkSession, get_required_shards, get_shard_tips)
    )


def read_once(
    deliveries: DataFrame,
    pages: DataFrame,
    readers: DataFrame,
    destination: str,
    *,
    scope: str = STREAM,
    parser: Parser = plain_parser,
) -> ReadResult:
    """Deliver records to each valid reader from its checkpoint, numbered with parent shards first.

    All readers share one pass over the log. Invalid readers and deliveries without a valid sequence number are
    written to separate tables and do not fail the job. A reader whose stream is not described reports ``before-start``.
    """
    rejected = publish(rejected_readers(readers), f"{destination}/rejected_readers")
    valid = valid_readers(readers)

    def write_records() -> DataFrame:
        cursors = plan_read(deliveries, pages, valid, scope).select(
            *CURSOR_COLUMNS, "depth"
        )
        numbered = delivery.fetch_records(
            deliveries, cursors, parser, delivery.number_deliveries
        )
        return publish(numbered, f"{destination}/records")

    records, quarantine = run_concurrently(
        deliveries.sparkSession,
        write_records,
        lambda: publish(invalid_deliveries(deliveries), f"{destination}/quarantine"),
    )
    reports = publish_all(
        destination,
        positions=shard_positions(records, READER_SHARD_KEY),
        statuses=_build_final_statuses(valid, pages, records),
    )
    if not reports["statuses"].dropna(subset="warning").isEmpty():
        logger.warning(
            "some checkpoints are older than every listed shard; see %s/statuses",
            destination,
        )
    return ReadResult(
        records, rejected_readers=rejected, quarantine=quarantine, **reports
    )


def read_stream(
    deliveries: DataFrame,
    pages: DataFrame,
    stream_arn: str,
    checkpoint: Checkpoint | str | tuple[str, str | int],
    destination: str,
    on_error: ErrorHandler | None = None,
    *,
    scope: str = STREAM,
    parser: Parser = plain_parser,
) -> ReadResult | None:
    """Run ``read_once`` for a single stream and checkpoint. Raise ``UnknownStreamError`` if it is not described.

    If ``on_error`` is set, pass any exception to it and return None instead of raising.
    """
    deliveries, pages = (
        df.where(F.col("stream_arn") == stream_arn) for df in (deliveries, pages)
    )
    try:
        reader = single_reader(deliveries.sparkSession, stream_arn, checkpoint)
        result = read_once(
            deliveries, pages, reader, destination, scope=scope, parser=parser
        )
        if result.statuses.first().status == BEFORE_START:
            raise UnknownStreamError(f"no complete poll describes {stream_arn}")
        return result
    except Exception as error:
        if on_error is None:
            raise
        on_error(error)
        return None


def read_retained(
    deliveries: DataFrame,
    pages: DataFrame,
    destination: str,
    parser: Parser = plain_parser,
) -> DataFrame:
    """Read every stream from the trim horizon, and store the positions found in the parser's output."""
    parsed = delivery.fetch_records(
        deliveries, delivery.retained_shards(pages).drop("depth"), parser
    )
    records = publish(parsed, f"{destination}/records")
    publish(shard_positions(records), f"{destination}/positions")
    return records


def read_since_start(
    deliveries: DataFrame, readers: DataFrame, destination: str
) -> DataFrame:
    """Store each shard's position as of each ``latest`` reader's start time, and return the records after it."""
    latest_readers = valid_readers(readers, LATEST)
    tips = publish(shard_tips(deliveries, latest_readers), f"{destination}/tips")
    return delivery.fetch_records(
        deliveries,
        open_cursors(deliveries, latest_readers, tips).select(
            *CURSOR_COLUMNS, "tip_key"
        ),
    )


def read_image_batches(
    deliveries: DataFrame,
    pages: DataFrame,
    readers: DataFrame,
    destination: str,
    schema: StructType,
    batch_size: int = 10,
    kinds: Sequence[str] = KINDS,
) -> DataFrame:
    """Write new images, decoded with ``schema``, in consecutive batches of ``batch_size`` for readers matching ``kinds``.

    Invalid readers are reported regardless of their checkpoint kind.
    """

    def parse_new_images(records: DataFrame) -> DataFrame:
        image = F.col("new_image")
        return with_new_image(records).select(
            *RECORD_KEY, image, decode_image(image, schema).alias("item")
        )

    publish(rejected_readers(readers), f"{destination}/rejected_readers")
    cursors = plan_read(deliveries, pages, valid_readers(readers, *kinds)).select(
        *CURSOR_COLUMNS, "depth"
    )
    numbered = delivery.fetch_records(
        deliveries, cursors, parse_new_images, delivery.number_deliveries
    )
    batches = delivery.batch_deliveries(
        numbered, batch_size, ["seq_key", "new_image", "item"]
    )
    return publish(batches, f"{destination}/batches")


def read_until_error(
    deliveries: DataFrame, pages: DataFrame, destination: str, on_error: ErrorHandler
) -> DataFrame:
    """Write the records preceding each stream's first undecodable record, and return the outcome per stream.

    ``on_error`` is called once for each stream that failed, after the records have been written.
    """
    records = materialize(
        delivery.fetch_records(deliveries, delivery.retained_shards(pages))
    )
    failures = publish(
        delivery.first_undecodable_records(records), f"{destination}/stops"
    )
    sort_key = F.struct(*delivery.DELIVERY_ORDER)
    before_failure = records.join(failures, "stream_arn", "left").where(
        F.col("stop").isNull() | (sort_key < F.col("stop"))
    )
    delivered = publish(before_failure.drop("stop"), f"{destination}/records")
    for failure in failures.toLocalIterator():
        on_error(
            UndecodableRecordError(
                failure.stream_arn, failure.stop.shard_id, failure.stop.seq_key
            )
        )

    totals = delivered.groupBy("stream_arn").agg(
        F.count("*").alias("n_delivered"), F.max(sort_key).alias("last")
    )
    streams = (
        latest_complete_polls(pages)
        .join(totals, "stream_arn", "left")
        .join(failures, "stream_arn", "left")
    )
    return streams.select(
        "stream_arn",
        F.when(F.col("stop").isNull(), EXHAUSTED).otherwise("failed").alias("outcome"),
        F.coalesce("n_delivered", F.lit(0)).alias("n_delivered"),
        F.col("last.seq_key").alias("last_seq_key"),
        F.col("stop.shard_id").alias("failed_shard_id"),
        F.col("stop.seq_key").alias("failed_seq_key"),
    )


def _build_final_statuses(
    readers: DataFrame, pages: DataFrame, records: DataFrame
) -> DataFrame:
    start_keys = listed_shards(pages).select(
        "stream_arn", F.col("start_key").alias("horizon_key")
    )
    trim_horizons = first_per_key(start_keys, ["stream_arn"], "horizon_key")
    totals = records.groupBy("reader_id").agg(
        F.count("*").alias("n_records"),
        F.max_by("seq_key", "delivery_no").alias("last_seq_key"),
    )
    warning = F.when(
        F.col("checkpoint_key") < F.col("horizon_key"),
        "the checkpoint is older than every listed shard",
    )
    streams = latest_complete_polls(pages).join(trim_horizons, "stream_arn", "left")
    reader_summaries = readers.join(streams, "stream_arn", "left").join(
        totals, "reader_id", "left"
    )
    is_unknown_stream = F.col("observed_at").isNull()
    return reader_summaries.select(
        "reader_id",
        "stream_arn",
        F.when(is_unknown_stream, BEFORE_START).otherwise(EXHAUSTED).alias("status"),
        F.when(is_unknown_stream, UNKNOWN_STREAM).alias("error_text"),
        F.coalesce("n_records", F.lit(0)).alias("n_records"),
        "last_seq_key",
        warning.alias("warning"),
    )
