"""Bounded read queries: record selection and ordering from a checkpoint."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardwake.jobs import reading
from shardwake.jobs.positions import catch_up
from shardwake.operators import delivery, parsers
from shardwake.operators.records import (
    RECORD_KEY,
    sequence_validity,
    with_item_key,
    with_seq_key,
)
from shardwake.plans.checkpoints import (
    AFTER_SEQUENCE_NUMBER,
    AT_SEQUENCE_NUMBER,
    valid_readers,
)
from shardwake.plans.cursors import CURSOR_COLUMNS
from shardwake.plans.selection import LINEAGE, STREAM
from shardwake.queries.item_schemas import DEFAULT_ITEM_SCHEMA
from shardwake.session import new_shared_path
from shardwake.sinks.tables import publish
from shardwake.sources.tables import Tables

logger = logging.getLogger(__name__)

READER_RECORD_KEY = ["reader_id", "shard_id", "seq_key"]
CONTENT_COLUMNS = ["event_id", "event_name", "key_attrs", "new_image", "old_image"]


def single_pass_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and decode records from each reader's checkpoint along its shard's lineage, parents first.

    A sequence number checkpoint covers only the shard whose range contains it and that shard's descendants.
    ``delivery_no`` orders each reader's records. Rejected readers, quarantined deliveries, positions and a final
    status per reader are written alongside the records.
    """
    records = _read_once(
        spark, data_dir, LINEAGE, parsers.typed_parser(DEFAULT_ITEM_SCHEMA)
    )
    decoded_columns = ["item_key", "new_item.status", "new_item.amount"]
    return records.select(
        "reader_id", "delivery_no", *RECORD_KEY, "event_name", *decoded_columns
    )


def read_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read records from each reader's checkpoint across all parallel lineages to avoid data loss.

    A sequence number checkpoint covers every shard that had not ended before it, so a checkpoint in a gap resumes
    at the next record. Keys and images are not decoded. Checkpoints older than all listed shards trigger a
    warning.
    """
    return _read_once(spark, data_dir, STREAM, parsers.raw_parser).select(
        "reader_id", "delivery_no", *RECORD_KEY, *CONTENT_COLUMNS
    )


def catch_up_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each reader's unprocessed records based on its saved per-shard positions.

    A reader resumes after its highest valid saved position in each shard (``resumed_from``), and ``shard_pos``
    numbers its records within that shard. Unlisted shards are included. New positions are saved only after the
    records are written.
    """
    tables = Tables(spark, data_dir)
    destination = new_shared_path(spark, "catch_up_read")
    records = catch_up(
        tables.change_records, tables.readers, tables.saved_positions, destination
    )
    return records.select(
        *READER_RECORD_KEY,
        "stream_arn",
        "resumed_from",
        "shard_pos",
        "event_name",
        "new_image",
    )


def image_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the new images after a sequence number into batches of ten and sum the amounts in each batch.

    Batches follow delivery order and can span shards. Records without a new image are skipped, and amounts that
    do not fit ``decimal(18,2)`` are excluded from the total.
    """
    tables = Tables(spark, data_dir)
    destination = new_shared_path(spark, "image_batches")
    change_log = tables.change_records
    pages = tables.stream_descriptions
    batches = reading.read_image_batches(
        change_log,
        pages,
        tables.readers,
        destination,
        DEFAULT_ITEM_SCHEMA,
        kinds=[AFTER_SEQUENCE_NUMBER],
    )
    total = F.aggregate(
        F.array_compact("batch.item.amount"),
        F.lit(None).cast("decimal(28,2)"),
        lambda acc, amount: (F.coalesce(acc, F.lit(0)) + amount).cast("decimal(28,2)"),
    )
    return batches.select(
        "reader_id",
        "batch_no",
        F.size("batch.seq_key").alias("n_images"),
        F.array_join("batch.seq_key", ",").alias("seq_keys"),
        total.alias("total_amount"),
    )


def custom_parser(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert all retained records to compact change notifications using a custom parser.

    Each notification contains the operation (put or delete), the item key, and the SHA-256 of the new image.
    """
    tables = Tables(spark, data_dir)
    destination = new_shared_path(spark, "custom_parser")
    return reading.read_retained(
        tables.change_records,
        tables.stream_descriptions,
        destination,
        parsers.notice_parser,
    )


def fail_fast_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each stream up to its first undecodable record and report its progress. Failures are logged.

    Intended for consumers that must stop at a bad record instead of skipping it. Returns one row per described
    stream, ``exhausted`` or ``failed``. Only records before the first failure are written.
    """
    tables = Tables(spark, data_dir)
    destination = new_shared_path(spark, "fail_fast_read")
    return reading.read_until_error(
        tables.change_records, tables.stream_descriptions, destination, logger.info
    )


def oldest_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the oldest record still available in each stream.

    This is the first record of the first non-empty shard in read order. A parallel shard may contain a lower
    sequence number.
    """
    tables = Tables(spark, data_dir)
    oldest = delivery.first_records(tables.change_records, tables.stream_descriptions)
    return oldest.select(*RECORD_KEY, *CONTENT_COLUMNS, "changed_at")


def ordered_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay each stream's retained records in a total order: parent shards first, each in sequence order.

    ``shard_rank`` is the shard's rank among readable shards and ``replay_pos`` is the record's position in the
    stream. The full records are written in that order.
    """
    tables = Tables(spark, data_dir)
    destination = new_shared_path(spark, "ordered_replay")
    replay = publish(
        delivery.replay_in_order(tables.change_records, tables.stream_descriptions),
        destination,
    )
    return with_item_key(replay).select(
        "stream_arn",
        "replay_pos",
        "shard_id",
        "shard_rank",
        "seq_key",
        "event_name",
        "item_key",
    )


def read_shard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each shard independently from its start, in sequence order and in pages of 100 records.

    No shard listing is required, so trimmed and not yet listed shards are included.
    """
    paginated = delivery.paginate_shards(Tables(spark, data_dir).change_records)
    return paginated.select(
        *RECORD_KEY, "shard_pos", "page_no", "event_name", "key_attrs", "new_image"
    )


def from_trim_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all records that each stream still retains.

    Covers all listed shards that have a lineage depth, including records outside their shard's sequence number
    range.
    """
    tables = Tables(spark, data_dir)
    records = delivery.fetch_records(
        tables.change_records, delivery.retained_shards(tables.stream_descriptions)
    )
    return records.select(*RECORD_KEY, "event_id", "event_name", "changed_at")


def from_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the records that arrived after each ``latest`` reader started.

    ``tip_key`` is the shard's high-water mark when the reader started. Late-arriving records below it are
    skipped, and a shard without one is read in full. The high-water marks are persisted.
    """
    tables = Tables(spark, data_dir)
    records = reading.read_since_start(
        tables.change_records, tables.readers, new_shared_path(spark, "from_latest")
    )
    return records.select(*READER_RECORD_KEY, "tip_key", "event_name", "landed_at")


def at_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read records starting at each reader's sequence number (inclusive).

    Reads every listed shard that had not ended before that number. ``is_checkpoint`` flags records that match
    it exactly.
    """
    records = _read_from_checkpoints(Tables(spark, data_dir), AT_SEQUENCE_NUMBER)
    is_checkpoint = F.col("seq_key") == F.col("checkpoint_key")
    return records.select(
        *READER_RECORD_KEY,
        is_checkpoint.alias("is_checkpoint"),
        "event_id",
        "event_name",
    )


def after_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read records after each reader's sequence number (exclusive).

    Reads every listed shard that had not ended before that number.
    """
    return _read_from_checkpoints(
        Tables(spark, data_dir), AFTER_SEQUENCE_NUMBER
    ).select(*READER_RECORD_KEY, "event_id", "event_name")


def sequence_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each delivery's sequence number and, if valid, convert it to a key that sorts numerically.

    The ``verdict`` is ``valid`` for 1 to 40 ASCII digits, ``missing`` for null and ``invalid`` for anything
    else.
    """
    sequence_numbers = (
        Tables(spark, data_dir)
        .change_records.select("delivery_id", "sequence_number")
        .distinct()
    )
    return with_seq_key(sequence_numbers.withColumn("verdict", sequence_validity()))


def _read_once(
    spark: SparkSession, data_dir: str, scope: str, parser: parsers.Parser
) -> DataFrame:
    tables = Tables(spark, data_dir)
    destination = new_shared_path(spark, f"read_{scope}")
    result = reading.read_once(
        tables.change_records,
        tables.stream_descriptions,
        tables.readers,
        destination,
        scope=scope,
        parser=parser,
    )
    return result.records


def _read_from_checkpoints(tables: Tables, kind: str) -> DataFrame:
    cursors = reading.plan_read(
        tables.change_records,
        tables.stream_descriptions,
        valid_readers(tables.readers, kind),
    )
    return delivery.fetch_records(
        tables.change_records, cursors.select(*CURSOR_COLUMNS, "checkpoint_key")
    )
