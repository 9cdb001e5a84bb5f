"""Reader checkpoints (starting positions) and their validation.

``trim-horizon`` reads every record, ``at-sequence-number`` reads records at or after a sequence number,
and ``after-sequence-number`` reads those strictly after it. ``latest`` reads, per shard, the records after
the highest sequence number that had landed when the reader started. A reader is *valid* if its checkpoint
is one of these four kinds and, for the two sequence-number kinds, its sequence number is valid.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shardwake.defaults import DEFAULT_PAGE_SIZE, DEFAULT_TIMEOUT_MS
from shardwake.functions.sequence import SEQUENCE_PATTERN, is_sequence_number, seq_key
from shardwake.functions.times import timestamp_ntz_lit, utc_now
from shardwake.operators.descriptions import latest_complete_polls
from shardwake.statuses import BEFORE_START

# Supported checkpoint kinds (shard iterator types).
TRIM_HORIZON = "trim-horizon"
LATEST = "latest"
AT_SEQUENCE_NUMBER = "at-sequence-number"
AFTER_SEQUENCE_NUMBER = "after-sequence-number"

NUMBERED_KINDS = (AT_SEQUENCE_NUMBER, AFTER_SEQUENCE_NUMBER)
KINDS = (TRIM_HORIZON, LATEST, *NUMBERED_KINDS)

UNKNOWN_STREAM = "unknown_stream"


@dataclass(frozen=True)
class Checkpoint:
    """A reader's starting position. Invalid values raise ``ValueError`` before any job starts."""

    kind: str
    sequence_number: str | int | None = None

    def __post_init__(self) -> None:
        if self.kind not in KINDS:
            raise ValueError(
                f"a checkpoint is one of {', '.join(KINDS)}, not {self.kind!r}"
            )
        if self.kind in NUMBERED_KINDS and not re.fullmatch(
            SEQUENCE_PATTERN, str(self.sequence_number)
        ):
            raise ValueError(
                f"{self.kind} needs a number of 1 to 40 digits, not {self.sequence_number!r}"
            )

    @classmethod
    def of(cls, checkpoint: Checkpoint | str | tuple[str, str | int]) -> Checkpoint:
        """Coerce a checkpoint, kind, ``(kind, number)`` tuple or ``kind:number`` string to a ``Checkpoint``."""
        if isinstance(checkpoint, Checkpoint):
            return checkpoint
        return cls(
            *(checkpoint.split(":", 1) if isinstance(checkpoint, str) else checkpoint)
        )


def single_reader(
    spark: SparkSession,
    stream_arn: str,
    checkpoint: Checkpoint | str | tuple[str, str | int],
    reader_id: int = 0,
    started_at: datetime | None = None,
    page_size: int | None = None,
    timeout_ms: int | None = None,
) -> DataFrame:
    """Build a single-row readers DataFrame. ``started_at`` defaults to the current UTC time."""
    start = Checkpoint.of(checkpoint)
    sequence_number = (
        str(start.sequence_number) if start.kind in NUMBERED_KINDS else None
    )
    return spark.range(reader_id, reader_id + 1, numPartitions=1).select(
        F.col("id").alias("reader_id"),
        F.lit(stream_arn).alias("stream_arn"),
        F.lit(start.kind).alias("iterator_type"),
        F.lit(sequence_number).cast("string").alias("sequence_number"),
        timestamp_ntz_lit(started_at or utc_now()).alias("started_at"),
        F.lit(page_size).cast("int").alias("record_batch_size"),
        F.lit(timeout_ms).cast("int").alias("timeout_ms"),
    )


def is_kind(*kinds: str) -> Column:
    """Return a predicate matching readers whose checkpoint kind is in ``kinds``."""
    return F.col("iterator_type").isin(*kinds)


def valid_readers(
    readers: DataFrame, *kinds: str, with_options: bool = False
) -> DataFrame:
    """Return valid readers, optionally filtered by kind. ``checkpoint_key`` is set for sequence-number checkpoints.

    ``with_options`` also selects ``page_size`` and ``timeout_ms``, which are only needed for service calls.
    Each is null if the reader uses the service default or specifies an out-of-range value.
    """
    valid = readers.where(is_kind(*(kinds or KINDS)) & _checkpoint_error().isNull())
    key = _checkpoint_key().alias("checkpoint_key")
    size = F.col("record_batch_size")
    timeout = F.col("timeout_ms")
    options = [
        F.when(size > 0, size).alias("page_size"),
        F.when(timeout >= 0, timeout).alias("timeout_ms"),
    ]
    return valid.select(
        "reader_id",
        "stream_arn",
        "iterator_type",
        key,
        "started_at",
        *options * with_options,
    )


def rejected_readers(readers: DataFrame) -> DataFrame:
    """Return a status report with the rejection reason for each invalid reader."""
    return rejection_reports(readers.withColumn("verdict", _checkpoint_error()))


def validate_readers(readers: DataFrame, pages: DataFrame) -> DataFrame:
    """Validate each reader's checkpoint and stream, record the result in ``verdict``, and apply option defaults."""
    error = F.coalesce(
        _checkpoint_error(), F.when(F.col("observed_at").isNull(), UNKNOWN_STREAM)
    )
    return readers.join(latest_complete_polls(pages), "stream_arn", "left").select(
        "reader_id",
        "stream_arn",
        F.coalesce(error, F.lit("ok")).alias("verdict"),
        F.when(error.isNull(), _checkpoint_key()).alias("checkpoint_key"),
        F.coalesce("record_batch_size", F.lit(DEFAULT_PAGE_SIZE)).alias(
            "record_batch_size"
        ),
        F.coalesce("timeout_ms", F.lit(DEFAULT_TIMEOUT_MS)).alias("timeout_ms"),
    )


def rejection_reports(validated: DataFrame) -> DataFrame:
    """A ``before-start`` report for each reader whose ``verdict`` names a fault."""
    return validated.where(F.col("verdict") != "ok").select(
        "reader_id",
        "stream_arn",
        F.lit(BEFORE_START).alias("status"),
        F.col("verdict").alias("error_text"),
    )


def _checkpoint_key() -> Column:
    return F.when(is_kind(*NUMBERED_KINDS), seq_key(F.col("sequence_number")))


def _checkpoint_error() -> Column:
    sequence_number = F.col("sequence_number")
    requires_number = is_kind(*NUMBERED_KINDS)
    return (
        F.when(~is_kind(*KINDS).eqNullSafe(True), "unknown_kind")
        .when(requires_number & sequence_number.isNull(), "missing_number")
        .when(requires_number & ~is_sequence_number(sequence_number), "bad_number")
    )
