"""Validate and deduplicate deliveries into records, and filter records to item changes.

A row of the landed log is a *delivery*. Deliveries with a valid sequence number and the same stream,
shard and ``seq_key`` are one *record*, which takes its values from the lowest ``delivery_id``. A record
with an item key and a known event name is a *change*.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shardwake.functions.sequence import is_sequence_number, seq_key
from shardwake.functions.tagged import item_key
from shardwake.session import SizedDataFrame

SHARD_KEY = ["stream_arn", "shard_id"]
RECORD_KEY = [*SHARD_KEY, "seq_key"]
ITEM_KEY = ["stream_arn", "item_key"]
CHANGE_ORDER = ["seq_key", "shard_id"]

INSERT, MODIFY, REMOVE = EVENT_NAMES = ("INSERT", "MODIFY", "REMOVE")


def first_per_key(
    rows: DataFrame,
    key: Sequence[str],
    order: Column | str,
    *,
    partitioned_by_key: bool = False,
    **totals: Column,
) -> DataFrame:
    """Return the row with the lowest ``order`` per key, with optional aggregates over all of the key's rows.

    ``partitioned_by_key`` is slightly slower, but avoids a shuffle in a subsequent join on the key.
    """
    picked = [
        F.min_by(name, order).alias(name) for name in rows.columns if name not in key
    ]
    return _reduce(rows, key, picked, totals, partitioned_by_key)


def deduplicate_wide_rows(
    rows: DataFrame, key: Sequence[str], order: Column | str
) -> DataFrame:
    """Deduplicate like ``first_per_key``, optimized for wide rows that are cheap to reread and have mostly unique keys.

    A key-only pass finds duplicate hashes, and only their rows are shuffled. The other rows keep their partitioning
    and order. If there are too many duplicate hashes to broadcast, all rows are shuffled once.
    """
    key_hash = F.xxhash64(*key)
    duplicate_hashes = SizedDataFrame(
        rows.groupBy(key_hash.alias("_repeated"))
        .count()
        .where(F.col("count") > 1)
        .drop("count")
    )
    if not duplicate_hashes.is_small:
        return first_per_key(rows, key, order)
    hash_matches = key_hash == F.col("_repeated")
    unique_rows, duplicate_rows = (
        rows.join(duplicate_hashes.join_side(), hash_matches, how)
        for how in ("left_anti", "left_semi")
    )
    return unique_rows.unionByName(first_per_key(duplicate_rows, key, order))


def last_per_key(
    rows: DataFrame, key: Sequence[str], order: Column | str, **totals: Column
) -> DataFrame:
    """Return the row with the highest ``order`` per key, with optional aggregates over all of the key's rows."""
    picked = [
        F.max_by(name, order).alias(name) for name in rows.columns if name not in key
    ]
    return _reduce(rows, key, picked, totals)


def with_non_null_column(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column and keep the rows where it is not null.

    Predicate pushdown would evaluate the expression twice with a plain filter. Spark cannot push it below ``explode``.
    """
    return rows.withColumn(name, F.explode(F.array(value))).where(
        F.col(name).isNotNull()
    )


def with_seq_key(deliveries: DataFrame) -> DataFrame:
    """Add ``seq_key``, null where the sequence number is not valid."""
    return deliveries.withColumn("seq_key", seq_key(F.col("sequence_number")))


def with_item_key(records: DataFrame) -> DataFrame:
    """Add ``item_key``, null where the key attributes do not identify an item."""
    return records.withColumn("item_key", item_key(F.col("key_attrs")))


def valid_deliveries(deliveries: DataFrame) -> DataFrame:
    """Filter to deliveries with a valid sequence number and add ``seq_key``."""
    return with_seq_key(deliveries.where(is_sequence_number(F.col("sequence_number"))))


def sequence_validity() -> Column:
    """Classify a row's ``sequence_number`` as ``valid``, ``missing`` or ``invalid``."""
    seq_number = F.col("sequence_number")
    return (
        F.when(seq_number.isNull(), "missing")
        .when(is_sequence_number(seq_number), "valid")
        .otherwise("invalid")
    )


def invalid_record_reason() -> Column:
    """Return the reason a delivery is not a valid record, or null if it is valid."""
    validity = sequence_validity()
    return F.when(validity != "valid", F.concat(validity, F.lit("_sequence_number")))


def invalid_change_reason() -> Column:
    """Return the reason a delivery is not a valid change, or null if it is valid."""
    is_known_event = F.col("event_name").isin(*EVENT_NAMES).eqNullSafe(True)
    change_reason = F.when(item_key(F.col("key_attrs")).isNull(), "no_item_key").when(
        ~is_known_event, "unknown_event_name"
    )
    return F.coalesce(invalid_record_reason(), change_reason)


def invalid_deliveries(deliveries: DataFrame) -> DataFrame:
    """Filter to deliveries without a valid sequence number and add a ``reason``."""
    return with_non_null_column(deliveries, "reason", invalid_record_reason())


def deduplicate_records(deliveries: DataFrame) -> DataFrame:
    """Return one row per record, with every column of its first delivery and its ``seq_key``."""
    return first_per_key(valid_deliveries(deliveries), RECORD_KEY, "delivery_id")


def deduplicate_wide_records(deliveries: DataFrame) -> DataFrame:
    """Like ``deduplicate_records``, but shuffle only redelivered records. For jobs that retain a stored log's images."""
    return deduplicate_wide_rows(
        valid_deliveries(deliveries), RECORD_KEY, "delivery_id"
    )


def deduplicate_with_counts(deliveries: DataFrame) -> DataFrame:
    """Like ``deduplicate_records``, but also count the distinct deliveries and input rows per record."""
    valid = valid_deliveries(deliveries)
    # Add one narrow marker row per distinct delivery so they are counted in a single shuffle of the wide rows.
    markers = valid.select(*RECORD_KEY, F.col("delivery_id").alias("_tally")).distinct()
    combined = valid.unionByName(markers, allowMissingColumns=True)
    counts = {"n_deliveries": F.count("_tally"), "n_rows": F.count("delivery_id")}
    return first_per_key(combined, RECORD_KEY, "delivery_id", **counts).drop("_tally")


def keyed_records(records: DataFrame) -> DataFrame:
    """Filter to records that identify an item and add ``item_key``."""
    return with_non_null_column(records, "item_key", item_key(F.col("key_attrs")))


def item_changes(records: DataFrame) -> DataFrame:
    """Filter to records that are item changes and add ``item_key``."""
    return keyed_records(records.where(F.col("event_name").isin(*EVENT_NAMES)))


def changes_from_deliveries(deliveries: DataFrame) -> DataFrame:
    """Extract the deduplicated item changes from a landed log."""
    return item_changes(deduplicate_records(deliveries))


def is_removal() -> Column:
    """Return whether a change deletes its item."""
    return F.col("event_name") == REMOVE


def shard_positions(
    records: DataFrame, group_cols: Sequence[str] = tuple(SHARD_KEY)
) -> DataFrame:
    """Return the record count and highest ``seq_key`` per shard, or per ``group_cols``."""
    return records.groupBy(*group_cols).agg(
        F.count("seq_key").alias("n_records"), F.max("seq_key").alias("last_seq_key")
    )


def _reduce(
    rows: DataFrame,
    key: Sequence[str],
    picked: list[Column],
    totals: dict[str, Column],
    by_key_alone: bool = False,
) -> DataFrame:
    # Partial aggregation before the shuffle prevents hot-key skew. The aggregation sorts by key, and stream ARNs
    # share long prefixes; a leading hash resolves nearly every comparison in its first eight bytes.
    grouped = (
        rows.groupBy(*key)
        if by_key_alone
        else rows.groupBy(F.xxhash64(*key).alias("_hash"), *key)
    )
    return grouped.agg(
        *picked, *(total.alias(name) for name, total in totals.items())
    ).select(*rows.columns, *totals)
