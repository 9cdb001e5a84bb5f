"""Data quality audits for shard listings, records and replicas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shardwake.operators import audits
from shardwake.operators.records import deduplicate_records, changes_from_deliveries
from shardwake.sources.tables import Tables


def lineage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find shard listing errors that would cause data loss or out-of-order reads.

    A shard may be ``unreachable``, have a ``bad_bound`` or an ``inverted_range``, overlap its parent
    (``overlaps_parent``), be an ``open_parent``, or be closed without children (``dead_end``).
    """
    return audits.audit_shard_listings(Tables(spark, data_dir).stream_descriptions)


def record_range_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records whose shard is unknown or whose sequence number is outside the shard's range.

    The ``finding`` is ``unknown_shard``, ``below_start`` or ``above_end``. Bounds can come from any poll, so
    trimmed shards are checked too.
    """
    tables = Tables(spark, data_dir)
    return audits.audit_record_ranges(tables.change_records, tables.stream_descriptions)


def key_schema_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records whose keys do not match their stream's key schema or their own images.

    The ``finding`` is ``no_key``, ``wrong_names`` or ``image_mismatch``. Streams without a key schema are not
    checked.
    """
    tables = Tables(spark, data_dir)
    return audits.audit_record_keys(
        deduplicate_records(tables.change_records), tables.stream_descriptions
    )


def image_chain_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect possible data loss by finding changes that are inconsistent with the item's previous change.

    The ``finding`` is ``missing_remove`` before a second insert, ``missing_insert`` after a removal, or
    ``image_break`` if the old image differs semantically from the previous new image.
    """
    return audits.find_change_gaps(
        changes_from_deliveries(Tables(spark, data_dir).change_records)
    )


def replica_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each replica row against the change log as of the time it was copied.

    The ``verdict`` is ``match``, ``drifted``, ``ghost`` (item already deleted), ``unseen`` (no change logged
    by then), ``unknown`` (an image is invalid) or ``unusable``. ``n_behind`` counts the changes made after
    the copy.
    """
    tables = Tables(spark, data_dir)
    return audits.audit_replica(
        tables.replica_items, changes_from_deliveries(tables.change_records)
    )


def landing_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count out-of-order arrivals per shard: records that landed before its ancestors were fully ingested.

    ``ancestors_landed_at`` is the latest arrival time across the shard's ancestors, and ``n_early`` counts the
    shard's records that arrived before it.
    """
    tables = Tables(spark, data_dir)
    return audits.count_early_arrivals(
        deduplicate_records(tables.change_records), tables.stream_descriptions
    )
