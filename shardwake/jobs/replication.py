"""Replicate, back up and restore the source tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardwake.functions.tagged import item_key
from shardwake.functions.times import EPOCH, timestamp_ntz_lit
from shardwake.operators import items
from shardwake.operators.records import (
    invalid_change_reason,
    deduplicate_records,
    item_changes,
    changes_from_deliveries,
    deduplicate_wide_records,
    with_non_null_column,
)
from shardwake.plans.checkpoints import NUMBERED_KINDS, valid_readers
from shardwake.sinks.tables import PartitionedTable, Table, publish_all

BACKUP_SCHEMA = """
    stream_arn string, period_start timestamp_ntz, item_key string, seq_key string, shard_id string,
    action string, image string, n_changes bigint
"""


def build_replica(deliveries: DataFrame, destination: str) -> DataFrame:
    """Write the items that exist at the end of the log, and quarantine deliveries that are not valid changes."""
    invalid = with_non_null_column(deliveries, "reason", invalid_change_reason())
    return publish_all(
        destination,
        items=items.current_items(changes_from_deliveries(deliveries)),
        quarantine=invalid,
    )["items"]


def load_replica(snapshot: DataFrame, destination: str) -> DataFrame:
    """Initialize a replica from a snapshot of the tables, and quarantine rows without a valid item key."""
    invalid = snapshot.where(item_key(F.col("key_attrs")).isNull())
    return publish_all(
        destination, items=items.deduplicate_replica(snapshot), quarantine=invalid
    )["items"]


def update_replica(deliveries: DataFrame, destination: str) -> DataFrame:
    """Merge a log into the replica created by ``load_replica``. The previous version remains until the merge completes."""
    replica = Table(deliveries.sparkSession, f"{destination}/items")
    return replica.write(
        items.apply_changes(replica.read(), changes_from_deliveries(deliveries))
    )


def restore_at_checkpoints(
    deliveries: DataFrame, readers: DataFrame, destination: str
) -> DataFrame:
    """Write the table as of each valid reader's sequence-number checkpoint, along with the checkpoint to resume from."""
    numbered_readers = valid_readers(readers, *NUMBERED_KINDS)
    restored = items.items_at_checkpoints(
        changes_from_deliveries(deliveries), numbered_readers
    )
    return publish_all(
        destination, items=restored, restore_points=numbered_readers.drop("started_at")
    )["items"]


def write_backups(
    deliveries: DataFrame,
    destination: str,
    periods: Sequence[datetime] = (),
    hours: int = 6,
) -> DataFrame:
    """Write one partition per ``landed_at`` period and return the full backup.

    ``periods`` lists the start times of the periods to write (default: all). Other partitions are left unchanged.
    """
    if any((start - EPOCH) % timedelta(hours=hours) for start in periods):
        raise ValueError(f"periods start every {hours} hours from midnight")
    if periods:
        # Read full rows only for the requested periods; the rest of the log is used only to identify first deliveries.
        landed_at = F.col("landed_at")
        period_filters = (
            (landed_at >= timestamp_ntz_lit(start))
            & (landed_at < timestamp_ntz_lit(start + timedelta(hours=hours)))
            for start in periods
        )
        first_deliveries = deduplicate_records(deliveries)
        records = deduplicate_records(
            deliveries.where(reduce(or_, period_filters))
        ).join(first_deliveries, "delivery_id", "left_semi")
    else:
        records = deduplicate_wide_records(deliveries)
    backups = items.build_incremental_backups(item_changes(records), hours)
    period = F.translate(F.col("period_start").cast("string"), " :-", "T")
    _get_backup_table(deliveries.sparkSession, destination).write(
        backups.withColumn("period", period)
    )
    return read_backups(deliveries.sparkSession, destination)


def read_backups(spark: SparkSession, destination: str) -> DataFrame:
    """Read the latest backup of each period. Pass the result to ``restore_backups`` to rebuild the tables."""
    return _get_backup_table(spark, destination).read()


def _get_backup_table(spark: SparkSession, destination: str) -> PartitionedTable:
    return PartitionedTable(
        spark, destination, schema=BACKUP_SCHEMA, partition_by=["period"]
    )
