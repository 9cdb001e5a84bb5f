"""Replica queries: current state, point-in-time snapshots, and history rebuilt from the change log."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shardwake.jobs import replication
from shardwake.operators import items
from shardwake.operators.descriptions import stream_headers
from shardwake.operators.records import deduplicate_records, changes_from_deliveries
from shardwake.session import new_shared_path
from shardwake.sinks.tables import publish
from shardwake.sources.tables import Tables

ROLLBACK_TO = datetime(2025, 3, 4)


def replica_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the current state of each source table from its change log alone.

    Each item takes the new image of its latest change, unless that change is a delete. Deliveries without a valid
    sequence number, an item key or a known event type are quarantined.
    """
    return replication.build_replica(
        Tables(spark, data_dir).change_records, new_shared_path(spark, "replica_build")
    )


def replica_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change log into a stale replica, applying both upserts and deletes.

    A change is applied only if it is newer than the replica row. ``origin`` indicates whether a row was ``kept``,
    ``updated`` or ``inserted``.
    """
    tables = Tables(spark, data_dir)
    destination = new_shared_path(spark, "replica_upsert")
    replication.load_replica(tables.replica_items, destination)
    return replication.update_replica(tables.change_records, destination)


def restore_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore each table as of a reader's sequence number so that the reader can resume from there.

    The snapshot reflects exactly the changes that will not be delivered to the reader.
    """
    tables = Tables(spark, data_dir)
    return replication.restore_at_checkpoints(
        tables.change_records, tables.readers, new_shared_path(spark, "restore_as_of")
    )


def incremental_backup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write six-hourly incremental backups with the latest change per item and tombstones for deletes.

    Windows are based on landing time, so a closed window never changes; late-arriving changes go into a later one.
    """
    backups = replication.write_backups(
        Tables(spark, data_dir).change_records,
        new_shared_path(spark, "incremental_backup"),
    )
    return backups.drop("shard_id")


def restore_from_backups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the source tables from their six-hourly backups alone to show that the backups are complete.

    The result matches ``replica_build``.
    """
    destination = new_shared_path(spark, "restore_from_backups")
    backups = replication.write_backups(
        Tables(spark, data_dir).change_records, f"{destination}/backups"
    )
    return publish(items.restore_backups(backups), f"{destination}/items")


def rollback_changes(
    spark: SparkSession, data_dir: str, since: datetime = ROLLBACK_TO
) -> DataFrame:
    """Build the compensating writes that roll back all table changes since the given time.

    Returns one write per item: ``delete`` if it was created since then, ``put`` with its previous image, or
    ``unknown`` if that image is missing from the change log.
    """
    return items.build_rollback_writes(
        changes_from_deliveries(Tables(spark, data_dir).change_records), since
    )


def item_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each item's version history (SCD Type 2), with validity ranges given as sequence numbers.

    Each insert or modification opens a version, and the item's next change of any kind closes it.
    """
    versions = items.item_versions(
        changes_from_deliveries(Tables(spark, data_dir).change_records)
    )
    return publish(versions, new_shared_path(spark, "item_history"))


def attribute_diffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an audit trail of the attributes that each modification added, removed or changed.

    Values are compared semantically, so number formatting and set order are ignored. Modifications are skipped
    unless both the old and new images are valid.
    """
    return items.attribute_changes(
        deduplicate_records(Tables(spark, data_dir).change_records)
    )


def cross_region_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a table's regional streams into one replica using last-writer-wins conflict resolution.

    Sequence numbers are not comparable across streams, so the latest changes from each stream are compared by
    timestamp. Deleted items are kept as tombstones.
    """
    tables = Tables(spark, data_dir)
    merged = items.merge_regions(
        changes_from_deliveries(tables.change_records),
        stream_headers(tables.stream_descriptions),
    )
    return publish(merged, new_shared_path(spark, "cross_region_merge"))
