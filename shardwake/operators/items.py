"""Apply change data to items: current state, point-in-time snapshots, version history and rollback.

The functions take the result of ``item_changes``. An item's changes are ordered by ``seq_key`` and
then by shard, never by ingestion time.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shardwake.functions import nested
from shardwake.functions.times import EPOCH, floor_hours, timestamp_ntz_lit
from shardwake.operators.ordered import (
    lead_struct,
    lag_struct,
    with_running_aggregates,
    sum_after,
    sum_before,
)
from shardwake.operators.records import (
    CHANGE_ORDER,
    INSERT,
    ITEM_KEY,
    MODIFY,
    RECORD_KEY,
    first_per_key,
    is_removal,
    keyed_records,
    last_per_key,
    with_item_key,
    with_seq_key,
)
from shardwake.plans.cursors import checkpoint_floor
from shardwake.session import prepare_lookup, materialize


def latest_changes(changes: DataFrame, key: list[str] = ITEM_KEY) -> DataFrame:
    """Return the latest change per item, or per ``key``, with the change count ``n_changes``."""
    return last_per_key(changes, key, F.struct(*CHANGE_ORDER), n_changes=F.count("*"))


def current_items(changes: DataFrame) -> DataFrame:
    """Return the items that exist after applying all changes, each with its ``image``."""
    return (
        latest_changes(changes)
        .where(~is_removal())
        .select(*ITEM_KEY, "seq_key", _image_after(), "n_changes")
    )


def items_at_checkpoints(changes: DataFrame, readers: DataFrame) -> DataFrame:
    """Return each item's version just before the checkpoint of each reader with a valid sequence number.

    The checkpoints split each stream into periods, and only an item's last change in a period can be restored. It is
    equi-joined on period number to exactly the checkpoints at which it is current, so cost scales with output size.
    """
    # A checkpoint sorts just above its floor, and therefore after a change with exactly that key.
    checkpoints = readers.select(
        "reader_id",
        "stream_arn",
        F.concat(checkpoint_floor(), F.lit("!")).alias("seq_key"),
    )
    projected = changes.select(*ITEM_KEY, *CHANGE_ORDER, "event_name", "new_image")
    combined = materialize(projected.unionByName(checkpoints, allowMissingColumns=True))
    is_checkpoint = F.col("reader_id").isNotNull()
    checkpoint_flag = is_checkpoint.cast("int")
    with_periods = materialize(
        with_running_aggregates(
            combined,
            ["stream_arn"],
            ["seq_key", "reader_id"],
            period=sum_before(checkpoint_flag),
            n_ahead=sum_after(checkpoint_flag),
        )
    )
    candidates = with_periods.where(~is_checkpoint & (F.col("n_ahead") > 0)).drop(
        "reader_id"
    )
    latest = last_per_key(candidates, [*ITEM_KEY, "period"], F.struct(*CHANGE_ORDER))
    versions = with_running_aggregates(
        latest, ITEM_KEY, ["period"], successor=lead_struct("period")
    ).where(~is_removal())
    end_period = F.coalesce("successor.period", F.col("period") + F.col("n_ahead"))
    period_versions = versions.withColumn(
        "period", F.explode(F.sequence("period", end_period - 1))
    )
    reader_periods = prepare_lookup(
        with_periods.where(is_checkpoint).select("stream_arn", "period", "reader_id")
    )
    return period_versions.join(reader_periods, ["stream_arn", "period"]).select(
        "reader_id", "item_key", "seq_key", _image_after()
    )


def build_incremental_backups(changes: DataFrame, hours: int) -> DataFrame:
    """Return the latest change per ingestion period and item, as a ``put`` or a ``delete``."""
    if hours < 1 or 24 % hours:
        raise ValueError(f"periods of {hours} hours do not fill a day")
    key = ["stream_arn", "period_start", "item_key"]
    latest = latest_changes(
        changes.withColumn("period_start", floor_hours(F.col("landed_at"), hours)), key
    )
    action = F.when(is_removal(), "delete").otherwise("put")
    return latest.select(
        *key, *CHANGE_ORDER, action.alias("action"), _image_after(), "n_changes"
    )


def restore_backups(backups: DataFrame) -> DataFrame:
    """Restore items from ``build_incremental_backups`` in sequence order, since late changes land in later periods."""
    latest = last_per_key(
        backups, ITEM_KEY, F.struct(*CHANGE_ORDER), n_total=F.sum("n_changes")
    )
    return latest.where(F.col("action") == "put").select(
        *ITEM_KEY, "seq_key", "image", F.col("n_total").alias("n_changes")
    )


def deduplicate_replica(replica: DataFrame) -> DataFrame:
    """Deduplicate a table replica by item, keeping the highest ``seq_key`` and then the highest ``copy_id``."""
    latest = last_per_key(
        with_seq_key(keyed_records(replica)), ITEM_KEY, F.struct("seq_key", "copy_id")
    )
    return latest.select(*ITEM_KEY, "seq_key", "image", F.lit("kept").alias("origin"))


def apply_changes(replica: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge upserts and deletes into a replica. A change at or below an item's stored position is ignored."""
    latest = latest_changes(changes).select(
        *ITEM_KEY, F.col("seq_key").alias("change_key"), "event_name", "new_image"
    )
    is_newer = (F.col("change_key") > F.coalesce("seq_key", F.lit(""))).eqNullSafe(True)
    updates = {
        "seq_key": F.col("change_key"),
        "image": F.col("new_image"),
        "origin": F.when(F.col("origin").isNull(), "inserted").otherwise("updated"),
    }
    merged_cols = [
        F.when(is_newer, new_value).otherwise(F.col(name)).alias(name)
        for name, new_value in updates.items()
    ]
    return (
        replica.join(latest, ITEM_KEY, "full")
        .where(~(is_newer & is_removal()))
        .select(*ITEM_KEY, *merged_cols)
    )


def merge_regions(changes: DataFrame, streams: DataFrame) -> DataFrame:
    """Merge each stream's latest change per table and item by last-writer-wins. Ties go to the smallest stream ARN."""
    tables = prepare_lookup(streams.select("stream_arn", "table_name").dropna())
    latest_first = F.struct(
        F.col("changed_at").isNull(),
        timestamp_ntz_lit(EPOCH) - F.col("changed_at"),
        "stream_arn",
    )
    key = ["table_name", "item_key"]
    candidates = latest_changes(changes).join(tables, "stream_arn")
    latest = first_per_key(
        candidates, key, latest_first, n_streams=F.count("*").cast("int")
    )
    return latest.select(
        *key,
        "stream_arn",
        "seq_key",
        "changed_at",
        is_removal().alias("is_deleted"),
        _image_after(),
        "n_streams",
    )


def item_versions(changes: DataFrame) -> DataFrame:
    """Return the SCD Type 2 history of each item: every version with the position range in which it was current."""
    with_successor = with_running_aggregates(
        changes,
        ITEM_KEY,
        CHANGE_ORDER,
        n_earlier=sum_before((~is_removal()).cast("int")),
        successor=lead_struct("seq_key", "event_name"),
    )
    return with_successor.where(~is_removal()).select(
        *ITEM_KEY,
        (F.col("n_earlier") + 1).alias("version_no"),
        F.col("new_image").alias("image"),
        F.col("seq_key").alias("valid_from_key"),
        F.col("changed_at").alias("valid_from"),
        F.col("successor.seq_key").alias("valid_to_key"),
        F.col("successor.event_name").alias("ended_by"),
        F.col("successor").isNull().alias("is_current"),
    )


def build_rollback_writes(changes: DataFrame, since: datetime) -> DataFrame:
    """Build one write per item changed at or after ``since`` that restores its previous state."""
    with_previous = with_running_aggregates(
        changes,
        ITEM_KEY,
        CHANGE_ORDER,
        before=lag_struct("new_image"),
        n_later=sum_after(F.lit(1)),
    )
    earliest = first_per_key(
        with_previous.where(F.col("changed_at") >= timestamp_ntz_lit(since)),
        ITEM_KEY,
        F.struct(*CHANGE_ORDER),
    )
    is_insert = F.col("event_name") == INSERT
    image = F.when(~is_insert, F.coalesce("old_image", "before.new_image"))
    return earliest.select(
        *ITEM_KEY,
        F.col("seq_key").alias("first_seq_key"),
        (F.col("n_later") + 1).alias("n_undone"),
        F.when(is_insert, "delete")
        .when(image.isNull(), "unknown")
        .otherwise("put")
        .alias("action"),
        image.alias("image"),
    )


def attribute_changes(records: DataFrame) -> DataFrame:
    """Return the attributes added, removed or semantically changed by each ``MODIFY`` with two valid images."""

    def fingerprints_by_name(image_col: str) -> Column:
        fingerprints = nested.attribute_fingerprints(F.col(image_col))
        return F.map_from_entries(
            F.transform(fingerprints, lambda value: F.struct(value["attribute"], value))
        )

    def pair_values(_: Column, old_value: Column, new_value: Column) -> Column:
        return F.struct(old_value.alias("old"), new_value.alias("new"))

    pairs = F.map_zip_with(
        fingerprints_by_name("old_image"),
        fingerprints_by_name("new_image"),
        pair_values,
    )
    changed_pairs = F.map_filter(
        pairs, lambda _, pair: ~pair["old"].eqNullSafe(pair["new"])
    )
    modifications = records.where(F.col("event_name") == MODIFY).dropna(
        subset=["old_image", "new_image"]
    )
    differences = with_item_key(modifications).select(
        "*", F.explode(changed_pairs).alias("attribute", "pair")
    )
    old, new = F.col("pair.old"), F.col("pair.new")
    return differences.select(
        *RECORD_KEY,
        "attribute",
        "item_key",
        F.when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .otherwise("changed")
        .alias("difference"),
        old["tag"].alias("old_tag"),
        new["tag"].alias("new_tag"),
    )


def _image_after() -> Column:
    return F.when(~is_removal(), F.col("new_image")).alias("image")
