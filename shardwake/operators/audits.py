"""Data quality checks for conditions that would cause a consumer to lose, misorder or misapply records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardwake.functions import nested, tagged
from shardwake.operators.descriptions import (
    listed_shards,
    latest_shard_entries,
    stream_headers,
)
from shardwake.operators.lineage import link_shards, filter_readable_shards, with_depth
from shardwake.operators.ordered import (
    max_before,
    lag_struct,
    with_running_aggregates,
    with_aggregates_as_of,
    sum_after,
)
from shardwake.operators.records import (
    CHANGE_ORDER,
    INSERT,
    ITEM_KEY,
    RECORD_KEY,
    REMOVE,
    SHARD_KEY,
    first_per_key,
    valid_deliveries,
    with_item_key,
    with_non_null_column,
    with_seq_key,
)
from shardwake.session import prepare_lookup, materialize


def audit_shard_listings(pages: DataFrame) -> DataFrame:
    """Validate the sequence ranges and lineage of listed shards, returning one row per shard and ``finding``."""
    start = F.col("start_key")
    end = F.col("end_key")
    is_open = F.col("is_open")
    has_children = F.col("n_children") > 0
    checks = {
        "unreachable": F.col("depth").isNull(),
        "bad_bound": start.isNull() | (~is_open & end.isNull()),
        "inverted_range": end < start,
        "overlaps_parent": start <= F.col("parent_end_key"),
        "open_parent": is_open & has_children,
        "dead_end": ~is_open & ~has_children,
    }
    findings = F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in checks.items()))
    )
    return link_shards(with_depth(listed_shards(pages))).select(
        *SHARD_KEY, F.explode(findings).alias("finding")
    )


def audit_record_ranges(deliveries: DataFrame, pages: DataFrame) -> DataFrame:
    """Find records whose shard appears in no poll, or that fall outside their shard's latest sequence range."""
    bounds = prepare_lookup(
        latest_shard_entries(pages).select(
            *SHARD_KEY, "observed_at", "start_key", "end_key"
        )
    )
    finding = (
        F.when(F.col("observed_at").isNull(), "unknown_shard")
        .when(F.col("seq_key") < F.col("start_key"), "below_start")
        .when(F.col("seq_key") > F.col("end_key"), "above_end")
    )
    joined = valid_deliveries(deliveries).join(bounds, SHARD_KEY, "left")
    return (
        joined.select(*RECORD_KEY, finding.alias("finding"), "start_key", "end_key")
        .dropna(subset="finding")
        .distinct()
    )


def audit_record_keys(records: DataFrame, pages: DataFrame) -> DataFrame:
    """Find records whose keys are invalid, violate the stream's key schema, or do not match their images."""
    key_names = F.sort_array(
        F.array_distinct(F.array_compact("key_schema.attribute_name"))
    )
    key_schemas = (
        stream_headers(pages)
        .select("stream_arn", key_names.alias("key_names"))
        .where(F.size("key_names") > 0)
    )

    # Fast path: most images start with the exact JSON text of their keys and need no fingerprinting.
    key_attrs = F.col("key_attrs")
    key_prefix = F.left(key_attrs, F.length(key_attrs) - 1)
    images_to_check = [
        F.when(~F.col(name).startswith(key_prefix), F.col(name))
        for name in ("new_image", "old_image")
    ]
    key_fingerprints = nested.attribute_fingerprints(
        F.when(F.coalesce(*images_to_check).isNotNull(), key_attrs)
    )
    mismatch_counts = (
        F.array_size(
            F.array_except(key_fingerprints, nested.attribute_fingerprints(image))
        )
        for image in images_to_check
    )

    finding = (
        F.when(F.col("keys").isNull(), "no_key")
        .when(F.map_keys("keys") != F.col("key_names"), "wrong_names")
        .when(F.greatest(*mismatch_counts) > 0, "image_mismatch")
    )
    decoded = records.join(prepare_lookup(key_schemas), "stream_arn").withColumn(
        "keys", tagged.parse_key_values(key_attrs)
    )
    return with_non_null_column(decoded, "finding", finding).select(
        *RECORD_KEY, "finding", "key_attrs"
    )


def find_change_gaps(changes: DataFrame) -> DataFrame:
    """Find changes that are inconsistent with the item's previous change, which suggests a missing record."""
    fingerprints = {
        f"{side}_print": nested.fingerprint(F.col(f"{side}_image"))
        for side in ("old", "new")
    }
    projected = changes.withColumns(fingerprints).select(
        *ITEM_KEY, *CHANGE_ORDER, "event_name", *fingerprints
    )
    deduplicated = first_per_key(projected, [*ITEM_KEY, "seq_key"], "shard_id")
    lagged = with_running_aggregates(
        deduplicated,
        ITEM_KEY,
        ["seq_key"],
        before=lag_struct("seq_key", "event_name", "new_print"),
    )
    is_insert = F.col("event_name") == INSERT
    was_removed = F.col("before.event_name") == REMOVE
    finding = (
        F.when(is_insert & ~was_removed, "missing_remove")
        .when(~is_insert & was_removed, "missing_insert")
        .when(F.col("before.new_print") != F.col("old_print"), "image_break")
    )
    findings = lagged.select(
        *ITEM_KEY,
        "seq_key",
        F.col("before.seq_key").alias("previous_seq_key"),
        finding.alias("finding"),
    )
    return findings.dropna(subset="finding")


def audit_replica(replica: DataFrame, changes: DataFrame) -> DataFrame:
    """Reconcile each replica row against its item's latest change at or before the row's sequence number."""
    keyed = with_seq_key(with_item_key(replica)).withColumn(
        "copy_print", nested.fingerprint(F.col("image"))
    )
    keyed = materialize(keyed.select("copy_id", *ITEM_KEY, "seq_key", "copy_print"))
    has_valid_keys = F.col("item_key").isNotNull() & F.col("seq_key").isNotNull()
    change = F.struct(
        *CHANGE_ORDER,
        "event_name",
        nested.fingerprint(F.col("new_image")).alias("print"),
    )
    joined = with_aggregates_as_of(
        changes.select(*ITEM_KEY, "seq_key", change.alias("change")),
        keyed.where(has_valid_keys),
        ITEM_KEY,
        "seq_key",
        probe_id="copy_id",
        then=max_before(F.col("change")),
        n_behind=sum_after(F.col("change").isNotNull().cast("int")),
    )
    is_equal = F.col("copy_print") == F.col("then.print")
    verdict = (
        F.when(F.col("then").isNull(), "unseen")
        .when(F.col("then.event_name") == REMOVE, "ghost")
        .when(is_equal.isNull(), "unknown")
        .when(is_equal, "match")
        .otherwise("drifted")
    )
    reconciled = joined.select(
        "copy_id",
        verdict.alias("verdict"),
        F.col("then.seq_key").alias("reference_key"),
        "n_behind",
    )
    invalid_rows = keyed.where(~has_valid_keys).select(
        "copy_id", F.lit("unusable").alias("verdict")
    )
    return reconciled.unionByName(invalid_rows, allowMissingColumns=True)


def count_early_arrivals(records: DataFrame, pages: DataFrame) -> DataFrame:
    """For each non-empty readable shard, count the records that arrived before the last record of its ancestors."""
    arrivals = records.select(*SHARD_KEY, "landed_at")
    latest_arrivals = arrivals.groupBy(SHARD_KEY).agg(
        F.max("landed_at").alias("last_landed_at")
    )
    shards = (
        listed_shards(pages)
        .select(*SHARD_KEY, "parent_shard_id")
        .join(latest_arrivals, SHARD_KEY, "left")
    )
    lineage = filter_readable_shards(
        with_depth(shards, inherit=F.col("last_landed_at"))
    )
    joined = arrivals.join(
        prepare_lookup(lineage.select(*SHARD_KEY, "inherited")), SHARD_KEY
    )
    return joined.groupBy(SHARD_KEY).agg(
        F.count("*").alias("n_records"),
        F.max("inherited").alias("ancestors_landed_at"),
        F.count_if(F.col("landed_at") < F.col("inherited")).alias("n_early"),
    )
