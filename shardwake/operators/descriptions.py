"""Stream and shard metadata reported by the service.

A *poll* is the set of pages that share a stream and ``observed_at``. It is *complete* if one of its pages has no
``last_evaluated_shard_id``. A stream's *listed* shards are those in its latest complete poll, and a
shard that appears only in older polls has been *trimmed*.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shardwake.functions.sequence import is_blank, seq_key
from shardwake.operators.ordered import (
    lead_struct,
    number_rows,
    with_running_aggregates,
)
from shardwake.operators.records import SHARD_KEY, first_per_key, last_per_key

POLL_KEY = ["stream_arn", "observed_at"]
LISTING_ORDER = ["page_no", "place"]
LISTING_COLUMNS = ["page_no", "shards", "last_evaluated_shard_id"]
HEADER_COLUMNS = [
    "stream_label",
    "stream_status",
    "stream_view_type",
    "created_at",
    "table_name",
]


def listing_pages(df: DataFrame) -> DataFrame:
    """Filter to page rows and select the shard listing columns."""
    return df.where(F.col("observed_at").isNotNull()).select(
        *POLL_KEY, *LISTING_COLUMNS
    )


def complete_polls(pages: DataFrame) -> DataFrame:
    """Return the stream and timestamp of every complete poll."""
    return _last_pages(pages).select(POLL_KEY).distinct()


def latest_complete_polls(pages: DataFrame) -> DataFrame:
    """Return the timestamp of each stream's latest complete poll."""
    return last_per_key(
        _last_pages(pages).select(POLL_KEY), ["stream_arn"], "observed_at"
    )


def current_pages(pages: DataFrame) -> DataFrame:
    """Return the pages of each stream's latest complete poll."""
    return pages.join(latest_complete_polls(pages), POLL_KEY, "left_semi")


def stream_headers(pages: DataFrame) -> DataFrame:
    """Return stream-level metadata from the first page of each stream's latest complete poll."""
    return first_per_key(
        current_pages(pages).select(
            *POLL_KEY, "page_no", *HEADER_COLUMNS, "key_schema"
        ),
        POLL_KEY,
        "page_no",
    )


def describe_streams(pages: DataFrame) -> DataFrame:
    """Return one row per stream with its metadata, key names, and page and shard counts."""

    def get_key_name(key_type: str) -> Column:
        return F.get(
            F.filter("key_schema", lambda key: key["key_type"] == key_type), 0
        )["attribute_name"]

    entries = current_pages(pages).select(
        *POLL_KEY, "page_no", F.explode_outer("shards.shard_id").alias("shard_id")
    )
    counts = entries.groupBy(POLL_KEY).agg(
        F.count_distinct("page_no").cast("int").alias("n_pages"),
        F.count_distinct("shard_id").cast("int").alias("n_shards"),
    )
    key_names = [
        get_key_name("HASH").alias("hash_key"),
        get_key_name("RANGE").alias("range_key"),
    ]
    return (
        stream_headers(pages)
        .select(*POLL_KEY, *HEADER_COLUMNS, *key_names)
        .join(counts, POLL_KEY)
    )


def shard_entries(pages: DataFrame) -> DataFrame:
    """Return each entry that has a shard id, with its bounds as sequence keys (null if invalid) and ``is_open``."""
    entry = F.col("entry")
    return (
        pages.select(
            *POLL_KEY, "page_no", F.posexplode("shards").alias("place", "entry")
        )
        .where(entry["shard_id"].isNotNull())
        .select(
            *POLL_KEY,
            *LISTING_ORDER,
            "entry.shard_id",
            "entry.parent_shard_id",
            seq_key(entry["starting_sequence_number"]).alias("start_key"),
            seq_key(entry["ending_sequence_number"]).alias("end_key"),
            is_blank(entry["ending_sequence_number"]).alias("is_open"),
        )
    )


def listed_shards(pages: DataFrame) -> DataFrame:
    """Return one row per listed shard, keeping its first entry."""
    return first_per_key(
        shard_entries(current_pages(pages)), SHARD_KEY, F.struct(*LISTING_ORDER)
    )


def with_listing_position(shards: DataFrame) -> DataFrame:
    """Add ``listing_pos``, each listed shard's 0-based index within its stream, in the order the service returned."""
    numbered = number_rows(shards, ["stream_arn"], LISTING_ORDER, "listing_pos")
    return numbered.withColumn("listing_pos", (F.col("listing_pos") - 1).cast("int"))


def latest_shard_entries(pages: DataFrame) -> DataFrame:
    """Return one row per shard in any poll, keeping its first entry in the latest poll that includes it."""
    sort_key = F.struct("observed_at", F.bitwise_not("page_no"), F.bitwise_not("place"))
    return last_per_key(shard_entries(pages), SHARD_KEY, sort_key)


def trimmed_shards(pages: DataFrame) -> DataFrame:
    """Return the shards that the service no longer retains, with ``is_trimmed`` set to true."""
    latest_polls = latest_complete_polls(pages).withColumnRenamed(
        "observed_at", "current_at"
    )
    page_history = pages.join(latest_polls, "stream_arn").where(
        F.col("observed_at") <= F.col("current_at")
    )
    entries = page_history.withColumn(
        "shard_id", F.explode(F.array_compact("shards.shard_id"))
    )
    is_trimmed = F.bool_and(F.col("observed_at") < F.col("current_at"))
    return (
        entries.groupBy(SHARD_KEY)
        .agg(is_trimmed.alias("is_trimmed"))
        .where("is_trimmed")
    )


def shard_observations(pages: DataFrame) -> DataFrame:
    """Return each shard's latest entry in complete polls, and when it was first seen, last seen and first seen closed."""
    complete_pages = pages.join(_last_pages(pages), POLL_KEY, "left_semi")
    entries = first_per_key(
        shard_entries(complete_pages), [*POLL_KEY, "shard_id"], F.struct(*LISTING_ORDER)
    )
    observed_at = F.col("observed_at")
    timestamps = {
        "first_seen_at": observed_at,
        "last_seen_at": observed_at,
        "closed_seen_at": F.when(~F.col("is_open"), observed_at),
    }
    return merge_observations(entries.withColumns(timestamps))


def merge_observations(observations: DataFrame) -> DataFrame:
    """Merge ``shard_observations`` results into one row per shard. Their polls may overlap or be in any order."""
    return observations.groupBy(SHARD_KEY).agg(
        *(
            F.max_by(name, "last_seen_at").alias(name)
            for name in ("parent_shard_id", "start_key", "end_key")
        ),
        F.min("first_seen_at").alias("first_seen_at"),
        F.max("last_seen_at").alias("last_seen_at"),
        F.min("closed_seen_at").alias("closed_seen_at"),
    )


def with_trim_time(observations: DataFrame, polls: DataFrame) -> DataFrame:
    """Add ``trimmed_at``, the time of the first of the stream's complete ``polls`` after the shard was last seen."""
    next_polls = with_running_aggregates(
        polls, ["stream_arn"], ["observed_at"], next_poll=lead_struct("observed_at")
    ).select(
        "stream_arn",
        F.col("observed_at").alias("last_seen_at"),
        F.col("next_poll.observed_at").alias("trimmed_at"),
    )
    return observations.join(next_polls, ["stream_arn", "last_seen_at"], "left").select(
        *observations.columns, "trimmed_at"
    )


def _last_pages(pages: DataFrame) -> DataFrame:
    return pages.where(F.col("last_evaluated_shard_id").isNull())
