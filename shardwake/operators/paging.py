"""Convert the pages returned by a ``StreamService`` into records and pull outcomes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shardwake.functions.sequence import seq_key
from shardwake.operators.ordered import number_rows, with_running_aggregates, sum_before
from shardwake.operators.records import SHARD_KEY, with_seq_key
from shardwake.sources.schemas import RECORD_FIELDS
from shardwake.statuses import EXHAUSTED

NOT_OPENED = "not_opened"
WAITING = "waiting"
FAILED = "failed"


def explode_page_records(pages: DataFrame) -> DataFrame:
    """Explode pages into one row per record, with the page's columns, its index ``place`` and its ``seq_key``."""
    exploded = pages.select("*", F.posexplode("records").alias("place", "record"))
    return with_seq_key(exploded.select("*", "record.*").drop("records", "record"))


def pulled_records(pages: DataFrame) -> DataFrame:
    """Return ``explode_page_records`` output with ``record_no``, numbering each pull's records from 1."""
    offsets = with_running_aggregates(
        pages,
        ["pull_id"],
        ["page_no"],
        sample_on=["iterator"],
        n_earlier=sum_before(_n_records()),
    )
    return (
        explode_page_records(offsets)
        .withColumn("record_no", F.col("n_earlier") + F.col("place") + 1)
        .drop("n_earlier")
    )


def to_deliveries(records: DataFrame, log: DataFrame) -> DataFrame:
    """Convert pulled records to new landed log rows, assigning IDs in fetch order after the log's highest ID."""
    last_id = log.agg(F.max("delivery_id")).first()[0] or 0
    order = ["fetched_at", "pull_id", "record_no"]
    numbered = number_rows(
        records.withColumn("last_id", F.lit(last_id)), ["last_id"], order, "place"
    )
    delivery_id = (F.col("last_id") + F.col("place")).alias("delivery_id")
    return numbered.select(
        delivery_id, *SHARD_KEY, *RECORD_FIELDS, F.col("fetched_at").alias("landed_at")
    )


def summarize_pulls(pulls: DataFrame, pages: DataFrame) -> DataFrame:
    """Add to each pull its progress metrics, its ``outcome``, and the ``resume_iterator`` if it can be resumed.

    The outcome is ``not_opened``, ``exhausted`` at the end of the shard, ``looped`` if an iterator repeated,
    ``failed`` if the last iterator returned only errors, and ``waiting`` if it has not been requested yet.
    """
    is_answered = F.col("is_answered")
    outcome = (
        F.when(is_answered & F.col("next_iterator").isNull(), EXHAUSTED)
        .when(is_answered, "looped")
        .when(F.col("n_failed_calls") > 0, FAILED)
        .otherwise(WAITING)
    )
    counts = {
        "n_pages": F.count_if(is_answered),
        "n_empty_pages": F.count_if(is_answered & (_n_records() == 0)),
        "n_records": F.sum(_n_records()),
        "n_failed_calls": F.sum("n_failed_calls"),
    }
    summaries = pages.groupBy("pull_id").agg(
        F.max_by(outcome, "page_no").alias("outcome"),
        F.max(F.when(~is_answered, F.col("iterator"))).alias("resume_iterator"),
        *(count.alias(name) for name, count in counts.items()),
        F.max(F.array_max(F.transform("records.sequence_number", seq_key))).alias(
            "last_seq_key"
        ),
        F.max("error_text").alias("last_error"),
    )
    return pulls.join(summaries, "pull_id", "left").fillna(
        {"outcome": NOT_OPENED, **dict.fromkeys(counts, 0)}
    )


def _n_records() -> Column:
    return F.coalesce(F.array_size("records.sequence_number"), F.lit(0))
