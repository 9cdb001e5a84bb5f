"""Stream service queries, run against recorded responses instead of the live service."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from shardwake.jobs.live_reading import read_live
from shardwake.jobs.pulling import pull_shards
from shardwake.operators.descriptions import listed_shards
from shardwake.operators.paging import to_deliveries, summarize_pulls
from shardwake.operators.records import RECORD_KEY, SHARD_KEY
from shardwake.session import new_shared_path
from shardwake.sinks.tables import publish
from shardwake.sources.landing import LandingFolder
from shardwake.sources.recorded import RecordedService
from shardwake.sources.tables import Tables
from shardwake.streaming.tail import ServiceTail

logger = logging.getLogger(__name__)


def service_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """The records landed by paging through each opened shard, iterator by iterator.

    Every element of every page reached gives a row, numbered within its pull. An empty page does not end a
    pull. Pulls that did not open or finish are reported.
    """
    tables = Tables(spark, data_dir)
    landed = pull_shards(
        RecordedService.of(tables),
        tables.shard_pulls,
        new_shared_path(spark, "service_source"),
    )
    return landed.select(
        "pull_id",
        "record_no",
        *SHARD_KEY,
        "page_no",
        "seq_key",
        "event_name",
        "key_attrs",
        "new_image",
    )


def land_pulled_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pulled records landed as deliveries that continue the log, so that every job over the log can read them.

    Their ids follow the log's highest in the order of fetching, which is also when they count as landed.
    Records that the log has already thus become redeliveries.
    """
    tables = Tables(spark, data_dir)
    destination = new_shared_path(spark, "land_pulled_records")
    pulled = pull_shards(RecordedService.of(tables), tables.shard_pulls, destination)
    landing = LandingFolder(spark, f"{destination}/landing")
    landing.land(to_deliveries(pulled, tables.change_records))
    return landing.read()


def pull_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each pull's progress, outcome, and resume position.

    The ``outcome`` is ``not_opened``, ``exhausted``, ``looped``, ``failed`` or ``waiting``. The last two include
    a ``resume_iterator``.
    """
    tables = Tables(spark, data_dir)
    pages = RecordedService.of(tables).follow(tables.shard_pulls)
    return summarize_pulls(tables.shard_pulls.select("pull_id"), pages).drop(
        "last_error"
    )


def live_service_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tail each reader's stream from the service until idle and return the delivered records.

    ``delivery_no`` orders a reader's records within a poll. A shard emits no records until its ancestors have ended.
    Tailing discovers only listed shards, so recorded pulls of other shards are reported as ``unlisted_pulls``.
    """
    tables = Tables(spark, data_dir)
    destination = new_shared_path(spark, "live_service_tail")
    unlisted_pulls = tables.shard_pulls.join(
        listed_shards(tables.stream_descriptions), SHARD_KEY, "left_anti"
    )
    if n_unlisted := publish(unlisted_pulls, f"{destination}/unlisted_pulls").count():
        logger.warning(
            "%d recorded pulls are of shards that are not listed; see %s",
            n_unlisted,
            destination,
        )
    tail = ServiceTail(spark, destination, RecordedService.of(tables), tables.readers)
    decoded_columns = ["event_name", "item_key", "new_item"]
    return tail.run_until_idle().select(
        "reader_id", "poll_no", "delivery_no", *RECORD_KEY, *decoded_columns
    )


def live_single_pass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the shards listed when each live reader starts in a single pass, stopping at its first error.

    ``outcome`` is per reader, and failures are logged. A reader with no records gets one row with ``delivery_no`` 0.
    """
    tables = Tables(spark, data_dir)
    destination = new_shared_path(spark, "live_single_pass")
    result = read_live(
        RecordedService.of_tail(tables), tables.tail_readers, destination, logger.info
    )
    joined = result.outcomes.select("reader_id", "outcome").join(
        result.records, "reader_id", "left"
    )
    content_columns = ["event_name", "key_attrs", "new_image"]
    return joined.select(
        "reader_id", "delivery_no", "outcome", *RECORD_KEY, *content_columns
    ).fillna({"delivery_no": 0})
