"""Read directly from the stream service, either until idle or continuously."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shardwake import statuses
from shardwake.functions.sequence import to_sequence_number
from shardwake.functions.times import timestamp_ntz_lit, seconds_between, utc_now
from shardwake.jobs.pulling import build_dedup_key, open_and_paginate
from shardwake.operators.delivery import number_deliveries
from shardwake.operators.descriptions import listed_shards
from shardwake.operators.lineage import with_depth
from shardwake.operators.paging import (
    NOT_OPENED,
    WAITING,
    explode_page_records,
    summarize_pulls,
)
from shardwake.operators.parsers import Parser, apply_parser, plain_parser
from shardwake.operators.records import (
    RECORD_KEY,
    SHARD_KEY,
    first_per_key,
    invalid_deliveries,
    last_per_key,
)
from shardwake.plans import checkpoints
from shardwake.plans.checkpoints import (
    AFTER_SEQUENCE_NUMBER,
    LATEST,
    TRIM_HORIZON,
    is_kind,
)
from shardwake.plans.cursors import checkpoint_floor
from shardwake.plans.selection import READER_SHARD_KEY, in_stream_scope
from shardwake.session import run_concurrently, prepare_lookup, materialize
from shardwake.sinks.tables import Journal, KeyedTable, publish
from shardwake.sources.schemas import RECORD_FIELDS
from shardwake.sources.service import ServiceError, StreamService
from shardwake.streaming.job import Consumer, StreamJob
from shardwake.streaming.tail_reports import (
    final_reports,
    poll_reports,
    reader_states,
    invalid_reader_reports,
)

CURSOR_SCHEMA = """
    reader_id bigint, stream_arn string, shard_id string, parent_shard_id string, is_open boolean,
    is_pending boolean, is_processed boolean, is_blocked boolean, floor_key string,
    iterator_type string, initial_sequence_number string, first_iterator string, poll_no int
"""
POSITION_COLUMNS = [
    *SHARD_KEY,
    "iterator_type",
    "initial_sequence_number",
    "first_iterator",
]
REQUEST_COLUMNS = [
    *POSITION_COLUMNS,
    "is_open",
    "page_size",
    "timeout_ms",
    "not_before",
]
# In continuous mode, how long to poll an open shard that returns only empty pages. The next poll resumes from there.
POLL_TIMEOUT_MS = 250


class ServiceTail(StreamJob):
    """Poll the service for a table of readers: refresh their shards, paginate through them and report status.

    Call ``run_until_idle`` to read the available records, or start the job on ``ticks()`` to poll until stopped.
    Pending shards are read in parallel, up to ``max_pages`` pages per poll, and readers at the same position share
    one request. A shard's pages are accepted only if all its ancestors have ended; until then the shard is blocked.
    Errors appear in ``reports()``, and failed requests are retried on the next poll. Records without a valid
    sequence number are written to ``quarantine``.
    """

    def __init__(
        self,
        spark: SparkSession,
        destination: str,
        service: StreamService,
        readers: DataFrame,
        parser: Parser = plain_parser,
        consumer: Consumer | None = None,
        max_pages: int = 1000,
    ) -> None:
        super().__init__(spark, destination)
        self.records = Journal(spark, f"{destination}/records")
        self.quarantine = Journal(spark, f"{destination}/quarantine")
        self.reader_statuses = Journal(spark, f"{destination}/reader_statuses")
        self.cursors = KeyedTable(spark, f"{destination}/cursors", _latest_cursors)
        rejection_reports = invalid_reader_reports(
            checkpoints.rejected_readers(readers)
        )
        self.rejected_readers = publish(
            rejection_reports, f"{destination}/rejected_readers"
        )
        self._closings = Journal(spark, f"{destination}/closing_statuses")
        self._answers = Journal(spark, f"{destination}/answers")
        self._readers = checkpoints.valid_readers(readers, with_options=True)
        self._service = service
        self._parser = parser
        self._consumer = consumer
        self._max_pages = max_pages
        self._next_poll_no = self.cursors.next_number()

    def ticks(self) -> DataFrame:
        """Return the rate source that drives the job. Each micro-batch has one row and triggers one poll."""
        return (
            self.spark.readStream.format("rate-micro-batch")
            .options(rowsPerBatch=1, numPartitions=1)
            .load()
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.poll()

    def poll(self) -> DataFrame:
        """Poll once and return the delivered records."""
        return self._poll(
            self._describe(), F.least("timeout_ms", F.lit(POLL_TIMEOUT_MS))
        )

    def stop(self) -> None:
        was_running = self._running is not None
        super().stop()
        if was_running and self._next_poll_no:
            self._close(was_stopped=True)

    def catch_up(self, source: DataFrame) -> None:
        self.run_until_idle()

    def run_until_idle(
        self, on_error: Callable[[Exception], None] | None = None
    ) -> DataFrame:
        """Read the currently listed shards and return all records. Unresolved errors are passed to ``on_error``.

        A closed shard is read to the end, over as many polls as needed. An open shard is read until it returns no
        records for the reader's timeout or an entire poll, or until it is caught up. It then remains in
        ``unfinished``, and the next run resumes it.
        """
        self.statuses.report(statuses.START)
        first_poll_no = self._next_poll_no
        began_at = utc_now()
        descriptions = self._describe()
        self._poll(descriptions, F.col("timeout_ms"))
        while self._has_more(first_poll_no, began_at):
            self._poll(descriptions, F.col("timeout_ms"))
        if self._close(was_stopped=False).dropna(subset="error_text").isEmpty():
            self.statuses.report(statuses.EXHAUSTED)
        else:
            self.statuses.report(statuses.SHUTTING_DOWN, statuses.UNFINISHED)
        if on_error:
            errors = self.reader_statuses.read([self._next_poll_no - 1]).where(
                F.col("error_text") != statuses.TIMEOUT
            )
            for row in errors.toLocalIterator():
                on_error(
                    ServiceError(
                        f"reader {row.reader_id}, {row.shard_id or row.stream_arn}: {row.error_text}"
                    )
                )
        return self.records.read()

    def unfinished(self) -> DataFrame:
        """Return each reader's pending shards, with the iterator or fallback position the next poll resumes from."""
        return (
            self.cursors.read()
            .where("is_pending")
            .select("reader_id", *POSITION_COLUMNS)
        )

    def reports(self) -> DataFrame:
        """Return all reader status reports, with at least the columns of the ``reader_statuses`` table."""
        reports = self.reader_statuses.read().unionByName(
            self.rejected_readers, allowMissingColumns=True
        )
        return (
            reports.unionByName(self._closings.read())
            if self._closings.folders()
            else reports
        )

    def _describe(self) -> DataFrame:
        return self._service.describe(self._readers.select("stream_arn").distinct())

    def _poll(self, descriptions: DataFrame, timeout_ms: Column) -> DataFrame:
        """Run one poll: store the service responses, derive all outputs from them and commit the cursors last.

        This order lets a partially failed poll be completed from the same responses.
        """
        poll_no = self._next_poll_no
        prev_cursors = (
            self.cursors.read(poll_no - 1)
            if poll_no
            else self.spark.createDataFrame([], CURSOR_SCHEMA)
        )
        cursors = self._refreshed(
            prev_cursors,
            listed_shards(descriptions.where(F.col("error_text").isNull())),
            timeout_ms,
        )
        responses = self._answers.write(
            self._ask(materialize(cursors)).withColumn("poll_no", F.lit(poll_no)),
            poll_no,
        )

        outcomes = responses.where(F.col("page_no").isNull())
        pages = responses.where(F.col("page_no").isNotNull())
        recipients = outcomes.where(F.col("counts") & (F.col("n_records") > 0))
        recipients = prepare_lookup(
            recipients.select(
                "pull_id", "reader_id", *SHARD_KEY, "depth", "floor_key", "poll_no"
            )
        )
        pulled = explode_page_records(
            pages.select("pull_id", "page_no", "records")
        ).join(recipients, "pull_id")
        delivered, _ = run_concurrently(
            self.spark,
            lambda: self.records.write(self._deliveries(pulled), poll_no),
            lambda: self.quarantine.write(
                invalid_deliveries(pulled).drop("pull_id", "depth", "floor_key"),
                poll_no,
            ),
        )
        if self._consumer:
            self._consumer(delivered, poll_no)
        cursor_updates = _advance_cursors(outcomes).select(prev_cursors.columns)
        self._report(
            _latest_cursors(prev_cursors.unionByName(cursor_updates)),
            descriptions,
            outcomes,
            delivered,
        )
        self.cursors.upsert(cursor_updates, poll_no)
        self._next_poll_no += 1
        return delivered

    def _refreshed(
        self, prev_cursors: DataFrame, shards: DataFrame, timeout_ms: Column
    ) -> DataFrame:
        """Return all cursors with ``REQUEST_COLUMNS``. Shards discovered after startup are read from the beginning."""
        started_readers = prev_cursors.select(
            "reader_id", F.lit(True).alias("has_started")
        ).distinct()
        new_shards = self._readers.join(shards, "stream_arn").join(
            prev_cursors, READER_SHARD_KEY, "left_anti"
        )
        is_new_reader = F.col("has_started").isNull()
        keeps_iterator_type = F.when(is_kind(LATEST), is_new_reader).otherwise(
            F.col("start_key") <= F.col("checkpoint_key")
        )
        new_cursors = new_shards.join(started_readers, "reader_id", "left").select(
            "reader_id",
            *SHARD_KEY,
            "parent_shard_id",
            (in_stream_scope() | (is_kind(LATEST) & ~is_new_reader)).alias(
                "is_pending"
            ),
            F.lit(False).alias("is_blocked"),
            checkpoint_floor().alias("floor_key"),
            F.when(keeps_iterator_type, F.col("iterator_type"))
            .otherwise(TRIM_HORIZON)
            .alias("iterator_type"),
            F.when(
                keeps_iterator_type, to_sequence_number(F.col("checkpoint_key"))
            ).alias("initial_sequence_number"),
        )
        not_before = F.when(is_kind(LATEST), F.col("started_at")).alias("not_before")
        options = self._readers.select(
            "reader_id", "page_size", timeout_ms.alias("timeout_ms"), not_before
        )
        return (
            prev_cursors.unionByName(new_cursors, allowMissingColumns=True)
            .join(options, "reader_id")
            .join(
                shards.select(*SHARD_KEY, F.col("is_open").alias("is_listed_open")),
                SHARD_KEY,
                "left",
            )
            .withColumn("is_open", F.coalesce("is_listed_open", "is_open"))
            .withColumn(
                "pull_id",
                F.when(
                    F.col("is_pending"), build_dedup_key(*REQUEST_COLUMNS, "is_blocked")
                ),
            )
        )

    def _ask(self, cursors: DataFrame) -> DataFrame:
        """Read pending shards. Return pending and new cursors with their outcomes, unioned with the accepted pages."""
        summaries, pages = self._pull(
            cursors.where(F.col("is_pending") & ~F.col("is_blocked"))
        )
        outcomes = _with_pull_outcomes(cursors, summaries)
        unblocked = outcomes.where(F.col("is_blocked") & F.col("counts"))
        if not unblocked.isEmpty():
            extra_pull = self._pull(
                cursors.where("is_blocked").join(unblocked, "reader_id", "left_semi")
            )
            summaries = summaries.unionByName(extra_pull[0])
            pages = pages.unionByName(extra_pull[1])
            outcomes = _with_pull_outcomes(cursors, summaries)
        accepted_pages = pages.join(
            outcomes.where("counts"), "pull_id", "left_semi"
        ).select("pull_id", "page_no", "records")
        cursors_to_update = outcomes.where(
            F.col("is_pending") | F.col("poll_no").isNull()
        )
        return cursors_to_update.unionByName(accepted_pages, allowMissingColumns=True)

    def _pull(self, cursors: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Run each distinct request and return the summaries and pages.

        A ``latest`` reader skips records created before it started, regardless of where its shard was opened.
        ``early_key`` identifies the last such record. Change timestamps have one-second precision.
        """
        pulls, pages = open_and_paginate(
            self._service, cursors.select("pull_id", *REQUEST_COLUMNS), self._max_pages
        )
        is_before_start = seconds_between(F.col("changed_at"), F.col("not_before")) >= 1
        record_bounds = (
            explode_page_records(
                pages.join(pulls, "pull_id").select("pull_id", "not_before", "records")
            )
            .groupBy("pull_id")
            .agg(
                F.max(F.when(is_before_start, F.col("seq_key"))).alias("early_key"),
                F.max("changed_at").alias("newest_at"),
            )
        )
        return (
            summarize_pulls(pulls.select("pull_id", "open_error"), pages).join(
                record_bounds, "pull_id", "left"
            ),
            pages,
        )

    def _deliveries(self, pulled: DataFrame) -> DataFrame:
        """Return the pulled records after each reader's ``floor_key``. Each record is parsed once for all readers."""
        deliverable = pulled.where(F.col("seq_key") > F.col("floor_key"))
        records = first_per_key(
            deliverable, RECORD_KEY, F.struct("pull_id", "page_no", "place")
        ).select(*RECORD_KEY, *RECORD_FIELDS)
        recipients = number_deliveries(
            deliverable.select("reader_id", "poll_no", "depth", *RECORD_KEY).distinct()
        )
        return recipients.join(apply_parser(records, self._parser), RECORD_KEY)

    def _report(
        self,
        cursors: DataFrame,
        descriptions: DataFrame,
        outcomes: DataFrame,
        delivered: DataFrame,
    ) -> None:
        poll_no = self._next_poll_no
        has_failed = (
            F.col("counts") & ~F.col("has_ended") & (F.col("outcome") != WAITING)
        )
        error = F.coalesce("open_error", "last_error", "outcome").alias("error_text")
        prev_reports = self.reader_statuses.read([poll_no - 1]) if poll_no else None
        states = reader_states(self._readers, cursors, delivered, prev_reports)
        is_first_poll = poll_no == 0 or bool(self._closings.folders(poll_no - 1))
        reports = poll_reports(
            states,
            descriptions,
            outcomes.where(has_failed).select(*READER_SHARD_KEY, error),
            is_first_poll,
        )
        self.reader_statuses.write(
            reports.withColumn("poll_no", F.lit(poll_no)), poll_no
        )

    def _close(self, was_stopped: bool) -> DataFrame:
        poll_no = self._next_poll_no - 1
        return self._closings.write(
            final_reports(self.reader_statuses.read([poll_no]), was_stopped), poll_no
        )

    def _has_more(self, first_poll_no: int, began_at: datetime) -> bool:
        """Return whether the page limit or an expired iterator left a shard at a position this run has not tried."""
        is_lagging = (F.col("n_records") > 0) & ~(
            F.col("newest_at") > timestamp_ntz_lit(began_at)
        ).eqNullSafe(True)
        is_truncated = (F.col("n_pages") >= self._max_pages) & (
            ~F.col("is_open") | is_lagging
        )
        last_outcomes = self._answers.read([self._next_poll_no - 1]).where("counts")
        resumable = _advance_cursors(
            last_outcomes.where(
                (F.col("outcome") == WAITING) & is_truncated | _is_iterator_expired()
            )
        )
        attempted = self._answers.read(range(first_poll_no, self._next_poll_no)).where(
            "counts"
        )
        return (
            not resumable.select("reader_id", *POSITION_COLUMNS)
            .subtract(attempted.select("reader_id", *POSITION_COLUMNS))
            .isEmpty()
        )


def _with_pull_outcomes(cursors: DataFrame, summaries: DataFrame) -> DataFrame:
    """Join cursors to their pull summaries and add ``has_ended`` (shard finished) and ``counts`` (pull accepted)."""
    is_closed_and_empty = (
        (F.col("outcome") == NOT_OPENED)
        & F.col("open_error").isNull()
        & ~F.col("is_open")
    )
    has_ended = (
        ~F.col("is_pending")
        | (F.col("outcome") == statuses.EXHAUSTED)
        | is_closed_and_empty
    ).eqNullSafe(True)
    outcomes = cursors.join(prepare_lookup(summaries), "pull_id", "left")
    outcomes = outcomes.withColumns(
        {"has_ended": has_ended, "floor_key": F.greatest("floor_key", "early_key")}
    )
    lineage = with_depth(
        outcomes, inherit=(~F.col("has_ended")).cast("int"), within="reader_id"
    )
    return lineage.withColumn(
        "counts", F.col("depth").isNotNull() & ~F.col("inherited").eqNullSafe(1)
    )


def _is_iterator_expired() -> Column:
    return F.col("last_error").ilike("%expired%")


def _advance_cursors(outcomes: DataFrame) -> DataFrame:
    """Advance the cursors after a poll. A cursor with an expired iterator is reopened after its last record."""
    is_accepted = F.col("counts")
    is_pending = F.col("is_pending")
    has_advanced = is_accepted & (F.col("last_seq_key") >= F.col("floor_key"))
    iterator = F.when(is_accepted, F.col("resume_iterator")).otherwise(
        F.col("first_iterator")
    )
    position_updates = {
        "floor_key": F.when(has_advanced, F.col("last_seq_key")),
        # Reopening at LATEST would skip records written in between, so restart at TRIM_HORIZON and filter by time.
        "iterator_type": F.when(has_advanced, AFTER_SEQUENCE_NUMBER).when(
            is_kind(LATEST), TRIM_HORIZON
        ),
        "initial_sequence_number": F.when(
            has_advanced, to_sequence_number(F.col("last_seq_key"))
        ),
    }
    return outcomes.withColumns(
        {
            **{
                name: F.coalesce(new_value, name)
                for name, new_value in position_updates.items()
            },
            "is_pending": is_pending & ~(is_accepted & F.col("has_ended")),
            "is_processed": is_pending & is_accepted & F.col("has_ended"),
            "is_blocked": is_pending & ~is_accepted,
            "first_iterator": F.when(_is_iterator_expired(), None).otherwise(iterator),
        }
    )


def _latest_cursors(cursors: DataFrame) -> DataFrame:
    return last_per_key(cursors, READER_SHARD_KEY, "poll_no")
