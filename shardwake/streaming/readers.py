"""Streaming readers for the delivery log and for line archives."""

from __future__ import annotations

from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardwake.operators.delivery import undecodable_records
from shardwake.operators.envelopes import OK, validate_lines
from shardwake.operators.ordered import max_before, with_running_aggregates, sum_before
from shardwake.operators.parsers import (
    Parser,
    apply_parser,
    plain_parser,
    raw_parser,
    find_parser_failures,
)
from shardwake.operators.records import (
    RECORD_KEY,
    SHARD_KEY,
    first_per_key,
    invalid_record_reason,
    shard_positions,
    with_seq_key,
)
from shardwake.plans.checkpoints import rejected_readers, valid_readers
from shardwake.plans.cursors import CURSOR_COLUMNS, shard_tips, with_floor
from shardwake.plans.selection import READER_SHARD_KEY
from shardwake.session import run_concurrently, prepare_lookup, materialize
from shardwake.sinks.tables import Journal, KeyedTable
from shardwake.statuses import READ_IN
from shardwake.streaming.job import (
    DELIVERY_COLUMNS,
    Consumer,
    RecordJob,
    StreamJob,
    filter_valid_records,
    filter_rejected_deliveries,
)

# Candidate records, paired with the cursors of the readers that may need them.
RecordsAndCursors = tuple[DataFrame, DataFrame]


class LogCopier(RecordJob):
    """Appends every record to ``records`` exactly once, even with late or duplicate deliveries."""

    def __init__(
        self, spark: SparkSession, destination: str, parser: Parser = raw_parser
    ) -> None:
        super().__init__(spark, destination)
        self.records = Journal(spark, f"{destination}/records")
        self.quarantine = Journal(spark, f"{destination}/quarantine")
        self._parser = parser

    def process(self, rows: DataFrame, batch_id: int) -> None:
        run_concurrently(
            self.spark,
            lambda: self.records.write(
                apply_parser(filter_valid_records(rows), self._parser), batch_id
            ),
            lambda: self.quarantine.write(filter_rejected_deliveries(rows), batch_id),
        )


class ContinuousReader(RecordJob):
    """Delivers incoming records to each valid reader according to its checkpoint, including records from new shards.

    The set of readers is frozen when the destination is first used, as are the shard tips taken from ``history`` for
    readers starting at ``latest``. Readers added later are rejected because they would miss the earlier batches.

    Bad input does not stop the job. Deliveries without a valid sequence number go to ``errors``. Records with malformed
    keys or images go there too, but are still delivered. Records on which the parser raises are delivered unparsed and
    logged in ``parser_errors``, with no limit per batch. Isolating each takes several Spark jobs over the batch, so a
    parser that expects many failures should return null instead. A parser fails the job only if it raises on empty input.
    """

    def __init__(
        self,
        spark: SparkSession,
        destination: str,
        readers: DataFrame,
        history: DataFrame,
        parser: Parser = plain_parser,
        consumer: Consumer | None = None,
    ) -> None:
        super().__init__(spark, destination)
        self.records = Journal(spark, f"{destination}/records")
        self.errors = Journal(spark, f"{destination}/errors")
        self.positions = KeyedTable(
            spark, f"{destination}/positions", _aggregate_positions
        )
        self.parser_errors = Journal(spark, f"{destination}/parser_errors")
        self._readers = self._fix("readers", valid_readers(readers))
        self.rejected_readers, self._tips, unregistered_reader = run_concurrently(
            spark,
            lambda: self._fix("rejected_readers", rejected_readers(readers)),
            lambda: self._fix("tips", shard_tips(history, self._readers)),
            valid_readers(readers)
            .drop("started_at")
            .subtract(self._readers.drop("started_at"))
            .first,
        )
        if unregistered_reader:
            raise ValueError(
                f"reader {unregistered_reader.reader_id} is new to {destination} or has changed; give it its own"
            )
        self._parser = parser
        self._consumer = consumer

    def process(self, rows: DataFrame, batch_id: int) -> None:
        records = filter_valid_records(rows)
        errors = filter_rejected_deliveries(rows).unionByName(
            undecodable_records(records).withColumn("reason", F.lit("undecodable"))
        )
        run_concurrently(
            self.spark,
            lambda: self._deliver(self._offers(rows, records, batch_id), batch_id),
            lambda: self.errors.write(errors, batch_id),
        )

    def _offers(
        self, rows: DataFrame, records: DataFrame, batch_id: int
    ) -> list[RecordsAndCursors]:
        return [
            (
                records,
                self._cursors(
                    records.select(SHARD_KEY)
                    .distinct()
                    .join(self._readers, "stream_arn")
                ),
            )
        ]

    def _cursors(self, reader_shards: DataFrame, *extra_columns: str) -> DataFrame:
        return prepare_lookup(
            with_floor(reader_shards, self._tips).select(
                *CURSOR_COLUMNS, *extra_columns
            )
        )

    def _around_refused(
        self, candidates: list[RecordsAndCursors], batch_id: int
    ) -> Parser:
        """Report the records on which the parser raises, and return a parser that passes them through unparsed."""
        failures = find_parser_failures(
            reduce(DataFrame.unionByName, (records for records, _ in candidates)),
            self._parser,
        )
        failures = self.parser_errors.write(failures, batch_id)
        self.statuses.report(
            READ_IN,
            "the parser refused records",
            batch_id=batch_id,
            n_rows=failures.count(),
        )

        def parse_with_fallback(records: DataFrame) -> DataFrame:
            parsed = self._parser(
                records.join(failures, RECORD_KEY, "left_anti").select(records.columns)
            )
            common_columns = [name for name, _ in {*records.dtypes} & {*parsed.dtypes}]
            unparsed = records.join(failures, RECORD_KEY, "left_semi").select(
                common_columns
            )
            return parsed.unionByName(unparsed, allowMissingColumns=True)

        return parse_with_fallback

    def _deliver(self, candidates: list[RecordsAndCursors], batch_id: int) -> None:
        try:
            delivered = self.records.write(
                _pending_records(candidates, self._parser), batch_id
            )
        except (PySparkException, Py4JJavaError):
            if self._is_stopping:
                raise
            delivered = self.records.write(
                _pending_records(
                    candidates, self._around_refused(candidates, batch_id)
                ),
                batch_id,
            )
        if self._consumer:
            self._consumer(delivered, batch_id)
        self.positions.upsert(shard_positions(delivered, READER_SHARD_KEY), batch_id)


class AtMostOnceReader(StreamJob):
    """Emits a delivery, numbered by ``emit_no``, only if its sequence number exceeds all earlier ones in its shard.

    Intended for consumers with side effects, which must never see duplicate or out-of-order records. All other
    deliveries go to ``skipped`` with a reason. The only state is one position per shard.
    """

    def __init__(self, spark: SparkSession, destination: str) -> None:
        super().__init__(spark, destination)
        self.records = Journal(spark, f"{destination}/records")
        self.skipped = Journal(spark, f"{destination}/skipped")
        self.positions = KeyedTable(spark, f"{destination}/positions", _last_emitted)

    def process(self, rows: DataFrame, batch_id: int) -> None:
        candidates = rows.withColumn("emit_no", F.lit(None).cast("bigint"))
        if batch_id > 0:
            # A stored position has a null delivery_id, so it sorts first and represents all earlier batches.
            candidates = candidates.unionByName(
                self.positions.read(batch_id - 1), allowMissingColumns=True
            )
        candidates = materialize(
            with_running_aggregates(
                candidates,
                SHARD_KEY,
                ["delivery_id"],
                sample_from=rows,
                highest=max_before(F.col("seq_key")),
            )
        )
        advances_position = (
            F.col("seq_key") > F.coalesce("highest", F.lit(""))
        ).eqNullSafe(True)

        prior_emit_count = sum_before(F.coalesce("emit_no", F.lit(1)))
        numbered = with_running_aggregates(
            candidates.where(advances_position),
            SHARD_KEY,
            ["delivery_id"],
            sample_from=rows,
            n_emitted=prior_emit_count,
        )
        emitted = numbered.dropna(subset="delivery_id").select(
            *rows.columns, (F.col("n_emitted") + 1).alias("emit_no")
        )
        reason = F.coalesce(invalid_record_reason(), F.lit("not_above_position")).alias(
            "reason"
        )
        run_concurrently(
            self.spark,
            lambda: self.positions.upsert(
                _last_emitted(self.records.write(emitted, batch_id)), batch_id
            ),
            lambda: self.skipped.write(
                candidates.where(~advances_position).select(*DELIVERY_COLUMNS, reason),
                batch_id,
            ),
        )

    def _select(self, batch: DataFrame, batch_id: int) -> DataFrame:
        return with_seq_key(first_per_key(batch, ["delivery_id"], "delivery_id"))


class ErrorRouter(StreamJob):
    """Decodes valid archive lines into ``records`` and routes invalid ones to ``quarantine`` with their text and verdict."""

    def __init__(self, spark: SparkSession, destination: str) -> None:
        super().__init__(spark, destination)
        self.records = Journal(spark, f"{destination}/records")
        self.quarantine = Journal(spark, f"{destination}/quarantine")

    def process(self, rows: DataFrame, batch_id: int) -> None:
        is_valid = F.col("verdict") == OK
        rejected = rows.where(~is_valid).select(
            "line_id", *SHARD_KEY, "raw_line", "verdict"
        )
        run_concurrently(
            self.spark,
            lambda: self.records.write(rows.where(is_valid).drop("raw_line"), batch_id),
            lambda: self.quarantine.write(rejected, batch_id),
        )

    def _select(self, batch: DataFrame, batch_id: int) -> DataFrame:
        return validate_lines(batch)


def _pending_records(candidates: list[RecordsAndCursors], parser: Parser) -> DataFrame:
    reader_records = (
        apply_parser(records, parser).join(cursors, SHARD_KEY)
        for records, cursors in candidates
    )
    return (
        reduce(DataFrame.unionByName, reader_records)
        .where(F.col("seq_key") > F.col("floor_key"))
        .drop("floor_key")
    )


def _aggregate_positions(positions: DataFrame) -> DataFrame:
    return positions.groupBy(READER_SHARD_KEY).agg(
        F.sum("n_records").alias("n_records"),
        F.max("last_seq_key").alias("last_seq_key"),
    )


def _last_emitted(emitted: DataFrame) -> DataFrame:
    return emitted.groupBy(SHARD_KEY).agg(
        F.max("seq_key").alias("seq_key"), F.max("emit_no").alias("emit_no")
    )
