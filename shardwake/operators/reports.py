"""Aggregate the status reports that readers send."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardwake.functions.sequence import seq_key
from shardwake.operators.ordered import min_before, with_running_aggregates, sum_before
from shardwake.operators.records import first_per_key
from shardwake.statuses import BEFORE_START, EXHAUSTED, SHUTTING_DOWN, START, TIMEOUT

REPORT_ORDER = ["reported_at", "status_id"]


def with_summary_columns(reports: DataFrame) -> DataFrame:
    """Add to each report the columns that ``combine_summaries`` aggregates."""
    error = F.col("error_text")
    position = seq_key(F.col("sequence_number"))
    pending = F.coalesce(F.array_compact("pending_shard_ids"), F.array())
    n_pending = F.size(
        F.array_except(pending, F.coalesce("processed_shard_ids", F.array()))
    ).alias("n_pending")
    return reports.withColumns(
        {
            "began_at": F.col("reported_at"),
            "latest": F.struct(
                *REPORT_ORDER, "status", "error_text", "idle_refreshes", n_pending
            ),
            "position": F.when(
                position.isNotNull(), F.struct(*REPORT_ORDER, position.alias("seq_key"))
            ),
            "n_reports": F.lit(1).cast("bigint"),
            "n_timeouts": error.eqNullSafe(TIMEOUT).cast("bigint"),
            "n_errors": (error != TIMEOUT).eqNullSafe(True).cast("bigint"),
        }
    )


def combine_summaries(
    summaries: DataFrame, key: tuple[str, ...] = ("reader_id",)
) -> DataFrame:
    """Return the start time, ``latest`` report, latest valid ``position`` and total counts per key."""
    return summaries.groupBy(*key).agg(
        F.min("began_at").alias("began_at"),
        *(F.max(name).alias(name) for name in ("latest", "position")),
        *(F.sum(name).alias(name) for name in ("n_reports", "n_timeouts", "n_errors")),
    )


def split_into_runs(reports: DataFrame) -> DataFrame:
    """Sessionize reports into one row per run.

    A run begins with a reader's first report and with every start, successful or not.
    """
    start_flag = F.col("status").isin(START, BEFORE_START).cast("int")
    current_report = F.struct(*REPORT_ORDER, start_flag.alias("starts"))
    deduplicated = first_per_key(reports, ["status_id"], "status_id")
    with_start_counts = with_running_aggregates(
        deduplicated,
        ["reader_id"],
        REPORT_ORDER,
        sample_from=reports,
        n_starts=sum_before(start_flag),
        first=min_before(current_report),
    )
    implicit_start = 1 - F.least("first", current_report)["starts"]
    sessionized = with_start_counts.withColumn(
        "run_no", (F.col("n_starts") + start_flag + implicit_start).cast("int")
    )
    status = F.col("latest.status")
    return combine_summaries(
        with_summary_columns(sessionized), ("reader_id", "run_no")
    ).select(
        "reader_id",
        "run_no",
        "began_at",
        F.col("latest.reported_at").alias("last_report_at"),
        F.when(status.isin(EXHAUSTED, SHUTTING_DOWN, BEFORE_START), status)
        .otherwise("unfinished")
        .alias("outcome"),
        "n_reports",
        "n_timeouts",
        "n_errors",
        F.col("position.seq_key").alias("last_seq_key"),
    )
