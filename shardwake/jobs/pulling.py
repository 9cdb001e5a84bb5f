"""Ingest records from the stream service."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shardwake.operators.paging import pulled_records, summarize_pulls
from shardwake.operators.records import SHARD_KEY
from shardwake.session import run_concurrently, materialize
from shardwake.sinks.tables import Journal, Table
from shardwake.sources.schemas import RECORD_FIELDS
from shardwake.sources.service import StreamService
from shardwake.statuses import EXHAUSTED

PULL_COLUMNS = ["pull_id", *SHARD_KEY, "first_iterator"]


def pull_shards(
    service: StreamService, pulls: DataFrame, destination: str
) -> DataFrame:
    """Paginate from each pull's iterator, reading closed shards to the end, then write and return this run's records.

    Pulls that could not be opened or did not reach the end of their shard are listed in ``unfinished_pulls``, with
    their resume iterator. The next run with the same destination resumes from it without ingesting any page twice.
    """
    spark = pulls.sparkSession
    progress = Table(spark, f"{destination}/progress")
    run_no = progress.next_number()
    pulls = pulls.select(
        *PULL_COLUMNS, build_dedup_key(*PULL_COLUMNS).alias("identity")
    )
    if run_no:
        is_new = F.col("pages_before").isNull()
        active_pulls = pulls.join(progress.read(), "identity", "left").where(
            is_new | F.col("iterator").isNotNull()
        )
        pending_pulls = (
            active_pulls.withColumn(
                "first_iterator", F.coalesce("iterator", "first_iterator")
            )
            .drop("iterator")
            .fillna(0)
        )
    else:
        pending_pulls = pulls.withColumns(
            {"pages_before": F.lit(0), "records_before": F.lit(0)}
        )

    # Write the pages first so that a retry after a later failure reuses the same responses.
    pages = Journal(spark, f"{destination}/pages").write(
        service.follow(pending_pulls), run_no
    )
    records = pulled_records(pages.join(pending_pulls, "pull_id")).select(
        "pull_id",
        (F.col("records_before") + F.col("record_no")).alias("record_no"),
        *SHARD_KEY,
        (F.col("pages_before") + F.col("page_no")).cast("int").alias("page_no"),
        "fetched_at",
        "seq_key",
        *RECORD_FIELDS,
    )
    summaries = summarize_pulls(pending_pulls, pages)
    unfinished = summaries.where(F.col("outcome") != EXHAUSTED).drop(
        "identity", "pages_before", "records_before"
    )
    written_records, _ = run_concurrently(
        spark,
        lambda: Journal(spark, f"{destination}/records").write(records, run_no),
        lambda: Table(spark, f"{destination}/unfinished_pulls").write(
            unfinished, run_no
        ),
    )
    new_progress = summaries.dropna(subset="first_iterator").select(
        "identity",
        F.col("resume_iterator").alias("iterator"),
        (F.col("pages_before") + F.col("n_pages")).alias("pages_before"),
        (F.col("records_before") + F.col("n_records")).alias("records_before"),
    )
    if run_no:
        new_progress = new_progress.unionByName(
            progress.read().join(pending_pulls, "identity", "left_anti")
        )
    progress.write(new_progress, run_no)
    return written_records


def build_dedup_key(*columns: str) -> Column:
    """Hash ``columns`` into a deduplication key. Requests with the same key can share one pull."""
    # xxhash64 skips nulls, so include a null flag for each column.
    return F.xxhash64(*columns, *map(F.isnull, columns))


def open_and_paginate(
    service: StreamService, requests: DataFrame, max_pages: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Open requests that lack a ``first_iterator``. Return the distinct requests with any ``open_error``, and their pages."""
    requests = materialize(requests.distinct())
    opened = service.open(
        requests.where(F.col("first_iterator").isNull()).drop("first_iterator")
    )
    pulls = requests.join(
        opened.toDF("pull_id", "new_iterator", "open_error"), "pull_id", "left"
    )
    pulls = materialize(
        pulls.withColumn("first_iterator", F.coalesce("first_iterator", "new_iterator"))
    )
    return pulls.drop("new_iterator"), service.follow(pulls, max_pages)
