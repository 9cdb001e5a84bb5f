"""Approximate statistics and forecasts for reader capacity planning."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardwake.functions.times import timestamp_ntz_lit
from shardwake.models import load, splits
from shardwake.operators import sketches
from shardwake.operators.records import SHARD_KEY, deduplicate_records
from shardwake.session import materialize, new_shared_path
from shardwake.sources.tables import Tables

SPLIT_LABEL_CUTOFF = datetime(2025, 3, 4)
FORECAST_ORIGIN = datetime(2025, 3, 4, 6)


def approx_distinct_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct items changed per stream and per shard.

    ``level`` distinguishes stream rows from shard rows. Record counts are exact, and item counts have a
    standard error below 1%.
    """
    return sketches.distinct_item_counts(
        deduplicate_records(Tables(spark, data_dir).change_records)
    )


def approx_hot_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot items (heavy hitters) that account for at least 5% of their stream's writes.

    Every item at or above 5% is reported, and none below 4%. Streams with fewer than 50 records are
    excluded.
    """
    return sketches.find_hot_items(
        deduplicate_records(Tables(spark, data_dir).change_records)
    )


def approx_record_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate record size and ingestion delay quantiles per stream, for tuning page sizes and timeouts.

    Quantiles are observed values with a rank error well below 1%. Counts and maxima are exact.
    """
    return sketches.size_and_delay_quantiles(
        deduplicate_records(Tables(spark, data_dir).change_records)
    )


def shard_split_model(
    spark: SparkSession, data_dir: str, known_by: datetime = SPLIT_LABEL_CUTOFF
) -> DataFrame:
    """Predict shard split probability, training on shards whose outcome was known before ``known_by``.

    Only held-out shards are scored, using the saved model and each shard's own traffic. ``did_split`` is the
    actual outcome, if known.
    """
    tables = Tables(spark, data_dir)
    model_path = new_shared_path(spark, "shard_split_model")
    examples = materialize(
        splits.build_split_examples(
            deduplicate_records(tables.change_records), tables.stream_descriptions
        )
    )
    is_training = (F.col("known_at") < timestamp_ntz_lit(known_by)).eqNullSafe(True)
    splits.fit_split_model(examples.where(is_training), model_path)
    scored = splits.score_splits(
        examples.where(F.col("has_entry") & ~is_training), model_path
    )
    return scored.select(*SHARD_KEY, "did_split", "split_score")


def stream_load_forecast(
    spark: SparkSession, data_dir: str, origin: datetime = FORECAST_ORIGIN
) -> DataFrame:
    """Return each stream's forecast and actual record counts for the six hours starting at ``origin``.

    The forecast uses only changes made before ``origin``.
    """
    return load.backtest(
        deduplicate_records(Tables(spark, data_dir).change_records), origin, horizon=6
    )
