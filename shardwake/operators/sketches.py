"""Traffic statistics from mergeable sketches, whose size does not depend on the size of a stream."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardwake.functions.times import seconds_between
from shardwake.operators.records import SHARD_KEY, keyed_records

# 2^14 registers give a standard error of 0.8%; a KLL sketch of size 2000 has a rank error below 0.2%.
HLL_LOG_REGISTERS = 14
KLL_SIZE = 2000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def distinct_item_counts(records: DataFrame) -> DataFrame:
    """Count records and estimate distinct items per shard and, by merging the HLL sketches, per stream."""
    keyed = keyed_records(records)
    shard_sketches = keyed.groupBy(SHARD_KEY).agg(
        F.count("*").alias("n_records"),
        F.hll_sketch_agg("item_key", HLL_LOG_REGISTERS).alias("items"),
    )
    levels = F.create_map(F.lit("shard"), F.col("shard_id"), F.lit("stream"), F.lit(""))
    exploded = shard_sketches.select(
        "stream_arn", F.explode(levels).alias("level", "shard_id"), "n_records", "items"
    )
    return exploded.groupBy("level", *SHARD_KEY).agg(
        F.sum("n_records").alias("n_records"),
        F.hll_sketch_estimate(F.hll_union_agg("items")).alias("approx_items"),
    )


def find_hot_items(
    records: DataFrame,
    share: float = 0.05,
    tolerance: float = 0.01,
    min_records: int = 50,
) -> DataFrame:
    """Find every item with at least ``share`` of its stream's records, and none with less than ``share - tolerance``.

    Streams with fewer than ``min_records`` records are too small to have hot items.
    """
    threshold = share - tolerance / 2
    # A frequent-items sketch of m entries has an error of at most 3.5 / m of the total, here under half the tolerance.
    n_tracked = math.ceil(8 / tolerance)
    max_hot_items = math.ceil(1 / (share - tolerance))
    top_items = F.call_function(
        "approx_top_k", F.col("item_key"), F.lit(max_hot_items), F.lit(n_tracked)
    )
    return (
        keyed_records(records)
        .groupBy("stream_arn")
        .agg(F.count("*").alias("n_stream"), top_items.alias("heaviest"))
        .where(F.col("n_stream") >= min_records)
        .select(
            "stream_arn",
            F.inline("heaviest").alias("item_key", "approx_records"),
            "n_stream",
        )
        .where(F.col("approx_records") >= threshold * F.col("n_stream"))
    )


def size_and_delay_quantiles(records: DataFrame) -> DataFrame:
    """Return approximate quantiles and the maximum per stream and ``measure`` (size_bytes or ingestion delay_ms)."""
    delay_ms = F.floor(
        seconds_between(F.col("changed_at"), F.col("landed_at")) * 1000
    ).cast("bigint")
    sketches = (
        records.withColumn("delay_ms", delay_ms)
        .unpivot("stream_arn", ["size_bytes", "delay_ms"], "measure", "value")
        .dropna(subset="value")
        .groupBy("stream_arn", "measure")
        .agg(
            F.count("*").alias("n_values"),
            F.kll_sketch_agg_bigint("value", KLL_SIZE).alias("sketch"),
            F.max("value").alias("max_value"),
        )
    )
    quantiles = [
        F.kll_sketch_get_quantile_bigint("sketch", F.lit(q)).alias(name)
        for name, q in QUANTILES.items()
    ]
    return sketches.select("stream_arn", "measure", "n_values", *quantiles, "max_value")
