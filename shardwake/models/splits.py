"""Shard split prediction.

The service splits a shard under high write load, and each split requires an additional reader. A
logistic regression learns the split threshold from a shard's own traffic; no features come from its children.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardwake.functions.times import seconds_between
from shardwake.operators.descriptions import POLL_KEY, complete_polls, shard_entries
from shardwake.operators.records import SHARD_KEY

FEATURES = ["log_records", "log_hours"]


def build_split_examples(records: DataFrame, pages: DataFrame) -> DataFrame:
    """Build the features, ``did_split`` label and ``known_at`` time for each shard in any complete poll.

    ``known_at`` is when a child was first observed. It and ``did_split`` are null for shards without children.
    Shards referenced only as a parent are labelled as usual, with ``has_entry`` set to false.
    """
    entries = shard_entries(pages.join(complete_polls(pages), POLL_KEY, "left_semi"))
    edges = entries.withColumnsRenamed(
        {"shard_id": "child_id", "parent_shard_id": "shard_id"}
    )
    labels = edges.groupBy(SHARD_KEY).agg(
        (F.min("child_id") < F.max("child_id")).alias("did_split"),
        F.min("observed_at").alias("known_at"),
    )
    active_hours = (
        seconds_between(F.min("changed_at"), F.max("changed_at")).cast("double") / 3600
    )
    traffic_features = records.groupBy(SHARD_KEY).agg(
        F.log1p(F.count("*")).alias("log_records"),
        F.log1p(active_hours).alias("log_hours"),
    )
    shards = entries.select(*SHARD_KEY, F.lit(True).alias("has_entry")).distinct()
    examples = shards.join(labels, SHARD_KEY, "full").join(
        traffic_features, SHARD_KEY, "left"
    )
    return examples.fillna({"has_entry": False, **dict.fromkeys(FEATURES, 0.0)})


def fit_split_model(examples: DataFrame, path: str) -> None:
    """Fit the model on the labelled examples and save it to ``path``, which must not exist yet."""
    labelled = examples.select(
        *FEATURES, F.col("did_split").cast("double").alias("label")
    ).dropna()
    # Laplace smoothing: one zero-traffic example per class keeps the fit defined before any split is observed.
    prior = examples.sparkSession.range(2, numPartitions=1).select(
        *(F.lit(0.0).alias(name) for name in FEATURES),
        F.col("id").cast("double").alias("label"),
    )
    regression = GeneralizedLinearRegression(
        family="binomial", regParam=0.001, tol=0.01, predictionCol="split_score"
    )
    regression.fit(_with_feature_vector(labelled.unionByName(prior))).save(path)


def score_splits(examples: DataFrame, path: str) -> DataFrame:
    """Add ``split_score``, the split probability predicted by the model saved at ``path``."""
    return (
        GeneralizedLinearRegressionModel.load(path)
        .transform(_with_feature_vector(examples))
        .drop("features")
    )


def _with_feature_vector(examples: DataFrame) -> DataFrame:
    return examples.withColumn("features", array_to_vector(F.array(*FEATURES)))
