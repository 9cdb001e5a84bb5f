"""Forecast hourly record counts per stream.

Traffic follows the local time of day, so a stream's rate is modeled as its daily mean times a 24-hour sinusoid.
Low-volume streams have too few records to estimate their own seasonality, so it is shrunk toward their region's.
A stream that has been idle when traffic was expected is forecast to stay idle.
"""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shardwake.functions.times import timestamp_ntz_lit, seconds_between
from shardwake.session import prepare_lookup, materialize

HOURS_PER_DAY = 24
# Weight of the regional seasonality prior, as an equivalent number of the stream's own records.
REGION_WEIGHT = 150.0
# A stream is considered inactive once this many records were expected while it was idle.
MAX_SILENCE = 5.0


def hourly_counts(records: DataFrame, origin: datetime) -> DataFrame:
    """Count records by stream, region and ``hour`` of ``changed_at``, where hour 0 starts at ``origin``."""
    hour = F.floor(
        seconds_between(timestamp_ntz_lit(origin), F.col("changed_at")) / 3600
    ).cast("int")
    return (
        records.dropna(subset="changed_at")
        .groupBy("stream_arn", "aws_region", hour.alias("hour"))
        .count()
    )


def forecast_hourly_counts(counts: DataFrame, horizon: int) -> DataFrame:
    """Return ``forecast_records`` per stream for hours 0 to ``horizon - 1``, using ``hourly_counts`` before hour 0."""
    idle_hours = F.filter(
        F.sequence(F.lit(-HOURS_PER_DAY), F.lit(-1)),
        lambda hour: hour > F.col("last_hour"),
    )
    expected_while_idle = F.aggregate(
        idle_hours, F.lit(0.0), lambda acc, hour: acc + _rate(hour)
    )
    forecast = F.when(
        expected_while_idle < MAX_SILENCE, _rate(F.col("hour"))
    ).otherwise(0.0)
    return (
        _fit_daily_seasonality(counts.where(F.col("hour") < 0))
        .withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(horizon - 1))))
        .select("stream_arn", "hour", forecast.alias("forecast_records"))
    )


def backtest(records: DataFrame, origin: datetime, horizon: int) -> DataFrame:
    """Return the forecast as of ``origin`` alongside the ``actual_records`` for each hour."""
    counts = materialize(hourly_counts(records, origin))
    actuals = counts.groupBy("stream_arn", "hour").agg(F.sum("count").alias("count"))
    forecast_with_actuals = forecast_hourly_counts(counts, horizon).join(
        actuals, ["stream_arn", "hour"], "left"
    )
    return forecast_with_actuals.select(
        "stream_arn",
        (timestamp_ntz_lit(origin) + F.make_dt_interval(hours="hour")).alias(
            "hour_start"
        ),
        F.coalesce("count", F.lit(0)).alias("actual_records"),
        "forecast_records",
    )


def _fit_daily_seasonality(history: DataFrame) -> DataFrame:
    """Compute each stream's ``last_hour``, last-day record count ``n``, and ``cos``/``sin`` Fourier coefficients."""
    hour = F.col("hour")
    last_day_count = F.when(hour >= -HOURS_PER_DAY, F.col("count")).otherwise(0)
    stream_stats = history.groupBy("stream_arn").agg(
        F.coalesce(F.max("aws_region"), F.lit("")).alias("region"),
        F.max(hour).alias("last_hour"),
        F.sum(last_day_count).alias("n"),
        F.sum(2 * last_day_count * F.cos(_hour_to_radians(hour))).alias("cos"),
        F.sum(2 * last_day_count * F.sin(_hour_to_radians(hour))).alias("sin"),
    )
    # Normalize by this weight so a single high-volume stream cannot dominate the regional estimate.
    weight = F.col("n") + REGION_WEIGHT
    region_priors = stream_stats.groupBy("region").agg(
        F.try_divide(F.sum(F.col("cos") / weight), F.sum(F.col("n") / weight)).alias(
            "region_cos"
        ),
        F.try_divide(F.sum(F.col("sin") / weight), F.sum(F.col("n") / weight)).alias(
            "region_sin"
        ),
    )
    coefficients = {
        term: (F.col(term) + REGION_WEIGHT * F.col(f"region_{term}")) / weight
        for term in ("cos", "sin")
    }
    return stream_stats.join(
        prepare_lookup(region_priors.fillna(0.0)), "region"
    ).withColumns(coefficients)


def _rate(hour: Column) -> Column:
    seasonality = F.col("cos") * F.cos(_hour_to_radians(hour)) + F.col("sin") * F.sin(
        _hour_to_radians(hour)
    )
    return F.col("n") / HOURS_PER_DAY * F.greatest(1 + seasonality, F.lit(0.0))


def _hour_to_radians(hour: Column) -> Column:
    return hour * (2 * math.pi / HOURS_PER_DAY)
