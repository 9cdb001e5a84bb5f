"""Append-only landing folders that can be read as streaming sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shardwake.sources.schemas import CHANGE_RECORDS_SCHEMA


class LandingFolder:
    """An append-only folder of Parquet files. Uses the change record schema by default."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str = CHANGE_RECORDS_SCHEMA,
    ) -> None:
        self._spark = spark
        self._path = path
        self._schema = schema

    def land(self, df: DataFrame) -> None:
        df.write.mode("append").parquet(self._path)

    def read(self) -> DataFrame:
        """Read all rows currently in the folder."""
        return self._spark.read.schema(self._schema).parquet(self._path)

    def stream(self, max_files_per_batch: int | None = None) -> DataFrame:
        """Read the folder as a stream, oldest files first."""
        options = (
            {}
            if max_files_per_batch is None
            else {"maxFilesPerTrigger": max_files_per_batch}
        )
        return (
            self._spark.readStream.schema(self._schema)
            .options(**options)
            .parquet(self._path)
        )


def compute_split_bounds(df: DataFrame, order: str, n_splits: int) -> DataFrame:
    """Return up to ``n_splits - 1`` quantiles of a numeric or time column that split ``df`` roughly evenly."""
    percentiles = [i / n_splits for i in range(1, n_splits + 1)]
    quantiles = F.percentile_approx(
        order, percentiles, accuracy=max(1000, 20 * n_splits)
    )
    return df.select(
        F.explode(F.array_distinct(F.slice(quantiles, 1, n_splits - 1))).alias(order)
    )


def split_at_bounds(df: DataFrame, bounds: DataFrame) -> list[DataFrame]:
    """Split ``df`` into consecutive ranges at bounds from ``compute_split_bounds``. The column must have no nulls."""
    [order] = bounds.columns
    splits, remaining = [], df
    for _, bound_str in sorted(
        bounds.select(order, F.col(order).cast("string")).collect()
    ):
        bound = F.lit(bound_str).cast(df.schema[order].dataType)
        splits.append(remaining.where(F.col(order) <= bound))
        remaining = df.where(F.col(order) > bound)
    return [*splits, remaining]
