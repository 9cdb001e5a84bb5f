"""A bucketed record archive that supports reading a single shard without a full scan."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shardwake.session import fixed_parallelism, materialize
from shardwake.sinks.tables import Table
from shardwake.sources.schemas import CHANGE_RECORDS_SCHEMA

ARCHIVED_RECORDS_SCHEMA = f"{CHANGE_RECORDS_SCHEMA}, seq_key string"
LAYOUT_COLUMNS = ["bucket", "stream_arn", "shard_id", "seq_key"]


class ShardArchive:
    """An archive of Parquet or JSON Lines records, partitioned into hash buckets by stream and shard.

    Partitioning by shard would create millions of small files. Bucketing keeps the number of directories fixed,
    while range partitioning spreads a hot shard over many files, each in sequence order. Directory names,
    such as ``bucket=3-of-16``, encode the bucket count for readers.
    """

    def __init__(
        self, spark: SparkSession, path: str, file_format: str = "parquet"
    ) -> None:
        self.table = Table(
            spark,
            path,
            file_format,
            f"{ARCHIVED_RECORDS_SCHEMA}, bucket string",
            partition_by=["bucket"],
        )

    def read(self) -> DataFrame:
        return self.table.read().drop("bucket")

    def read_shard(self, stream_arn: str, shard_id: str) -> DataFrame:
        """Read one shard's records, using partition pruning to scan only its bucket."""
        n_buckets = F.substring_index("bucket", "-", -1).cast("int")
        in_bucket = F.col("bucket") == _bucket(
            F.lit(stream_arn), F.lit(shard_id), n_buckets
        )
        in_shard = (F.col("stream_arn") == stream_arn) & (F.col("shard_id") == shard_id)
        return self.table.read().where(in_bucket & in_shard).drop("bucket")


def write_archives(
    records: DataFrame, archives: Sequence[ShardArchive], n_buckets: int | None = None
) -> None:
    """Replace each archive's contents with ``records``. ``n_buckets`` defaults to the number of shuffle partitions."""
    n_buckets = n_buckets or fixed_parallelism(records.sparkSession)
    bucketed = records.withColumn(
        "bucket", _bucket(F.col("stream_arn"), F.col("shard_id"), F.lit(n_buckets))
    )
    partitioned = bucketed.repartitionByRange(*LAYOUT_COLUMNS)
    if len(archives) > 1:
        partitioned = materialize(partitioned)
    for archive in archives:
        archive.table.write(partitioned.sortWithinPartitions(*LAYOUT_COLUMNS))


def _bucket(stream_arn: Column, shard_id: Column, n_buckets: Column) -> Column:
    return F.concat_ws(
        "-of-", F.pmod(F.xxhash64(stream_arn, shard_id), n_buckets), n_buckets
    )
