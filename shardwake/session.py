"""Session configuration, the shared working directory, and materialization of intermediate results."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

# Size limits as (session config key, default value) pairs.
BROADCAST_BYTES = ("spark.shardwake.broadcastBytes", 64 * 1024 * 1024)
SLICE_ROWS = ("spark.shardwake.sliceRows", 50_000)
BLOCK_ROWS = ("spark.shardwake.blockRows", 200_000)
BATCH_ROWS = ("spark.shardwake.batchRows", 50_000_000)

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Each nesting level in an item schema takes several analyzer passes; the default allows about ten levels.
    "spark.sql.analyzer.maxIterations": "1000",
    # Every streaming micro-batch and every iteration of a chain traversal reuses the same generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
}


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a SparkSession with the recommended settings. Any other session also works."""
    builder = SparkSession.builder.appName("shardwake").config(
        map={**RECOMMENDED_SETTINGS, **(overrides or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_size_limit(spark: SparkSession, limit: tuple[str, int]) -> int:
    """Return the configured value of a size limit, or its default if unset."""
    key, default = limit
    return int(spark.conf.get(key, str(default)))


def fixed_parallelism(spark: SparkSession) -> int:
    """Return the parallelism for work that adaptive execution cannot size: batches, buckets and service calls.

    Uses the number of shuffle partitions, or the number of cores if that is unset in local mode.
    """
    if spark.conf.get(SHUFFLE_PARTITIONS, None) is None and _is_local_mode(spark):
        return spark.sparkContext.defaultParallelism
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Apply session settings inside a ``with`` block and restore the previous values on exit."""
    previous_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently so that small jobs do not leave the cluster idle; return their results."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors, configured by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder is None:
        if not _is_local_mode(spark):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
            )
        folder = tempfile.mkdtemp(prefix="shardwake-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_shared_path(spark: SparkSession, name: str) -> str:
    """Generate a unique path in the shared directory."""
    return f"{shared_folder(spark)}/shardwake/{name}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory so that they are computed once and survive executor loss."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_table(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet. Slower than ``materialize``, but the planner gets the actual size, not an estimate."""
    path = new_shared_path(rows.sparkSession, "step")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_with_metric(rows: DataFrame, metric: Column) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and, in the same pass, evaluate a numeric aggregate over them (0 if null)."""
    observation = Observation()
    materialized = materialize(rows.observe(observation, metric.alias("measure")))
    return materialized, observation.get["measure"] or 0


class SizedDataFrame:
    """A materialized DataFrame whose measured size is checked against the broadcast threshold.

    Every broadcast passes through the Spark driver, so the ``n_broadcasts`` in one loop share the threshold.
    """

    def __init__(self, rows: DataFrame, n_broadcasts: int = 1) -> None:
        self.rows, size_bytes = materialize_with_metric(
            rows, F.sum(sum(map(_field_bytes, rows.schema), F.lit(8)))
        )
        self.is_small = size_bytes * n_broadcasts <= get_size_limit(
            rows.sparkSession, BROADCAST_BYTES
        )

    def join_side(self) -> DataFrame:
        """Return the DataFrame for use as the smaller side of a join, with a broadcast hint if it fits.

        Within the threshold, broadcasting avoids shuffling the other side. Above it, each side gets its own
        shuffle, which lets adaptive execution split a skewed key across many tasks.
        """
        return F.broadcast(self.rows) if self.is_small else self.rows


def prepare_lookup(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` for a single join with the change log, adding a broadcast hint if small enough."""
    return SizedDataFrame(rows).join_side()


def _is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def _field_bytes(field: StructField) -> Column:
    if isinstance(field.dataType, StringType | BinaryType):
        return F.coalesce(F.octet_length(field.name), F.lit(0)) + 16
    if isinstance(field.dataType, AtomicType):
        return F.lit(8)
    return F.coalesce(F.octet_length(F.to_json(field.name)), F.lit(0)) + 16
