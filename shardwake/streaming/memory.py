"""Indexed storage that lets a streaming job look up rows from earlier batches without a full scan."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardwake.session import SizedDataFrame, run_concurrently
from shardwake.sinks.tables import Journal, KeyedTable


class IndexedBatchStore:
    """An append-only store of batches, with one index row per ``scope`` (for example, per shard).

    The index holds each batch's maximum ``key`` within the scope. Lookups use these high-water marks to skip batches
    that cannot match, so a lookup above all of them reads no stored rows.
    """

    def __init__(
        self, spark: SparkSession, path: str, scope: Sequence[str], key: str
    ) -> None:
        self.rows = Journal(spark, f"{path}/rows")
        self.index = KeyedTable(spark, f"{path}/index", self._merge_marks)
        self._scope, self._key = list(scope), key

    def keep(self, rows: DataFrame, batch_id: int) -> None:
        """Write one batch and update the index. Batch IDs must be consecutive, starting at 0."""
        high_water_mark = F.struct(
            F.max(self._key).alias("last_key"),
            F.lit(batch_id).cast("bigint").alias("batch_id"),
        )
        index_entries = rows.groupBy(self._scope).agg(
            F.array(high_water_mark).alias("marks")
        )
        run_concurrently(
            rows.sparkSession,
            lambda: self.rows.write(rows, batch_id),
            lambda: self.index.upsert(index_entries, batch_id),
        )

    def recall(self, start_keys: DataFrame, batch_id: int) -> DataFrame | None:
        """Return earlier batches' rows at or above their scope's ``first_key`` in ``start_keys``, or None if none match."""
        if batch_id == 0:
            return None
        matching_batch_ids = F.filter(
            "marks", lambda mark: mark["last_key"] >= F.col("first_key")
        )["batch_id"]
        index_entries = start_keys.join(self.index.parts(batch_id - 1), self._scope)
        matches = SizedDataFrame(
            index_entries.select(
                *self._scope,
                "first_key",
                F.explode(matching_batch_ids).alias("batch_id"),
            )
        )
        batch_ids = [
            row.batch_id for row in matches.rows.select("batch_id").distinct().collect()
        ]
        if not batch_ids:
            return None
        stored = self.rows.read(batch_ids)
        lookup = matches.join_side()
        scope_conditions = [stored[name] == lookup[name] for name in self._scope]
        return stored.join(
            lookup,
            [*scope_conditions, stored[self._key] >= lookup["first_key"]],
            "left_semi",
        )

    def _merge_marks(self, index_entries: DataFrame) -> DataFrame:
        return index_entries.groupBy(self._scope).agg(
            F.flatten(F.collect_list("marks")).alias("marks")
        )
