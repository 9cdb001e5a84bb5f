"""Streaming jobs that maintain replicas of the source tables from their change records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shardwake.functions.typed import decode_image
from shardwake.operators.records import (
    CHANGE_ORDER,
    ITEM_KEY,
    is_removal,
    item_changes,
    last_per_key,
)
from shardwake.session import run_concurrently, prepare_lookup
from shardwake.sinks.tables import KeyedTable
from shardwake.streaming.job import DELIVERY_COLUMNS, RecordJob, filter_valid_records

ITEM_BUCKETS = 4096


class LiveReplica(RecordJob):
    """Maintains ``items``: the latest change for each item, with its new image decoded into ``item`` using ``schema``.

    Deleted items are retained as tombstones, so that an older change arriving late cannot restore them.
    """

    columns = (*DELIVERY_COLUMNS, "event_name", "key_attrs", "new_image", "changed_at")

    def __init__(
        self, spark: SparkSession, destination: str, schema: StructType
    ) -> None:
        super().__init__(spark, destination)
        self.items = KeyedTable(
            spark, f"{destination}/items", _latest_per_item, cluster_by="bucket"
        )
        self._item = F.when(
            ~is_removal(), decode_image(F.col("new_image"), schema)
        ).alias("item")

    def process(self, rows: DataFrame, batch_id: int) -> None:
        self.items.upsert(rows, batch_id)

    def _select(self, batch: DataFrame, batch_id: int) -> DataFrame:
        latest_changes = _latest_per_item(
            item_changes(filter_valid_records(super()._select(batch, batch_id)))
        )
        bucket = (
            F.pmod(F.xxhash64(*ITEM_KEY), F.lit(ITEM_BUCKETS))
            .cast("int")
            .alias("bucket")
        )
        return latest_changes.select(
            bucket,
            *ITEM_KEY,
            *CHANGE_ORDER,
            "changed_at",
            is_removal().alias("is_deleted"),
            self._item,
        )


class LiveTotals(LiveReplica):
    """Also maintains ``totals``: the count and total ``amount`` of non-deleted items per stream and ``group_by`` value.

    Totals are updated incrementally: each batch subtracts its items' previous contributions and adds their current ones.
    """

    def __init__(
        self,
        spark: SparkSession,
        destination: str,
        schema: StructType,
        group_by: str,
        amount: str,
    ) -> None:
        super().__init__(spark, destination, schema)
        self.totals = KeyedTable(spark, f"{destination}/totals", self._add_up)
        self._group_by = group_by
        item = F.col("item")
        self._state = F.struct(
            *CHANGE_ORDER,
            "is_deleted",
            item[group_by].alias("group"),
            item[amount].alias("amount"),
        )

    def process(self, rows: DataFrame, batch_id: int) -> None:
        run_concurrently(
            self.spark,
            lambda: self.items.upsert(rows, batch_id),
            lambda: self.totals.upsert(self._differences(rows, batch_id), batch_id),
        )

    def stored_versions(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Return the versions that earlier batches stored for the items in ``rows``, reading only those items' buckets."""
        buckets = (
            rows.agg(
                F.array_join(F.collect_set("bucket").cast("array<string>"), ",")
            ).first()[0]
            or "NULL"
        )
        stored = self.items.parts(batch_id - 1).where(f"bucket IN ({buckets})")
        return stored.join(prepare_lookup(rows.select(ITEM_KEY)), ITEM_KEY, "left_semi")

    def _differences(self, rows: DataFrame, batch_id: int) -> DataFrame:
        states = rows.select(
            *ITEM_KEY, self._state.alias("state"), F.lit(False).alias("is_stored")
        )
        if batch_id > 0:
            states = states.union(
                self.stored_versions(rows, batch_id).select(
                    *ITEM_KEY, self._state, F.lit(True)
                )
            )
        old_state = F.max(F.when(F.col("is_stored"), F.col("state")))
        new_state = F.max("state")
        transitions = states.groupBy(ITEM_KEY).agg(
            F.create_map(F.lit(-1), old_state, F.lit(1), new_state).alias("moves")
        )
        deltas = transitions.select(
            "stream_arn", F.explode("moves").alias("sign", "state")
        ).where(~F.col("state.is_deleted"))
        return deltas.select(
            "stream_arn",
            F.col("state.group").alias(self._group_by),
            F.col("sign").alias("n_items"),
            (F.col("sign") * F.coalesce("state.amount", F.lit(0))).alias(
                "total_amount"
            ),
        )

    def _add_up(self, totals: DataFrame) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in ("n_items", "total_amount"))
        group_totals = totals.groupBy("stream_arn", self._group_by).agg(*sums)
        return group_totals.where(
            (F.col("n_items") != 0) | (F.col("total_amount") != 0)
        )


def _latest_per_item(changes: DataFrame) -> DataFrame:
    return last_per_key(changes, ITEM_KEY, F.struct(*CHANGE_ORDER))
