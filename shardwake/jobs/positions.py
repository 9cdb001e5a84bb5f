"""Store reader positions and resume reads from them."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardwake.operators.delivery import fetch_records, number_records
from shardwake.operators.parsers import Parser, raw_parser
from shardwake.plans.checkpoints import rejected_readers
from shardwake.plans.cursors import CURSOR_COLUMNS, max_saved_positions
from shardwake.plans.progress import advance_positions, unread_cursors
from shardwake.plans.selection import READER_SHARD_KEY
from shardwake.session import materialize
from shardwake.sinks.tables import Journal, Table, publish

SAVED_POSITION_COLUMNS = [*READER_SHARD_KEY, "sequence_number"]


def catch_up(
    deliveries: DataFrame,
    readers: DataFrame,
    saves: DataFrame,
    destination: str,
    parser: Parser = raw_parser,
) -> DataFrame:
    """Deliver and return each valid reader's unprocessed records, based on ``saves`` and previous runs.

    Positions are committed only after the records are written, and are derived from the written records.
    If a run fails between the two writes, the next run completes it without delivering duplicates.
    """
    spark = deliveries.sparkSession
    publish(rejected_readers(readers), f"{destination}/rejected_readers")
    positions = Table(spark, f"{destination}/positions")
    run_no = positions.next_number()
    saved_positions = (
        saves.select(SAVED_POSITION_COLUMNS).unionByName(positions.read())
        if run_no
        else saves.select(SAVED_POSITION_COLUMNS)
    )

    cursors = unread_cursors(deliveries, readers, saved_positions).select(
        *CURSOR_COLUMNS, F.col("saved_key").alias("resumed_from")
    )
    add_shard_pos = partial(
        number_records, group=READER_SHARD_KEY, order=["seq_key"], name="shard_pos"
    )
    unread = fetch_records(deliveries, cursors, parser, add_shard_pos)
    records = Journal(spark, f"{destination}/records").write(unread, run_no)
    new_positions = records.select(
        *READER_SHARD_KEY, F.col("seq_key").alias("sequence_number")
    )
    positions.write(
        _get_highest_positions(saved_positions.unionByName(new_positions)), run_no
    )
    return records


def store_positions(
    deliveries: DataFrame, readers: DataFrame, saves: DataFrame, destination: str
) -> DataFrame:
    """Advance each valid reader's stored positions to its last delivered record and return the updates."""
    updates = materialize(advance_positions(deliveries, readers, saves))
    new_positions = updates.select(
        *READER_SHARD_KEY, F.col("position_key").alias("sequence_number")
    )
    Table(deliveries.sparkSession, f"{destination}/positions").merge(
        new_positions, _get_highest_positions
    )
    return updates


def _get_highest_positions(saves: DataFrame) -> DataFrame:
    return max_saved_positions(saves).withColumnRenamed("saved_key", "sequence_number")
