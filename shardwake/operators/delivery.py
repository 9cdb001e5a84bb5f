"""Fetch records from the log for readers and assign their delivery order.

DataFrames are unordered, so delivery order is stored in a column. Shards are ordered by depth and id,
which puts parents first, and records within a shard are ordered by ``seq_key``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shardwake.defaults import DEFAULT_PAGE_SIZE
from shardwake.functions import nested, tagged
from shardwake.operators.descriptions import listed_shards
from shardwake.operators.lineage import (
    READ_ORDER,
    number_topologically,
    filter_readable_shards,
    with_depth,
)
from shardwake.operators.ordered import number_rows
from shardwake.operators.parsers import Parser, apply_parser, raw_parser
from shardwake.operators.records import (
    RECORD_KEY,
    SHARD_KEY,
    deduplicate_records,
    first_per_key,
    valid_deliveries,
)
from shardwake.session import SizedDataFrame, materialize

DELIVERY_ORDER = [*READ_ORDER, "seq_key"]


def retained_shards(pages: DataFrame) -> DataFrame:
    """Return the shards covered by a read from the trim horizon, with their ``depth``."""
    return filter_readable_shards(
        with_depth(listed_shards(pages).select(*SHARD_KEY, "parent_shard_id"))
    ).drop("parent_shard_id")


def prefilter_by_floor(df: DataFrame, cursors: SizedDataFrame) -> DataFrame:
    """Prune log rows at scan time that exceed no ``floor_key`` in ``cursors``. This is only an optimization.

    Uses the most granular lower bounds that can be broadcast: all of them, the minimum per shard, or the
    minimum per stream.
    """
    if cursors.is_small:
        return _above(df, cursors, SHARD_KEY)
    for group_keys in (SHARD_KEY, ["stream_arn"]):
        cursors = SizedDataFrame(_min_floor_keys(cursors.rows, group_keys))
        if cursors.is_small:
            return _above(df, cursors, group_keys)
    return df


def fetch_records(
    deliveries: DataFrame,
    cursors: DataFrame,
    parser: Parser = raw_parser,
    transform_pairs: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """For each row of ``cursors``, return the parsed records of its shard, after its ``floor_key`` if it has one.

    The parser receives exactly the requested records, one row each. ``transform_pairs`` may add columns, such as row
    numbers, to the (cursor, record key) pairs. Key attributes and images are joined to those pairs afterwards, so they
    are shuffled at most twice and only by record key, never by shard or once per reader.
    """
    sized_cursors = SizedDataFrame(
        cursors
        if "floor_key" in cursors.columns
        else cursors.withColumn("floor_key", F.lit(""))
    )
    candidates = prefilter_by_floor(
        _filter_above_min_floor(deliveries, sized_cursors), sized_cursors
    )

    def join_cursors(records: DataFrame) -> DataFrame:
        return (
            records.join(sized_cursors.join_side(), SHARD_KEY)
            .where(F.col("seq_key") > F.col("floor_key"))
            .drop("floor_key")
        )

    if transform_pairs is None and sized_cursors.is_small:
        return join_cursors(
            apply_parser(first_per_key(candidates, RECORD_KEY, "delivery_id"), parser)
        )
    records = first_per_key(
        candidates, RECORD_KEY, "delivery_id", partitioned_by_key=True
    )
    if not sized_cursors.is_small:
        requested_keys = _above(
            candidates.select(RECORD_KEY),
            SizedDataFrame(_min_floor_keys(sized_cursors.rows, SHARD_KEY)),
            SHARD_KEY,
        )
        records = records.join(materialize(requested_keys), RECORD_KEY, "left_semi")
    parsed = apply_parser(records, parser)
    # Column pruning limits this second use of the records to the columns that the parser filters on.
    pairs = join_cursors(materialize(parsed.select(RECORD_KEY).distinct()))
    return parsed.join(
        pairs if transform_pairs is None else transform_pairs(pairs), RECORD_KEY
    )


def number_records(
    records: DataFrame, group: list[str], order: list[str], name: str
) -> DataFrame:
    """Add column ``name``, the 1-based row number within each group, sorted by ``order``."""
    return number_rows(records, group, order, name, sample_on=RECORD_KEY)


def number_deliveries(records: DataFrame) -> DataFrame:
    """Add ``delivery_no``, the 1-based row number per reader, with parent shards first."""
    return number_records(records, ["reader_id"], DELIVERY_ORDER, "delivery_no")


def replay_in_order(deliveries: DataFrame, pages: DataFrame) -> DataFrame:
    """Return all retained records with their ``shard_rank`` and per-stream ``replay_pos``, sorted for writing."""
    shard_ranks = number_topologically(
        retained_shards(pages), ["stream_arn"], "shard_rank"
    ).drop("depth")
    sort_keys = ["shard_rank", "seq_key"]
    numbered = number_records(
        fetch_records(deliveries, shard_ranks), ["stream_arn"], sort_keys, "replay_pos"
    )
    return numbered.sortWithinPartitions("stream_arn", *sort_keys)


def paginate_shards(
    deliveries: DataFrame, page_size: int = DEFAULT_PAGE_SIZE
) -> DataFrame:
    """Deduplicate records and add ``shard_pos`` and ``page_no``, both 1-based within each shard."""
    page_no = _chunk_index("shard_pos", page_size) + 1
    return number_records(
        deduplicate_records(deliveries), SHARD_KEY, ["seq_key"], "shard_pos"
    ).withColumn("page_no", page_no)


def read_one_shard(
    deliveries: DataFrame,
    stream_arn: str,
    shard_id: str,
    page_size: int = DEFAULT_PAGE_SIZE,
) -> DataFrame:
    """Apply ``paginate_shards`` to a single shard. The stream and shard predicates are pushed down to the scan."""
    in_shard = (F.col("stream_arn") == stream_arn) & (F.col("shard_id") == shard_id)
    return paginate_shards(deliveries.where(in_shard), page_size)


def first_records(deliveries: DataFrame, pages: DataFrame, count: int = 1) -> DataFrame:
    """Return the first ``count`` records per stream in a read from the trim horizon, with their ``depth``."""
    if count > 1:
        records = fetch_records(deliveries, retained_shards(pages))
        numbered = number_records(records, ["stream_arn"], DELIVERY_ORDER, "place")
        return numbered.where(F.col("place") <= count).drop("place")
    first_per_shard = first_per_key(
        valid_deliveries(deliveries), SHARD_KEY, F.struct("seq_key", "delivery_id")
    )
    return first_per_key(
        first_per_shard.join(retained_shards(pages), SHARD_KEY),
        ["stream_arn"],
        F.struct(*READ_ORDER),
    )


def batch_deliveries(
    numbered: DataFrame, batch_size: int, columns: list[str]
) -> DataFrame:
    """Group each reader's deliveries into consecutive batches, with a 0-based ``batch_no`` and a sorted ``batch``."""
    batch = F.collect_list(F.struct("delivery_no", *columns))
    sorted_batch = F.array_sort(
        batch, lambda a, b: (a["delivery_no"] - b["delivery_no"]).cast("int")
    )
    return numbered.groupBy(
        "reader_id", _chunk_index("delivery_no", batch_size).alias("batch_no")
    ).agg(sorted_batch.alias("batch"))


def undecodable_records(records: DataFrame) -> DataFrame:
    """Return records with invalid keys or images. Only those that fail the pattern check are validated in Python."""
    images = [F.col(name) for name in ("key_attrs", "new_image", "old_image")]
    candidates = records.where(
        F.greatest(*(~tagged.matches_valid_image_pattern(image) for image in images))
    )
    return candidates.where(
        F.greatest(
            *(image.isNotNull() & ~nested.is_valid_image(image) for image in images)
        )
    )


def first_undecodable_records(records: DataFrame) -> DataFrame:
    """Return ``stop`` for each stream: the depth, shard and sequence key of its first undecodable record."""
    return (
        undecodable_records(records)
        .groupBy("stream_arn")
        .agg(F.min(F.struct(*DELIVERY_ORDER)).alias("stop"))
    )


def _min_floor_keys(cursors: DataFrame, group_keys: list[str]) -> DataFrame:
    return cursors.groupBy(group_keys).agg(F.min("floor_key").alias("floor_key"))


def _above(
    df: DataFrame, lower_bounds: SizedDataFrame, join_keys: list[str]
) -> DataFrame:
    lookup = lower_bounds.join_side().select(
        *(F.col(name).alias(f"_{name}") for name in (*join_keys, "floor_key"))
    )
    key_conditions = [F.col(name) == F.col(f"_{name}") for name in join_keys]
    return df.join(
        lookup, [*key_conditions, F.col("seq_key") > F.col("_floor_key")], "left_semi"
    )


def _filter_above_min_floor(
    deliveries: DataFrame, cursors: SizedDataFrame
) -> DataFrame:
    """Return valid deliveries. Archives store ``seq_key``, so their scans can skip rows up to the minimum ``floor_key``."""
    if "seq_key" not in deliveries.columns:
        return valid_deliveries(deliveries)
    return deliveries.where(
        F.col("seq_key") > (cursors.rows.agg(F.min("floor_key")).first()[0] or "")
    )


def _chunk_index(position_col: str, size: int) -> Column:
    if size < 1:
        raise ValueError(f"a page or batch holds at least 1 record, not {size}")
    return F.call_function("div", F.col(position_col) - 1, F.lit(size))
