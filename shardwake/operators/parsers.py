"""Parsers that transform records before they reach a consumer.

A parser is any function from a DataFrame of records to a DataFrame. It may add, replace and drop
columns, but must preserve the three ``RECORD_KEY`` columns that readers use to track positions.
"""

from __future__ import annotations

from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shardwake.functions import nested, tagged, typed
from shardwake.operators.records import (
    INSERT,
    MODIFY,
    RECORD_KEY,
    is_removal,
    with_item_key,
)
from shardwake.session import prepare_lookup

Parser = Callable[[DataFrame], DataFrame]


def apply_parser(records: DataFrame, parser: Parser) -> DataFrame:
    """Run a parser, raising ``ValueError`` if its output is missing any ``RECORD_KEY`` column."""
    parsed = parser(records)
    missing = [name for name in RECORD_KEY if name not in parsed.columns]
    if missing:
        raise ValueError(
            f"a parser must keep the columns {', '.join(RECORD_KEY)}, but lost {', '.join(missing)}"
        )
    return parsed


def find_parser_failures(records: DataFrame, parser: Parser) -> DataFrame:
    """Bisect the input to find all records on which a parser raises, and return them with their ``error_text``.

    If the parser raises even on empty input, the parser itself is at fault and the error propagates.
    """

    def run_parser(subset: DataFrame) -> None:
        apply_parser(subset, parser).write.format("noop").mode("append").save()

    run_parser(records.limit(0))
    key_hash = F.xxhash64(*RECORD_KEY)
    errors, pending = {}, [records]
    while pending:
        subset = pending.pop()
        try:
            run_parser(subset)
        except (PySparkException, Py4JJavaError) as error:
            low, high = subset.agg(F.min(key_hash), F.max(key_hash)).first()
            if low is None:
                raise
            if low == high:
                errors[low] = str(error)
            else:
                mid = (low + high) // 2
                pending += [
                    records.where(key_hash.between(*bounds))
                    for bounds in ((low, mid), (mid + 1, high))
                ]
    errors_df = records.sparkSession.createDataFrame(
        list(errors.items()), "_place long, error_text string"
    )
    return records.join(prepare_lookup(errors_df), key_hash == F.col("_place")).drop(
        "_place"
    )


def raw_parser(records: DataFrame) -> DataFrame:
    """Return records unchanged."""
    return records


def plain_parser(records: DataFrame) -> DataFrame:
    """Add the decoded ``keys`` and ``item_key``, and ``new_item`` and ``old_item`` as JSON without type tags."""
    return _with_keys(records).withColumns(
        {
            f"{side}_item": nested.plain_json(F.col(f"{side}_image"))
            for side in ("new", "old")
        }
    )


def typed_parser(
    schema: StructType, converters: typed.Converters | None = None
) -> Parser:
    """Build a parser that adds ``keys`` and ``item_key``, and ``new_item`` and ``old_item`` as ``schema`` structs."""
    decoded_images = F.transform(
        F.array("new_image", "old_image"),
        lambda image: typed.decode_image(image, schema, converters),
    )
    item_cols = {"new_item": F.col("_items")[0], "old_item": F.col("_items")[1]}
    return (
        lambda records: _with_keys(records)
        .withColumn("_items", decoded_images)
        .withColumns(item_cols)
        .drop("_items")
    )


def notice_parser(records: DataFrame) -> DataFrame:
    """Project records to cache notifications: a put or delete action, the item key and a digest of the new image."""
    action = (
        F.when(F.col("event_name").isin(INSERT, MODIFY), "put")
        .when(is_removal(), "delete")
        .otherwise("other")
    )
    digest = F.sha2("new_image", 256)
    return with_item_key(records).select(
        *RECORD_KEY, action.alias("action"), "item_key", digest.alias("image_digest")
    )


def _with_keys(records: DataFrame) -> DataFrame:
    keyed = records.withColumn("keys", tagged.parse_key_values(F.col("key_attrs")))
    return keyed.withColumn("item_key", tagged.format_key_values(F.col("keys")))
