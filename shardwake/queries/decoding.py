"""Queries that decode type-tagged items into native values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardwake.functions.compression import inflate_text
from shardwake.functions.tagged import attribute_count
from shardwake.jobs import exporting
from shardwake.operators import attributes
from shardwake.operators.inference import profile_attributes
from shardwake.operators.records import RECORD_KEY, deduplicate_records, with_item_key
from shardwake.operators.scanned import decode_slots
from shardwake.queries.item_schemas import DEFAULT_ITEM_SCHEMA
from shardwake.session import new_shared_path
from shardwake.sources.tables import Tables


def decode_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode new and old images into typed columns, flagging type mismatches.

    Returns one row per record and image that is a JSON object. Missing, ``NULL`` and mismatched values become null,
    but only mismatches set ``has_mismatch``. Images that have mismatches or are not JSON objects are reported.
    """
    items = exporting.write_typed_items(
        _load_records(spark, data_dir),
        new_shared_path(spark, "decode_items"),
        DEFAULT_ITEM_SCHEMA,
    )
    return items.select(
        *RECORD_KEY,
        "side",
        *(f"item.{name}" for name in ("status", "amount", "version", "active")),
        F.array_join("item.tags", ",").alias("tags"),
        "item.ship_to.town",
        F.array_size("item.lines").alias("n_lines"),
        "has_mismatch",
    )


def export_plain_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export new images as plain JSON without type tags. No schema is required.

    Attribute names and sets are sorted, and numbers keep full precision. Invalid images yield null and are
    quarantined.
    """
    return exporting.write_plain_items(
        _load_records(spark, data_dir), new_shared_path(spark, "export_plain_items")
    )


def new_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the new image, item key and attribute count for each record that has a new image.

    ``n_attrs`` is null if the image is not a JSON object.
    """
    records = with_item_key(attributes.with_new_image(_load_records(spark, data_dir)))
    return records.select(
        *RECORD_KEY,
        "item_key",
        "new_image",
        attribute_count(F.col("new_image")).alias("n_attrs"),
    )


def infer_item_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each stream's item attributes, their types, and the numeric precision they require.

    Keys and both images are profiled; values that do not match their type tag are counted as ``BAD``. ``is_mixed``
    flags attributes that no single column type can represent.
    """
    return profile_attributes(_load_records(spark, data_dir))


def decode_scalars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the string, boolean and null attributes of new images.

    Returns one row per valid value, including empty strings and false. ``NULL`` leaves both value columns null.
    """
    return attributes.scalar_attributes(_load_records(spark, data_dir))


def decode_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the number attributes of new images as integers or decimals without losing precision.

    A whole number without a decimal point is an ``integer``. ``exact_text`` always holds the full value, and
    ``fits`` indicates whether it also fits the typed column.
    """
    return attributes.number_attributes(_load_records(spark, data_dir))


def decode_binary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode binary attributes and return their raw bytes as hex.

    Covers keys and both images. A payload that is not padded base64 yields nulls.
    """
    decoded = attributes.binary_attributes(_load_records(spark, data_dir))
    return decoded.withColumns(
        {"bytes_hex": F.hex("bytes"), "n_bytes": F.octet_length("bytes")}
    ).drop("bytes")


def decode_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the string, number and binary sets of new images into their distinct members.

    ``member_no`` follows ascending order, with numbers sorted numerically. An empty set yields one row numbered 0.
    """
    return attributes.set_attributes(_load_records(spark, data_dir))


def decode_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten arbitrarily nested lists and maps in new images into paths and leaf values.

    Paths are dot-separated names and list indexes, with dots and backslashes in names escaped. An invalid element
    becomes a ``BAD`` leaf and does not affect the others.
    """
    return attributes.nested_attributes(_load_records(spark, data_dir))


def custom_converter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode string and binary attributes as text, using a custom converter to decompress binary payloads.

    Payloads that are not valid compressed text remain ``opaque`` and are returned as hex.
    """
    return attributes.convert_attributes(
        _load_records(spark, data_dir), ("S", "B"), {"B": inflate_text}
    )


def decode_scanned_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode attribute values that have one field per type, using the first populated field.

    Client libraries return scanned items in this format. Sets are sorted and deduplicated, and bytes are
    returned as hex.
    """
    return decode_slots(Tables(spark, data_dir).scanned_items).drop("table_name")


def _load_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return deduplicate_records(Tables(spark, data_dir).change_records)
