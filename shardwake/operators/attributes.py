"""Decoding items into rows: one per image under a schema, or one per attribute without any."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructType

from shardwake.functions import nested, numbers, strict_json, tagged, typed
from shardwake.operators.records import RECORD_KEY

IMAGE_COLUMNS = {"key": "key_attrs", "new": "new_image", "old": "old_image"}
INTEGER_TYPE = DecimalType(38, 0)
DECIMAL_TYPE = DecimalType(38, 10)


def explode_images(records: DataFrame, sides: tuple[str, ...]) -> DataFrame:
    """One row per record and ``side`` (key, new or old) that has an ``image``."""
    each = (
        F.struct(F.lit(side).alias("side"), F.col(IMAGE_COLUMNS[side]).alias("image"))
        for side in sides
    )
    return records.select(*RECORD_KEY, F.inline(F.array(*each))).where(
        F.col("image").isNotNull()
    )


def with_new_image(records: DataFrame, keep_empty: bool = False) -> DataFrame:
    """The records that have a new image. With ``keep_empty`` the others, such as deletions, stay and get ``{}``."""
    return (
        records.fillna({"new_image": "{}"})
        if keep_empty
        else records.where(F.col("new_image").isNotNull())
    )


def decode_typed_items(
    records: DataFrame, schema: StructType, converters: typed.Converters | None = None
) -> DataFrame:
    """Every new and old image with its ``item`` under ``schema`` (null if it is no object) and ``has_mismatch``."""
    values = F.col("_values")
    return (
        explode_images(records, ("new", "old"))
        .withColumn("_values", tagged.parse_image(F.col("image")))
        .withColumn("item", typed.decode_values(values, schema, converters))
        .withColumn("has_mismatch", typed.has_mismatch(values, F.col("item"), schema))
        .drop("_values")
    )


def explode_attributes(
    records: DataFrame, sides: tuple[str, ...] = ("new",), tags: tuple[str, ...] = ()
) -> DataFrame:
    """One row per top-level ``attribute``, good or bad, with its ``tag`` and ``payload``; only of ``tags`` if given."""
    entries = F.explode(tagged.parse_image(F.col("image"))).alias("name", "value")
    members = explode_images(records, sides).select(*RECORD_KEY, "side", entries)
    found = members.select(
        *RECORD_KEY,
        "side",
        strict_json.unmarked(F.col("name")).alias("attribute"),
        tagged.get_tag(F.col("value")).alias("tag"),
        tagged.get_payload(F.col("value")).alias("payload"),
    )
    return found.where(F.col("tag").isin(*tags)) if tags else found


def scalar_attributes(records: DataFrame) -> DataFrame:
    """The good string, boolean and null attributes of new images."""
    tag, payload = F.col("tag"), F.col("payload")
    return _valid_attributes(records, ("S", "BOOL", "NULL")).select(
        *RECORD_KEY,
        "attribute",
        "tag",
        F.when(tag == "S", strict_json.unmarked(payload)).alias("string_value"),
        F.when(tag == "BOOL", payload == "true").alias("bool_value"),
    )


def number_attributes(records: DataFrame) -> DataFrame:
    """The number attributes of new images: as exact text, and as an integer or decimal where that loses nothing."""
    text = F.col("text")
    number = F.col("number")
    kind = F.col("kind")
    is_integer = ~text.contains(".") & (numbers.scale(number) == 0)
    decoded = (
        explode_attributes(records, tags=("N",))
        .withColumn("text", tagged.get_valid_text("N", F.col("payload")))
        .withColumn("number", numbers.parse_number(text))
        .withColumn(
            "kind",
            F.when(text.isNull(), "bad")
            .when(is_integer, "integer")
            .otherwise("decimal"),
        )
        .select(
            *RECORD_KEY,
            "attribute",
            "kind",
            numbers.plain_text(number).alias("exact_text"),
            F.when(
                kind == "integer", numbers.to_exact_decimal(number, INTEGER_TYPE)
            ).alias("integer_value"),
            F.when(
                kind == "decimal", numbers.to_exact_decimal(number, DECIMAL_TYPE)
            ).alias("decimal_value"),
        )
    )
    return decoded.withColumn(
        "fits", F.col("integer_value").isNotNull() | F.col("decimal_value").isNotNull()
    )


def binary_attributes(records: DataFrame) -> DataFrame:
    """The binary attributes of keys and both images as ``bytes``, null where the payload is not base64."""
    content = F.unbase64(tagged.get_valid_text("B", F.col("payload"))).alias("bytes")
    return explode_attributes(records, tuple(IMAGE_COLUMNS), ("B",)).select(
        *RECORD_KEY, "side", "attribute", content
    )


def set_attributes(records: DataFrame) -> DataFrame:
    """The distinct members of the good sets of new images, numbered in order; an empty set gives number 0."""
    tag, payload = F.col("tag"), F.col("payload")
    members = F.coalesce(
        *(
            F.when(tag == name, tagged.parse_set_payload(name, payload))
            for name in tagged.SET_TAGS
        )
    )
    sets = _valid_attributes(records, tuple(tagged.SET_TAGS))
    exploded = sets.select("*", F.posexplode_outer(members).alias("place", "member"))
    member_no = F.coalesce(F.col("place") + 1, F.lit(0))
    return exploded.select(
        *RECORD_KEY, "attribute", member_no.alias("member_no"), "tag", "member"
    )


def nested_attributes(records: DataFrame) -> DataFrame:
    """The leaves of the lists and maps of new images, each with its dotted ``path``."""
    return records.select(*RECORD_KEY, F.inline(nested.leaves(F.col("new_image"))))


def convert_attributes(
    records: DataFrame, tags: tuple[str, ...], converters: typed.Converters
) -> DataFrame:
    """The good attributes of new images with one of ``tags``, as ``value_text``.

    A converter takes the payload text of its tag and may be a UDF. The ``outcome`` is ``unpacked`` where it
    gives a value and ``opaque`` where it gives null, which leaves the default conversion in place. Tags
    without a converter have the outcome ``default``.
    """
    tag, payload = F.col("tag"), F.col("payload")
    custom = F.lit(None)
    for name, convert in converters.items():
        # A UDF sees every row, whatever ``when`` surrounds it, so its input is masked as well.
        converted = convert(F.when(tag == name, tagged.payload_text(payload)))
        custom = F.when(tag == name, converted.cast("string")).otherwise(custom)
    default = F.coalesce(
        *(F.when(tag == name, _default_text(name, payload)) for name in tags)
    )
    outcome = (
        F.when(F.col("custom").isNotNull(), "unpacked")
        .when(tag.isin(*converters), "opaque")
        .otherwise("default")
    )
    tried = _valid_attributes(records, tags).withColumn("custom", custom)
    return tried.select(
        *RECORD_KEY,
        "attribute",
        "tag",
        F.coalesce("custom", default).alias("value_text"),
        outcome.alias("outcome"),
    )


def _valid_attributes(records: DataFrame, tags: tuple[str, ...]) -> DataFrame:
    return explode_attributes(records, tags=tags).where(
        tagged.is_valid_value(F.col("tag"), F.col("payload"), among=tags)
    )


def _default_text(tag: str, payload: Column) -> Column:
    if tag == "B":
        return F.hex(F.unbase64(strict_json.unmarked(payload)))
    if tag in tagged.SET_TAGS:
        return F.to_json(tagged.parse_set_payload(tag, payload))
    return F.lit(None) if tag == "NULL" else tagged.payload_text(payload)
