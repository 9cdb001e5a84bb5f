"""Profile item attributes and infer a schema for decoding them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DecimalType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from shardwake.functions import numbers, strict_json, tagged
from shardwake.functions.typed import ANY, set_of
from shardwake.operators.attributes import IMAGE_COLUMNS, explode_attributes

MAX_PRECISION = 38

_TYPE_OF_TAG = {
    "S": StringType(),
    "B": BinaryType(),
    "BOOL": BooleanType(),
    "SS": set_of(StringType()),
    "BS": set_of(BinaryType()),
    "L": ArrayType(ANY),
    "M": MapType(StringType(), ANY),
}


def profile_attributes(records: DataFrame) -> DataFrame:
    """Compute the value count, maximum integer digits and scale, and a mixed-type flag per stream, attribute and tag."""
    tag = F.col("tag")
    payload = F.col("payload")
    number = F.col("number")
    parsed = (
        explode_attributes(records, tuple(IMAGE_COLUMNS))
        .withColumn(
            "tag",
            F.when(tagged.is_valid_value(tag, payload), tag).otherwise(tagged.BAD),
        )
        .withColumn("text", F.when(tag == "N", strict_json.unmarked(payload)))
        .withColumn("number", numbers.parse_number(F.col("text")))
    )
    profile = parsed.groupBy("stream_arn", "attribute", "tag").agg(
        F.count("*").alias("n_values"),
        F.max(F.when(tag == "N", numbers.count_integer_digits(number))).alias(
            "max_int_digits"
        ),
        F.max(F.when(tag == "N", numbers.scale(number))).alias("max_scale"),
    )
    # Each attribute has one row per tag here, so a window partition holds at most 11 rows.
    n_types = F.count_if(~tag.isin("NULL", tagged.BAD)).over(
        Window.partitionBy("stream_arn", "attribute")
    )
    return profile.withColumn("is_mixed", n_types > 1)


def schema_from_profile(profile: DataFrame, max_fields: int = 1000) -> StructType:
    """Infer a schema that losslessly decodes every valid value in ``profile``.

    Mixed-type attributes, and numbers not known to fit a decimal type, become ``ANY``. Raises ``ValueError`` for more
    than ``max_fields`` attribute names, which indicates dynamic keys; decode such items with ``explode_attributes``.
    """
    typed_values = profile.where(~F.col("tag").isin("NULL", tagged.BAD))
    field_stats = typed_values.groupBy("attribute").agg(
        F.when(F.min("tag") == F.max("tag"), F.min("tag")).alias("tag"),
        F.max("max_int_digits").alias("digits"),
        F.max("max_scale").alias("scale"),
    )
    fields = field_stats.orderBy("attribute").take(max_fields + 1)
    if len(fields) > max_fields:
        raise ValueError(f"the items have more than {max_fields} attribute names")
    return StructType(
        [StructField(field.attribute, _field_type(field)) for field in fields]
    )


def _field_type(field: Row) -> DataType:
    if field.tag == "N" and field.digits + field.scale <= MAX_PRECISION:
        return DecimalType(MAX_PRECISION, field.scale)
    return _TYPE_OF_TAG.get(field.tag, ANY)
