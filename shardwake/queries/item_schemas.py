"""Item schemas used for decoding in the built-in queries."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DecimalType,
    StringType,
    StructType,
)

from shardwake.functions.typed import ANY, set_of

STATUS_AND_AMOUNT_SCHEMA = (
    StructType().add("status", StringType()).add("amount", DecimalType(18, 2))
)

DEFAULT_ITEM_SCHEMA = (
    StructType(list(STATUS_AND_AMOUNT_SCHEMA))
    .add("version", DecimalType(38, 0))
    .add("active", BooleanType())
    .add("tags", set_of(StringType()))
    .add("ship_to", StructType().add("town", StringType()))
    .add("lines", ArrayType(ANY))
)
