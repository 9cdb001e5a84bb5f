"""Decode images into structs for a given Spark schema, using only built-in functions.

================================  ==========================================
Field type                        Decoded from
================================  ==========================================
string, binary, boolean           ``S``, ``B``, ``BOOL``
decimal and integer types         ``N``, if the type holds the value exactly
``set_of(string|number|binary)``  ``SS``, ``NS``, ``BS``: distinct, ascending
array                             ``L``
struct, map                       ``M``
``ANY``                           any value, as its tag and payload text
================================  ==========================================

Missing and ``NULL`` values decode to null, as does a value that is incompatible with its field type (a *mismatch*).
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    BooleanType,
    DataType,
    DecimalType,
    IntegralType,
    MapType,
    StringType,
    StructType,
)

from shardwake.functions import numbers, strict_json, tagged
from shardwake.functions.binding import let

Converters = Mapping[str, Callable[[Column], Column]]

ANY = (
    StructType()
    .add("tag", "string", metadata={"any_value": True})
    .add("payload", "string")
)


def set_of(element_type: DataType) -> ArrayType:
    """Return the field type for a set: an array that, unlike a list, cannot contain nulls."""
    return ArrayType(element_type, containsNull=False)


def decode_image(
    image: Column, schema: StructType, converters: Converters | None = None
) -> Column:
    """Decode an image into a struct of type ``schema``, or null if the text is not a JSON object.

    ``converters`` overrides the default conversion per tag. Each converter takes the payload text of a valid
    value and returns a built-in expression, which is cast to the field's type.
    """
    return let(
        tagged.parse_image(image),
        lambda values: decode_values(values, schema, converters),
    )


def decode_values(
    values: Column, schema: StructType, converters: Converters | None = None
) -> Column:
    """Decode an image already parsed by ``tagged.parse_image``. See ``decode_image``."""
    fields = (
        _decode(
            strict_json.member(values, field.name), field.dataType, converters or {}
        ).alias(field.name)
        for field in schema
    )
    return F.when(values.isNotNull(), F.struct(*fields))


def has_mismatch(values: Column, item: Column, schema: StructType) -> Column:
    """Check whether decoding ``values`` into ``item`` turned a non-``NULL`` value into null, at any depth."""
    field_mismatches = (
        strict_json.has_member(values, field.name)
        & _is_lossy_decode(
            strict_json.member(values, field.name), item[field.name], field.dataType
        )
        for field in schema
    )
    return reduce(or_, field_mismatches, F.lit(False))


def _decode(value: Column, data_type: DataType, converters: Converters) -> Column:
    tag = tagged.get_tag(value)
    payload = tagged.get_payload(value)
    if data_type == ANY:
        return F.when(
            tag.isNotNull(),
            F.struct(tag.alias("tag"), tagged.payload_text(payload).alias("payload")),
        )
    decoded = F.when(
        tag == _get_tag_for_type(data_type),
        _convert_payload(payload, data_type, converters),
    )
    if isinstance(data_type, AtomicType):
        overrides = converters
    else:
        overrides = {
            name: convert
            for name, convert in converters.items()
            if name == _get_tag_for_type(data_type)
        }
    for name, convert in overrides.items():
        converted = F.when(
            tagged.payload_matches_tag(name, payload),
            convert(tagged.payload_text(payload)),
        )
        decoded = F.when(
            tag == name, converted.try_cast(data_type.simpleString())
        ).otherwise(decoded)
    return decoded


def _convert_payload(
    payload: Column, data_type: DataType, converters: Converters
) -> Column:
    match data_type:
        case StringType():
            return strict_json.as_string(payload)
        case BinaryType():
            return F.unbase64(tagged.get_valid_text("B", payload))
        case BooleanType():
            return F.when(
                tagged.payload_matches_tag("BOOL", payload), payload == "true"
            )
        case DecimalType():
            return let(
                strict_json.as_string(payload),
                lambda text: numbers.parse_exact_decimal(text, data_type),
            )
        case IntegralType():
            return _convert_payload(payload, DecimalType(19, 0), converters).try_cast(
                data_type
            )
        case ArrayType(containsNull=False):
            elements = strict_json.as_flat_array(payload)
            members = F.transform(
                elements, lambda x: _convert_payload(x, data_type.elementType, {})
            )
            return let(
                members,
                lambda arr: F.when(
                    F.forall(arr, F.isnotnull), F.sort_array(F.array_distinct(arr))
                ),
            )
        case ArrayType():
            return F.transform(
                tagged.parse_list_payload(payload),
                lambda x: _decode(x, data_type.elementType, converters),
            )
        case MapType():
            entries = F.transform_keys(
                tagged.parse_map_payload(payload), lambda k, _: strict_json.unmarked(k)
            )
            return F.transform_values(
                entries, lambda _, v: _decode(v, data_type.valueType, converters)
            )
    return let(
        tagged.parse_map_payload(payload),
        lambda values: decode_values(values, data_type, converters),
    )


def _get_tag_for_type(data_type: DataType) -> str:
    match data_type:
        case StringType():
            return "S"
        case BinaryType():
            return "B"
        case BooleanType():
            return "BOOL"
        case DecimalType() | IntegralType():
            return "N"
        case ArrayType(containsNull=True):
            return "L"
        case ArrayType() if (
            _get_tag_for_type(data_type.elementType) in tagged.STRING_TAGS
        ):
            return _get_tag_for_type(data_type.elementType) + "S"
        case StructType() | MapType(keyType=StringType()):
            return "M"
    raise TypeError(f"no tagged value decodes exactly to {data_type.simpleString()}")


def _is_lossy_decode(value: Column, decoded: Column, data_type: DataType) -> Column:
    if data_type == ANY:
        return F.lit(False)

    def has_lossy_element(
        values: Column, decoded_values: Column, element_type: DataType
    ) -> Column:
        return F.array_contains(
            F.zip_with(
                values,
                decoded_values,
                lambda x, y: _is_lossy_decode(x, y, element_type),
            ),
            True,
        )

    payload = tagged.get_payload(value)
    match data_type:
        case StructType():
            nested_mismatch = has_mismatch(
                tagged.parse_map_payload(payload), decoded, data_type
            )
        case MapType():
            nested_mismatch = has_lossy_element(
                F.map_values(tagged.parse_map_payload(payload)),
                F.map_values(decoded),
                data_type.valueType,
            )
        case ArrayType(containsNull=True) if data_type.elementType != ANY:
            nested_mismatch = has_lossy_element(
                tagged.parse_list_payload(payload), decoded, data_type.elementType
            )
        case _:
            nested_mismatch = F.lit(False)
    return F.when(
        decoded.isNull(), ~tagged.get_tag(value).eqNullSafe("NULL")
    ).otherwise(nested_mismatch)
