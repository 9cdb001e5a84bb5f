"""Decode items in client library format, which has one nullable field (slot) per type instead of a type tag."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maps each type tag to its slot, in order of precedence.
SLOTS = {
    "S": "s",
    "N": "n",
    "NULL": "null_flag",
    "BOOL": "bool_flag",
    "SS": "ss",
    "NS": "ns",
    "BS": "bs",
    "B": "b",
    "M": "m",
    "L": "l",
}


def decode_slots(items: DataFrame) -> DataFrame:
    """Explode ``attrs`` into one row per attribute, with the ``tag`` and ``value_text`` of its first non-null slot."""
    slots = {tag: F.col("attr")[name] for tag, name in SLOTS.items()}
    type_tag = F.coalesce(
        *(F.when(slot.isNotNull(), tag) for tag, slot in slots.items())
    )
    text = F.coalesce(
        *(
            F.when(F.col("tag") == tag, _text(tag, slot))
            for tag, slot in slots.items()
            if tag != "NULL"
        )
    )
    return (
        items.select("*", F.posexplode("attrs").alias("attr_pos", "attr"))
        .withColumns({"attr_name": F.col("attr.attr_name"), "tag": type_tag})
        .withColumn("value_text", text)
        .drop("attrs", "attr")
    )


def _text(tag: str, slot: Column) -> Column:
    if tag in ("SS", "NS", "BS"):
        members = (
            F.transform(slot, lambda member: F.hex(member)) if tag == "BS" else slot
        )
        return F.array_join(F.sort_array(F.array_distinct(members)), ",")
    return F.hex(slot) if tag == "B" else slot.cast("string")
