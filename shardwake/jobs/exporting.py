"""Export items for consumers that do not support type tags."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shardwake.functions import nested
from shardwake.functions.typed import Converters
from shardwake.operators.attributes import decode_typed_items, with_new_image
from shardwake.operators.records import RECORD_KEY
from shardwake.session import run_concurrently, materialize
from shardwake.sinks.tables import publish, publish_all


def write_typed_items(
    records: DataFrame,
    destination: str,
    schema: StructType,
    converters: Converters | None = None,
) -> DataFrame:
    """Write new and old images decoded with ``schema``, and report type mismatches and non-object images."""
    problem = F.when(F.col("item").isNull(), "not_an_object").when(
        F.col("has_mismatch"), "mismatch"
    )
    decoded = decode_typed_items(records, schema, converters).withColumn(
        "problem", problem
    )
    decoded = materialize(
        decoded.withColumn(
            "image", F.when(F.col("problem").isNotNull(), F.col("image"))
        )
    )
    items = decoded.where(F.col("item").isNotNull()).drop("problem", "image")
    problems = decoded.dropna(subset="problem").select(
        *RECORD_KEY, "side", "problem", "image"
    )
    return publish_all(destination, items=items, problems=problems)["items"]


def write_plain_items(records: DataFrame, destination: str) -> DataFrame:
    """Write new images as JSON Lines without type tags and quarantine invalid images.

    Each line contains the record's stream, shard and ``seq_key``, and the ``item``. Returns the
    ``plain_json`` of every new image, which is null for quarantined images.
    """
    image = F.col("new_image")
    plain_json = F.col("plain_json")
    converted = with_new_image(records).withColumn(
        "plain_json", nested.plain_json(image)
    )
    converted = materialize(
        converted.select(
            *RECORD_KEY,
            plain_json,
            F.when(plain_json.isNull(), image).alias("new_image"),
        )
    )
    line = F.concat(
        F.rtrim(F.to_json(F.struct(*RECORD_KEY)), F.lit("}")),
        F.lit(',"item":'),
        plain_json,
        F.lit("}"),
    )
    run_concurrently(
        records.sparkSession,
        lambda: publish(
            converted.where(plain_json.isNotNull()).select(line.alias("value")),
            f"{destination}/items",
            "text",
        ),
        lambda: publish(
            converted.where(plain_json.isNull()).drop("plain_json"),
            f"{destination}/quarantine",
        ),
    )
    return converted.drop("new_image")
