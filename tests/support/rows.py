"""Helpers for building small test inputs and inspecting results. All names and values are synthetic."""

import json
from datetime import datetime, timedelta

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shardwake.sources import schemas

STREAM = "orders"


def at(minutes):
    return datetime(2025, 3, 3) + timedelta(minutes=minutes)


def key(seq_num):
    return str(seq_num).zfill(40)


def create_df(spark, ddl, rows):
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(StructType.fromDDL(ddl)))
    )


def image(status="open", amount="1"):
    return json.dumps({"status": {"S": status}, "amount": {"N": amount}})


def make_delivery(delivery_id, shard_id, seq_num, item="x", **overrides):
    """Build a MODIFY record whose event time and ingestion time are ``delivery_id`` minutes after midnight."""
    return {
        "delivery_id": delivery_id,
        "stream_arn": STREAM,
        "shard_id": shard_id,
        "sequence_number": None if seq_num is None else str(seq_num),
        "event_name": "MODIFY",
        "key_attrs": json.dumps({"id": {"S": item}}),
        "new_image": image(),
        "changed_at": at(delivery_id),
        "landed_at": at(delivery_id),
        **overrides,
    }


def log(spark, *deliveries):
    return create_df(spark, schemas.CHANGE_RECORDS_SCHEMA, deliveries)


def poll(minutes, *shards, **overrides):
    """Build a complete single-page poll from ``(shard, parent, start, end)`` tuples."""
    entries = [
        (shard_id, parent, str(start), None if end is None else str(end))
        for shard_id, parent, start, end in shards
    ]
    return {
        "stream_arn": STREAM,
        "observed_at": at(minutes),
        "page_no": 0,
        "shards": entries,
        **overrides,
    }


def descriptions(spark, *pages):
    return create_df(spark, schemas.STREAM_DESCRIPTIONS_SCHEMA, pages)


def readers(spark, *checkpoints, started=0):
    """Build a readers DataFrame from ``(iterator_type, sequence_number)`` pairs, with IDs starting at 0."""
    common_fields = {"stream_arn": STREAM, "started_at": at(started)}
    rows = (
        {
            "reader_id": reader_id,
            "iterator_type": iterator_type,
            "sequence_number": seq_num,
            **common_fields,
        }
        for reader_id, (iterator_type, seq_num) in enumerate(checkpoints)
    )
    return create_df(spark, schemas.READERS_SCHEMA, rows)


def values(df, *columns):
    """Collect sorted rows as tuples, or as scalars if there is only one column."""
    selected_df = df.select(*columns) if columns else df
    rows = selected_df.orderBy(selected_df.columns).collect()
    return [row[0] if len(row) == 1 else tuple(row) for row in rows]


def collect_sequence_numbers(records_df, *order):
    """Collect sequence numbers as integers, sorted by the given columns (``seq_key`` by default)."""
    return [
        int(row.seq_key)
        for row in records_df.orderBy(*order or ["seq_key"]).select("seq_key").collect()
    ]


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out
