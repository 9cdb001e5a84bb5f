"""Parse records from the service's JSON Lines archives.

The functions take DataFrames with a ``raw_line`` column. A field that is missing, null, out of range or of the
wrong JSON type becomes null without affecting the other fields. Numbers in images keep their full precision.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shardwake.functions import nested, strict_json
from shardwake.functions.sequence import is_blank, seq_key
from shardwake.functions.times import from_epoch_seconds

# Map output column names to JSON field names in the archive format.
ENVELOPE_MEMBERS = {
    "event_id": "eventID",
    "event_name": "eventName",
    "event_version": "eventVersion",
    "event_source": "eventSource",
    "aws_region": "awsRegion",
}
PAYLOAD_MEMBER = "dynamodb"
IMAGE_MEMBERS = {"key_attrs": "Keys", "new_image": "NewImage", "old_image": "OldImage"}
PAYLOAD_MEMBERS = {
    "sequence_number": "SequenceNumber",
    "size_bytes": "SizeBytes",
    "stream_view_type": "StreamViewType",
    "changed_at": "ApproximateCreationDateTime",
    **IMAGE_MEMBERS,
}

OK = "ok"


def with_line_seq_key(lines: DataFrame) -> DataFrame:
    """Add only ``seq_key``, which is null if the line has no valid sequence number."""
    sequence_number = strict_json.as_string(_payload_field("sequence_number"))
    return _open(lines, exact=False).select(
        *lines.columns, seq_key(sequence_number).alias("seq_key")
    )


def decode_lines(lines: DataFrame) -> DataFrame:
    """Add the record columns, ``n_new_attrs``, and ``is_object``, which is true if the line is a JSON object."""
    n_new_attrs = F.array_size(
        F.map_keys(strict_json.as_object(_payload_field("new_image")))
    )
    columns = {
        **_record_columns(),
        "n_new_attrs": n_new_attrs,
        "is_object": F.col("_envelope").isNotNull(),
    }
    return _open(lines).withColumns(columns).select(*lines.columns, *columns)


def validate_lines(lines: DataFrame) -> DataFrame:
    """Add the record columns and a ``verdict``: blank, malformed, bad_sequence, bad_value or ok."""
    columns = _record_columns()
    has_invalid_sequence = (
        _payload_field("sequence_number").isNotNull()
        & seq_key(F.col("sequence_number")).isNull()
    )
    has_invalid_image = F.greatest(
        *(
            _payload_field(name).isNotNull() & ~nested.is_valid_image(F.col(name))
            for name in IMAGE_MEMBERS
        )
    )
    verdict = (
        F.when(is_blank(F.col("raw_line")), "blank")
        .when(F.col("_envelope").isNull(), "malformed")
        .when(has_invalid_sequence, "bad_sequence")
        .when(has_invalid_image, "bad_value")
        .otherwise(OK)
    )
    return (
        _open(lines)
        .withColumns(columns)
        .select(*lines.columns, *columns, verdict.alias("verdict"))
    )


def _open(lines: DataFrame, exact: bool = True) -> DataFrame:
    parsed = lines.withColumn(
        "_envelope", strict_json.document(F.col("raw_line"), exact)
    )
    payload = strict_json.member(F.col("_envelope"), PAYLOAD_MEMBER)
    return parsed.withColumn("_payload", strict_json.as_object(payload, exact))


def _payload_field(column: str) -> Column:
    return strict_json.member(F.col("_payload"), PAYLOAD_MEMBERS[column])


def _record_columns() -> dict[str, Column]:
    envelope = {
        name: strict_json.member(F.col("_envelope"), field)
        for name, field in ENVELOPE_MEMBERS.items()
    }
    images = {name: _payload_field(name) for name in IMAGE_MEMBERS}
    return {
        **{name: strict_json.as_string(value) for name, value in envelope.items()},
        "sequence_number": strict_json.as_string(_payload_field("sequence_number")),
        "size_bytes": strict_json.as_integer(_payload_field("size_bytes")),
        "stream_view_type": strict_json.as_string(_payload_field("stream_view_type")),
        "changed_at": from_epoch_seconds(
            strict_json.as_integer(_payload_field("changed_at"))
        ),
        **{
            name: F.when(strict_json.is_object(image), strict_json.as_json(image))
            for name, image in images.items()
        },
    }
