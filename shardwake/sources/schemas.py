"""Schemas for all input tables. Timestamps are timezone-naive UTC."""

# Fields of a change record returned by the service. Keys and images are JSON strings with type-tagged values.
RECORD_FIELDS = {
    "sequence_number": "string",
    "event_id": "string",
    "event_name": "string",
    "event_version": "string",
    "event_source": "string",
    "aws_region": "string",
    "key_attrs": "string",
    "new_image": "string",
    "old_image": "string",
    "size_bytes": "bigint",
    "stream_view_type": "string",
    "changed_at": "timestamp_ntz",
}
RECORD_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in RECORD_FIELDS.items()
)

CHANGE_RECORDS_SCHEMA = f"delivery_id bigint, stream_arn string, shard_id string, {RECORD_SCHEMA}, landed_at timestamp_ntz"

ARCHIVE_LINES_SCHEMA = (
    "line_id bigint, stream_arn string, shard_id string, raw_line string"
)

STREAM_DESCRIPTIONS_SCHEMA = """
    stream_arn string, observed_at timestamp_ntz, page_no int, stream_label string, stream_status string,
    stream_view_type string, created_at timestamp_ntz, table_name string,
    key_schema array<struct<attribute_name string, key_type string>>,
    shards array<struct<
        shard_id string, parent_shard_id string, starting_sequence_number string, ending_sequence_number string
    >>,
    last_evaluated_shard_id string
"""

READERS_SCHEMA = """
    reader_id bigint, stream_arn string, iterator_type string, sequence_number string,
    started_at timestamp_ntz, record_batch_size int, timeout_ms int
"""

SAVED_POSITIONS_SCHEMA = (
    "reader_id bigint, shard_id string, sequence_number string, saved_at timestamp_ntz"
)

READER_STATUSES_SCHEMA = """
    status_id bigint, reader_id bigint, reported_at timestamp_ntz, status string, error_text string,
    sequence_number string, pending_shard_ids array<string>, processed_shard_ids array<string>, idle_refreshes int
"""

SHARD_PULLS_SCHEMA = """
    pull_id bigint, stream_arn string, shard_id string, iterator_type string, initial_sequence_number string,
    first_iterator string, opened_at timestamp_ntz
"""

RECORD_PAGES_SCHEMA = f"""
    call_id bigint, shard_iterator string, next_iterator string, error_text string, fetched_at timestamp_ntz,
    records array<struct<{RECORD_SCHEMA}>>
"""

REPLICA_ITEMS_SCHEMA = "copy_id bigint, stream_arn string, key_attrs string, image string, sequence_number string"

SCANNED_ITEMS_SCHEMA = """
    scan_row_id bigint, table_name string,
    attrs array<struct<
        attr_name string, s string, n string, null_flag boolean, bool_flag boolean,
        ss array<string>, ns array<string>, bs array<binary>, b binary, m string, l string
    >>
"""

TABLE_SCHEMAS = {
    "change_records": CHANGE_RECORDS_SCHEMA,
    "archive_lines": ARCHIVE_LINES_SCHEMA,
    "stream_descriptions": STREAM_DESCRIPTIONS_SCHEMA,
    "readers": READERS_SCHEMA,
    "saved_positions": SAVED_POSITIONS_SCHEMA,
    "reader_statuses": READER_STATUSES_SCHEMA,
    "shard_pulls": SHARD_PULLS_SCHEMA,
    "record_pages": RECORD_PAGES_SCHEMA,
    "replica_items": REPLICA_ITEMS_SCHEMA,
    "scanned_items": SCANNED_ITEMS_SCHEMA,
    # A second set of recorded service calls, covering every position requested by the tail readers.
    "tail_readers": f"{READERS_SCHEMA}, stopped_at timestamp_ntz",
    "tail_polls": STREAM_DESCRIPTIONS_SCHEMA,
    "tail_pulls": SHARD_PULLS_SCHEMA,
    "tail_pages": f"{RECORD_PAGES_SCHEMA}, waited_ms int",
}
