"""In-memory reference model of a data folder that reimplements the library's logic in plain Python."""

from collections import defaultdict
from functools import cached_property
from types import SimpleNamespace

import pyarrow.parquet as pq

from tests.support.values import item_key, to_sequence_key

SEQUENCE_ITERATOR_TYPES = ("at-sequence-number", "after-sequence-number")


def group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def listing(pages):
    """Return a poll's shards keyed by ID, in listing order.

    Each shard's ``line`` is its path to the root, or None if the shard is in a cycle or descends from one.
    """
    shards = {}
    for entry in (entry for page in pages for entry in page.shards or [] if entry):
        if entry["shard_id"] is not None and entry["shard_id"] not in shards:
            end = entry["ending_sequence_number"]
            shards[entry["shard_id"]] = SimpleNamespace(
                parent=entry["parent_shard_id"],
                start=to_sequence_key(entry["starting_sequence_number"]),
                end=to_sequence_key(end),
                is_open=not (end or "").strip(" \t\n\v\f\r"),
            )
    for shard_id, shard in shards.items():
        shard.line = [shard_id]
        while shard.line and (parent := shards[shard.line[-1]].parent) in shards:
            shard.line = None if parent in shard.line else [*shard.line, parent]
    return shards


def is_valid(reader):
    """Return whether the reader's checkpoint is valid. Also sets ``reader.key`` to its sequence key, or None."""
    reader.key = (
        to_sequence_key(reader.sequence_number)
        if reader.iterator_type in SEQUENCE_ITERATOR_TYPES
        else None
    )
    return bool(reader.key) or reader.iterator_type in ("trim-horizon", "latest")


def lineage(reader, shards):
    """Return the IDs of the listed shards in the reader's lineage scope, parents first."""
    shard_ids = sorted(
        (name for name in shards if shards[name].line),
        key=lambda name: (len(shards[name].line), name),
    )
    if not reader.key:
        return [
            name
            for name in shard_ids
            if shards[name].is_open or reader.iterator_type == "trim-horizon"
        ]
    containing_ids = [
        name
        for name, shard in shards.items()
        if shard.start
        and shard.start <= reader.key
        and (shard.is_open or (shard.end and reader.key <= shard.end))
    ]
    return [
        name
        for name in shard_ids
        if containing_ids and containing_ids[0] in shards[name].line
    ]


class ReferenceDataset:
    def __init__(self, folder):
        self.folder = folder

    def table(self, name):
        return [
            SimpleNamespace(**row)
            for row in pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()
        ]

    @cached_property
    def records(self):
        """Deduplicated records, sorted by sequence key and then shard ID."""
        first_deliveries = {}
        for row in sorted(
            self.table("change_records"), key=lambda row: row.delivery_id
        ):
            row.seq_key, row.item_key = to_sequence_key(row.sequence_number), item_key(
                row.key_attrs
            )
            row.id = (row.stream_arn, row.shard_id, row.seq_key)
            if row.seq_key:
                first_deliveries.setdefault(row.id, row)
        return sorted(
            first_deliveries.values(), key=lambda row: (row.seq_key, row.shard_id)
        )

    @cached_property
    def by_stream(self):
        return group_by(self.records, lambda record: record.stream_arn)

    @cached_property
    def changes(self):
        """Valid changes grouped by stream and item key, in sequence order."""
        valid = (
            row
            for row in self.records
            if row.item_key and row.event_name in ("INSERT", "MODIFY", "REMOVE")
        )
        return dict(group_by(valid, lambda row: (row.stream_arn, row.item_key)))

    def complete_polls(self, table="stream_descriptions"):
        """Return each complete poll's pages in page order, keyed and sorted by stream and then observation time."""
        streams = defaultdict(dict)
        polls = group_by(
            self.table(table), lambda page: (page.stream_arn, page.observed_at)
        )
        for (stream, observed_at), pages in sorted(polls.items()):
            if any(page.last_evaluated_shard_id is None for page in pages):
                streams[stream][observed_at] = sorted(
                    pages, key=lambda page: page.page_no
                )
        return streams

    @cached_property
    def current_pages(self):
        """The pages of each stream's latest complete poll, in page order."""
        return {
            stream: polls[max(polls)] for stream, polls in self.complete_polls().items()
        }

    @cached_property
    def listed(self):
        """The shard ``listing`` of each stream's latest complete poll."""
        return defaultdict(
            dict,
            {stream: listing(pages) for stream, pages in self.current_pages.items()},
        )

    @cached_property
    def readers(self):
        """Readers with a valid checkpoint."""
        return list(filter(is_valid, self.table("readers")))

    def shard_order(self, stream):
        shards = self.listed[stream]
        return sorted(
            (name for name in shards if shards[name].line),
            key=lambda name: (len(shards[name].line), name),
        )

    def in_read_order(self, stream, records, shard_filter=lambda shard: True):
        by_shard = group_by(records, lambda record: record.shard_id)
        shard_ids = (
            name
            for name in self.shard_order(stream)
            if shard_filter(self.listed[stream][name])
        )
        return [record for name in shard_ids for record in by_shard[name]]

    def retained(self, stream):
        return self.in_read_order(stream, self.by_stream[stream])

    def admitted(self, reader):
        records = self.by_stream[reader.stream_arn]
        if reader.iterator_type == "latest":
            max_keys = defaultdict(str)
            for row in self.deliveries[reader.stream_arn]:
                if row.landed_at <= reader.started_at:
                    max_keys[row.shard_id] = max(
                        max_keys[row.shard_id],
                        to_sequence_key(row.sequence_number) or "",
                    )
            return [
                record
                for record in records
                if record.seq_key > max_keys[record.shard_id]
            ]
        return [record for record in records if self.number_admits(reader, record)]

    @cached_property
    def deliveries(self):
        return group_by(self.table("change_records"), lambda row: row.stream_arn)

    @staticmethod
    def number_admits(reader, record):
        if reader.iterator_type == "after-sequence-number":
            return record.seq_key > reader.key
        return record.seq_key >= (reader.key or "")
