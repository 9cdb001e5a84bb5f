"""Reference implementations of queries with no SQL equivalent. Each takes a ``ReferenceDataset`` and yields row tuples."""

import base64
import hashlib
import json
import zlib
from datetime import datetime, timedelta
from fractions import Fraction
from itertools import batched, pairwise, zip_longest
from types import SimpleNamespace

from tests.support import values as v
from tests.support.world import group_by, is_valid, lineage, listing


def single_pass_read(dataset):
    for reader in dataset.readers:
        shards = dataset.listed[reader.stream_arn]
        checkpoint_shards = [
            shard_id
            for shard_id, shard in shards.items()
            if reader.key and shard.start and shard.start <= reader.key
            if shard.is_open or (shard.end and reader.key <= shard.end)
        ]

        def should_read(shard, reader=reader, checkpoint_shards=checkpoint_shards):
            if reader.key:
                return bool(checkpoint_shards) and checkpoint_shards[0] in shard.line
            return shard.is_open or reader.iterator_type == "trim-horizon"

        for row_number, r in enumerate(
            dataset.in_read_order(
                reader.stream_arn, dataset.admitted(reader), should_read
            ),
            1,
        ):
            yield reader.reader_id, row_number, *r.id, r.event_name, r.item_key, *v.get_status_and_amount(
                r.new_image
            )


def image_batches(dataset):
    for reader in (
        reader
        for reader in dataset.readers
        if reader.iterator_type == "after-sequence-number"
    ):
        with_images = (
            record
            for record in dataset.admitted(reader)
            if record.new_image is not None
        )
        records = dataset.in_read_order(
            reader.stream_arn,
            with_images,
            lambda shard, r=reader: (shard.end or r.key) >= r.key,
        )
        for batch_number, batch in enumerate(batched(records, 10)):
            amounts = [
                amount
                for r in batch
                if (amount := v.get_status_and_amount(r.new_image)[1]) is not None
            ]
            seq_keys = ",".join(record.seq_key for record in batch)
            yield reader.reader_id, batch_number, len(batch), seq_keys, (
                sum(amounts) if amounts else None
            )


def custom_parser(dataset):
    for r in (
        record
        for stream in dataset.current_pages
        for record in dataset.retained(stream)
    ):
        action = {"INSERT": "put", "MODIFY": "put", "REMOVE": "delete"}.get(
            r.event_name, "other"
        )
        digest = (
            None
            if r.new_image is None
            else hashlib.sha256(r.new_image.encode()).hexdigest()
        )
        yield *r.id, action, r.item_key, digest


def fail_fast_read(dataset):
    for stream in dataset.current_pages:
        count = 0
        last_seq_key = None
        outcome = ("exhausted", None, None)
        for r in dataset.retained(stream):
            if any(
                text is not None and v.normalize_image(text) is None
                for text in (r.key_attrs, r.new_image, r.old_image)
            ):
                outcome = ("failed", r.shard_id, r.seq_key)
                break
            count, last_seq_key = count + 1, r.seq_key
        yield stream, outcome[0], count, last_seq_key, *outcome[1:]


def ordered_replay(dataset):
    for stream in dataset.current_pages:
        shard_order = dataset.shard_order(stream)
        for position, r in enumerate(dataset.retained(stream), 1):
            yield stream, position, r.shard_id, shard_order.index(
                r.shard_id
            ) + 1, r.seq_key, r.event_name, r.item_key


def stream_changes(dataset):
    for reader in dataset.readers:
        for r in dataset.admitted(reader):
            decoded = (r.item_key, *v.get_status_and_amount(r.new_image))
            yield reader.reader_id, r.shard_id, r.seq_key, r.stream_arn, r.event_name, *decoded


def stream_lineage_read(dataset):
    polls = dataset.complete_polls()
    for reader in dataset.readers:
        poll_times, discovered_at = list(polls[reader.stream_arn]), {}
        for time in poll_times[
            max(sum(time <= reader.started_at for time in poll_times) - 1, 0) :
        ]:
            shards = listing(polls[reader.stream_arn][time])
            descendants = [
                s
                for s in shards
                if any(
                    shards[ancestor].parent in discovered_at
                    for ancestor in shards[s].line or []
                )
            ]
            discovered_at = (
                dict.fromkeys([*lineage(reader, shards), *descendants], time)
                | discovered_at
            )
        for r in (
            record
            for record in dataset.admitted(reader)
            if record.shard_id in discovered_at
        ):
            payload = (r.event_name, r.key_attrs, r.new_image)
            yield reader.reader_id, r.shard_id, r.seq_key, r.stream_arn, discovered_at[
                r.shard_id
            ], *payload


def live_service_tail(dataset):
    calls = group_by(dataset.table("record_pages"), lambda call: call.shard_iterator)
    pulls = group_by(
        dataset.table("shard_pulls"), lambda pull: (pull.stream_arn, pull.shard_id)
    )
    for reader in dataset.readers:
        stream = reader.stream_arn
        unfinished_shards = set()
        delivered = []
        for shard_id in dataset.shard_order(stream):
            shard, is_latest = (
                dataset.listed[stream][shard_id],
                reader.iterator_type == "latest",
            )
            should_read = (
                shard.is_open if is_latest else (shard.end or "~") >= (reader.key or "")
            )
            if not should_read or unfinished_shards.intersection(shard.line):
                continue
            records, outcome = _simulate_pull(pulls[stream, shard_id], calls)
            if outcome != "exhausted" and (pulls[stream, shard_id] or shard.is_open):
                unfinished_shards.add(shard_id)
            start_time = reader.started_at.replace(microsecond=0)
            cutoff_key = max(
                (
                    r.seq_key
                    for r in records
                    if is_latest and (r.changed_at or start_time) < start_time
                ),
                default="",
            )
            deduped = {
                r.seq_key: r
                for r in reversed(records)
                if r.seq_key > cutoff_key and dataset.number_admits(reader, r)
            }
            delivered += [(shard_id, deduped[seq_key]) for seq_key in sorted(deduped)]
        for row_number, (shard_id, r) in enumerate(delivered, 1):
            item = (
                None
                if v.normalize_image(r.new_image) is None
                else v.plain({"M": v.parse_json_object(r.new_image)})
            )
            yield reader.reader_id, 0, row_number, stream, shard_id, r.seq_key, r.event_name, v.item_key(
                r.key_attrs
            ), item


def live_single_pass(dataset):
    def get_position(row, seq_num, time):
        return row.iterator_type, {"latest": time, "trim-horizon": None}.get(
            row.iterator_type, v.to_sequence_key(seq_num)
        )

    polls = dataset.complete_polls("tail_polls")
    calls = group_by(dataset.table("tail_pages"), lambda c: c.shard_iterator)
    pulls = group_by(
        dataset.table("tail_pulls"),
        lambda pull: (
            pull.stream_arn,
            pull.shard_id,
            get_position(pull, pull.initial_sequence_number, pull.opened_at),
        ),
    )
    for reader in dataset.table("tail_readers"):
        stream, delivered = reader.stream_arn, {}
        poll_time = next(
            (time for time in polls[stream] if time >= reader.started_at), None
        )
        outcome = "exhausted" if is_valid(reader) and poll_time else "before-start"
        shards = listing(polls[stream][poll_time]) if outcome == "exhausted" else {}
        for shard_id in lineage(reader, shards):
            records, pull_outcome = _simulate_pull(
                pulls[
                    stream,
                    shard_id,
                    get_position(reader, reader.sequence_number, poll_time),
                ],
                calls,
            )
            for record in (
                record for record in records if dataset.number_admits(reader, record)
            ):
                delivered.setdefault((shard_id, record.seq_key), record)
            if pull_outcome == "waiting" and shards[shard_id].is_open:
                outcome = "unfinished"
            elif pull_outcome != "exhausted":
                outcome = "failed"
                break
        for row_number, (record_key, r) in enumerate(delivered.items(), 1):
            yield reader.reader_id, row_number, outcome, stream, *record_key, r.event_name, r.key_attrs, r.new_image
        if not delivered:
            yield reader.reader_id, 0, outcome, *[None] * 6


def _simulate_pull(attempts, calls):
    """Paginate the first attempt that obtained an iterator. Return records with valid sequence numbers and the outcome."""
    opened = sorted(
        (pull.pull_id, pull.first_iterator)
        for pull in attempts
        if pull.first_iterator is not None
    )
    if not opened:
        return [], "not_opened"
    iterator, visited, records = opened[0][1], set(), []
    while iterator is not None and iterator not in visited:
        visited.add(iterator)
        successful_calls = [call for call in calls[iterator] if call.error_text is None]
        if not successful_calls:
            return records, "failed" if calls[iterator] else "waiting"
        page = min(successful_calls, key=lambda call: call.call_id)
        keyed = (
            SimpleNamespace(**r, seq_key=v.to_sequence_key(r["sequence_number"]))
            for r in page.records or []
            if r
        )
        records += [record for record in keyed if record.seq_key]
        iterator = page.next_iterator
    return records, "exhausted" if iterator is None else "looped"


def stream_replica(dataset):
    for item_id, (*_, latest) in dataset.changes.items():
        is_deleted = latest.event_name == "REMOVE"
        yield *item_id, latest.seq_key, latest.changed_at, is_deleted, *v.get_status_and_amount(
            _get_image_after(latest)
        )


def stream_status_totals(dataset):
    active_rows = (row for row in stream_replica(dataset) if not row[4])
    for group_key, rows in group_by(active_rows, lambda row: (row[0], row[5])).items():
        yield *group_key, len(rows), sum(row[6] or 0 for row in rows)


def decode_items(dataset):
    for r in dataset.records:
        for image_type, item in (
            ("new", v.parse_json_object(r.new_image)),
            ("old", v.parse_json_object(r.old_image)),
        ):
            if item is None:
                continue
            tags = {
                "status": "S",
                "active": "BOOL",
                "tags": "SS",
                "ship_to": "M",
                "lines": "L",
            }
            decoded = {
                name: v.get_typed_payload(item, name, tag) for name, tag in tags.items()
            }
            decoded |= {
                "amount": v.get_decimal_attribute(item, "amount", 18, 2),
                "version": v.get_decimal_attribute(item, "version", 38, 0),
            }
            town = v.get_typed_payload(decoded["ship_to"], "town", "S")
            conversions = [(item, name, value) for name, value in decoded.items()] + [
                (decoded["ship_to"] or {}, "town", town)
            ]
            is_lossy = any(
                name in source and value is None and v.split(source[name])[0] != "NULL"
                for source, name, value in conversions
            )
            joined_tags = (
                None
                if decoded["tags"] is None
                else ",".join(sorted(set(decoded["tags"])))
            )
            n_lines = None if decoded["lines"] is None else len(decoded["lines"])
            yield *r.id, image_type, decoded["status"], decoded["amount"], decoded[
                "version"
            ], decoded["active"], joined_tags, town, n_lines, is_lossy


def export_plain_items(dataset):
    for r in (record for record in dataset.records if record.new_image is not None):
        yield *r.id, (
            None
            if v.normalize_image(r.new_image) is None
            else v.plain({"M": v.parse_json_object(r.new_image)})
        )


def new_images(dataset):
    for r in (record for record in dataset.records if record.new_image is not None):
        item = v.parse_json_object(r.new_image)
        yield *r.id, r.item_key, r.new_image, None if item is None else len(item)


def infer_item_schema(dataset):
    attributes = [
        (r.stream_arn, name, tag if v.is_valid_value(value) else "BAD", payload)
        for r in dataset.records
        for text in (r.key_attrs, r.new_image, r.old_image)
        for name, value, tag, payload in v.parse_attributes(text)
    ]
    groups = group_by(attributes, lambda row: row[:3])
    types_by_attribute = group_by(
        (key for key in groups if key[2] not in ("NULL", "BAD")), lambda key: key[:2]
    )
    for key, rows in groups.items():
        max_digits = None, None
        if key[2] == "N":
            parts = [v.spelled(abs(Fraction(row[3]))).partition(".") for row in rows]
            max_digits = max(len(integer.lstrip("0")) for integer, _, _ in parts), max(
                len(fraction) for _, _, fraction in parts
            )
        yield *key, len(rows), *max_digits, len(types_by_attribute[key[:2]]) > 1


def decode_scalars(dataset):
    for r, name, _, tag, payload in _iter_valid_attributes(
        dataset, "S", "BOOL", "NULL"
    ):
        yield *r.id, name, tag, payload if tag == "S" else None, (
            payload if tag == "BOOL" else None
        )


def decode_numbers(dataset):
    for r in dataset.records:
        for name, value, tag, text in v.parse_attributes(r.new_image):
            if tag == "N" and not v.is_valid_value(value):
                yield *r.id, name, "bad", None, None, None, False
            elif tag == "N":
                number = Fraction(text)
                is_integer = "." not in text and number.denominator == 1
                typed_values = (
                    (v.fit_decimal(number, 38, 0), None)
                    if is_integer
                    else (None, v.fit_decimal(number, 38, 10))
                )
                number_type = "integer" if is_integer else "decimal"
                yield *r.id, name, number_type, v.spelled(
                    number
                ), *typed_values, typed_values != (None, None)


def decode_binary(dataset):
    for r in dataset.records:
        for image_type, text in (
            ("key", r.key_attrs),
            ("new", r.new_image),
            ("old", r.old_image),
        ):
            for name, value, tag, payload in v.parse_attributes(text):
                if tag == "B":
                    raw = base64.b64decode(payload) if v.is_valid_value(value) else None
                    yield *r.id, image_type, name, *(
                        (None, None) if raw is None else (raw.hex().upper(), len(raw))
                    )


def decode_sets(dataset):
    formatters = {"SS": str, "NS": v.spelled, "BS": lambda raw: raw.hex().upper()}
    for r, name, value, tag, _ in _iter_valid_attributes(dataset, "SS", "NS", "BS"):
        for position, member in list(
            enumerate(map(formatters[tag], sorted(v.normalize_value(value)[1])), 1)
        ) or [(0, None)]:
            yield *r.id, name, position, tag, member


def decode_nested(dataset):
    def iter_leaves(segments, value):
        tag, payload = v.split(value) if v.is_valid_value(value) else ("BAD", None)
        if tag in ("L", "M") and payload:
            for name, member in payload.items() if tag == "M" else enumerate(payload):
                yield from iter_leaves([*segments, str(name)], member)
        else:
            path = ".".join(
                segment.replace("\\", "\\\\").replace(".", "\\.")
                for segment in segments
            )
            text = (
                payload
                if tag in ("S", "N", "B")
                else json.dumps(payload) if tag == "BOOL" else None
            )
            yield path, len(segments) - 1, tag, text, (
                len(payload) if tag in ("L", "M", "SS", "NS", "BS") else None
            )

    for r, name, value, _, _ in _iter_valid_attributes(dataset, "L", "M"):
        yield from ((*r.id, *leaf) for leaf in iter_leaves([name], value))


def custom_converter(dataset):
    for r, name, _, tag, payload in _iter_valid_attributes(dataset, "S", "B"):
        result = payload, "default"
        if tag == "B":
            raw = base64.b64decode(payload)
            decompressor = zlib.decompressobj()
            try:
                text = decompressor.decompress(raw).decode()
            except (zlib.error, UnicodeDecodeError):
                text = None
            result = (
                (text, "unpacked")
                if text is not None and decompressor.eof
                else (raw.hex().upper(), "opaque")
            )
        yield *r.id, name, tag, *result


def raw_records(dataset):
    for line in dataset.table("archive_lines"):
        seq_key = v.to_sequence_key(_payload(line).get("SequenceNumber"))
        yield line.line_id, line.stream_arn, line.shard_id, line.raw_line, seq_key


def decode_records(dataset):
    for line in dataset.table("archive_lines"):
        if (envelope := v.parse_json_object(line.raw_line)) is None:
            continue
        payload = _payload(line)
        size, seconds = (
            _get_typed_member(payload, name, int)
            for name in ("SizeBytes", "ApproximateCreationDateTime")
        )
        try:
            changed_at = datetime(1970, 1, 1) + timedelta(seconds=seconds)
        except (TypeError, OverflowError):
            changed_at = None
        images = [
            _get_typed_member(payload, name, dict)
            for name in ("Keys", "NewImage", "OldImage")
        ]
        string_fields = (
            "eventID",
            "eventName",
            "eventVersion",
            "eventSource",
            "awsRegion",
        )
        yield (
            line.line_id,
            line.stream_arn,
            line.shard_id,
            *(_get_typed_member(envelope, name, str) for name in string_fields),
            _get_typed_member(payload, "SequenceNumber", str),
            size if size is not None and -(2**63) <= size < 2**63 else None,
            _get_typed_member(payload, "StreamViewType", str),
            changed_at,
            *(
                None if image is None else v.to_canonical_json(image)
                for image in images
            ),
            None if images[1] is None else len(images[1]),
        )


def route_errors(dataset):
    for line in dataset.table("archive_lines"):
        payload = _payload(line)
        images = (payload.get(name) for name in ("Keys", "NewImage", "OldImage"))
        checks = {
            "blank": not (line.raw_line or "").strip(" \t\n\v\f\r"),
            "malformed": v.parse_json_object(line.raw_line) is None,
            "bad_sequence": payload.get("SequenceNumber") is not None
            and not v.to_sequence_key(payload["SequenceNumber"]),
            "bad_value": any(
                image is not None
                and v.normalize_image(json.dumps(image, default=float)) is None
                for image in images
            ),
        }
        yield line.line_id, line.stream_arn, line.shard_id, next(
            filter(checks.get, checks), "ok"
        )


def archive_backfill(dataset):
    merged = {}
    for line in sorted(dataset.table("archive_lines"), key=lambda line: line.line_id):
        if seq_key := v.to_sequence_key(_payload(line).get("SequenceNumber")):
            event_fields = (
                _get_typed_member(v.parse_json_object(line.raw_line), name, str)
                for name in ("eventID", "eventName")
            )
            item_key = v.item_key(json.dumps(_payload(line).get("Keys"), default=float))
            merged.setdefault(
                (line.stream_arn, line.shard_id, seq_key),
                ("archive", *event_fields, item_key),
            )
    for r in dataset.records:
        merged[r.id] = (
            "both" if r.id in merged else "log",
            r.event_id,
            r.event_name,
            r.item_key,
        )
    return (record_id + fields for record_id, fields in merged.items())


def replica_build(dataset):
    for item_id, changes in dataset.changes.items():
        if changes[-1].event_name != "REMOVE":
            yield *item_id, changes[-1].seq_key, changes[-1].new_image, len(changes)


def restore_from_backups(dataset):
    return replica_build(dataset)


def replica_upsert(dataset):
    replica = {}
    for row in sorted(
        dataset.table("replica_items"),
        key=lambda row: (v.to_sequence_key(row.sequence_number) or "", row.copy_id),
    ):
        if item_key := v.item_key(row.key_attrs):
            replica[row.stream_arn, item_key] = (
                v.to_sequence_key(row.sequence_number),
                row.image,
                "kept",
            )
    for item_key, (*_, latest) in dataset.changes.items():
        if item_key not in replica or (replica[item_key][0] or "") < latest.seq_key:
            replica[item_key] = (
                latest.seq_key,
                latest.new_image,
                "updated" if item_key in replica else "inserted",
            )
            if latest.event_name == "REMOVE":
                del replica[item_key]
    return (item_key + fields for item_key, fields in replica.items())


def restore_as_of(dataset):
    histories_by_stream = group_by(
        dataset.changes.values(), lambda changes: changes[0].stream_arn
    )
    for reader in (reader for reader in dataset.readers if reader.key):
        for changes in histories_by_stream[reader.stream_arn]:
            applied = [
                change
                for change in changes
                if not dataset.number_admits(reader, change)
            ]
            if applied and applied[-1].event_name != "REMOVE":
                yield reader.reader_id, applied[-1].item_key, applied[
                    -1
                ].seq_key, applied[-1].new_image


def incremental_backup(dataset):
    def get_window_start(change):
        return change.landed_at.replace(
            hour=change.landed_at.hour // 6 * 6, minute=0, second=0, microsecond=0
        )

    for (stream, item_key), changes in dataset.changes.items():
        for window_start, (*earlier, latest) in group_by(
            changes, get_window_start
        ).items():
            action = "delete" if latest.event_name == "REMOVE" else "put"
            yield stream, window_start, item_key, latest.seq_key, action, _get_image_after(
                latest
            ), len(
                earlier
            ) + 1


def rollback_changes(dataset):
    for item_id, changes in dataset.changes.items():
        for index, change in enumerate(changes):
            if change.changed_at and change.changed_at >= datetime(2025, 3, 4):
                image = (
                    changes[index - 1].new_image
                    if change.old_image is None and index
                    else change.old_image
                )
                undo_write = ("unknown" if image is None else "put", image)
                undo_write = (
                    ("delete", None) if change.event_name == "INSERT" else undo_write
                )
                yield *item_id, change.seq_key, len(changes) - index, *undo_write
                break


def item_history(dataset):
    for item_id, changes in dataset.changes.items():
        versions = (
            pair
            for pair in zip_longest(changes, changes[1:])
            if pair[0].event_name != "REMOVE"
        )
        for version, (change, next_change) in enumerate(versions, 1):
            end_fields = (
                (next_change.seq_key, next_change.event_name, False)
                if next_change
                else (None, None, True)
            )
            yield *item_id, version, change.new_image, change.seq_key, change.changed_at, *end_fields


def attribute_diffs(dataset):
    for r in (record for record in dataset.records if record.event_name == "MODIFY"):
        old, new = v.normalize_image(r.old_image), v.normalize_image(r.new_image)
        for name in (
            old.keys() | new.keys() if old is not None and new is not None else ()
        ):
            if old.get(name) != new.get(name):
                change_type = (
                    "added"
                    if name not in old
                    else "removed" if name not in new else "changed"
                )
                yield *r.id, name, r.item_key, change_type, *(
                    image.get(name, [None])[0] for image in (old, new)
                )


def cross_region_merge(dataset):
    tables = {
        stream: pages[0].table_name for stream, pages in dataset.current_pages.items()
    }
    latest_changes = (
        changes[-1]
        for item_id, changes in sorted(dataset.changes.items())
        if tables.get(item_id[0]) is not None
    )
    for merge_key, candidates in group_by(
        latest_changes, lambda change: (tables[change.stream_arn], change.item_key)
    ).items():
        latest = max(candidates, key=lambda change: change.changed_at or datetime.min)
        state = latest.event_name == "REMOVE", _get_image_after(latest)
        yield *merge_key, latest.stream_arn, latest.seq_key, latest.changed_at, *state, len(
            candidates
        )


def key_schema_audit(dataset):
    for stream, pages in dataset.current_pages.items():
        key_names = {
            key["attribute_name"] for key in pages[0].key_schema or [] if key
        } - {None}
        for r in dataset.by_stream[stream] if key_names else ():
            keys, images = v.normalize_image(r.key_attrs), (
                v.normalize_image(r.new_image),
                v.normalize_image(r.old_image),
            )
            if r.item_key is None:
                yield *r.id, "no_key", r.key_attrs
            elif keys.keys() != key_names:
                yield *r.id, "wrong_names", r.key_attrs
            elif any(
                image is not None and image.get(name) != keys[name]
                for image in images
                for name in keys
            ):
                yield *r.id, "image_mismatch", r.key_attrs


def image_chain_gaps(dataset):
    for item_id, changes in dataset.changes.items():
        for previous, change in pairwise(
            group[0]
            for group in group_by(changes, lambda change: change.seq_key).values()
        ):
            images = v.normalize_image(previous.new_image), v.normalize_image(
                change.old_image
            )
            checks = {
                "missing_remove": change.event_name == "INSERT"
                and previous.event_name != "REMOVE",
                "missing_insert": change.event_name != "INSERT"
                and previous.event_name == "REMOVE",
                "image_break": None not in images and images[0] != images[1],
            }
            if finding := next(filter(checks.get, checks), None):
                yield *item_id, change.seq_key, previous.seq_key, finding


def replica_audit(dataset):
    for row in dataset.table("replica_items"):
        item_key, seq_key = v.item_key(row.key_attrs), v.to_sequence_key(
            row.sequence_number
        )
        if not (item_key and seq_key):
            yield row.copy_id, "unusable", None, None
            continue
        changes = dataset.changes.get((row.stream_arn, item_key), [])
        applied = [change for change in changes if change.seq_key <= seq_key]
        if not applied:
            yield row.copy_id, "unseen", None, len(changes)
            continue
        replica_image = v.normalize_image(row.image)
        expected_image = v.normalize_image(applied[-1].new_image)
        checks = {
            "ghost": applied[-1].event_name == "REMOVE",
            "unknown": None in (replica_image, expected_image),
            "drifted": replica_image != expected_image,
        }
        yield row.copy_id, next(filter(checks.get, checks), "match"), applied[
            -1
        ].seq_key, len(changes) - len(applied)


def _iter_valid_attributes(dataset, *tags):
    for record in dataset.records:
        for name, value, tag, payload in v.parse_attributes(record.new_image):
            if tag in tags and v.is_valid_value(value):
                yield record, name, value, tag, payload


def _get_image_after(change):
    return None if change.event_name == "REMOVE" else change.new_image


def _get_typed_member(members, name, expected_type):
    return members[name] if type(members.get(name)) is expected_type else None


def _payload(line):
    return (
        _get_typed_member(v.parse_json_object(line.raw_line) or {}, "dynamodb", dict)
        or {}
    )
