"""Generate a small dataset in which nearly every row is an edge case.

All data is synthetic, including the deliberately malformed text.
"""

import base64
import json
import random
import zlib
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shardwake.sources.schemas import RECORD_FIELDS, TABLE_SCHEMAS

HOT = "hot"
DEEP = "deep/a=b%20*"
TANGLED = "tangled é😀"
UNFINISHED = "unfinished"
UNDESCRIBED = "undescribed"
STREAMS = [HOT, DEEP, TANGLED, "", " hot", "Hot", UNFINISHED, UNDESCRIBED]
SHARDS = ["a", "b", "c", "d", "e", "B", "", "é", "\uffff", "😀", "a,b", "a\n"]
KINDS = ["trim-horizon", "latest", "at-sequence-number", "after-sequence-number"]
STATUSES = [
    "start",
    "read-in",
    "update-stream-description",
    "exhausted",
    "shutting-down",
    "before-start",
    "START",
]
INVALID_SEQUENCE_NUMBERS = [
    None,
    "",
    " ",
    " 12",
    "12\n",
    "-3",
    "+3",
    "1e3",
    "1.0",
    "٣",
    "1" * 41,
    "0" * 41,
    "\u00a0",
    "\t\v",
]

TEXTS = [
    "",
    " ",
    "open",
    "Open",
    "open ",
    "é",
    "e\u0301",
    "😀",
    "\uffff",
    'say "hi" ',
    '" ',
    "back\\",
    '\\"',
    "a,b",
]
TEXTS += [
    "\x00\x1f\x7f",
    "\n\t\b\f\r/",
    "\u2028",
    '{"S":"x"}',
    "[]",
    "true",
    "null",
    "5",
    "x:",
    "\\u0041",
    "a=b|c",
]
NUMBERS = [
    "0",
    "-0",
    "0.00",
    "+7",
    "-7",
    "007",
    "20",
    "20.0",
    "2E1",
    "5.",
    ".5",
    "-.50",
    "1E+3",
    "5e-7",
    "12.345",
]
NUMBERS += [
    "1.005",
    "1.10",
    "0E+999",
    "1E+100",
    "-1e-100",
    "100E-2",
    "1.5E1",
    "-12",
    "-12.5",
    "-120",
    "-0.012",
]
NUMBERS += [
    "9" * 16 + ".99",
    "1" + "0" * 16,
    "9" * 38,
    "9" * 39,
    "9" * 28 + ".5",
    "9" * 29 + ".0",
    "1." + "0" * 60,
]
INVALID_NUMBERS = [
    "",
    ".",
    "-",
    "1e",
    "1e1000",
    "NaN",
    "Infinity",
    "12,5",
    " 1",
    "1\n",
    "٣",
    "0x1F",
    "1_0",
    "1d",
]
RAW_BYTES = [
    b"",
    b"\x00",
    b"\x00\x01\xff",
    b"\x7f",
    b"\x80",
    b"\x80\x00",
    b"A",
    zlib.compress("zipped é".encode()),
]
RAW_BYTES += [
    zlib.compress(b""),
    zlib.compress(b"\xff"),
    zlib.compress(b"cut")[:-2],
    zlib.compress(b"more") + b"!",
]
BASE64_VALUES = [base64.b64encode(raw).decode() for raw in RAW_BYTES] + ["QR=="]
INVALID_BASE64_VALUES = [
    "QQ",
    "QQ=",
    "Q===",
    "====",
    "QQ==\n",
    "Q Q=",
    "-_-_",
    "QQ==QQ==",
]
INVALID_ATTRIBUTE_VALUES = [
    None,
    "bare",
    '{"S":"x"}',
    5,
    1.5,
    True,
    [],
    [{"S": "x"}],
    {},
    {"Q": "4"},
    {"": "x"},
    {" S": "x"},
]
INVALID_ATTRIBUTE_VALUES += [
    {"S": 5},
    {"S": None},
    {"S": {}},
    {"N": 5},
    {"N": 1.5},
    {"B": 1234},
    {"B": True},
    {"BOOL": "true"},
]
INVALID_ATTRIBUTE_VALUES += [
    {"BOOL": 1},
    {"SS": "[]"},
    {"SS": ["a", None]},
    {"SS": [1]},
    {"SS": [["a"]]},
    {"NS": ["1", "x"]},
]
INVALID_ATTRIBUTE_VALUES += [
    {"NS": [1]},
    {"BS": ["QQ"]},
    {"L": "[]"},
    {"L": {}},
    {"M": "{}"},
    {"M": []},
    {"Q": 1, "S": "x"},
]
ATTRIBUTE_TYPES = {
    "status": "S",
    "amount": "N",
    "version": "N",
    "active": "BOOL",
    "tags": "SS",
    "ship_to": "M",
    "lines": "L",
}
ATTRIBUTE_TYPES |= {
    "town": "S",
    "Status": "S",
    "payload": "B",
    "limits": "NS",
    "prints": "BS",
    "": "L",
    "a.b\\": "M",
}
ATTRIBUTE_TYPES |= {"😀": "S", "\uffff": "N", '" ': "S", "end": "NULL"}
KEYS = [
    {"id": {"S": "x"}},
    {"id": {"s": "x"}},
    {"id": {"S": "X"}},
    {"id": {"S": "x "}},
    {"id": {"N": "20"}},
]
KEYS += [
    {"id": {"N": "20.0"}},
    {"id": {"S": "20"}},
    {"id": {"B": "QQ=="}},
    {"id": {"S": ""}},
    {"id": {"S": 'é"\\'}},
]
KEYS += [
    {"id": {"S": "x"}, "id2": {"N": "1"}},
    {"id2": {"N": "1", "S": "y"}, "id": {"S": "x"}},
]
INVALID_KEYS = [
    {},
    {"id": {"BOOL": True}},
    {"id": {"N": "x"}},
    {"id": "x"},
    {"id": None},
    {"id": {"S": "x"}, "no": {}},
]
CORRUPTIONS = [
    lambda text: text[:-1],
    lambda text: text[: len(text) // 2],
    lambda text: text + " x",
    lambda text: text + "]",
    lambda text: text + text,
    lambda text: text + ',{"end":null}]',
    lambda text: text[:-1] + ",}",
    lambda text: text[:-1] + ',"z":{"NULL":NaN}}',
    lambda text: text[:-1] + ',"z":{"NULL":01}}',
    lambda text: text[:-1] + ',"z":{"S":"\t"}}',
    lambda text: text[:-1] + ',"z":{"S":"\\x"}}',
    lambda text: text.replace('"', "'"),
    lambda text: "\ufeff" + text,
    lambda text: "\f" + text,
    lambda text: "/**/" + text,
    lambda text: f"[{text}]",
    json.dumps,
    lambda _: "null",
    lambda _: "",
    lambda _: " \t",
]


def write_tables(data_dir, tables):
    """Write each table to Parquet from a list of dicts. Omitted tables are written empty."""
    for name, ddl in TABLE_SCHEMAS.items():
        arrow_table = pa.Table.from_pylist(
            tables.get(name, []), to_arrow_schema(StructType.fromDDL(ddl))
        )
        pq.write_table(arrow_table, f"{data_dir}/{name}.parquet")
    return str(data_dir)


class EdgeCaseGenerator(random.Random):
    """Seeded random generator of edge-case rows."""

    def tables(self):
        deliveries = self.deliveries()
        return {
            "change_records": deliveries,
            "archive_lines": [
                self.line(line_id, self.choice(deliveries)) for line_id in range(300)
            ],
            "stream_descriptions": self.with_copies(
                [page for stream in STREAMS[:-1] for page in self.polls(stream)]
            ),
            "readers": [self.reader(reader_id) for reader_id in range(-1, 70)],
            "saved_positions": self.with_copies([self.save() for _ in range(300)]),
            "reader_statuses": self.with_copies(
                [self.report(status_id) for status_id in range(300)]
            ),
            "shard_pulls": [self.pull(pull_id) for pull_id in range(50)],
            "record_pages": self.calls(),
            "replica_items": [
                self.copy(copy_id, self.choice(deliveries)) for copy_id in range(250)
            ],
            "scanned_items": [self.scanned(row_id) for row_id in range(80)],
            **self.tail_tables(),
        }

    def tail_tables(self):
        """Generate the ``tail_*`` tables. Most reader start positions have a pull, and most pulls end after one page."""
        readers = [
            self.reader(n) | {"started_at": self.time() - timedelta(hours=12)}
            for n in range(50)
        ]
        pages = [page for stream in STREAMS[:-1] for page in self.polls(stream)]
        shards = {
            (p["stream_arn"], s["shard_id"], p["observed_at"]): 0
            for p in pages
            for s in p["shards"] or []
            if s
        }
        positions = {
            (
                stream,
                shard,
                iterator_type,
                reader["sequence_number"],
                time if iterator_type == "latest" else reader["started_at"],
            ): 0
            for reader in readers
            for stream, shard, time in shards
            if (iterator_type := reader["iterator_type"]) in KINDS
            and stream == reader["stream_arn"]
            and shard is not None
        }
        names = (
            "stream_arn",
            "shard_id",
            "iterator_type",
            "initial_sequence_number",
            "opened_at",
        )
        pulls = [
            self.pull(n) | dict(zip(names, position))
            for n, position in enumerate(positions)
        ]
        for pull in pulls:
            pull["first_iterator"] = self.mostly(
                f"last{self.randint(0, 39)}", pull["first_iterator"], "waits"
            )
        calls = self.calls()
        calls += [
            calls[n]
            | {"call_id": ~n, "shard_iterator": f"last{n}", "next_iterator": None}
            for n in range(40)
        ]
        pages = self.with_copies(pages)
        return {
            "tail_readers": readers,
            "tail_polls": pages,
            "tail_pulls": pulls,
            "tail_pages": calls,
        }

    def mostly(self, default, *alternatives, share=0.85):
        return default if self.random() < share else self.choice(alternatives or [None])

    def some(self, options, max_size=4):
        return self.choices(options, k=self.randint(0, max(max_size, 0)))

    def with_copies(self, rows):
        rows = rows + self.choices(rows, k=len(rows) // 8)
        self.shuffle(rows)
        return rows

    def time(self):
        return datetime(2025, 3, 3) + timedelta(
            minutes=20 * self.randint(0, 110), microseconds=self.mostly(0, 1, -1)
        )

    def number(self, offset=None):
        """Generate a sequence number. Valid values roll over from 39 digits to the maximum of 40 at mid-range."""
        valid = str(10**39 - 150 + (self.randint(0, 300) if offset is None else offset))
        variant = self.mostly(valid, valid.zfill(40), valid.zfill(40), "0", "9" * 40)
        return self.mostly(variant, *INVALID_SEQUENCE_NUMBERS, share=0.9)

    def value(self, tag, depth):
        if self.random() < 0.03:
            return self.choice(INVALID_ATTRIBUTE_VALUES)
        tag = self.mostly(tag, *ATTRIBUTE_TYPES.values())
        scalars = {
            "S": TEXTS,
            "N": NUMBERS,
            "B": BASE64_VALUES,
            "BOOL": [True, False],
            "NULL": [True, False, None, [{}]],
        }
        if tag in scalars:
            payload = self.mostly(
                self.choice(scalars[tag]),
                *INVALID_NUMBERS,
                *INVALID_BASE64_VALUES,
                share=0.97,
            )
        elif tag == "L":
            payload = [
                self.value(element_tag, depth + 1)
                for element_tag in self.some(list(ATTRIBUTE_TYPES.values()), 3 - depth)
            ]
        elif tag == "M":
            payload = self.item(depth + 1, ["town"] * (depth == 0))
        else:
            payload = self.some(scalars[tag[0]], 6)
        value = {self.mostly(tag, tag.lower(), tag.title()): payload}
        return value | self.mostly({}, {"A": 1}, {"ns": "x"}, share=0.95)

    def item(self, depth=0, names=()):
        names = [*names, *self.some(list(ATTRIBUTE_TYPES), 3 - depth if depth else 5)]
        return {name: self.value(ATTRIBUTE_TYPES[name], depth) for name in names}

    def text(self, document, intact=0.9):
        separators = self.mostly((",", ":"), (", ", ": "), (" ,\n", "\t:\r"))
        text = self.mostly("{}", " {} ", "\n{}\r\n").format(
            json.dumps(
                document, separators=separators, ensure_ascii=self.random() < 0.3
            )
        )
        return self.mostly(
            text, None, *(corrupt(text) for corrupt in CORRUPTIONS), share=intact
        )

    def record(self, keys=None):
        keys = keys or self.mostly(self.choice(KEYS), *INVALID_KEYS, share=0.92)
        simple_attrs = {
            "amount": {"N": self.choice(["20", "2E1", "7"])},
            "prints": {"BS": self.some(["QQ==", "QR=="], 2)},
        }
        nested_value = {"S": "top"}
        for _ in range(60):
            nested_value = self.choice(
                [{"L": [nested_value]}, {"M": {"up": nested_value}}]
            )

        def make_image():
            attrs = self.mostly(
                self.item(names=["status", "amount"]),
                *[simple_attrs] * 12,
                {"tower": nested_value},
                share=0.6,
            )
            return self.mostly(
                self.text({**self.mostly(keys, {}, *KEYS), **attrs}), None, None, "{}"
            )

        return {
            **{
                name: self.mostly(self.choice(TEXTS))
                for name, data_type in RECORD_FIELDS.items()
                if data_type == "string"
            },
            "sequence_number": self.number(),
            "event_name": self.mostly(
                self.choice(["INSERT", "MODIFY", "MODIFY", "REMOVE"]),
                None,
                "modify",
                "EXPIRE",
            ),
            "key_attrs": self.text(keys, intact=0.95),
            "new_image": make_image(),
            "old_image": make_image(),
            "size_bytes": self.mostly(self.randint(0, 999), None, -5, 2**53 + 1),
        }

    def deliveries(self):
        """Generate skewed deliveries: about a third target one hot key and a tenth duplicate a single delivery."""
        rows = []
        for delivery_id in range(-5, 1100):
            is_hot = delivery_id % 3 == 0
            changed_at = self.time().replace(microsecond=0)
            stream = HOT if is_hot else self.choice(STREAMS)
            delay = self.choice(
                [0, 1_500, 600_000_000, 600_000_001, -1_500, 6 * 3_600_000_000]
            )
            rows.append(
                {
                    **self.record(KEYS[0] if is_hot else None),
                    "delivery_id": delivery_id,
                    "stream_arn": stream,
                    "shard_id": self.mostly("a", "b") if is_hot else self.shard(stream),
                    "changed_at": self.mostly(changed_at, share=0.95),
                    "landed_at": changed_at + timedelta(microseconds=delay),
                }
            )
        return self.with_copies(
            rows
            + [rows[5] | {"sequence_number": str(10**39), "delivery_id": 5000}] * 120
        )

    def shard(self, stream):
        return f"s{self.randint(0, 135)}" if stream == DEEP else self.choice(SHARDS)

    def entry(self, name, parent):
        start = self.randint(0, 250)
        end = self.mostly(
            self.number(start + self.randint(-10, 150)), None, "", " \t", share=0.75
        )
        return {
            "shard_id": name,
            "parent_shard_id": parent,
            "starting_sequence_number": self.number(start),
            "ending_sequence_number": end,
        }

    def listing(self, stream):
        if stream == DEEP:
            entries = [self.entry(f"s{n}", f"s{n - 1}") for n in range(130)]
        else:
            entries = [
                self.entry(
                    name,
                    self.choice(
                        SHARDS if stream == TANGLED else [*SHARDS[:index], None, "gone"]
                    ),
                )
                for index, name in enumerate(SHARDS)
                for _ in range(self.choice([0, 1, 1, 1, 2]))
            ]
        entries += [None, self.entry(None, "a")]
        self.shuffle(entries)
        return entries

    def polls(self, stream):
        hash_key = {"attribute_name": "id", "key_type": "HASH"}
        key_entries = [
            None,
            *(
                {"attribute_name": n, "key_type": t}
                for n in ("id2", None)
                for t in ("RANGE", "hash")
            ),
        ]
        for poll_index, observed_at in enumerate(
            sorted({self.time() for _ in range(5)})
        ):
            entries = (
                self.listing(stream)
                if poll_index
                else self.mostly([], self.listing(stream))
            )
            n_pages = self.randint(1, 3)
            is_complete = stream != UNFINISHED and (
                poll_index == 2 or self.random() < 0.6
            )
            for page in range(n_pages):
                yield {
                    "stream_arn": stream,
                    "observed_at": observed_at,
                    "page_no": page * 2 + poll_index % 2,
                    "stream_label": self.choice(TEXTS),
                    "stream_status": self.mostly("ENABLED"),
                    "created_at": self.mostly(self.time()),
                    "table_name": self.mostly("orders", None, "", "other"),
                    "key_schema": self.mostly([*self.some(key_entries, 1), hash_key]),
                    "shards": entries[page::n_pages] or self.choice([None, []]),
                    "last_evaluated_shard_id": (
                        None
                        if is_complete and page == n_pages - 1
                        else self.choice(["a", ""])
                    ),
                }

    def reader(self, reader_id):
        return {
            "reader_id": reader_id,
            "stream_arn": self.mostly(
                self.choice([HOT, HOT, *STREAMS]), None, "unknown"
            ),
            "iterator_type": self.mostly(self.choice(KINDS), None, "LATEST", "latest "),
            "sequence_number": self.number(),
            "started_at": self.time(),
            "record_batch_size": self.mostly(None, 0, 7),
            "timeout_ms": self.mostly(None, -1, 500),
        }

    def save(self):
        checkpoint_key = {
            "reader_id": self.randint(0, 75),
            "shard_id": self.choice(SHARDS),
        }
        return {
            **checkpoint_key,
            "sequence_number": self.mostly(self.number(), "9" * 40),
            "saved_at": self.time(),
        }

    def report(self, status_id):
        return {
            "status_id": status_id,
            "reader_id": self.mostly(self.randint(0, 75), 3, share=0.67),
            "reported_at": self.time(),
            "status": self.choice(STATUSES),
            "error_text": self.choice([None, None, "timeout", "Timeout", ""]),
            "sequence_number": self.mostly(self.number(), share=0.6),
            "pending_shard_ids": self.mostly(self.some([*SHARDS, None])),
            "processed_shard_ids": self.mostly(self.some([*SHARDS, None])),
            "idle_refreshes": self.mostly(self.randint(0, 3)),
        }

    def pull(self, pull_id):
        stream = self.choice(STREAMS)
        return {
            "pull_id": pull_id,
            "stream_arn": stream,
            "shard_id": self.shard(stream),
            "iterator_type": KINDS[0],
            "first_iterator": (
                self.mostly(f"it{self.randint(0, 90)}", None, "")
                if pull_id
                else "long0"
            ),
            "opened_at": self.time(),
        }

    def calls(self):
        """Generate short iterator chains that merge, terminate or cycle, plus a 70-page chain that ends in a cycle."""
        links = [
            (f"long{n}", f"long{n + 1 if n < 69 else 30}", None) for n in range(70)
        ]
        for _ in range(150):
            index = self.randint(0, 90)
            next_iterator = self.mostly(
                f"it{index + self.randint(-1, 3)}", None, None, ""
            )
            links.append(
                (
                    f"it{index}",
                    next_iterator,
                    self.mostly(None, "rate exceeded", "", share=0.75),
                )
            )
        return [
            {
                "call_id": call_id,
                "shard_iterator": iterator,
                "next_iterator": next_iterator,
                "error_text": error,
                "fetched_at": self.time(),
                "records": self.mostly(
                    [
                        self.mostly(self.record(), None, {})
                        for _ in range(self.randint(0, 2))
                    ]
                ),
            }
            for call_id, (iterator, next_iterator, error) in enumerate(links)
        ]

    def line(self, line_id, delivery):
        invalid_values = [
            None,
            5,
            -1,
            1.0,
            1e3,
            True,
            "7",
            "n/a",
            '{"id":{"S":"x"}}',
            [],
            {},
            2**63,
            10**12,
            -(10**11),
        ]

        def corrupt_fields(fields):
            return {
                name: self.mostly(value, *invalid_values)
                for name, value in fields.items()
                if self.random() < 0.93
            }

        payload = {
            "ApproximateCreationDateTime": self.choice(
                [1740960000, 1741487400, 0, 253402300799, -62135596800]
            ),
            "Keys": self.choice(KEYS),
            "NewImage": self.item(),
            "OldImage": self.item(),
            "SequenceNumber": self.choice([delivery["sequence_number"], self.number()]),
            "sequencenumber": "1",
            "SizeBytes": self.choice([0, 99, 2**63 - 1]),
            "StreamViewType": self.choice(TEXTS),
        }
        names = (
            "eventID",
            "eventName",
            "eventVersion",
            "eventSource",
            "awsRegion",
            "EVENTID",
        )
        envelope = corrupt_fields(
            {
                **{name: self.choice(TEXTS) for name in names},
                "dynamodb": corrupt_fields(payload),
            }
        )
        return {
            **delivery,
            "line_id": line_id,
            "raw_line": self.text(envelope, intact=0.8),
        }

    def copy(self, copy_id, delivery):
        seq_num = self.choice([delivery["sequence_number"], self.number()])
        return {
            **delivery,
            "copy_id": copy_id,
            "image": delivery["new_image"],
            "sequence_number": seq_num,
        }

    def scanned(self, row_id):
        def make_attribute():
            options = {
                "s": TEXTS,
                "n": NUMBERS,
                "null_flag": [True, False],
                "bool_flag": [True, False],
                "b": RAW_BYTES,
            }
            options |= {"m": ["{}"], "l": ["[]", ""], "ss": [self.some([*TEXTS, None])]}
            options |= {
                "ns": [self.some([*NUMBERS, None])],
                "bs": [self.some([*RAW_BYTES, None])],
            }
            value_fields = {
                name: self.choice(options[name]) for name in self.some(list(options), 3)
            }
            return {"attr_name": self.mostly(self.choice(TEXTS)), **value_fields}

        attrs = self.mostly(
            [self.mostly(make_attribute()) for _ in range(self.randint(0, 5))]
        )
        return {"scan_row_id": row_id, "table_name": "orders", "attrs": attrs}
