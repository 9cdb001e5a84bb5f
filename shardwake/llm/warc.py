"""Write pages to WARC archives with payload deduplication, and read archives back.

Tasks stream whole files through PyArrow's file systems (a shared mount, HDFS, S3 or GCS), one record at a time.
"""

from __future__ import annotations

import hashlib
import io
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shardwake.llm.arrays import BATCH_BYTES, limit_arrow_batch_size
from shardwake.llm.corpus import text_or_empty
from shardwake.llm.warc_format import (
    CorruptRecordError,
    Record,
    parse_digest,
    compress_record,
    labelled_digest,
    read_records,
)
from shardwake.session import prepare_lookup, materialize
from shardwake.sinks.files import escape_glob, qualify_path

MANIFEST_SCHEMA = "archive string, n_records long, n_bytes long"
RECORDS_SCHEMA = (
    "archive string, offset long, length long, record_type string, record_id string, refers_to_id string, "
    "page_id long, url string, captured_at string, payload_bytes long, payload_digest string, payload binary, "
    "fault string"
)

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEADERS = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_INVALID_HEADER_CHARS = re.compile(r"[\x00-\x20\x7f]")


def write_warc(
    pages: DataFrame,
    destination: str,
    min_revisit_bytes: int = 1000,
    archive_bytes: int = 256 << 20,
    captured_at: datetime | None = None,
    compression_level: int = 6,
) -> DataFrame:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) to a new directory; return the manifest.

    The payload is the UTF-8 encoded HTML, or empty if null. Identical payloads of at least ``min_revisit_bytes`` are
    deduplicated: the page with the largest id is written as a ``response`` and the rest as ``revisit`` records that
    refer to it. Null ids sort lowest. Duplicate rows produce duplicate records. A null or empty URL is written as
    ``about:blank``, and spaces and control characters in URLs are percent-encoded. Other columns are ignored, and
    empty input produces no archives.

    An archive is closed once it reaches ``archive_bytes``. The manifest, stored in ``<destination>/manifest``, lists
    the archives from committed task attempts. Always read via the manifest, as a lost executor may leave orphan files.
    """
    spark = pages.sparkSession
    limit_arrow_batch_size(spark)
    output_dir = qualify_path(spark, destination)
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members = (
            _build_gzip_member(page, warc_date, compression_level)
            for batch in batches
            for page in batch.to_pylist()
        )
        for first_member in members:
            archive = f"{output_dir}/{uuid.uuid4().hex}.warc.gz"
            yield pa.RecordBatch.from_pylist(
                [_write_archive(archive, chain([first_member], members), archive_bytes)]
            )

    _assign_record_ids(pages, min_revisit_bytes, output_dir).mapInArrow(
        write_partition, MANIFEST_SCHEMA
    ).write.parquet(f"{output_dir}/manifest")
    return read_manifest(spark, output_dir)


def read_manifest(spark: SparkSession, destination: str) -> DataFrame:
    """Read the manifest of the archives that ``write_warc`` wrote to ``destination``."""
    return spark.read.schema(MANIFEST_SCHEMA).parquet(
        escape_glob(f"{destination}/manifest")
    )


def find_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recursively list ``.warc.gz`` files in an ``archive`` column. Intended for directories without a manifest."""
    files = spark.read.load(
        input_dir, "binaryFile", recursiveFileLookup=True, pathGlobFilter="*.warc.gz"
    )
    return files.select(F.col("path").alias("archive"))


def read_warc(
    archives: DataFrame, with_payloads: bool = True, strict: bool = True
) -> DataFrame:
    """Read the files in the ``archive`` column into one ``RECORDS_SCHEMA`` row per record, skipping null paths.

    Lengths, gzip checksums, and block and payload digests are verified. In ``strict`` mode a corrupt record fails the
    job. Otherwise it produces a row with only its location and ``fault``, and reading continues. ``payload_digest`` is
    the hex SHA-1. Revisit records have no payload or payload size until ``resolve_revisits`` is applied.
    """
    schema = StructType.fromDDL(RECORDS_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for archive in (
            location for batch in batches for location in batch["archive"].to_pylist()
        ):
            file_system, path = _resolve_file_system(archive)
            with file_system.open_input_file(path) as file:
                for record in read_records(io.BufferedReader(file, BATCH_BYTES)):
                    if record.fault and strict:
                        raise CorruptRecordError(
                            f"{archive} at byte {record.offset}: {record.fault}"
                        )
                    rows.append(_record_to_row(archive, record, with_payloads))
                    buffered_bytes += len(record.payload) + 512
                    if buffered_bytes >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    archive_paths = archives.select("archive").dropna()
    return archive_paths.repartition(max(archive_paths.count(), 1)).mapInArrow(
        read_partition, schema
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Populate each revisit record's ``payload`` and ``payload_bytes`` from the response it refers to.

    Also adds ``refers_to``, the ``page_id`` of that response. All three are null if the response is not in ``records``.
    """
    records = materialize(records)
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    revisits = records.where(is_revisit).drop("payload", "payload_bytes")
    responses = (
        records.where(~is_revisit)
        .select("record_id", "page_id", "payload", "payload_bytes")
        .withColumnsRenamed({"record_id": "refers_to_id", "page_id": "refers_to"})
        .join(
            prepare_lookup(revisits.select("refers_to_id").distinct()),
            "refers_to_id",
            "left_semi",
        )
        .dropDuplicates(["refers_to_id"])
    )
    resolved = revisits.join(prepare_lookup(responses), "refers_to_id", "left")
    return records.where(~is_revisit).unionByName(resolved, allowMissingColumns=True)


def _assign_record_ids(
    pages: DataFrame, min_revisit_bytes: int, output_dir: str
) -> DataFrame:
    """Assign each page a ``record`` id and, for revisits, the id of the referenced ``response``.

    Duplicate payloads are detected by digest. The join key for pages is their own record id, so heavily duplicated
    payloads do not skew the join.
    """
    url, payload = (text_or_empty(name).cast("binary") for name in ("url", "html"))
    hashed_pages = (
        pages.select(
            F.col("page_id").cast("long"), url.alias("url"), payload.alias("payload")
        )
        .withColumn("content", F.unhex(F.sha2("payload", 256)))
        .withColumn(
            "record",
            F.md5(F.concat_ws(" ", F.lit(output_dir), "page_id", F.hex("content"))),
        )
    )
    dedup_candidates = materialize(
        hashed_pages.where(F.length("payload") >= min_revisit_bytes).select(
            "content", "page_id", "record"
        )
    )
    responses = (
        dedup_candidates.groupBy("content")
        .agg(
            F.max(F.struct("page_id", "record"))["record"].alias("response"),
            F.count("*").alias("copies"),
        )
        .where(F.col("copies") > 1)
    )
    revisits = dedup_candidates.join(prepare_lookup(responses), "content").where(
        F.col("record") != F.col("response")
    )
    return hashed_pages.join(
        prepare_lookup(revisits.select("record", "response").distinct()),
        "record",
        "left",
    ).drop("content")


def _build_gzip_member(page: dict, warc_date: str, compression_level: int) -> bytes:
    is_revisit = page["response"] is not None
    url = _INVALID_HEADER_CHARS.sub(
        lambda match: quote(match[0]), page["url"].decode(errors="replace")
    )
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _format_record_id(page["record"]),
        "WARC-Date": warc_date,
        "WARC-Target-URI": url or "about:blank",
        "WARC-Payload-Digest": labelled_digest(page["payload"]),
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if is_revisit:
        headers |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": _format_record_id(page["response"]),
        }
    return compress_record(
        headers,
        _HTTP_HEADERS % len(page["payload"]) + (b"" if is_revisit else page["payload"]),
        compression_level,
    )


def _format_record_id(md5: str) -> str:
    return f"<{uuid.UUID(md5, version=3).urn}>"


def _write_archive(archive: str, members: Iterator[bytes], archive_bytes: int) -> dict:
    """Write gzip members until the archive reaches ``archive_bytes`` or none remain; return its manifest row."""
    file_system, path = _resolve_file_system(archive)
    file_system.create_dir(path.rpartition("/")[0])
    n_records = n_bytes = 0
    with file_system.open_output_stream(
        path, compression=None, buffer_size=1 << 20
    ) as file:
        while n_bytes < archive_bytes and (member := next(members, None)):
            n_records, n_bytes = n_records + 1, n_bytes + file.write(member)
    return {"archive": archive, "n_records": n_records, "n_bytes": n_bytes}


def _record_to_row(archive: str, record: Record, with_payload: bool) -> dict:
    row = {
        "archive": archive,
        "offset": record.offset,
        "length": record.length,
        "fault": record.fault,
    }
    if record.fault:
        return row
    get_header = record.headers.get
    row |= {
        "record_type": get_header("warc-type"),
        "record_id": get_header("warc-record-id"),
        "refers_to_id": get_header("warc-refers-to"),
        "page_id": (
            int(get_header("page-id"))
            if re.fullmatch("-?[0-9]+", get_header("page-id", ""))
            else None
        ),
        "url": get_header("warc-target-uri"),
        "captured_at": get_header("warc-date"),
    }
    if row["record_type"] == "revisit":
        digest_header = get_header("warc-payload-digest", "")
        return row | {
            "payload_digest": (
                parse_digest(digest_header)[1]
                if digest_header.lower().startswith("sha1:")
                else None
            )
        }
    return row | {
        "payload_bytes": len(record.payload),
        "payload_digest": hashlib.sha1(record.payload).hexdigest(),
        "payload": record.payload if with_payload else None,
    }


def _resolve_file_system(location: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a Hadoop-style location (not percent-encoded) to a PyArrow file system and path."""
    if location.startswith(("file:", "/")):
        return pyarrow.fs.LocalFileSystem(), re.sub("^file:(//)?", "", location)
    return pyarrow.fs.FileSystem.from_uri(
        quote(re.sub("^s3[an]:", "s3:", location), safe=":/@")
    )
