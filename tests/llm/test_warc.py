"""Tests for reading and writing WARC files. All pages and corrupt archives defined here are synthetic."""

import gzip
import hashlib
import io
import random
from collections import Counter

import pytest
from pyspark.errors import AnalysisException, PythonException

from shardwake.llm import (
    find_archives,
    read_manifest,
    read_warc,
    resolve_revisits,
    write_warc,
)
from shardwake.llm.warc_format import compress_record, labelled_digest, read_records
from tests.llm import support
from tests.llm.support import random_text, collect_multiset
from tests.support.rows import create_df

RECORD_LIKE_CONTENT = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00"


def pages(spark, rows):
    row_dicts = (dict(zip(("page_id", "url", "html"), row)) for row in rows)
    return create_df(spark, "page_id long, url string, html string", row_dicts)


def member(block, **headers):
    return compress_record({"WARC-Type": "resource", **headers}, block, 6)


def make_modified_member(old, new):
    return gzip.compress(gzip.decompress(member(b"content")).replace(old, new))


def test_pages_round_trip_and_revisit_records_refer_to_max_page_id(
    strained_session, tmp_path
):
    spark = strained_session()
    large_html = "é" * 500
    small_html = "x" * 999
    long_html = random_text(1, 400_000)
    cases = [
        (1, large_html, "revisit", 9),
        (9, large_html, "response", None),
        (9, large_html, "response", None),
        (None, large_html, "revisit", 9),
        (-4, large_html, "revisit", 9),
        (-4, large_html, "revisit", 9),
        (2, small_html, "response", None),
        (3, small_html, "response", None),
        (4, None, "response", None),
        (5, "", "response", None),
        (6, RECORD_LIKE_CONTENT, "response", None),
        (1, long_html, "response", None),
    ]
    pages_df = pages(
        spark,
        [(page_id, "https://example.org/", html) for page_id, html, _, _ in cases],
    )
    manifest = write_warc(
        support.with_conflicting_columns(pages_df), f"{tmp_path}/with space [1]%20"
    )
    records = resolve_revisits(read_warc(manifest))
    payloads = [(html or "").encode() for _, html, _, _ in cases]
    actual = collect_multiset(
        records,
        "page_id",
        "record_type",
        "refers_to",
        "payload",
        "payload_bytes",
        "payload_digest",
    )
    assert actual == Counter(
        (
            page_id,
            record_type,
            refers_to,
            payload,
            len(payload),
            hashlib.sha1(payload).hexdigest(),
        )
        for (page_id, _, record_type, refers_to), payload in zip(cases, payloads)
    )


def test_archives_are_plain_gzip_with_one_member_per_record(spark, tmp_path):
    urls = [
        None,
        "https://example.org/a b\r\nWARC-Type: revisit",
        "https://example.org/é",
    ]
    pages_df = pages(
        spark, [(n, url, random_text(n, 50)) for n, url in enumerate(urls)]
    ).coalesce(1)
    manifest = write_warc(pages_df, str(tmp_path), archive_bytes=700)
    assert sorted(collect_multiset(manifest, "n_records")) == [(1,), (2,)]
    records = read_warc(manifest).orderBy("page_id").collect()
    encoded_url = "https://example.org/a%20b%0D%0AWARC-Type:%20revisit"
    assert [row.url for row in records] == ["about:blank", encoded_url, urls[2]]
    for row in records:
        compressed = (tmp_path / row.archive.rpartition("/")[2]).read_bytes()[
            row.offset : row.offset + row.length
        ]
        record = gzip.decompress(compressed)
        assert record.startswith(
            b"WARC/1.1\r\nWARC-Type: response\r\n"
        ) and record.endswith(row.payload + b"\r\n\r\n")


def test_manifest_excludes_orphan_files_and_overwrite_is_rejected(spark, tmp_path):
    pages_df = pages(spark, [(1, "x://y", "one")])
    write_warc(pages_df, str(tmp_path))
    (tmp_path / "lost.warc.gz").write_bytes(member(b"whole") + member(b"cut off")[:-9])
    assert list(
        collect_multiset(read_warc(read_manifest(spark, str(tmp_path))), "payload")
    ) == [(b"one",)]

    all_archives = find_archives(spark, str(tmp_path))
    assert collect_multiset(
        read_warc(all_archives, strict=False), "payload", "fault"
    ) == Counter(
        [
            (b"one", None),
            (b"whole", None),
            (None, "the archive ends inside a gzip member"),
        ]
    )
    with pytest.raises(PythonException, match="lost.warc.gz at byte"):
        read_warc(all_archives).collect()
    with pytest.raises(AnalysisException, match="already exists"):
        write_warc(pages_df, str(tmp_path))


@pytest.mark.parametrize(
    ("damaged", "fault"),
    [
        (make_modified_member(b"content", b"CONTENT"), "block does not match"),
        (
            member(b"content", **{"WARC-Payload-Digest": labelled_digest(b"other")}),
            "payload does not match",
        ),
        (make_modified_member(b"sha1:", b"unheard-of:"), "unreadable digest"),
        (make_modified_member(b"Length: 7", b"Length: 6"), "does not end where"),
        (
            make_modified_member(b"Length: 7", b"Length: 99999999999999"),
            "does not end where",
        ),
        (make_modified_member(b"Length: 7", b"Length: -7"), "no valid Content-Length"),
        (gzip.compress(b"no record"), "no WARC version"),
        (member(b"content")[:-8] + bytes(8), "incorrect data check"),
        (bytes(40_000), "incorrect header check"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_reader_reports_corrupt_record_and_continues(damaged, fault):
    first, corrupt, last = read_records(
        io.BytesIO(member(b"first") + damaged + member(b"last"))
    )
    assert (first.payload, last.payload) == (b"first", b"last")
    assert fault in corrupt.fault and (corrupt.offset, corrupt.length) == (
        first.length,
        len(damaged),
    )


def test_reads_third_party_records_without_reading_ahead():
    block = random.Random(1).randbytes(100_000)
    header = f"WARC/1.0\r\nwarc-type: metadata\r\nNote: one\r\n\ttwo\r\ncontent-length:{len(block)}\r\n"
    header += (
        f"WARC-Block-Digest: SHA256:{hashlib.sha256(block).hexdigest().upper()}\r\n\r\n"
    )
    archive = io.BytesIO(gzip.compress(header.encode() + block + b"\r\n\r\n") * 5)
    record = next(read_records(archive))
    assert (record.fault, record.headers["note"], record.payload) == (
        None,
        "one two",
        block,
    )
    assert archive.tell() == record.length


def test_empty_input_writes_no_archives(spark, tmp_path):
    manifest = write_warc(pages(spark, []), str(tmp_path))
    assert manifest.isEmpty() and resolve_revisits(read_warc(manifest)).isEmpty()


def test_query_matches_reference_sql(spark, sample_dir):
    support.assert_matches_sql(spark, "warc_round_trip", sample_dir)
