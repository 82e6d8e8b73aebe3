"""Test WARC archive round trips, file format, random access and failure handling."""

from __future__ import annotations

import base64
import hashlib
import struct
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
import zstandard
from pyspark import TaskContext

from duelrank.llm.warc import (
    fetch_records,
    read_archive,
    records,
    with_payloads,
    writing,
)
from duelrank.llm.warc.reading import read_index
from duelrank.llm.warc.seekable import CorruptArchiveError, SeekableReader
from duelrank.session import create_inline_table
from tests.llm.samples import to_multiset, random_text

PAGES = [
    *(
        (n, f"https://example.org/{n}", f"<p>{random_text(n % 20, 50)}</p>")
        for n in range(60)
    ),
    (
        100,
        "https://example.org/ä b\r\nWARC-Type: made-up",
        "\r\n\r\nWARC/1.1\r\n\r\n中文",
    ),
    (101, None, None),
    (102, "", ""),
    (103, "https://example.org/long", random_text(1, 100_000)),
    (104, "https://example.org/twice", "twice"),
    (104, "https://example.org/twice", "twice"),
    (None, "https://example.org/a", "twice"),
    (None, "https://example.org/b", "alone"),
]


def write(spark, rows, output_dir, **options):
    pages_df = create_inline_table(
        spark, rows, "page_id bigint, url string, html string"
    )
    writing.write_archive(
        pages_df.selectExpr("*", "1 AS key", "2 AS payload"), output_dir, **options
    )


@pytest.mark.parametrize("least", [0, 6])
def test_round_trip_preserves_pages(spark, out, as_if_large, least):
    write(
        spark, PAGES, out, min_revisit_bytes=least, frame_bytes=2000, bundle_bytes=3000
    )
    expected = Counter()
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        matching_ids = [
            n
            for n, _, other_html in PAGES
            if (other_html or "") == (html or "") and n is not None
        ]
        canonical_id = (
            min(matching_ids) if matching_ids and len(payload) >= least else page_id
        )
        type_and_ref = (
            ("response", None) if canonical_id == page_id else ("revisit", canonical_id)
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected[page_id, len(payload), digest, *type_and_ref, payload] += 1
    archive_df = read_archive(spark, out)
    columns = (
        "page_id payload_bytes payload_digest record_type refers_to payload".split()
    )
    assert to_multiset(with_payloads(archive_df, out), *columns) == expected
    assert archive_df.filter(
        "record_type = 'revisit' AND payload IS NOT NULL"
    ).isEmpty()
    assert dict(
        to_multiset(archive_df.filter("page_id IN (100, 101)"), "page_id", "url").keys()
    ) == {
        100: "https://example.org/%C3%A4%20b%0D%0AWARC-Type:%20made-up",
        101: "about:blank",
    }


def test_bundles_follow_zstd_seekable_format(spark, out):
    write(spark, PAGES, out, frame_bytes=2000)
    index = read_index(spark, out).collect()
    for bundle in Path(out, "bundles").iterdir():
        data = bundle.read_bytes()
        num_frames, flags, magic = struct.unpack("<IBI", data[-9:])
        table_offset = len(data) - 9 - 8 * num_frames
        assert (flags, magic) == (0, 0x8F92EAB1)
        assert struct.unpack("<II", data[table_offset - 8 : table_offset]) == (
            0x184D2A5E,
            len(data) - table_offset,
        )
        frames, start = [], 0
        for compressed_size, decompressed_size in struct.iter_unpack(
            "<II", data[table_offset:-9]
        ):
            frames.append(zstandard.decompress(data[start : start + compressed_size]))
            start += compressed_size
            assert len(frames[-1]) == decompressed_size
        with zstandard.open(bundle) as stream:
            assert stream.read() == b"".join(frames)
        for entry in (entry for entry in index if entry.bundle == bundle.name):
            record = frames[entry.frame][entry.offset : entry.offset + entry.length]
            assert record.startswith(b"WARC/1.1\r\n") and record.endswith(b"\r\n\r\n")
            assert f"WARC-Record-ID: {entry.record_id}\r\n".encode() in record


def test_fetch_records_reads_only_required_frames(spark, out):
    write(spark, PAGES[:60], out, frame_bytes=1)
    requested_df = read_index(spark, out).filter("frame = 2")
    # Deliberately corrupt the first frame of each bundle.
    for bundle in Path(out, "bundles").iterdir():
        bundle.write_bytes(b"made-up damage" + bundle.read_bytes()[14:])
    assert (
        to_multiset(fetch_records(requested_df, out), "page_id")
        == to_multiset(requested_df, "page_id")
        != Counter()
    )
    with pytest.raises(Exception, match="frame 0 is damaged"):
        read_archive(spark, out).collect()


def test_detects_corruption():
    _, record = records.serialize(1, None, b"payload", None, "2024-01-01T00:00:00Z")
    with pytest.raises(CorruptArchiveError, match="has changed"):
        records.parse_record(record.replace(b"\npayload", b"\npAyload"), 0)
    with pytest.raises(CorruptArchiveError, match="seek table"):
        SeekableReader(pa.BufferReader(b"cut"))


def test_task_retry_does_not_duplicate_records(spark, out, monkeypatch):
    def fail_once(page_id, **kwargs):
        if page_id == 30 and TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("a made-up failure")
        return original_serialize(page_id, **kwargs)

    original_serialize = records.serialize
    monkeypatch.setattr(writing, "serialize", fail_once)
    write(spark, PAGES[:60], out, frame_bytes=1, bundle_bytes=1000)
    assert to_multiset(read_archive(spark, out), "page_id") == Counter(
        (n,) for n in range(60)
    )


def test_empty_archive_is_readable_and_cannot_be_overwritten(spark, out):
    write(spark, [], out)
    assert read_archive(spark, out).collect() == []
    with pytest.raises(Exception, match="already exists"):
        write(spark, PAGES, out)
