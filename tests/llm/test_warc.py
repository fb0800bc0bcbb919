import base64
import hashlib
import io
import re
import struct
from datetime import UTC, datetime

import pytest
import zstandard

from desklens.llm import warc
from desklens.llm.seekable import CorruptBundleError, SeekableReader, SeekableWriter
from desklens.sources.parquet import TableError
from tests.llm.corpus import to_multiset, generate_text, table, add_extra_columns

PAGE_SCHEMA = "page_id long, url string, html string"
DUPLICATE_HTML = "<p>Größe 日本語</p>"
ROWS = [
    (n, f"https://example.org/{n}", f"<p>{generate_text(80, n)}</p>") for n in range(40)
]
ROWS += [(100 + n, f"https://example.org/copy/{n}", DUPLICATE_HTML) for n in range(20)]
ROWS += [
    (200, None, None),
    (201, "", ""),
    # Synthetic record injection attempt through the URL and the payload.
    (
        202,
        "https://example.org/ü a\r\nWARC-Type: x",
        "\r\n\r\nWARC/1.1\r\nWARC-Type: x\r\n\r\n",
    ),
    (203, "https://example.org/long", "long " * 600_000),
    (None, "https://example.org/no-id", DUPLICATE_HTML),
    ROWS[3],
    (4, "https://example.org/4", "another page under a used id"),
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("warc") / "an archive ü"
    pages_df = add_extra_columns(
        table(spark, ROWS, PAGE_SCHEMA), "payload", "record_id"
    )
    captured_at = datetime(2024, 5, 6, 7, 8, 9, tzinfo=UTC)
    warc.write_archive(
        pages_df,
        str(path),
        captured_at=captured_at,
        frame_bytes=3_000,
        bundle_bytes=4_000,
    )
    return path


def build_seekable_stream(*frames):
    stream = io.BytesIO()
    writer = SeekableWriter(stream, level=3)
    for frame in frames:
        writer.write_frame(frame)
    writer.finish()
    return stream.getvalue()


def test_seek_table_is_trailing_skippable_frame():
    compressed = build_seekable_stream(b"first", b"", b"third" * 1000)
    assert compressed[-9:] == struct.pack("<IBI", 3, 0x80, 0x8F92EAB1)
    assert compressed[-53:-45] == struct.pack("<II", 0x184D2A5E, 45)
    reader = SeekableReader(io.BytesIO(compressed))
    assert [reader.read_frame(n) for n in (2, 0, 1)] == [b"third" * 1000, b"first", b""]


def test_corruption_is_detected_and_other_frames_remain_readable():
    compressed = build_seekable_stream(b"first", b"second")
    # Deliberately corrupt the first frame.
    reader = SeekableReader(io.BytesIO(compressed.replace(b"first", b"fir5t")))
    assert reader.read_frame(1) == b"second"
    with pytest.raises(CorruptBundleError):
        reader.read_frame(0)
    for truncated in (compressed[:-1], compressed[:3]):
        with pytest.raises(CorruptBundleError):
            SeekableReader(io.BytesIO(truncated))


def test_pages_round_trip(spark, archive):
    escaped_urls = {ROWS[62][1]: "https://example.org/ü%20a%0D%0AWARC-Type:%20x"}
    expected = [
        (page_id, escaped_urls.get(url, url), html or "") for page_id, url, html in ROWS
    ]
    assert to_multiset(warc.read_pages(spark, str(archive))) == to_multiset(expected)


def test_duplicate_payloads_are_stored_once_under_max_page_id(spark, archive):
    records = warc.read_records(spark, str(archive)).collect()
    records_by_id = {record.record_id: record for record in records}
    assert len(records_by_id) == len(ROWS)
    revisits = [record for record in records if record.record_type == "revisit"]
    expected = [*((n, 119) for n in range(100, 119)), (None, 119), (200, 201), (3, 3)]
    assert to_multiset(
        (record.page_id, record.refers_to) for record in revisits
    ) == to_multiset(expected)
    assert {record.payload for record in revisits} == {None}
    for record in records:
        payload = records_by_id[record.refers_to_record or record.record_id].payload
        assert record.payload_bytes == len(payload)
        assert base64.b32decode(record.payload_digest) == hashlib.sha1(payload).digest()


def test_standard_zstd_reader_decompresses_bundles_to_plain_warc(archive):
    bundles = list(archive.glob("bundles/*.warc.zst"))
    record_count = 0
    assert len(bundles) > 3
    for bundle in bundles:
        open_reader = zstandard.ZstdDecompressor().stream_reader
        stream = io.BufferedReader(
            open_reader(bundle.read_bytes(), read_across_frames=True)
        )
        while version := stream.readline():
            header = b"".join(iter(stream.readline, b"\r\n"))
            assert (
                version == b"WARC/1.1\r\n"
                and b"WARC-Date: 2024-05-06T07:08:09Z" in header
            )
            stream.read(int(re.search(rb"Content-Length: (\d+)", header)[1]))
            assert stream.read(4) == b"\r\n\r\n"
            record_count += 1
    assert record_count == len(ROWS)


def test_record_lookup_reads_only_the_containing_frame(spark, tmp_path):
    warc.write_archive(
        table(spark, ROWS[:40], PAGE_SCHEMA), str(tmp_path), frame_bytes=2_000
    )
    index_df = warc.read_index(spark, str(tmp_path)).where("frame = 2 and offset > 0")
    # Deliberately corrupt each bundle's first frame and simulate a partial bundle from a failed task.
    for bundle in tmp_path.glob("bundles/*"):
        bundle.write_bytes(bytes(50) + bundle.read_bytes()[50:])
    (tmp_path / "bundles" / "abandoned.warc.zst").write_bytes(b"half")
    records = warc.read_records(spark, str(tmp_path), index_df).collect()
    assert records and to_multiset((r.record_id,) for r in records) == to_multiset(
        index_df.select("record_id")
    )
    assert all(record.payload == ROWS[record.page_id][2].encode() for record in records)
    with pytest.raises(Exception, match="frame 0"):
        warc.read_records(spark, str(tmp_path)).collect()


def test_small_payloads_are_not_deduplicated(spark, tmp_path, as_if_large):
    rows = [(n, "u", "12345" if n % 2 else "1234") for n in range(4)]
    warc.write_archive(
        table(spark, rows, PAGE_SCHEMA), str(tmp_path), min_revisit_bytes=5
    )
    records_df = warc.read_records(spark, str(tmp_path)).select("page_id", "refers_to")
    assert dict(records_df.collect()) == {0: None, 1: 3, 2: None, 3: None}


def test_empty_archive_is_readable_and_cannot_be_overwritten(spark, tmp_path):
    with pytest.raises(TableError):
        warc.read_records(spark, str(tmp_path))
    warc.write_archive(table(spark, [], PAGE_SCHEMA), str(tmp_path))
    assert warc.read_records(spark, str(tmp_path)).collect() == []
    with pytest.raises(TableError):
        warc.write_archive(table(spark, ROWS[:1], PAGE_SCHEMA), str(tmp_path))
