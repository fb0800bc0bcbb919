"""Web archives stored as seekable Zstandard bundles of WARC records.

An archive is a directory with two parts. ``bundles`` holds ``.warc.zst`` files: complete records
grouped into independently compressed frames, followed by a seek table. ``index`` is a Parquet table
that maps each record id to its bundle, frame and offset within that frame. Fetching a record
therefore requires decompressing only one frame.

Each task attempt writes bundles under unique names, and the index that Spark commits determines
which belong to the archive. Orphaned files from failed attempts are never read. Bundles are opened
with PyArrow, so the directory must be on a filesystem that both Spark and PyArrow can access.
"""

import posixpath
import re
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    length,
    lit,
    make_valid_utf8,
    regexp_replace,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from desklens import settings
from desklens.llm.rows import ROW_KEY_COLUMNS, column, pack_with_row_key, text_column
from desklens.llm.seekable import SeekableReader, SeekableWriter
from desklens.llm.text import iter_chunks, limit_arrow_batch_size
from desklens.llm.warc_records import RESPONSE, decode_record, encode_record
from desklens.operators.joins import lookup_join
from desklens.sources import files
from desklens.sources.parquet import TableError, read_table, write_table
from desklens.sources.sized import materialize

_INDEX_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "bundle": pa.string(),
        "frame": pa.int32(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "refers_to": pa.int64(),
        "refers_to_record": pa.string(),
        "payload": pa.binary(),
    }
)
_ROW_BATCH_SIZE = 256
_FRAMES_PER_RUN = 8


def write_archive(
    pages: DataFrame,
    path: str,
    *,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    frame_bytes: int = 256 << 10,
    bundle_bytes: int = 1 << 30,
    level: int = 3,
    id_column: str = "page_id",
    url: str = "url",
    html: str = "html",
) -> None:
    """Write one record per row to a new archive; an existing archive is never overwritten.

    The payload is the UTF-8 encoded HTML, or empty for null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the row with the highest id stores the payload as a
    ``response``, and the others become ``revisit`` records that reference it. Ids are integers;
    null sorts lowest, and rows with the same id still get distinct record ids. Spaces and control
    characters in URLs are percent-encoded. Other columns are not archived.

    A frame is flushed after the record that reaches ``frame_bytes``, and a bundle is closed after
    the frame that reaches ``bundle_bytes`` of compressed data.
    """
    spark = pages.sparkSession
    if files.exists(spark, f"{path}/index/{files.SUCCESS_MARKER}"):
        raise TableError(f"{path} already holds an archive")
    limit_arrow_batch_size(spark)
    bundle_dir = _bundle_folder(spark, path)
    date = (
        (captured_at or datetime.now()).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_ids = itemgetter("record_id", "page_id")
        records = (
            (get_ids(page), encode_record(page, date)) for page in _rows(batches)
        )
        frames = iter_chunks(records, frame_bytes)
        for first_frame in frames:
            yield from _write_bundle(
                bundle_dir, chain([first_frame], frames), bundle_bytes, level
            )

    normalized = pages.select(
        column(id_column).cast("long").alias("page_id"),
        make_valid_utf8(text_column(url)).alias("url"),
        coalesce(text_column(html), lit("")).alias("html"),
    )
    index = _mark_revisits(normalized, min_revisit_bytes).mapInArrow(
        write_bundles, from_arrow_schema(_INDEX_SCHEMA)
    )
    write_table(index, f"{path}/index")


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read the index: ``record_id``, ``page_id``, ``bundle``, ``frame``, ``offset``, ``length``."""
    if not files.exists(spark, f"{path}/index/{files.SUCCESS_MARKER}"):
        raise TableError(f"{path} holds no complete archive")
    return read_table(spark, f"{path}/index", from_arrow_schema(_INDEX_SCHEMA))


def read_records(
    spark: SparkSession,
    path: str,
    entries: DataFrame | None = None,
    *,
    payloads: bool = True,
) -> DataFrame:
    """Read all records, or only those listed in ``entries`` (rows from :func:`read_index`).

    Only frames containing requested records are decompressed, and each bundle is split across
    tasks. Corrupt data raises an error. A revisit has the ``payload_bytes`` and ``payload_digest``
    of the full payload but no ``payload``; ``refers_to`` and ``refers_to_record`` hold the page id
    and record id of the original response.
    """
    bundle_dir = _bundle_folder(spark, path)
    schema = (
        _RECORD_SCHEMA
        if payloads
        else _RECORD_SCHEMA.remove(_RECORD_SCHEMA.get_field_index("payload"))
    )

    def read_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bundle, locations in groupby(_rows(batches), itemgetter("bundle")):
            for records in _read_bundle(f"{bundle_dir}/{bundle}", locations):
                yield pa.RecordBatch.from_pylist(records, schema)

    locations = (read_index(spark, path) if entries is None else entries).select(
        _INDEX_SCHEMA.names[2:]
    )
    frame_bucket = floor(col("frame") / _FRAMES_PER_RUN)
    partitioned = locations.repartition(
        settings.shuffle_partitions(spark), "bundle", frame_bucket
    )
    sorted_locations = partitioned.sortWithinPartitions("bundle", "frame", "offset")
    return sorted_locations.mapInArrow(read_frames, from_arrow_schema(schema))


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read every ``page_id``, ``url`` and ``html``, resolving revisits to the original payloads."""
    records = read_records(spark, path)
    html = col("payload").cast("string").alias("html")
    is_response = col("record_type") == RESPONSE
    revisits = materialize(
        read_records(spark, path, payloads=False).where(~is_response)
    )
    referenced_ids = revisits.select(record_id="refers_to_record").view(
        DataFrame.distinct
    )
    entries = read_index(spark, path).join(
        referenced_ids.join_side(), "record_id", "left_semi"
    )
    originals = materialize(
        read_records(spark, path, entries).select("record_id", html)
    )
    restored = lookup_join(
        revisits.frame,
        originals.select("html", refers_to_record="record_id"),
        ["refers_to_record"],
    )
    responses = records.where(is_response).select("page_id", "url", html)
    return responses.union(restored.select("page_id", "url", "html"))


def _mark_revisits(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add each page's ``record_id`` and, for revisits, the ``original`` record it references."""
    payload = col("row.html").cast("binary")
    records = pack_with_row_key(pages, "page_id").select(
        "row.page_id",
        "row.url",
        _record_id(to_json(struct(*ROW_KEY_COLUMNS, "row.url"))).alias("record_id"),
        payload.alias("payload"),
        unhex(sha2(payload, 256)).alias("digest"),
    )
    response = F.max(struct("page_id", "record_id", "url")).alias("original")
    duplicates = materialize(
        records.where(length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(response, count("*").alias("copies"))
        .where(col("copies") > 1)
    )
    original = when(col("original.record_id") != col("record_id"), col("original"))
    joined = lookup_join(records, duplicates, ["digest"], "left", row_counts="copies")
    return joined.select(
        "record_id", "page_id", "url", "payload", original.alias("original")
    )


def _record_id(name: Column) -> Column:
    """Build a name-based UUID (version 8, from SHA-256) formatted as a URN."""
    uuid_pattern = r"(.{8})(.{4}).(.{3}).(.{3})(.{12}).*"
    return regexp_replace(sha2(name, 256), uuid_pattern, "urn:uuid:$1-$2-8$3-8$4-$5")


def _bundle_folder(spark: SparkSession, path: str) -> str:
    """Return the PyArrow-compatible URI of an archive's bundle directory."""
    return re.sub(r"^s3[an]:", "s3:", files.encoded_uri(spark, f"{path}/bundles"))


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _ROW_BATCH_SIZE):
            yield from batch.slice(start, _ROW_BATCH_SIZE).to_pylist()


def _write_bundle(
    bundle_dir: str,
    frames: Iterator[tuple[list, list[bytes]]],
    bundle_bytes: int,
    level: int,
) -> Iterator[pa.RecordBatch]:
    """Write frames to one bundle until it reaches ``bundle_bytes``, yielding their index rows."""
    filename = f"{uuid4().hex}.warc.zst"
    filesystem, path = FileSystem.from_uri(f"{bundle_dir}/{filename}")
    filesystem.create_dir(posixpath.dirname(path))
    with filesystem.open_output_stream(path, compression=None) as stream:
        writer = SeekableWriter(stream, level)
        for ids, records in frames:
            frame, offset, entries = writer.write_frame(b"".join(records)), 0, []
            for (record_id, page_id), record in zip(ids, records):
                entries.append(
                    (record_id, page_id, filename, frame, offset, len(record))
                )
                offset += len(record)
            yield pa.record_batch(list(map(list, zip(*entries))), _INDEX_SCHEMA)
            if writer.bytes_written >= bundle_bytes:
                break
        writer.finish()


def _read_bundle(uri: str, locations: Iterable[dict]) -> Iterator[list[dict]]:
    """Yield the records at the given sorted locations in a bundle, one frame at a time."""
    filesystem, path = FileSystem.from_uri(uri)
    with filesystem.open_input_file(path) as stream:
        reader = SeekableReader(stream)
        for frame, entries in groupby(locations, itemgetter("frame")):
            content = reader.read_frame(frame)
            yield [
                decode_record(content[e["offset"] : e["offset"] + e["length"]])
                for e in entries
            ]
