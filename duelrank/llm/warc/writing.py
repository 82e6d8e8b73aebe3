"""Write pages to a WARC archive: a directory containing ``bundles`` and a Parquet ``index`` table.

Each task writes its own bundle files, and the index records which bundles belong to the archive. A
bundle is renamed to its final name, derived from its partition id and content hash, only once it is
complete. Failed or retried task attempts therefore leave no partial output visible to readers.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    length,
    make_valid_utf8,
    map_from_entries,
    nullif,
    sha2,
    struct,
    try_element_at,
    unhex,
    xxhash64,
)

from duelrank.llm.arrays import slice_batches
from duelrank.llm.corpus import cast_id, text_or_empty
from duelrank.llm.task_files import resolve_folder
from duelrank.llm.warc.records import serialize
from duelrank.llm.warc.seekable import SeekableWriter
from duelrank.operators.joins import Lookup, join_lookups
from duelrank.session import arrow_schema
from duelrank.sources.files import qualify_path
from duelrank.sources.scratch import materialize, scratch_scope

INDEX_SCHEMA = (
    "record_id string, page_id long, frame int, offset long, length long, bundle string"
)

_MAX_RECORDS_PER_BUNDLE = 2**17


def write_archive(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    frame_bytes: int = 2**18,
    bundle_bytes: int = 2**28,
    level: int = 3,
) -> None:
    """Write one record per ``(page_id, url, html)`` row to a new archive.

    The payload is the UTF-8 encoded HTML, or empty if null. A null URL becomes ``about:blank``, and
    characters not allowed in a URI are percent-encoded. Payloads are deduplicated: the page with
    the smallest id gets the response record and the others get revisit records. Null ids sort
    last. Rows with the same id and payload produce the same record type and record id.

    Args:
        pages: Pages to archive. Empty input produces only an empty index.
        folder: Output directory, shared by all executors. Must not already contain an archive.
        min_revisit_bytes: Minimum payload size to deduplicate; smaller ones are written in full.
        captured_at: Capture timestamp for all records. Defaults to the current time.
        frame_bytes: Uncompressed frame size, i.e. how much is decompressed to fetch one record.
        bundle_bytes: File size at which a task rolls over to a new bundle.
        level: Zstandard compression level.
    """
    spark = pages.sparkSession
    payload = text_or_empty("html").cast("binary")
    url = make_valid_utf8(col("url").cast("string"))
    normalized = pages.select(
        cast_id("page_id"), url.alias("url"), payload.alias("payload")
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    bundles_path = qualify_path(spark, f"{folder}/bundles")
    writer = _BundleWriter(
        bundles_path, date, frame_bytes, bundle_bytes, level, arrow_schema(INDEX_SCHEMA)
    )
    with scratch_scope(spark):
        records = _with_revisit_references(normalized, min_revisit_bytes)
        records.mapInArrow(writer.write, INDEX_SCHEMA).write.parquet(f"{folder}/index")


def _with_revisit_references(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add ``refers_to``, the id of the original page for each duplicate payload.

    Groups by digest rather than by payload, and joins back only the duplicated digests.
    """
    # Records carry SHA-1 digests, but SHA-1 has known collisions, so deduplicate on SHA-256.
    digest = unhex(sha2("payload", 256))
    keyed = pages.withColumn("key", xxhash64(digest))
    originals = (
        pages.filter(length("payload") >= min_revisit_bytes)
        .groupBy(digest.alias("content"))
        .agg(F.min("page_id").alias("original"), count("*").alias("pages"))
        .filter("pages > 1")
        .groupBy(xxhash64("content").alias("key"))
        .agg(
            map_from_entries(collect_list(struct("content", "original"))).alias(
                "originals"
            )
        )
    )
    original_id = try_element_at("originals", digest)
    joined = join_lookups(keyed, Lookup(materialize(originals), "key", "left"))
    return joined.select(
        *pages.columns, nullif(original_id, col("page_id")).alias("refers_to")
    )


@dataclass(frozen=True)
class _BundleWriter:
    folder: str
    date: str
    frame_bytes: int
    bundle_bytes: int
    level: int
    index: pa.Schema

    def write(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Write a partition's pages to bundles and yield their index rows."""
        pages = (
            page
            for batch in slice_batches(batches, "payload", 2**22)
            for page in batch.to_pylist()
        )
        for bundle_number, first_page in enumerate(pages):
            yield self._bundle(chain([first_page], pages), bundle_number)

    def _bundle(self, pages: Iterator[dict], bundle_number: int) -> pa.RecordBatch:
        fs, folder = resolve_folder(self.folder)
        fs.create_dir(folder)
        temp_path = f"{folder}/_{uuid.uuid4().hex}.draft"
        entries = []
        hasher = hashlib.sha256()
        with fs.open_output_stream(temp_path, compression=None) as file:
            writer = SeekableWriter(file, self.frame_bytes, self.level)
            for page in pages:
                record_id, record = serialize(**page, date=self.date)
                entries.append(
                    (record_id, page["page_id"], *writer.append(record), len(record))
                )
                hasher.update(record)
                if (
                    file.tell() >= self.bundle_bytes
                    or len(entries) == _MAX_RECORDS_PER_BUNDLE
                ):
                    break
            writer.finish()
        partition_id = TaskContext.get().partitionId()
        filename = (
            f"{partition_id:06}-{bundle_number:04}-{hasher.hexdigest()[:16]}.warc.zst"
        )
        fs.move(temp_path, f"{folder}/{filename}")
        columns = [*map(list, zip(*entries, strict=True)), [filename] * len(entries)]
        return pa.record_batch(columns, schema=self.index)
