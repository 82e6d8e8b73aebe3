"""Read an archive in full or by record id. Reads are parallelized by frame rather than by file."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from duelrank.llm.task_files import resolve_folder
from duelrank.llm.warc import records
from duelrank.llm.warc.seekable import SeekableReader
from duelrank.llm.warc.writing import INDEX_SCHEMA
from duelrank.operators.joins import Lookup, join_lookups
from duelrank.operators.sizing import choose_partition_count
from duelrank.session import arrow_schema
from duelrank.sources.files import qualify_path
from duelrank.sources.scratch import materialize

_FRAMES_PER_RANGE = 8
_BYTES_PER_TASK_BOUNDS = (2**22, 2**27)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index of each record's id, page, bundle, frame, offset in the frame and length."""
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read all records with the :class:`records.Record` schema, verifying payload digests."""
    return _read_indexed_records(read_index(spark, folder), folder)


def fetch_records(ids_df: DataFrame, folder: str) -> DataFrame:
    """Fetch the records whose ``record_id`` is in ``ids_df``, reading only their frames.

    Null and unknown ids are ignored, and repeated ids are deduplicated.
    """
    distinct_ids = ids_df.select("record_id").distinct()
    entries = read_index(ids_df.sparkSession, folder).join(
        distinct_ids, "record_id", "semi"
    )
    return _read_indexed_records(materialize(entries), folder)


def with_payloads(records_df: DataFrame, folder: str) -> DataFrame:
    """Populate each revisit record's payload from the original record it refers to."""
    records_df = materialize(records_df)
    originals = fetch_records(
        records_df.selectExpr("refers_to_record AS record_id"), folder
    )
    payload_lookup = materialize(
        originals.selectExpr(
            "page_id AS original", "xxhash64(record_id) AS key", "payload AS full"
        ).dropDuplicates(["original", "key"])
    )
    keyed = records_df.selectExpr(
        "*",
        "refers_to AS original",
        "xxhash64(coalesce(refers_to_record, record_id)) AS key",
    )
    joined = join_lookups(keyed, Lookup(payload_lookup, ["original", "key"], "left"))
    return joined.withColumn("payload", coalesce("payload", "full")).select(
        records_df.columns
    )


def _read_indexed_records(entries: DataFrame, folder: str) -> DataFrame:
    spark = entries.sparkSession
    num_partitions = choose_partition_count(
        spark, entries.agg(F.sum("length")).first()[0] or 0, *_BYTES_PER_TASK_BOUNDS
    )
    parse_partition = partial(
        _parse, qualify_path(spark, f"{folder}/bundles"), arrow_schema(records.SCHEMA)
    )
    return (
        entries.select("bundle", "frame", "offset")
        .repartition(num_partitions, "bundle", expr(f"frame DIV {_FRAMES_PER_RANGE}"))
        .sortWithinPartitions("bundle", "frame", "offset")
        .mapInArrow(parse_partition, records.SCHEMA)
    )


def _parse(
    location: str, schema: pa.Schema, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, folder = resolve_folder(location)
    entries = (entry for batch in batches for entry in batch.to_pylist())
    for bundle, bundle_entries in groupby(entries, itemgetter("bundle")):
        with filesystem.open_input_file(f"{folder}/{bundle}") as file:
            reader = SeekableReader(file)
            for frame_idx, frame_entries in groupby(
                bundle_entries, itemgetter("frame")
            ):
                frame = reader.frame(frame_idx)
                rows = (
                    records.parse_record(frame, entry["offset"])
                    for entry in frame_entries
                )
                yield pa.record_batch(
                    [*map(list, zip(*rows, strict=True))], schema=schema
                )
