"""SimHash fingerprints (Charikar, 2002): each bit is a majority vote over the shingle hashes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, regexp_extract_all

from duelrank.llm.arrays import slice_batches
from duelrank.llm.corpus import WORD_PATTERN, ascii_lower

_HASHES_PER_SLICE = 2**19
_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


def with_fingerprints(
    df: DataFrame, text: Column, keep_cols: list[Column], shingle_size: int
) -> DataFrame:
    """Select ``keep_cols`` and add the ``fingerprint`` of ``text`` as a signed 64-bit integer."""
    if shingle_size < 1:
        raise ValueError(f"a shingle must have at least 1 word, not {shingle_size}")
    words = regexp_extract_all(ascii_lower(text), lit(WORD_PATTERN), 0).alias("words")
    # concat_ws skips the nulls from out-of-range indices, so a short text becomes a single shingle.
    words_sql = ", ".join(
        f"get(words, start + {offset})" for offset in range(shingle_size)
    )
    hashes_sql = f"""IF(size(words) = 0, array(), transform(
        sequence(0, greatest(0, size(words) - {shingle_size})),
        start -> xxhash64(concat_ws(' ', {words_sql}))))"""
    hashed = (
        df.select(*keep_cols, words)
        .withColumn("hashes", expr(hashes_sql))
        .drop("words")
    )
    return hashed.mapInArrow(
        _compute_simhashes, hashed.schema[:-1].add("fingerprint", "long")
    )


def _compute_simhashes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "hashes", _HASHES_PER_SLICE):
        counts = pc.list_value_length(batch["hashes"]).to_numpy()
        hash_bytes = batch["hashes"].flatten().to_numpy().view(np.uint8).reshape(-1, 8)
        bin_offsets = np.repeat(np.arange(len(batch)) * 256, counts)
        votes = [
            np.bincount(bin_offsets + byte_column, minlength=256 * len(batch)).reshape(
                -1, 256
            )
            @ _BYTE_TO_BITS
            for byte_column in hash_bytes.T
        ]
        bits = np.packbits(2 * np.hstack(votes) > counts[:, None], bitorder="little")
        fingerprints = pa.array(bits.view(np.int64))
        yield batch.drop_columns("hashes").append_column("fingerprint", fingerprints)
