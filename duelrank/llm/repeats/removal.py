"""Exact substring deduplication: remove text that also occurs in a document with a smaller id.

A whole corpus is too large to suffix-sort on one machine, so the work is partitioned in a way that
preserves every match:

1. Documents are partitioned into *blocks* of bounded size and split into segments
   (``segments.py``). Equal windows share an anchor (minimizer), which determines their
   *collection*, the partition in which they are compared.
2. Only segments whose anchor occurs more than once are shuffled, after deduplication within each
   block. The windows of a hot anchor are spread over all collections to limit skew.
3. Each collection sorts the suffixes of its distinct segments column by column (``bwt.py``) and
   finds equal windows from the LCP array. Hashes are only used for routing; matches compare bytes.
4. The matches are shuffled back to the blocks, which remove the duplicate spans.

The texts are shuffled once. Every step is deterministic, so failed tasks can be retried safely.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    isnotnull,
    octet_length,
    pmod,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from duelrank.llm.corpus import cast_id, text_or_empty
from duelrank.llm.repeats import parcels
from duelrank.llm.repeats.segments import WINDOW_SIZES, SegmentLayout
from duelrank.llm.repeats.steps import MAX_ANCHOR_FREQUENCY, DedupSteps
from duelrank.operators.sizing import choose_partition_count
from duelrank.sources.files import qualify_path
from duelrank.sources.scratch import ScratchFolder

_MIN_BLOCK_BYTES = 2**19
_BYTES_PER_ROW = 64
_MAX_TASKS = 2**17
_RESULT_SCHEMA = """doc_id long, n_bytes long, spans array<struct<start: long, stop: long>>, kept binary,
    readable binary"""


def find_repeats(
    docs: DataFrame,
    window: int = 50,
    block_bytes: int = 2**23,
    skew_threshold: int = 2**14,
) -> DataFrame:
    """Find all spans covered by ``window``-byte substrings of a document with a smaller id.

    Texts are compared as UTF-8 bytes, and a match never crosses a document boundary. Matches are
    computed on the original input, not on the text left after removal. Null text is treated as
    empty. Rows with the same id are not matched against each other, and rows with a null id are
    excluded from matching.

    Args:
        docs: The input documents.
        window: Minimum length of a duplicate substring, in bytes.
        block_bytes: Approximate amount of text a task holds at once. Does not affect the result.
        skew_threshold: Maximum number of segments per anchor sent to a single collection. Does not
            affect the result.

    Returns:
        One row per input row, with ``doc_id``, ``n_bytes``, the maximal removed ``spans`` as
        ``[start, stop)`` byte offsets, and the ``kept`` bytes.
    """
    deduped = _remove_duplicate_spans(
        docs, struct(cast_id()), window, block_bytes, skew_threshold
    )
    return deduped.select("doc_id", "n_bytes", "spans", "kept")


def remove_repeats(
    docs: DataFrame,
    window: int = 50,
    block_bytes: int = 2**23,
    skew_threshold: int = 2**14,
) -> DataFrame:
    """Remove the spans found by :func:`find_repeats` from ``text``, keeping all rows and columns.

    A multi-byte character is removed entirely if any of its bytes is. Null text stays null.
    """
    row = struct("*").withField("text", when(isnotnull("text"), ""))
    text = concat("row.text", col("readable").cast("string"))
    deduped = _remove_duplicate_spans(docs, row, window, block_bytes, skew_threshold)
    return deduped.select(col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def _remove_duplicate_spans(
    docs: DataFrame, row: Column, window: int, block_bytes: int, skew_threshold: int
) -> DataFrame:
    if window not in WINDOW_SIZES:
        raise ValueError(
            f"a window must have {WINDOW_SIZES[0]} to {WINDOW_SIZES[-1]} bytes, not {window}"
        )
    if not 0 < skew_threshold <= MAX_ANCHOR_FREQUENCY:
        raise ValueError(
            f"a crowd must be from 1 to {MAX_ANCHOR_FREQUENCY}, not {skew_threshold}"
        )
    spark = docs.sparkSession
    total_bytes = (
        docs.agg(F.sum(octet_length(text_or_empty()) + _BYTES_PER_ROW)).first()[0] or 0
    )
    num_blocks = choose_partition_count(
        spark, total_bytes, _MIN_BLOCK_BYTES, block_bytes
    )
    steps = DedupSteps(
        SegmentLayout(window),
        num_blocks,
        skew_threshold,
        qualify_path(spark, ScratchFolder(spark).path),
    )
    # Salt with the partition id: it spreads identical rows and is stable across task retries.
    block_id = pmod(
        xxhash64(cast_id(), text_or_empty(), spark_partition_id()), num_blocks
    ).cast("int")
    rows = docs.select(
        block_id.alias("address"),
        cast_id(),
        text_or_empty().cast("binary").alias("text"),
        row.alias("row"),
    )
    output_schema = StructType(
        [rows.schema["row"], *StructType.fromDDL(_RESULT_SCHEMA)]
    )

    def group_by_address(df: DataFrame) -> GroupedData:
        """Assign groups to partitions round-robin, since hash partitioning would be uneven."""
        return df.repartitionById(min(num_blocks, _MAX_TASKS), "address").groupBy(
            "address"
        )

    blocks = group_by_address(rows)
    anchor_counts = blocks.applyInArrow(
        lambda block: steps.announce(block), parcels.SCHEMA
    )
    requests = group_by_address(anchor_counts).applyInArrow(
        lambda messages: steps.request(messages), parcels.SCHEMA
    )
    candidates = blocks.cogroup(group_by_address(requests)).applyInArrow(
        lambda block, messages: steps.deliver(block, messages), parcels.SCHEMA
    )
    matches = group_by_address(candidates).applyInArrow(
        lambda messages: steps.judge(messages), parcels.SCHEMA
    )
    return blocks.cogroup(group_by_address(matches)).applyInArrow(
        lambda block, messages: steps.remove(block, messages), output_schema
    )
