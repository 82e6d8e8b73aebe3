"""Benchmark decontamination of training text, using only DataFrame functions.

Hashed word n-grams from the benchmark are broadcast-joined to each document's sliding windows, and
hash matches are verified by comparing the words. A benchmark too large for one broadcast is split
into shards, with one corpus scan per shard. Removal prefilters on a bitmap of contaminated ids, so
only candidate documents are shuffled.

Words are runs of ASCII letters, ASCII digits and non-ASCII characters; only ASCII is lowercased.
Null text has no words. An item shorter than the n-gram size yields one n-gram, and an item with no
words yields none. Rows sharing an ``item_id`` count as one item; items with a null id still match
but are not listed. Null and duplicate document ids are allowed: each row is checked on its own text.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bit_or,
    broadcast,
    call_function,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    flatten,
    getbit,
    isnotnull,
    least,
    lit,
    octet_length,
    pmod,
    regexp_count,
    regexp_extract_all,
    shiftright,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from duelrank.llm.corpus import ascii_lower, add_document_keys, text_or_empty
from duelrank.operators.joins import Lookup, join_lookups
from duelrank.operators.sizing import MAX_BROADCAST_ROWS, repartition_small_input
from duelrank.sources.scratch import materialize

# Java regexes use a lookup table for single characters but test ranges in turn, which is far slower.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
_WORD_PATTERN = f"[^{_SEPARATORS}]+"
_KEY_COLUMNS = ["id", "digest"]
_BYTES_PER_ENTRY = 64
_BITMAP_WORDS = MAX_BROADCAST_ROWS


def overlap_report(
    docs: DataFrame, benchmark: DataFrame, ngram: int = 10, broadcast_bytes: int = 2**26
) -> DataFrame:
    """Report each document's n-gram overlap with a benchmark of ``(item_id, text)`` rows.

    Returns:
        One row per input row: ``doc_id``; ``n_words``; ``n_hit``, the number of words covered by a
        benchmark n-gram; and ``items``, the sorted string ids of the matching benchmark items.
    """
    word_counts_df = add_document_keys(docs).select(
        *_KEY_COLUMNS,
        col("row.doc_id").cast("long").alias("doc_id"),
        regexp_count(text_or_empty("row.text"), lit(_WORD_PATTERN))
        .cast("long")
        .alias("n_words"),
    )
    overlaps_df = _find_overlaps(docs, benchmark, ngram, broadcast_bytes)
    hit_counts_df = overlaps_df.select(
        *_KEY_COLUMNS, size("hit_words").cast("long").alias("n_hit"), "items"
    )
    return join_lookups(
        word_counts_df, Lookup(hit_counts_df, _KEY_COLUMNS, "left")
    ).selectExpr(
        "doc_id",
        "n_words",
        "coalesce(n_hit, 0) AS n_hit",
        "coalesce(items, array()) AS items",
    )


def remove_documents(
    docs: DataFrame, benchmark: DataFrame, ngram: int = 10, broadcast_bytes: int = 2**26
) -> DataFrame:
    """Drop documents that contain a benchmark n-gram, preserving all columns."""
    overlaps_df = _find_overlaps(docs, benchmark, ngram, broadcast_bytes).select(
        *_KEY_COLUMNS
    )
    candidates_df, clean_df = _split_by_id_bitmap(docs, overlaps_df)
    return clean_df.union(
        join_lookups(candidates_df, Lookup(overlaps_df, _KEY_COLUMNS, "anti")).select(
            "row.*"
        )
    )


def remove_spans(
    docs: DataFrame, benchmark: DataFrame, ngram: int = 10, broadcast_bytes: int = 2**26
) -> DataFrame:
    """Remove matched words and their trailing separators from ``text``, keeping all rows."""
    overlaps_df = _find_overlaps(docs, benchmark, ngram, broadcast_bytes).drop("items")
    candidates_df, clean_df = _split_by_id_bitmap(docs, overlaps_df)
    joined_df = join_lookups(candidates_df, Lookup(overlaps_df, _KEY_COLUMNS, "left"))
    # The first segment holds the leading separators, so word i is the segment at index i + 1.
    segments = regexp_extract_all(
        concat(lit(" "), "row.text"),
        lit(f"^[{_SEPARATORS}]+|{_WORD_PATTERN}[{_SEPARATORS}]*"),
        0,
    )
    keep_indices = "array_except(sequence(-1, size(pieces) - 2), hit_words)"
    clean_text = expr(
        f"substr(array_join(transform({keep_indices}, word -> pieces[word + 1]), ''), 2)"
    )
    text = when(isnotnull("pieces"), clean_text).otherwise(col("row.text"))
    return clean_df.union(
        joined_df.withColumn("pieces", when(isnotnull("hit_words"), segments))
        .select(col("row").withField("text", text).alias("row"))
        .select("row.*")
    )


def _split_by_id_bitmap(
    docs: DataFrame, overlaps_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split documents into keyed candidates whose id may be in ``overlaps_df``, and clean rows.

    The bitmap filter has a fixed number of 64-bit words, regardless of how many ids it holds.
    """
    slot = pmod(xxhash64("id"), 64 * _BITMAP_WORDS)
    word_index = shiftright(slot, 6)
    bit_index = (slot % 64).cast("int")
    bitmask = bit_or(call_function("shiftleft", lit(1).cast("long"), bit_index)).alias(
        "marks"
    )
    bitmap_df = broadcast(overlaps_df.groupBy(word_index.alias("word")).agg(bitmask))
    keyed_df = add_document_keys(docs)
    is_bit_set = (word_index == col("word")) & (getbit("marks", bit_index) == 1)
    candidates_df, clean_df = (
        keyed_df.join(bitmap_df, is_bit_set, how) for how in ("semi", "anti")
    )
    return candidates_df, clean_df.select("row.*")


def _find_overlaps(
    docs: DataFrame, benchmark: DataFrame, ngram: int, broadcast_bytes: int
) -> DataFrame:
    """Return the key, ``hit_words`` positions and ``items`` of each contaminated document."""
    if ngram < 1:
        raise ValueError(f"an n-gram must have at least 1 word, not {ngram}")
    ngrams_df = materialize(_extract_benchmark_ngrams(benchmark, ngram))
    lengths = sorted(ngrams_df.agg(collect_set("length")).first()[0]) or [ngram]
    words_df = add_document_keys(repartition_small_input(docs)).select(
        *_KEY_COLUMNS, _extract_words("row.text").alias("words")
    )
    windows_df = _explode_windows(words_df, lengths)
    shards = _split_for_broadcast(ngrams_df, broadcast_bytes)
    match_dfs = [
        materialize(_find_verified_matches(windows_df, shard)) for shard in shards
    ]
    return materialize(
        reduce(DataFrame.union, match_dfs)
        .groupBy(*_KEY_COLUMNS)
        .agg(
            *(
                sort_array(array_distinct(flatten(collect_list(name)))).alias(name)
                for name in ("hit_words", "items")
            )
        )
    )


def _extract_words(column: str) -> Column:
    return regexp_extract_all(ascii_lower(text_or_empty(column)), lit(_WORD_PATTERN), 0)


def _window_hash(lengths: Sequence[int]) -> Column:
    """Hash ``length`` words from ``start``, unrolled to avoid copying the array."""
    word_exprs = [f"get(words, start + {offset})" for offset in range(max(lengths))]
    cases = (
        f"WHEN {length} THEN xxhash64({', '.join(word_exprs[:length])})"
        for length in lengths
    )
    return expr(f"CASE length {' '.join(cases)} ELSE 0L END").alias("hash")


def _window_text() -> Column:
    return expr("array_join(slice(words, start + 1, length), ' ')")


def _explode_windows(words_df: DataFrame, lengths: Sequence[int]) -> DataFrame:
    """Emit one row per start position and length. Out-of-bounds windows fail verification later."""
    starts_df = words_df.select(
        "*", explode(expr("sequence(0, size(words))")).alias("start")
    )
    windows_df = starts_df.withColumn("length", explode(lit(list(lengths))))
    return windows_df.select("*", _window_hash(lengths))


def _extract_benchmark_ngrams(benchmark: DataFrame, ngram: int) -> DataFrame:
    item_id = col("item_id").cast("string").alias("item")
    return (
        benchmark.select(item_id, _extract_words("text").alias("words"))
        .withColumn("length", least(size("words"), lit(ngram)))
        .filter("length > 0")
        .withColumn("start", explode(expr("sequence(0, size(words) - length)")))
        .select(
            _window_hash(range(1, ngram + 1)),
            _window_text().alias("gram"),
            "length",
            "item",
        )
        .distinct()
    )


def _split_for_broadcast(
    ngrams_df: DataFrame, broadcast_bytes: int
) -> Iterator[DataFrame]:
    """Hash-partition the n-grams until each shard fits in ``broadcast_bytes`` or has one row."""
    size_bytes = F.sum(octet_length(concat_ws("", "gram", "item")) + _BYTES_PER_ENTRY)
    num_shards = 1
    while True:
        shard_id = pmod(xxhash64("hash", "item"), num_shards)
        sizes_df = ngrams_df.groupBy(shard_id).agg(
            size_bytes.alias("size"), count("*").alias("rows")
        )
        max_shard_bytes = sizes_df.filter("rows > 1").agg(F.max("size")).first()[0] or 0
        if max_shard_bytes <= broadcast_bytes:
            return (
                ngrams_df.filter(shard_id == i).drop("length")
                for i in range(num_shards)
            )
        num_shards = math.ceil(1.1 * num_shards * max_shard_bytes / broadcast_bytes)


def _find_verified_matches(windows_df: DataFrame, ngrams_df: DataFrame) -> DataFrame:
    matches_df = windows_df.join(broadcast(ngrams_df), "hash").filter(
        (_window_text() == col("gram")) & expr("start + length <= size(words)")
    )
    positions = (
        "transform(windows, each -> sequence(each.start, each.start + each.length - 1))"
    )
    return (
        matches_df.groupBy(*_KEY_COLUMNS)
        .agg(
            collect_set(struct("start", "length")).alias("windows"),
            collect_set("item").alias("items"),
        )
        .selectExpr(
            *_KEY_COLUMNS, f"array_distinct(flatten({positions})) AS hit_words", "items"
        )
    )
