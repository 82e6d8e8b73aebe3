"""Score documents with a context-tree model and a unigram baseline trained on the corpus."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, log10, monotonically_increasing_id

from duelrank.llm.arrays import (
    flatten_bytes,
    lists,
    run_offsets,
    slice_batches,
    split_words,
)
from duelrank.llm.corpus import cast_id, text_or_empty
from duelrank.llm.lm.context_tree import (
    DEPTHS,
    END_OF_TEXT,
    compute_code_lengths,
    extract_ngrams,
)
from duelrank.llm.lm.costs import FrequentKeyCosts, join_rare_costs, split_by_frequency
from duelrank.operators.sizing import repartition_small_input
from duelrank.sources.scratch import materialize

_SLICE_BYTES = 2**22 - 2**14
_PENDING_COUNTS = 2**20
_KEPT_COUNTS = _PENDING_COUNTS // 2

_COUNTS_SCHEMA = "word binary, gram long, seen long, learned long"
_SUMS_SCHEMA = """doc_id long, held_out boolean, n_words long, n_bytes long, known long, base double,
    bits double, rare_words array<binary>, rare_grams array<long>"""


def score_texts(
    docs: DataFrame, held_out: Column, depth: int = 5, max_lookup_bytes: int = 2**24
) -> DataFrame:
    """Score each row of ``docs``, training on all rows for which ``held_out`` is not true.

    Each text is tokenized into words (ASCII-lowercased, split on ASCII whitespace) plus one end
    token. The context-tree model encodes the space-joined words and a terminator byte, conditioning
    each byte on up to ``depth`` preceding bytes. ``max_lookup_bytes`` limits each of the two lookup
    tables sent to the tasks, and does not affect the result.

    A null or blank text has only the end token. Duplicate rows and rows with a null id are scored
    and trained on like any other, one output row each. With no training data, a byte costs 8 bits.

    Returns:
        ``doc_id``, ``held_out``; ``n_tokens``, and ``n_known`` for those seen in training;
        ``train_tokens``; ``base_score``, the log10 probability under add-half smoothed unigrams;
        ``score`` and ``bits_per_byte``, the context-tree log10 probability and code length.
    """
    if depth not in DEPTHS:
        raise ValueError(
            f"the depth must be from {DEPTHS[0]} to {DEPTHS[-1]}, not {depth}"
        )
    is_held_out = held_out.eqNullSafe(True).alias("held_out")
    texts = repartition_small_input(docs).select(
        cast_id(), is_held_out, text_or_empty().alias("text")
    )
    counts = materialize(
        texts.mapInArrow(partial(_count_words_and_ngrams, depth), _COUNTS_SCHEMA)
        .groupBy("word", "gram")
        .agg(F.sum("seen").alias("seen"), F.sum("learned").alias("learned"))
    )
    n_distinct_ngrams, n_train_words, vocab_size, n_end_tokens = counts.selectExpr(
        "count(gram)",
        "coalesce(sum(learned) FILTER (WHERE gram IS NULL), 0)",
        "count_if(gram IS NULL AND learned > 0)",
        f"coalesce(sum(learned) FILTER (WHERE gram & 255 = {ord(END_OF_TEXT)}), 0)",
    ).first()
    train_tokens = n_train_words + n_end_tokens
    smoothed_total = train_tokens + 0.5 * (vocab_size + (n_end_tokens > 0) + 1)

    words = counts.filter("gram IS NULL").select(
        col("word").alias("key"),
        "seen",
        (col("learned") > 0).cast("long").alias("known"),
        log10((col("learned") + 0.5) / smoothed_total).alias("base"),
    )
    ngrams = counts.filter("gram IS NOT NULL").selectExpr(
        "gram AS key", "seen", "learned"
    )
    ngrams = materialize(compute_code_lengths(ngrams, n_distinct_ngrams, depth))
    word_lookup, rare_words = split_by_frequency(
        words, ["known", "base"], length("key") + 4, max_lookup_bytes
    )
    ngram_lookup, rare_grams = split_by_frequency(
        ngrams, ["bits"], lit(8), max_lookup_bytes
    )

    sums = texts.mapInArrow(
        partial(_sum_frequent_costs, depth, word_lookup, ngram_lookup), _SUMS_SCHEMA
    )
    return _add_rare_costs(sums, rare_words, rare_grams).select(
        "doc_id",
        "held_out",
        (col("n_words") + 1).alias("n_tokens"),
        (col("known") + int(n_end_tokens > 0)).alias("n_known"),
        lit(train_tokens).cast("long").alias("train_tokens"),
        (col("base") + math.log10((n_end_tokens + 0.5) / smoothed_total)).alias(
            "base_score"
        ),
        (col("bits") * -math.log10(2)).alias("score"),
        (col("bits") / col("n_bytes")).alias("bits_per_byte"),
    )


def _add_rare_costs(
    sums: DataFrame, rare_words: DataFrame, rare_grams: DataFrame
) -> DataFrame:
    """Add the costs of rare words and n-grams to each text's partial sums."""
    indexed_sums = materialize(sums.withColumn("row_no", monotonically_increasing_id()))
    partial_costs = indexed_sums.drop("rare_words", "rare_grams")
    for keys_col, rare_costs in (
        ("rare_words", rare_words),
        ("rare_grams", rare_grams),
    ):
        partial_costs = partial_costs.unionByName(
            join_rare_costs(indexed_sums, keys_col, rare_costs),
            allowMissingColumns=True,
        )
    return partial_costs.groupBy("row_no").agg(
        *(
            F.max(name).alias(name)
            for name in ("doc_id", "held_out", "n_words", "n_bytes")
        ),
        *(F.sum(name).alias(name) for name in ("known", "base", "bits")),
    )


def _iter_bounded_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield size-bounded slices, releasing hash table memory that Arrow would otherwise retain."""
    for batch_slice in slice_batches(batches, "text", _SLICE_BYTES):
        pa.default_memory_pool().release_unused()
        yield batch_slice


def _normalize_texts(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return the lowercased words, word offsets, normalized bytes to encode, and byte offsets."""
    words, word_offsets = split_words(pc.ascii_lower(texts))
    words = words.cast(pa.binary())
    joined = pc.binary_join(lists(words, word_offsets), b" ")
    return (
        words,
        word_offsets,
        *flatten_bytes(pc.binary_join_element_wise(joined, END_OF_TEXT.encode(), b"")),
    )


class _CountCombiner:
    """Map-side combiner for word or n-gram counts that flushes when it holds too many keys."""

    def __init__(self, key_col: str) -> None:
        self._name = key_col
        self._pending: list[pa.Table] = []

    def add(
        self, keys: pa.Array, times: np.ndarray, is_train: bool
    ) -> Iterator[pa.RecordBatch]:
        self._pending.append(
            pa.table({"key": keys, "seen": times, "learned": times * is_train})
        )
        if sum(map(len, self._pending)) > _PENDING_COUNTS:
            self._pending = [self._combined()]
            if len(self._pending[0]) > _KEPT_COUNTS:
                yield from self.flush()

    def flush(self) -> Iterator[pa.RecordBatch]:
        if not self._pending:
            return
        sums, self._pending = self._combined(), []
        null_keys = {
            "word": pa.nulls(len(sums), pa.binary()),
            "gram": pa.nulls(len(sums), pa.int64()),
        }
        counts = {
            self._name: sums["key"],
            "seen": sums["seen"],
            "learned": sums["learned"],
        }
        yield from pa.table(null_keys | counts).to_batches(2**16)

    def _combined(self) -> pa.Table:
        if len(self._pending) == 1:
            return self._pending[0]
        groups = pa.concat_tables(self._pending).group_by("key", use_threads=False)
        sums = groups.aggregate([("seen", "sum"), ("learned", "sum")])
        return sums.rename_columns({"seen_sum": "seen", "learned_sum": "learned"})


def _count_words_and_ngrams(
    depth: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    word_combiner = _CountCombiner("word")
    ngram_combiner = _CountCombiner("gram")
    for batch in batches:
        for is_train in (True, False):
            subset = batch.filter(pc.not_equal(batch["held_out"], is_train))
            for batch_slice in _iter_bounded_slices([subset]):
                words, _, data, offsets = _normalize_texts(batch_slice["text"])
                distinct_words, word_counts = words.value_counts().flatten()
                yield from word_combiner.add(
                    distinct_words, word_counts.to_numpy(), is_train
                )
                for ngrams in extract_ngrams(data, offsets, depth):
                    ngrams.sort()
                    run_bounds = run_offsets(ngrams)
                    yield from ngram_combiner.add(
                        pa.array(ngrams[run_bounds[:-1]]), np.diff(run_bounds), is_train
                    )
    yield from word_combiner.flush()
    yield from ngram_combiner.flush()


def _sum_frequent_costs(
    depth: int,
    word_head: FrequentKeyCosts,
    gram_head: FrequentKeyCosts,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in _iter_bounded_slices(batches):
        words, word_offsets, data, offsets = _normalize_texts(batch["text"])
        word_sums, rare_words = word_head.add_up([words], word_offsets)
        pa.default_memory_pool().release_unused()
        ngrams = map(pa.array, extract_ngrams(data, offsets, depth))
        ngram_sums, rare_grams = gram_head.add_up(ngrams, offsets)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "held_out": batch["held_out"],
                "n_words": np.diff(word_offsets),
                "n_bytes": np.diff(offsets),
                **word_sums,
                **ngram_sums,
                "rare_words": rare_words,
                "rare_grams": rare_grams,
            }
        )
