"""Per-document token counting without a shuffle."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from duelrank.llm.arrays import run_sums, slice_batches, split_words
from duelrank.llm.corpus import sanitize_utf8, cast_id
from duelrank.llm.tokens.encoders import Encoder, CachedWordEncoder, load_encoder
from duelrank.llm.tokens.splicing import encode_in_chunks
from duelrank.operators.sizing import repartition_small_input

_SLICE_BYTES = 2**25
_BYTES_PER_CALL = 2**15
_PROBE_TEXT = " It's 12\tred,\r\n\x0b\x0cgreen  words. "


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    chunk_size: int = 2**15,
    overlap: int = 2**8,
    drops_white_space: bool = False,
) -> DataFrame:
    """Return ``doc_id``, the UTF-8 size ``n_bytes`` and the token count ``n_tokens`` for each row.

    Texts are encoded without added special tokens, truncation or padding. Null text is treated as
    empty. Rows with null ids and duplicate rows are counted like any other row.

    Args:
        docs: The input documents.
        tokenizer_file: Local path to a ``.json`` or ``.model`` file. Its contents are shipped to
            the executors in the task closure.
        chunk_size: Chunk size in characters. Longer texts are encoded in chunks to bound memory.
        overlap: Initial overlap between adjacent chunks, in characters. Neither this nor
            ``chunk_size`` affects the counts.
        drops_white_space: Whether the tokenizer splits on whitespace and discards it. If so, word
            encodings are cached and reused across texts and chunks.

    Raises:
        ValueError: If ``drops_white_space`` is set but the tokenizer is found to keep whitespace.
    """
    if not 0 < overlap < chunk_size:
        raise ValueError(
            f"the overlap must be from 1 to {chunk_size - 1}, not {overlap}"
        )
    path = Path(tokenizer_file)
    suffix, content = path.suffix, path.read_bytes()
    text_ids, *ids_per_word = load_encoder(suffix, content).ids(
        [_PROBE_TEXT, *_PROBE_TEXT.split()]
    )
    if drops_white_space and text_ids != [
        token_id for ids in ids_per_word for token_id in ids
    ]:
        raise ValueError(f"{tokenizer_file} does not drop white space")
    count_short_texts = (
        _count_tokens_by_word if drops_white_space else _count_text_tokens
    )

    def count_partition_tokens(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(suffix, content)
        if drops_white_space:
            encoder = CachedWordEncoder(encoder)
        for batch in slice_batches(batches, "text", _SLICE_BYTES):
            texts = batch["text"]
            counts = np.zeros(len(batch), np.int64)
            is_short = pc.utf8_length(texts).to_numpy() <= chunk_size
            counts[is_short] = count_short_texts(encoder, texts.filter(is_short))
            for row_idx in np.flatnonzero(~is_short):
                id_chunks = encode_in_chunks(
                    encoder, texts[row_idx].as_py(), chunk_size, overlap
                )
                counts[row_idx] = sum(map(len, id_chunks))
            sizes = pc.binary_length(texts).cast(pa.int64())
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "n_bytes": sizes, "n_tokens": counts}
            )

    texts_df = repartition_small_input(docs).select(
        cast_id(), sanitize_utf8().alias("text")
    )
    return texts_df.mapInArrow(
        count_partition_tokens, "doc_id long, n_bytes long, n_tokens long"
    )


def _count_text_tokens(encoder: Encoder, texts: pa.Array) -> np.ndarray:
    batches = slice_batches([pa.record_batch({"text": texts})], "text", _BYTES_PER_CALL)
    counts = (
        len(ids) for batch in batches for ids in encoder.ids(batch["text"].to_pylist())
    )
    return np.fromiter(counts, np.int64, len(texts))


def _count_tokens_by_word(encoder: Encoder, texts: pa.Array) -> np.ndarray:
    words, offsets = split_words(texts)
    encoded = words.dictionary_encode()
    return run_sums(
        _count_text_tokens(encoder, encoded.dictionary)[encoded.indices.to_numpy()],
        offsets,
    )
