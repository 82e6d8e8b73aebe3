"""Batch small records for shuffling, as one compressed row per sender and destination."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard

from duelrank.llm.arrays import run_offsets

SCHEMA = "address int, sender long, records binary"


def pack(sender: int, destinations: np.ndarray, records: np.ndarray) -> pa.Table:
    """Compress each run of consecutive records with the same destination into one row."""
    offsets = run_offsets(destinations)
    compressor = zstandard.ZstdCompressor(level=1)
    payloads = [
        compressor.compress(records[start:stop].tobytes())
        for start, stop in pairwise(offsets)
    ]
    return pa.table(
        {
            "address": destinations[offsets[:-1]].astype(np.int32),
            "sender": np.full(len(payloads), sender, np.int64),
            "records": pa.array(payloads, pa.binary()),
        }
    )


def unpack(messages: pa.Table, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """Decompress packed rows into ``(senders, records)``, with one sender per record."""
    decompressor = zstandard.ZstdDecompressor()
    data = bytearray()
    counts = []
    for payload in messages["records"]:
        data += (records := decompressor.decompress(payload.as_buffer()))
        counts.append(len(records) // dtype.itemsize)
    return np.repeat(messages["sender"].to_numpy(), counts), np.frombuffer(data, dtype)


def make_records(dtype: np.dtype, size: int, **fields: np.ndarray | int) -> np.ndarray:
    """Build a structured array from the given fields. Unspecified fields default to 0."""
    records = np.zeros(size, dtype)
    for name, values in fields.items():
        records[name] = values
    return records
