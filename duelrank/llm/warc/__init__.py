"""Read and write web archives as seekable Zstandard bundles of WARC records."""

from duelrank.llm.warc.reading import fetch_records, read_archive, with_payloads
from duelrank.llm.warc.writing import write_archive

__all__ = ["fetch_records", "read_archive", "with_payloads", "write_archive"]
