"""Serialize and parse WARC 1.1 response and revisit records (ISO 28500).

Both types contain the HTTP response headers. A revisit record omits the payload and refers to the
record that stores it. Page ids are stored in two extension fields.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
from typing import NamedTuple
from urllib.parse import quote

from duelrank.llm.warc.seekable import CorruptArchiveError

SCHEMA = """record_id string, record_type string, page_id long, url string, payload_bytes long,
    payload_digest string, refers_to_record string, refers_to long, payload binary"""

_BLANK_LINE = b"\r\n\r\n"
_URI_PUNCTUATION = "%/:?#[]@!$&'()*+,;="
_DEFAULT_URL = "about:blank"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class Record(NamedTuple):
    """A parsed WARC record. Size and digest describe the full payload, even if a revisit omits it."""

    record_id: str
    record_type: str
    page_id: int | None
    url: str
    payload_bytes: int
    payload_digest: str
    refers_to_record: str | None
    refers_to: int | None
    payload: bytes | None


def serialize(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    refers_to: int | None,
    date: str,
) -> tuple[str, bytes]:
    """Serialize a page as a WARC record and return the record's id and bytes.

    The record is a revisit of page ``refers_to`` if that is set, and a response otherwise.
    """
    digest = _digest(payload)
    http_header = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    ).encode()
    body = payload if refers_to is None else b""
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or _DEFAULT_URL, _URI_PUNCTUATION),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http_header) + len(body),
    }
    if refers_to is not None:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = _record_id(refers_to, digest)
        fields["WARC-Refers-To-Page-ID"] = refers_to
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    warc_header = "\r\n".join(["WARC/1.1", *lines]).encode()
    return fields["WARC-Record-ID"], b"".join(
        [warc_header, _BLANK_LINE, http_header, body, _BLANK_LINE]
    )


def parse_record(frame: bytes, offset: int) -> Record:
    """Parse the record at ``offset`` in a decompressed frame.

    Raises:
        CorruptArchiveError: If no record starts at ``offset`` or the payload digest does not match.
    """
    if not frame.startswith(b"WARC/1.", offset):
        raise CorruptArchiveError(f"no record starts at offset {offset}")
    fields, block_start = _parse_headers(frame, offset)
    http_fields, body_start = _parse_headers(frame, block_start)
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    payload = None
    if fields["WARC-Type"] == "response":
        payload = frame[body_start : block_start + int(fields["Content-Length"])]
        if _digest(payload) != digest:
            raise CorruptArchiveError(
                f"the payload of {fields['WARC-Record-ID']} has changed"
            )
    page_id, refers_to = (
        int(fields[name]) if name in fields else None
        for name in ("WARC-Page-ID", "WARC-Refers-To-Page-ID")
    )
    return Record(
        record_id=fields["WARC-Record-ID"],
        record_type=fields["WARC-Type"],
        page_id=page_id,
        url=fields["WARC-Target-URI"],
        payload_bytes=int(http_fields["Content-Length"]),
        payload_digest=digest,
        refers_to_record=fields.get("WARC-Refers-To"),
        refers_to=refers_to,
        payload=payload,
    )


def _parse_headers(frame: bytes, start: int) -> tuple[dict[str, str], int]:
    """Return the header fields, skipping the start line, and the offset just past the headers."""
    end = frame.index(_BLANK_LINE, start)
    _, *lines = frame[start:end].decode().split("\r\n")
    return dict(line.split(": ", 1) for line in lines), end + len(_BLANK_LINE)


def _digest(payload: bytes) -> str:
    return base64.b32encode(
        hashlib.sha1(payload, usedforsecurity=False).digest()
    ).decode()


def _record_id(page_id: int | None, digest: str) -> str:
    """Build a deterministic id that revisit records can derive and that is stable across retries."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'urn:sha1:{digest}#{page_id}').urn}>"
