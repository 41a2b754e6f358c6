"""Build and parse WARC 1.1 records (ISO 28500): a version line, header fields, a blank line, a block and two CRLFs."""

import base64
import hashlib
import io
import string
import uuid
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PLACEHOLDER_URL = "about:blank"
RECORD_TERMINATOR = b"\r\n\r\n"

_READ_CHUNK_BYTES = 1 << 20


def build_page_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    date: str,
    original: dict | None = None,
) -> bytes:
    """Build a response record for a page, or a revisit record if ``original`` (``page_id`` and ``url``) is given."""
    digest = f"sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}"
    http_header = (
        f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}".encode()
        + RECORD_TERMINATOR
    )
    block = http_header if original else http_header + payload
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _make_record_id(page_id, url, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _format_target_uri(url),
        "WARC-Payload-Digest": digest,
        "Page-ID": page_id,
    }
    if original:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(
                original["page_id"], original["url"], digest
            ),
            "WARC-Refers-To-Target-URI": _format_target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return b"".join(
        ["\r\n".join(lines).encode(), RECORD_TERMINATOR, block, RECORD_TERMINATOR]
    )


def read_header(stream: BinaryIO) -> tuple[bytes, dict[str, str]] | None:
    """Return the next record's raw header and its fields keyed by lower-case name, or None at end of stream."""
    while (line := stream.readline(_READ_CHUNK_BYTES)) in (b"\r\n", b"\n"):
        pass
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise ValueError(f"Expected a WARC record, found {line[:40]!r}")
    lines = [line]
    while lines[-1].strip(b"\r\n"):
        lines.append(stream.readline())
    fields = _fields(lines[1:-1])
    if not lines[-1] or not fields.get("content-length", "").isdecimal():
        raise ValueError("A WARC header is cut short or has no Content-Length")
    return b"".join(lines), fields


def read_block(stream: BinaryIO, fields: dict[str, str]) -> Iterator[bytes]:
    """Yield the content block that follows a header, in chunks of bounded size."""
    remaining = int(fields["content-length"])
    while remaining:
        chunk = stream.read(min(remaining, _READ_CHUNK_BYTES))
        if not chunk:
            raise ValueError("A WARC record is cut short")
        remaining -= len(chunk)
        yield chunk


def parse_record(record: bytes) -> dict:
    """Parse a record into ``fields``, ``payload``, ``payload_bytes`` and ``payload_digest`` (hexadecimal SHA-1).

    A revisit record has no payload of its own, so its size and digest come from its headers, or are null.
    """
    stream = io.BytesIO(record)
    _, fields = read_header(stream)
    payload = b"".join(read_block(stream, fields))
    http_fields = {}
    if fields.get("content-type", "").startswith("application/http"):
        http_header, _, payload = payload.partition(RECORD_TERMINATOR)
        http_fields = _fields(http_header.splitlines()[1:])
    if fields.get("warc-type") != "revisit":
        size = len(payload)
        digest = hashlib.sha1(payload).hexdigest()
    else:
        declared_length = http_fields.get("content-length", "")
        declared_digest = fields.get("warc-payload-digest", "").removeprefix("sha1:")
        payload = None
        size = int(declared_length) if declared_length.isdecimal() else None
        digest = (
            base64.b32decode(declared_digest, casefold=True).hex()
            if len(declared_digest) == 32
            else None
        )
    return {
        "fields": fields,
        "payload": payload,
        "payload_bytes": size,
        "payload_digest": digest,
    }


def _fields(lines: list[bytes]) -> dict[str, str]:
    """Parse header lines into fields. A line that starts with whitespace continues the previous field."""
    fields, name = {}, ""
    for line in lines:
        text = line.decode(errors="replace")
        if text.startswith((" ", "\t")) and name:
            fields[name] += f" {text.strip()}"
        else:
            name, _, value = text.partition(":")
            fields[name := name.strip().lower()] = value.strip()
    return fields


def _format_target_uri(url: str | None) -> str:
    return quote(url, safe=string.punctuation) if url else PLACEHOLDER_URL


def _make_record_id(page_id: int | None, url: str | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{url} {page_id} {digest}').urn}>"
