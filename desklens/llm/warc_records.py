"""Encoding and decoding of individual WARC 1.1 records (ISO 28500)."""

import base64
import hashlib
import re
from collections.abc import Mapping
from urllib.parse import quote

from desklens.llm.seekable import CorruptBundleError

RESPONSE, REVISIT = "response", "revisit"

_VERSION = "WARC/1.1"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNKNOWN_URI = "urn:unknown"
_BLANK_LINE = b"\r\n\r\n"
_INVALID_HEADER_CHARS = re.compile(r"[\x00-\x20\x7f]")


def encode_record(page: Mapping, date: str) -> bytes:
    """Serialize a row from the archive writer as a WARC record.

    A revisit omits the payload but keeps the HTTP header, which records the payload length.
    """
    http_header = (
        "HTTP/1.1 200 OK\r\n"
        "Content-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(page['payload'])}\r\n\r\n"
    ).encode()
    original = page["original"]
    block = http_header if original else http_header + page["payload"]
    fields = {
        "WARC-Type": REVISIT if original else RESPONSE,
        "WARC-Record-ID": f"<{page['record_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": _encode_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{payload_digest(page['payload'])}",
        "Page-ID": page["page_id"],
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Truncated": "length",
            "WARC-Refers-To": f"<{original['record_id']}>",
            "WARC-Refers-To-Target-URI": _encode_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    fields |= {
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    lines = [
        _VERSION,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return b"".join(["\r\n".join(lines).encode(), _BLANK_LINE, block, _BLANK_LINE])


def decode_record(record: bytes) -> dict:
    """Parse a record written by :func:`encode_record` and verify its payload digest."""
    version, fields, block_start = _parse_header(record, 0)
    block_end = len(record) - len(_BLANK_LINE)
    if version != _VERSION or block_start + int(fields["Content-Length"]) != block_end:
        raise CorruptBundleError("the index does not point at one whole record")
    _, http_fields, payload_start = _parse_header(record, block_start)
    payload = (
        record[payload_start:block_end] if fields["WARC-Type"] == RESPONSE else None
    )
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if payload is not None and payload_digest(payload) != digest:
        raise CorruptBundleError(
            f"the payload of {fields['WARC-Record-ID']} has another digest"
        )
    return {
        "record_id": fields["WARC-Record-ID"][1:-1],
        "record_type": fields["WARC-Type"],
        "page_id": _parse_optional_int(fields.get("Page-ID")),
        "url": (
            None
            if fields["WARC-Target-URI"] == _UNKNOWN_URI
            else fields["WARC-Target-URI"]
        ),
        "payload_bytes": int(http_fields["Content-Length"]),
        "payload_digest": digest,
        "refers_to": _parse_optional_int(fields.get("Refers-To-Page-ID")),
        "refers_to_record": fields.get("WARC-Refers-To", "")[1:-1] or None,
        "payload": payload,
    }


def payload_digest(payload: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest of a payload."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _parse_header(data: bytes, offset: int) -> tuple[str, dict[str, str], int]:
    """Parse a WARC or HTTP header, returning its first line, its fields and the body offset."""
    end = data.index(_BLANK_LINE, offset)
    first_line, *lines = data[offset:end].decode().split("\r\n")
    return (
        first_line,
        dict(line.split(": ", 1) for line in lines),
        end + len(_BLANK_LINE),
    )


def _encode_uri(url: str | None) -> str:
    return (
        _UNKNOWN_URI
        if url is None
        else _INVALID_HEADER_CHARS.sub(lambda match: quote(match[0]), url)
    )


def _parse_optional_int(field: str | None) -> int | None:
    return None if field is None else int(field)
