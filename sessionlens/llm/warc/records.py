"""Encode and decode individual WARC 1.1 (ISO 28500) response and revisit records."""

import uuid
from string import punctuation
from typing import Any
from urllib.parse import quote

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"


def encode(page: dict[str, Any], date: str) -> bytes:
    """Serialize a page as a WARC record. A page with an ``original`` becomes a revisit record with no payload."""
    original = page["original"]
    digest = page["payload_digest"]
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['payload_bytes']}"
    block = http_header.encode() + _BLANK_LINE + (b"" if original else page["payload"])
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_target_uri(page),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Page-ID": page["page_id"],
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, digest, date),
            "WARC-Refers-To-Target-URI": _encode_target_uri(original),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    warc_header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    return warc_header.encode() + _BLANK_LINE + block + _BLANK_LINE


def decode(record: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a WARC record into its header fields and HTTP payload."""
    warc_header, _, body = record.partition(_BLANK_LINE)
    version, *lines = warc_header.decode().split("\r\n")
    fields = {
        name: value for name, _, value in (line.partition(": ") for line in lines)
    }
    if not version.startswith("WARC/") or fields.get("Content-Length") != str(
        len(body) - len(_BLANK_LINE)
    ):
        raise ValueError("The bytes are not one whole WARC record.")
    return fields, body[: -len(_BLANK_LINE)].partition(_BLANK_LINE)[2]


def _encode_target_uri(page: dict[str, Any]) -> str:
    """Percent-encode the URL to printable ASCII so that line breaks cannot inject header fields."""
    return quote(page["url"] or "about:blank", safe=punctuation)


def _record_id(page: dict[str, Any], digest: str, date: str) -> str:
    name = f"{_encode_target_uri(page)} {page['page_id']} {digest} {date}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"
