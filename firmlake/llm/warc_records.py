"""Serialize and parse WARC 1.1 records, each a separate gzip member to allow random access."""

import base64
import hashlib
import string
import uuid
import zlib
from urllib.parse import quote

RESPONSE, REVISIT = "response", "revisit"

_GZIP_WBITS = 31
_BLANK_LINE = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: bytes) -> str:
    """Return the SHA-1 digest in uppercase Base32, the convention for web archives."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def pack_record(page: dict, digest: str, original: dict | None, date: str) -> bytes:
    """Serialize a response record with the page's ``payload``, or a revisit of ``original``.

    Pages have a ``page_id`` and a ``url``. Non-null ids are written to extension fields.
    """
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(page["payload"]),
    }
    block = _format_headers("HTTP/1.1 200 OK", http_headers) + (
        b"" if original else page["payload"]
    )
    fields = {
        "WARC-Type": REVISIT if original else RESPONSE,
        "WARC-Record-ID": _record_id(page, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _sanitize_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, digest, date),
            "WARC-Refers-To-Target-URI": _sanitize_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    return zlib.compress(
        _format_headers("WARC/1.1", fields) + block + _BLANK_LINE,
        level=3,
        wbits=_GZIP_WBITS,
    )


def unpack_record(member: bytes) -> dict:
    """Parse a record, raising ``ValueError`` if a response's payload doesn't match its digest."""
    fields, body = _parse_headers(zlib.decompress(member, wbits=_GZIP_WBITS))
    http_headers, payload = _parse_headers(body[: int(fields["content-length"])])
    digest = fields["warc-payload-digest"].removeprefix("sha1:")
    is_revisit = fields["warc-type"] == REVISIT
    if not is_revisit and payload_digest(payload) != digest:
        raise ValueError(
            f"the payload of {fields['warc-record-id']} doesn't match its digest"
        )
    page_id, refers_to = (fields.get(name) for name in ("page-id", "refers-to-page-id"))
    return {
        "page_id": page_id and int(page_id),
        "target_uri": fields["warc-target-uri"],
        "record_type": fields["warc-type"],
        "payload_digest": digest,
        "payload_bytes": (
            int(http_headers["content-length"]) if is_revisit else len(payload)
        ),
        "refers_to": refers_to and int(refers_to),
        "payload": None if is_revisit else payload,
    }


def _sanitize_uri(url: str | None) -> str:
    """Percent-encode spaces, line breaks and other URL characters that are unsafe in a header."""
    return quote(url or "about:blank", safe=string.punctuation)


def _record_id(page: dict, digest: str, date: str) -> str:
    name = f"{page['page_id']} {page['url']} {digest} {date}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _format_headers(start_line: str, fields: dict) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([start_line, *lines]).encode() + _BLANK_LINE


def _parse_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = message.partition(_BLANK_LINE)
    lines = (line.partition(":") for line in header.decode().split("\r\n")[1:])
    return {name.lower(): value.strip() for name, _, value in lines}, body
