"""Encode and decode WARC 1.1 (ISO 28500) records, each compressed as its own gzip member."""

import base64
import hashlib
import string
import uuid
import zlib
from typing import NamedTuple
from urllib.parse import quote

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 31


class Capture(NamedTuple):
    """A single fetch of a page. `timestamp` is ISO 8601, e.g. 2024-05-01T12:00:00Z."""

    page_id: int
    url: str | None
    timestamp: str

    @property
    def uri(self) -> str:
        """The URL with whitespace and non-ASCII characters percent-encoded, or a URN if missing."""
        return (
            quote(self.url, safe=string.punctuation)
            if self.url
            else f"urn:page:{self.page_id}"
        )

    @property
    def record_id(self) -> str:
        """A deterministic id, so that a revisit in any task can reference a record in another file."""
        name = f"{self.page_id} {self.timestamp} {self.url}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def payload_digest(payload: bytes) -> str:
    """Return the SHA-1 digest of a payload as uppercase base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def encode(capture: Capture, payload: bytes, original: Capture | None = None) -> bytes:
    """Encode a response record, or a revisit record without the payload if `original` is given."""
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        b"Content-Length: %d\r\n\r\n%b" % (len(payload), b"" if original else payload)
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": capture.record_id,
        "WARC-Date": capture.timestamp,
        "WARC-Target-URI": capture.uri,
        "WARC-Page-ID": capture.page_id,
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": original.record_id,
            "WARC-Refers-To-Target-URI": original.uri,
            "WARC-Refers-To-Date": original.timestamp,
        }
    header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    return zlib.compress(
        header.encode() + _BLANK_LINE + block + _BLANK_LINE, 3, _GZIP_WBITS
    )


def decode(gzip_member: bytes) -> tuple[dict[str, str], bytes]:
    """Decode a record into its header fields and HTTP payload. Raises an error if it is corrupt."""
    header, _, body = zlib.decompress(gzip_member, _GZIP_WBITS).partition(_BLANK_LINE)
    version, *lines = header.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    length = int(fields["Content-Length"])
    if not version.startswith("WARC/") or body[length:] != _BLANK_LINE:
        raise ValueError(
            f"Record {fields.get('WARC-Record-ID')} is not a whole WARC record"
        )
    return fields, body[:length].partition(_BLANK_LINE)[2]
