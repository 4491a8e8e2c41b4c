"""Read WARC 1.1 records (ISO 28500) and build them from ARC captures."""

import hashlib
import re
import uuid
from base64 import b32encode
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import BinaryIO, Self
from urllib.parse import quote

from claimloom.llm.arc import ArcRecord, read_exactly

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_RESPONSE_CONTENT_TYPE = "application/http;msgtype=response"
END_OF_HEAD = re.compile(rb"\r?\n\r?\n|\Z")
UNSAFE_IN_URI = re.compile(r"[\x00-\x20]")

# The block digests that are verified: SHA-1 and SHA-256, in base 16 or 32.
KNOWN_DIGEST = re.compile(
    r"sha1:(?:[0-9a-f]{40}|[a-z2-7]{32})|sha256:(?:[0-9a-f]{64}|[a-z2-7]{52})"
)

# Header fields that describe a record or frame its content block. Field names are case-insensitive.
RECORD_FIELDS = (
    "WARC-Record-ID",
    "WARC-Type",
    "WARC-Target-URI",
    "WARC-Date",
    "WARC-Refers-To",
    "WARC-Payload-Digest",
    "Content-Type",
)
CANONICAL_FIELD_NAMES = {
    name.lower().encode(): name
    for name in (*RECORD_FIELDS, "Content-Length", "WARC-Block-Digest")
}


@dataclass(frozen=True)
class WarcRecord:
    """A WARC record: header fields and a content block split into HTTP headers (if any) and payload."""

    fields: Mapping[str, str]
    http_head: bytes
    payload: bytes

    @classmethod
    def of_block(cls, fields: Mapping[str, str], block: bytes) -> Self:
        """Build a record from its header fields and raw content block."""
        is_http = fields.get("Content-Type", "").startswith("application/http")
        payload_start = END_OF_HEAD.search(block).end() if is_http else 0
        return cls(fields, block[:payload_start], block[payload_start:])

    @classmethod
    def of_capture(cls, capture: ArcRecord, file_path: str, ordinal: int) -> Self:
        """Convert the n-th record of an ARC file to a WARC record with a deterministic ID."""
        if capture.describes_file:
            record_type = "warcinfo"
            content_type = "text/plain"
        elif capture.block.startswith(b"HTTP/"):
            record_type = "response"
            content_type = HTTP_RESPONSE_CONTENT_TYPE
        else:
            record_type = "response" if capture.url.startswith("dns:") else "resource"
            content_type = (
                capture.content_type
                if "/" in capture.content_type
                else "application/octet-stream"
            )
        date = f"{capture.captured_at.isoformat()}Z"
        record_uuid = uuid.uuid5(
            uuid.NAMESPACE_URL, f"{file_path}#{ordinal} {date} {capture.url}"
        )
        fields = {
            "WARC-Type": record_type,
            "WARC-Record-ID": f"<{record_uuid.urn}>",
            "WARC-Date": date,
        }
        record = cls.of_block({**fields, "Content-Type": content_type}, capture.block)
        if capture.describes_file:
            return record
        target_fields = {
            "WARC-Target-URI": UNSAFE_IN_URI.sub(
                lambda match: quote(match[0]), capture.url
            ),
            "WARC-Payload-Digest": _digest(record.payload),
            **(
                {}
                if capture.address in ("-", "0.0.0.0")
                else {"WARC-IP-Address": capture.address}
            ),
        }
        return cls({**record.fields, **target_fields}, record.http_head, record.payload)

    def revisiting(self, record_id: str, url: str, date: str) -> Self:
        """Return a revisit record that omits the payload and refers to a record with an identical one."""
        revisit_fields = {
            "WARC-Type": "revisit",
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": record_id,
            "WARC-Refers-To-Target-URI": url,
            "WARC-Refers-To-Date": date,
            "WARC-Truncated": "length",
        }
        return type(self)({**self.fields, **revisit_fields}, self.http_head, b"")

    def encode(self) -> bytes:
        """Serialize the record in WARC format, adding its block digest and content length."""
        block = self.http_head + self.payload
        fields = {
            **self.fields,
            "WARC-Block-Digest": _digest(block),
            "Content-Length": len(block),
        }
        header = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
        return b"".join([b"WARC/1.1\r\n", header.encode(), b"\r\n", block, b"\r\n\r\n"])


def read_warc(stream: BinaryIO) -> Iterator[WarcRecord]:
    """Yield the records of a WARC file from any writer. Raise on truncation, malformed records or digest mismatches."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"a WARC record cannot start with {line[:40]!r}")
        fields = _read_fields(stream)
        if not fields.get("Content-Length", "").isdecimal():
            raise ValueError(
                f"record {fields.get('WARC-Record-ID')} does not declare its length"
            )
        block = read_exactly(stream, int(fields["Content-Length"]))
        if _is_digest_mismatch(block, fields.get("WARC-Block-Digest", "")):
            raise ValueError(
                f"record {fields.get('WARC-Record-ID')} does not match its digest"
            )
        yield WarcRecord.of_block(fields, block)


def _read_fields(stream: BinaryIO) -> dict[str, str]:
    """Parse a record's header fields, treating lines with leading whitespace as continuation lines."""
    fields, name = {}, None
    while line := stream.readline().rstrip():
        if name and line.startswith((b" ", b"\t")):
            fields[name] = (
                f"{fields[name]} {line.lstrip().decode(errors='replace')}".lstrip(" ")
            )
        else:
            raw_name, _, value = line.partition(b":")
            name = CANONICAL_FIELD_NAMES.get(raw_name.lower()) or raw_name.decode()
            fields[name] = value.lstrip().decode(errors="replace")
    return fields


def _is_digest_mismatch(block: bytes, declared_digest: str) -> bool:
    """Return True if the declared digest has a supported format and does not match the block."""
    declared_digest = declared_digest.lower().rstrip("=")
    if not KNOWN_DIGEST.fullmatch(declared_digest):
        return False
    algorithm, value = declared_digest.split(":")
    digest = hashlib.new(algorithm, block).digest()
    return value != digest.hex() and value != b32encode(digest).decode().lower().rstrip(
        "="
    )


def _digest(content: bytes) -> str:
    return f"sha256:{hashlib.sha256(content).hexdigest()}"
