"""Reader for versions 1 and 2 of ARC, the web archive format that preceded WARC.

Each record is a header line ending in a content length, followed by that many bytes. The first record,
`filedesc://`, declares the version of the headers that follow.
"""

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime
from gzip import BadGzipFile
from typing import BinaryIO

# Header line patterns by ARC version. Old crawlers left spaces in URLs and content types.
_COMMON_FIELDS = rb"(?P<url>\S.*?) (?P<address>\S+) (?P<date>\d{8}(?:\d\d){0,3}) (?P<content_type>.*?)"
HEADER_PATTERNS = {
    1: re.compile(_COMMON_FIELDS + rb" (?P<length>\d{1,18})\r?\n"),
    2: re.compile(
        _COMMON_FIELDS
        + rb" (?P<status>\d+|-) (?P<checksum>\S+) (?P<location>\S+) (?P<offset>\d+) (?P<file_name>\S+)"
        + rb" (?P<length>\d{1,18})\r?\n"
    ),
}
FILEDESC_PREFIX = b"filedesc:"
READ_CHUNK_BYTES = 1 << 20


@dataclass(frozen=True)
class ArcRecord:
    """A captured resource and its crawl metadata. `block` is the raw response, including protocol headers."""

    url: str
    address: str
    captured_at: datetime
    content_type: str
    block: bytes

    @property
    def describes_file(self) -> bool:
        """Whether this is the `filedesc` record at the start of a file."""
        return self.url.startswith(FILEDESC_PREFIX.decode())


def read_arc(stream: BinaryIO, errors: list[str]) -> Iterator[ArcRecord]:
    """Yield complete records. For each corrupt section, append a message to `errors` and resume at the next header."""
    version, resyncing = 1, False
    try:
        while line := stream.readline(READ_CHUNK_BYTES):
            if not line.strip():
                continue
            # A version 2 header also matches the version 1 pattern, with the extra fields in the content type.
            header = HEADER_PATTERNS[
                1 if line.startswith(FILEDESC_PREFIX) else version
            ].fullmatch(line)
            captured_at = header and _parse_date(header["date"])
            if not captured_at:
                if not resyncing:
                    errors.append(
                        f"no header of version {version} at byte {stream.tell() - len(line)}"
                    )
                resyncing = True
                continue
            block, resyncing = read_exactly(stream, int(header["length"])), False
            if line.startswith(FILEDESC_PREFIX):
                version = 2 if block.startswith(b"2 ") else 1
            url, address, content_type = (
                header[name].decode(errors="replace")
                for name in ("url", "address", "content_type")
            )
            yield ArcRecord(url, address, captured_at, content_type, block)
    except (EOFError, BadGzipFile, zlib.error) as error:
        errors.append(f"the rest is unreadable: {error}")


def read_exactly(stream: BinaryIO, length: int) -> bytes:
    """Read exactly `length` bytes, in chunks so that a corrupt length cannot trigger a huge upfront allocation."""
    chunks = []
    while length:
        chunks.append(stream.read(min(length, READ_CHUNK_BYTES)))
        if not chunks[-1]:
            raise EOFError(f"a record lacks {length} of its declared bytes")
        length -= len(chunks[-1])
    return b"".join(chunks)


def _parse_date(digits: bytes) -> datetime | None:
    timestamp = digits.decode().ljust(14, "0")
    try:
        return datetime.fromisoformat(f"{timestamp[:8]}T{timestamp[8:]}")
    except ValueError:
        return None
