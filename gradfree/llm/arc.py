"""Reader for ARC files, the web archive format that preceded WARC.

Each record is a header line followed by a block of the length declared in the header. The first
record, ``filedesc://...``, declares the version, which determines the fields of later headers.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime

# Header patterns by version. URLs should not contain spaces, but some legacy crawlers left them in.
_COMMON_FIELDS = (
    rb"(?P<url>\S[^\n]*?) (?P<ip>\S+) (?P<date>\d{14}|\d{12}) (?P<media_type>\S+) "
)
_V2_FIELDS = (
    rb"(?P<status>\S+) (?P<checksum>\S+) (?P<location>\S+) (?P<at>\S+) (?P<file>\S+) "
)
_LENGTH_FIELD = rb"(?P<length>\d{1,18})\r?\n"
_HEADER_LINES = {
    1: re.compile(_COMMON_FIELDS + _LENGTH_FIELD),
    2: re.compile(_COMMON_FIELDS + _V2_FIELDS + _LENGTH_FIELD),
}
_LINE_BREAKS = re.compile(rb"[\r\n]*")
_GZIP_MAGIC = b"\x1f\x8b"
_READ_BYTES = 2**14

DESCRIPTION_SCHEME = "filedesc://"


@dataclass(frozen=True)
class ArcRecord:
    """An ARC record with the byte offset of its header line in the decompressed file."""

    offset: int
    url: str
    ip: str
    date: datetime
    media_type: str
    block: bytes


def decompress_archive(content: bytes | None) -> tuple[bytes, bool]:
    """Decompress any gzip members and return the bytes and whether decompression completed."""
    if not content or not content.startswith(_GZIP_MAGIC):
        return content or b"", True
    chunks, offset = [], 0
    while offset < len(content):
        decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
        while not decompressor.eof:
            compressed = content[offset : offset + _READ_BYTES]
            try:
                chunks.append(decompressor.decompress(compressed))
            except zlib.error:
                compressed = b""
            if not compressed:
                return b"".join(chunks), False
            offset += len(compressed) - len(decompressor.unused_data)
    return b"".join(chunks), True


class ArcFile:
    """Iterable over the records of a plain or gzipped ARC file. Supports concatenated files.

    A line is skipped and counted in ``unreadable_bytes`` if it is not a valid header for the
    current version, or if its declared length does not end at a line break within the file.
    """

    def __init__(self, content: bytes | None):
        self._data, self.unpacked_whole = decompress_archive(content)
        self.unreadable_bytes = 0

    def __iter__(self) -> Iterator[ArcRecord]:
        data, offset, versions = self._data, 0, tuple(_HEADER_LINES)
        self.unreadable_bytes = 0
        while (offset := _LINE_BREAKS.match(data, offset).end()) < len(data):
            is_filedesc = data.startswith(DESCRIPTION_SCHEME.encode(), offset)
            parse_results = (
                self._read(offset, v)
                for v in (_HEADER_LINES if is_filedesc else versions)
            )
            record, end = next(
                filter(None, parse_results), (None, data.find(b"\n", offset) + 1)
            )
            end = end or len(data)
            if record is None:
                self.unreadable_bytes += end - offset
            else:
                if is_filedesc:
                    declared_versions = [
                        v for v in _HEADER_LINES if record.block.startswith(b"%d " % v)
                    ]
                    versions = declared_versions or tuple(_HEADER_LINES)
                yield record
            offset = end

    def _read(self, offset: int, version: int) -> tuple[ArcRecord, int] | None:
        header = _HEADER_LINES[version].match(self._data, offset)
        if header is None:
            return None
        end = header.end() + int(header["length"])
        # Some writers include the trailing line break in the block length.
        if end != len(self._data) and b"\n" not in self._data[end - 1 : end + 2]:
            return None
        timestamp = header["date"].decode()
        try:
            date = datetime.fromisoformat(f"{timestamp[:8]}T{timestamp[8:]}Z")
        except ValueError:
            return None
        url, ip, media_type = (
            header[key].decode(errors="replace") for key in ("url", "ip", "media_type")
        )
        return (
            ArcRecord(
                offset, url, ip, date, media_type, self._data[header.end() : end]
            ),
            end,
        )
