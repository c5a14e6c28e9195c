"""Find the WARC records that start in a given byte range of a multi-member gzip file."""

import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

GZIP_MAGIC = b"\x1f\x8b\x08"
GZIP_FORMAT = 16 + zlib.MAX_WBITS
RECORD_END = b"\r\n\r\n"

_HEADER_PATTERN = re.compile(rb"WARC/\d+\.\d+\r\n(?:[^\r\n]+\r\n)+\r\n")
_TYPE_PATTERN = re.compile(rb"\nWARC-Type:", re.IGNORECASE)
_LENGTH_PATTERN = re.compile(
    rb"\nContent-Length:[ \t]*(\d{1,18})[ \t]*\r", re.IGNORECASE
)
_CHUNK_BYTES = 8 << 10
# Maximum size of a stored (uncompressed) deflate block, after which a new block header follows.
_STORED_BLOCK_BYTES = 65_535


class Member(NamedTuple):
    """A WARC record, or a corrupt region if ``header`` is None."""

    offset: int
    end: int
    header: bytes | None = None
    block: bytes | None = None


def read_members_in_range(
    file: BinaryIO, size: int, start: int, stop: int
) -> Iterator[Member]:
    """Yield each record that starts in the range, in full, and any corrupt region following it."""
    sync_offset = _find_sync_offset(file, size, start, stop)
    record_offset = 0
    for member in _iter_members(file, size, sync_offset):
        if member.header:
            record_offset = member.offset
        if record_offset >= stop:
            return
        if record_offset >= start:
            yield member


def _find_sync_offset(file: BinaryIO, size: int, start: int, stop: int) -> int:
    """Find an offset, at or before the range's first record, that a sequential read would reach.

    A payload may be a nested archive whose records deflate stores verbatim, so they decode as
    false positives. Such a run of records breaks at the end of the stored block. If a run breaks
    that early, which corruption can also cause, the search is retried with a larger lookback.
    """
    lookback = 0
    while start > lookback:
        candidate = _find_next_record(file, start - lookback, stop)
        if candidate is None:
            return size
        for member in _iter_members(file, size, candidate):
            if not member.header:
                break
            if member.end == size or member.end - candidate > _STORED_BLOCK_BYTES:
                return candidate
        lookback = 2 * lookback + _STORED_BLOCK_BYTES
    return 0


def _iter_members(file: BinaryIO, size: int, offset: int) -> Iterator[Member]:
    while offset < size:
        member = _read_record_at(file, offset)
        if member is None:
            member = Member(offset, _find_next_record(file, offset + 1, size) or size)
        yield member
        offset = member.end


def _find_next_record(file: BinaryIO, start: int, stop: int) -> int | None:
    """Scan the range for gzip magic bytes and return the first valid record's offset, or None."""
    for chunk_start in range(start, stop, _CHUNK_BYTES):
        file.seek(chunk_start)
        chunk = file.read(min(_CHUNK_BYTES, stop - chunk_start) + len(GZIP_MAGIC) - 1)
        for candidate in re.finditer(GZIP_MAGIC, chunk):
            if _read_record_at(file, chunk_start + candidate.start()):
                return chunk_start + candidate.start()
    return None


def _read_record_at(file: BinaryIO, offset: int) -> Member | None:
    """Return the member at ``offset``, or None if its header, length or checksum is invalid."""
    file.seek(offset)
    decompressor = zlib.decompressobj(GZIP_FORMAT)
    data = bytearray()
    sizes = None
    while not decompressor.eof:
        chunk = file.read(_CHUNK_BYTES)
        try:
            data += decompressor.decompress(chunk)
        except zlib.error:
            return None
        if (
            sizes is None
            and RECORD_END in data
            and not (sizes := _declared_sizes(data))
        ):
            return None
        is_too_long = sizes and len(data) > sum(sizes) + len(RECORD_END)
        if not chunk or is_too_long or not b"WARC/".startswith(data[:5]):
            return None
    if sizes is None or data[sum(sizes) :] != RECORD_END:
        return None
    header = bytes(data[: sizes[0]])
    block = bytes(memoryview(data)[sizes[0] : sum(sizes)])
    return Member(offset, file.tell() - len(decompressor.unused_data), header, block)


def _declared_sizes(data: bytearray) -> tuple[int, int] | None:
    """Return the header and block sizes of the record at the start of ``data``, or None."""
    header = _HEADER_PATTERN.match(data)
    length = (
        header and _TYPE_PATTERN.search(header[0]) and _LENGTH_PATTERN.search(header[0])
    )
    return (header.end(), int(length[1])) if length else None
