"""Locate the members of a ZIP file from its central directory, using a few small range reads."""

import struct
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa

STORED, DEFLATED = 0, 8


class _RecordLayout(NamedTuple):
    signature: bytes
    layout: str

    @property
    def size(self) -> int:
        return struct.calcsize(self.layout)

    def fields(self, data: bytes, offset: int = 0) -> tuple[int, ...]:
        if (
            not data.startswith(self.signature, offset)
            or len(data) < offset + self.size
        ):
            raise ValueError("the ZIP directory is damaged")
        return struct.unpack_from(self.layout, data, offset)[1:]


# ZIP record signatures and struct layouts. Unused fields are skipped as padding.
_END_OF_DIRECTORY = _RecordLayout(b"PK\x05\x06", "<4s6xHLLH")
_ZIP64_LOCATOR = _RecordLayout(b"PK\x06\x07", "<4s4xQ4x")
_ZIP64_END_OF_DIRECTORY = _RecordLayout(b"PK\x06\x06", "<4s28xQQQ")
_DIRECTORY_ENTRY = _RecordLayout(b"PK\x01\x02", "<4s4xHH8xLLHHH8xL")
_LOCAL_HEADER = _RecordLayout(b"PK\x03\x04", "<4s22xHH")
_ZIP64_EXTRA, _SEE_ZIP64 = 1, 0xFFFFFFFF
_ENCRYPTED, _UTF8_NAME = 0x1, 0x800
_MAX_COMMENT_BYTES = 0xFFFF
_CHUNK_BYTES = 2**18


class Member(NamedTuple):
    """A ZIP member whose data occupies `size` bytes at offset `start`, compressed with `method`."""

    name: str
    method: int
    start: int
    size: int


def list_members(file: pa.NativeFile) -> Iterator[Member]:
    """Yield the members of a ZIP or ZIP64 file. Raises ValueError if it is corrupt or encrypted."""
    entry_count, directory_size, directory_offset = _locate_central_directory(file)
    directory = file.read_at(directory_size, directory_offset)
    offset = 0
    for _ in range(entry_count):
        entry = _DIRECTORY_ENTRY.fields(directory, offset)
        (
            flags,
            method,
            compressed_size,
            uncompressed_size,
            name_size,
            extra_size,
            comment_size,
            header_offset,
        ) = entry
        offset += _DIRECTORY_ENTRY.size
        name = directory[offset : offset + name_size].decode(
            "utf-8" if flags & _UTF8_NAME else "cp437"
        )
        if flags & _ENCRYPTED:
            raise ValueError(f"the member {name} is encrypted")
        extra = directory[offset + name_size : offset + name_size + extra_size]
        _, compressed_size, header_offset = _apply_zip64_extra(
            [uncompressed_size, compressed_size, header_offset], extra
        )
        offset += name_size + extra_size + comment_size
        # The local header has its own name and extra fields, so it must be read to find the data offset.
        variable_fields_size = sum(
            _LOCAL_HEADER.fields(file.read_at(_LOCAL_HEADER.size, header_offset))
        )
        yield Member(
            name,
            method,
            header_offset + _LOCAL_HEADER.size + variable_fields_size,
            compressed_size,
        )


def iter_member_chunks(file: pa.NativeFile, member: Member) -> Iterator[bytes]:
    """Stream a member's uncompressed content in chunks."""
    if member.method not in (STORED, DEFLATED):
        raise ValueError(
            f"the member {member.name} uses the unsupported compression method {member.method}"
        )
    stop = member.start + member.size
    chunks = (
        file.read_at(min(_CHUNK_BYTES, stop - offset), offset)
        for offset in range(member.start, stop, _CHUNK_BYTES)
    )
    return (
        chunks
        if member.method == STORED
        else decompress_chunks(chunks, -zlib.MAX_WBITS)
    )


def decompress_chunks(chunks: Iterable[bytes], window_bits: int) -> Iterator[bytes]:
    """Incrementally decompress one or more concatenated streams."""
    decompressor = zlib.decompressobj(window_bits)
    for chunk in chunks:
        while chunk:
            yield decompressor.decompress(chunk)
            chunk = decompressor.unused_data
            if decompressor.eof:
                decompressor = zlib.decompressobj(window_bits)


def _locate_central_directory(file: pa.NativeFile) -> tuple[int, ...]:
    """Return the central directory's entry count, size and offset."""
    end_record_size = _END_OF_DIRECTORY.size
    locator_size = _ZIP64_LOCATOR.size
    tail_size = min(file.size(), locator_size + end_record_size + _MAX_COMMENT_BYTES)
    tail = file.read_at(tail_size, file.size() - tail_size)
    # The signature may also appear in the archive comment. The real record is the one whose comment ends at EOF.
    offset = max(tail_size - end_record_size + 1, 0)
    while (offset := tail.rfind(_END_OF_DIRECTORY.signature, 0, offset + 3)) >= 0:
        *directory_info, comment_size = _END_OF_DIRECTORY.fields(tail, offset)
        if offset + end_record_size + comment_size != tail_size:
            continue
        if offset >= locator_size and tail.startswith(
            _ZIP64_LOCATOR.signature, offset - locator_size
        ):
            (zip64_offset,) = _ZIP64_LOCATOR.fields(tail, offset - locator_size)
            return _ZIP64_END_OF_DIRECTORY.fields(
                file.read_at(_ZIP64_END_OF_DIRECTORY.size, zip64_offset)
            )
        return tuple(directory_info)
    raise ValueError("the file does not end with a ZIP directory")


def _apply_zip64_extra(values: list[int], extra: bytes) -> list[int]:
    """Replace any of an entry's sizes or offset that overflowed 32 bits with values from its ZIP64 extra field."""
    overflow_count = values.count(_SEE_ZIP64)
    while overflow_count and len(extra) >= 4:
        header_id, size = struct.unpack_from("<HH", extra)
        if (
            header_id == _ZIP64_EXTRA
            and min(size, len(extra) - 4) >= 8 * overflow_count
        ):
            zip64_values = iter(struct.unpack_from(f"<{overflow_count}Q", extra, 4))
            return [
                next(zip64_values) if value == _SEE_ZIP64 else value for value in values
            ]
        extra = extra[4 + size :]
    if overflow_count:
        raise ValueError("a ZIP64 field is missing")
    return values
