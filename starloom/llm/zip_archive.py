"""Reads stored members of ZIP archives by byte range, without extracting them.

Only the archive's end, its central directory and the wanted ranges are read, so
members of any size cost as much as the bytes asked for. ZIP64 directories
(archives over 4 GB or with over 65,535 members) are understood.
"""

from __future__ import annotations

import struct
from dataclasses import dataclass
from typing import BinaryIO

_END = struct.Struct("<4s4H2LH")
_END64_LOCATOR = struct.Struct("<4sLQL")
_END64 = struct.Struct("<4sQ2H2L4Q")
_ENTRY = struct.Struct("<4s6H3L5H2L")
_LOCAL = struct.Struct("<4s5H3L2H")
_NEEDS_ZIP64 = 0xFFFFFFFF


@dataclass(frozen=True)
class Member:
    """A member's name, compression method (0: stored), size and place of its local header."""

    name: str
    method: int
    size: int
    header_offset: int


def _read(file: BinaryIO, offset: int, size: int) -> bytes:
    file.seek(offset)
    data = file.read(size)
    if len(data) != size:
        raise ValueError(f"the archive ends within {size} bytes at {offset}")
    return data


def members(file: BinaryIO) -> dict[str, Member]:
    """Every member by name, from the central directory."""
    file.seek(0, 2)
    size = file.tell()
    tail_start = max(0, size - _END.size - 0xFFFF - _END64_LOCATOR.size)
    tail = _read(file, tail_start, size - tail_start)
    at = tail.rfind(b"PK\x05\x06")
    if at < 0:
        raise ValueError("no ZIP directory")
    *_, count, length, start, _ = _END.unpack_from(tail, at)
    locator = at - _END64_LOCATOR.size
    if locator >= 0 and tail[locator : locator + 4] == b"PK\x06\x07":
        end64 = _END64_LOCATOR.unpack_from(tail, locator)[2]
        *_, count, length, start = _END64.unpack(_read(file, end64, _END64.size))
    directory, at, found = _read(file, start, length), 0, {}
    for _ in range(count):
        fields = _ENTRY.unpack_from(directory, at)
        method, packed_size, full_size, offset = fields[4], fields[8], fields[9], fields[16]
        name_size, extra_size, comment_size = fields[10:13]
        at += _ENTRY.size
        name = directory[at : at + name_size].decode("utf-8")
        extra = directory[at + name_size : at + name_size + extra_size]
        while len(extra) >= 4:
            kind, width = struct.unpack_from("<2H", extra)
            if kind == 1:  # holds, in this order, only the values that don't fit above
                wide = iter(struct.unpack_from(f"<{width // 8}Q", extra, 4))
                full_size = next(wide) if full_size == _NEEDS_ZIP64 else full_size
                packed_size = next(wide) if packed_size == _NEEDS_ZIP64 else packed_size
                offset = next(wide) if offset == _NEEDS_ZIP64 else offset
            extra = extra[4 + width :]
        found[name] = Member(name, method, full_size, offset)
        at += name_size + extra_size + comment_size
    return found


def data_offset(file: BinaryIO, member: Member) -> int:
    """Where a stored member's bytes begin in the archive."""
    if member.method:
        raise ValueError(f"{member.name} is compressed; only stored members can be read by range")
    header = _LOCAL.unpack(_read(file, member.header_offset, _LOCAL.size))
    return member.header_offset + _LOCAL.size + header[9] + header[10]


def read_range(file: BinaryIO, member: Member, start: int, size: int) -> bytes:
    """``size`` bytes of a stored member from ``start`` on."""
    return _read(file, data_offset(file, member) + start, size)
