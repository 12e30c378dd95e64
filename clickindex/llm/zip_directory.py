"""Find the members of a ZIP package by its directory, without unpacking it.

Members that are stored without compression can then be read in place, by byte
range. Packages over 4 GB or with over 65,535 members keep their figures in
ZIP64 records, which are read too.
"""

from __future__ import annotations

import struct
from dataclasses import dataclass

from clickindex.llm.storage import open_store

_END = "<4s4H2LH"  # end of central directory
_END64_PLACE = "<4sLQL"  # where the ZIP64 end record is
_END64 = "<4sQ2H2L4Q"
_ENTRY = "<4s6H3L5H2L"  # member in the central directory
_LOCAL = "<4s5H3L2H"  # header before a member's data
_FULL16, _FULL32 = 0xFFFF, 0xFFFFFFFF


@dataclass(frozen=True)
class Member:
    """A member of a package: where its bytes are, and whether they are stored as they are."""

    name: str
    start: int
    size: int
    stored: bool


def _zip64_values(extra: bytes, wanted: list[int]) -> list[int]:
    """Replace each figure that is full by the next one in the ZIP64 extra field."""
    at = 0
    while at + 4 <= len(extra):
        kind, size = struct.unpack_from("<2H", extra, at)
        if kind == 1:
            values = iter(struct.unpack_from(f"<{size // 8}Q", extra, at + 4))
            return [next(values) if value == _FULL32 else value for value in wanted]
        at += 4 + size
    return wanted


def list_members(path: str) -> list[Member]:
    """All members of the ZIP package at ``path``."""
    store, inner = open_store(path)
    with store.open_input_file(inner) as file:
        length = file.size()
        back = min(length, struct.calcsize(_END) + _FULL16 + struct.calcsize(_END64_PLACE))
        tail = file.read_at(back, length - back)
        at = tail.rfind(b"PK\x05\x06")
        if at < 0:
            raise ValueError(f"{path} is not a ZIP package")
        _, _, _, _, count, size, start, _ = struct.unpack_from(_END, tail, at)
        if count == _FULL16 or _FULL32 in (size, start):
            place = struct.unpack_from(_END64_PLACE, tail, at - struct.calcsize(_END64_PLACE))
            if place[0] == b"PK\x06\x07":
                count, size, start = struct.unpack(_END64, file.read_at(struct.calcsize(_END64), place[2]))[7:]
        directory = file.read_at(size, start)
        members, at = [], 0
        for _ in range(count):
            entry = struct.unpack_from(_ENTRY, directory, at)
            method, packed, full, name_size, extra_size, note_size, header = (*(entry[i] for i in (4, 8, 9, 10, 11, 12)), entry[16])
            name_at = at + struct.calcsize(_ENTRY)
            name = directory[name_at : name_at + name_size].decode("utf-8", "replace")
            extra = directory[name_at + name_size : name_at + name_size + extra_size]
            full, packed, header = _zip64_values(extra, [full, packed, header])
            local = struct.unpack(_LOCAL, file.read_at(struct.calcsize(_LOCAL), header))
            members.append(Member(name, header + struct.calcsize(_LOCAL) + local[9] + local[10], packed, method == 0))
            at = name_at + name_size + extra_size + note_size
    return members
