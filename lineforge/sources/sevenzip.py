"""Members of a ``.7z`` archive, checked and unpacked with Python's ``lzma``.

Reads archives whose blocks are stored or packed with LZMA or LZMA2, which is
what suppliers send; any other coder, and any checksum that fails, makes the
archive unreadable. Blocks are unpacked piece by piece, so at most one member is
held in memory besides the archive itself.
"""

from __future__ import annotations

import lzma
import struct
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

SIGNATURE = b"7z\xbc\xaf\x27\x1c"
# Property ids of the archive header.
END, HEADER, ARCHIVE_PROPERTIES, MAIN_STREAMS, FILES = 0x00, 0x01, 0x02, 0x04, 0x05
PACK_INFO, UNPACK_INFO, SUBSTREAMS, SIZE, CRC = 0x06, 0x07, 0x08, 0x09, 0x0A
FOLDER, UNPACK_SIZE, MEMBER_COUNT = 0x0B, 0x0C, 0x0D
EMPTY_STREAM, EMPTY_FILE, NAMES, PACKED_HEADER = 0x0E, 0x0F, 0x11, 0x17
# Coder ids.
STORED, LZMA1, LZMA2 = b"\x00", b"\x03\x01\x01", b"\x21"
PIECE = 1 << 20


class BadArchive(ValueError):
    """Not a readable 7z archive."""


@dataclass
class Block:
    """One packed stream and the members that lie in it one after the other."""

    coder: bytes
    properties: bytes
    start: int = 0
    packed_size: int = 0
    size: int = 0
    crc: int | None = None
    members: list[tuple[int, int | None]] = field(default_factory=list)  # size, checksum


class _Reader:
    def __init__(self, data: bytes):
        self.data, self.at = data, 0

    def take(self, n: int) -> bytes:
        part = self.data[self.at : self.at + n]
        if len(part) < n:
            raise BadArchive("the header is cut short")
        self.at += n
        return part

    def byte(self) -> int:
        return self.take(1)[0]

    def number(self) -> int:
        """The leading one bits of the first byte count the bytes that follow, lowest
        first; its remaining bits are the highest of the number."""
        first = self.byte()
        more = 8 - (first ^ 0xFF).bit_length()
        low = int.from_bytes(self.take(more), "little")
        return low | (first & (0x7F >> more)) << 8 * more

    def bits(self, n: int) -> list[bool]:
        packed = self.take((n + 7) // 8)
        return [bool(packed[i // 8] & 0x80 >> i % 8) for i in range(n)]

    def checksums(self, n: int) -> list[int | None]:
        known = [True] * n if self.byte() else self.bits(n)
        return [struct.unpack("<I", self.take(4))[0] if k else None for k in known]

    def expect(self, wanted: int) -> None:
        if self.byte() != wanted:
            raise BadArchive("unexpected header entry")


def _block(r: _Reader) -> Block:
    if r.number() != 1:
        raise BadArchive("blocks with several coders are not supported")
    flags = r.byte()
    coder = r.take(flags & 0x0F)
    if flags & 0x10 or coder not in (STORED, LZMA1, LZMA2):
        raise BadArchive(f"unsupported coder {coder.hex()}")
    return Block(coder, r.take(r.number()) if flags & 0x20 else b"")


def _blocks(r: _Reader) -> list[Block]:
    """The blocks that a streams entry describes."""
    blocks: list[Block] = []
    start, packed = 0, []
    while (kind := r.byte()) != END:
        if kind == PACK_INFO:
            start, count = 32 + r.number(), r.number()
            while (part := r.byte()) != END:
                if part == SIZE:
                    packed = [r.number() for _ in range(count)]
                elif part == CRC:
                    r.checksums(count)
                else:
                    raise BadArchive("unexpected header entry")
        elif kind == UNPACK_INFO:
            r.expect(FOLDER)
            count = r.number()
            r.expect(0)
            blocks = [_block(r) for _ in range(count)]
            r.expect(UNPACK_SIZE)
            for b in blocks:
                b.size = r.number()
            if (part := r.byte()) == CRC:
                for b, crc in zip(blocks, r.checksums(count)):
                    b.crc = crc
                part = r.byte()
            if part != END:
                raise BadArchive("unexpected header entry")
            for b in blocks:
                b.members = [(b.size, b.crc)]
        elif kind == SUBSTREAMS:
            _members_of_blocks(r, blocks)
        else:
            raise BadArchive("unexpected header entry")
    if len(packed) != len(blocks):
        raise BadArchive("blocks without packed data")
    for b, size in zip(blocks, packed):
        b.start, b.packed_size = start, size
        start += size
    return blocks


def _members_of_blocks(r: _Reader, blocks: list[Block]) -> None:
    part, counts = r.byte(), [1] * len(blocks)
    if part == MEMBER_COUNT:
        counts, part = [r.number() for _ in blocks], r.byte()
    sizes = []
    for b, n in zip(blocks, counts):
        # The last size is what the others leave.
        given = [r.number() for _ in range(n - 1)] if part == SIZE else []
        sizes.append([*given, b.size - sum(given)] if n else [])
    if part == SIZE:
        part = r.byte()
    whole = [n == 1 and b.crc is not None for b, n in zip(blocks, counts)]
    unknown = sum(n for n, w in zip(counts, whole) if not w)
    crcs = iter([None] * unknown)
    if part == CRC:
        crcs, part = iter(r.checksums(unknown)), r.byte()
    if part != END:
        raise BadArchive("unexpected header entry")
    for b, own, w in zip(blocks, sizes, whole):
        b.members = [(size, b.crc if w else next(crcs)) for size in own]


def _unpacked(archive: bytes, block: Block) -> Iterator[bytes]:
    """The members of a block, each checked."""
    packed = memoryview(archive)[block.start : block.start + block.packed_size]
    if len(packed) < block.packed_size:
        raise BadArchive("the archive is cut short")
    if block.coder == STORED:
        unpack = None
    elif block.coder == LZMA1:
        if len(block.properties) != 5:
            raise BadArchive("bad coder properties")
        rest, lc = divmod(block.properties[0], 9)
        pb, lp = divmod(rest, 5)
        window = struct.unpack("<I", block.properties[1:])[0]
        unpack = lzma.LZMADecompressor(lzma.FORMAT_RAW, filters=[{"id": lzma.FILTER_LZMA1, "lc": lc, "lp": lp, "pb": pb, "dict_size": max(window, 4096)}])
    else:
        bits = block.properties[0] if block.properties else 41
        if bits > 40:
            raise BadArchive("bad coder properties")
        window = 0xFFFFFFFF if bits == 40 else (2 | bits & 1) << bits // 2 + 11
        unpack = lzma.LZMADecompressor(lzma.FORMAT_RAW, filters=[{"id": lzma.FILTER_LZMA2, "dict_size": window}])
    at, ahead = 0, b""
    for size, crc in block.members:
        parts, missing = [], size
        while missing > 0:
            if not ahead:
                if unpack is None or unpack.needs_input:
                    piece = packed[at : at + PIECE]
                    at += len(piece)
                else:
                    piece = b""
                ahead = bytes(piece) if unpack is None else unpack.decompress(piece, PIECE)
                if not ahead and (unpack is None or unpack.eof or (unpack.needs_input and at >= len(packed))):
                    raise BadArchive("a block is cut short")
            parts.append(ahead[:missing])
            missing -= len(parts[-1])
            ahead = ahead[len(parts[-1]) :]
        data = b"".join(parts)
        if crc is not None and zlib.crc32(data) != crc:
            raise BadArchive("a checksum fails")
        yield data


def _header(archive: bytes) -> _Reader:
    if archive[:6] != SIGNATURE or len(archive) < 32:
        raise BadArchive("not a 7z archive")
    start_crc, offset, size, crc = struct.unpack("<IQQI", archive[8:32])
    header = archive[32 + offset : 32 + offset + size]
    if zlib.crc32(archive[12:32]) != start_crc or len(header) < size or zlib.crc32(header) != crc:
        raise BadArchive("the header is damaged")
    r = _Reader(header)
    while header and (kind := r.byte()) == PACKED_HEADER:
        r = _Reader(b"".join(data for b in _blocks(r) for data in _unpacked(archive, b)))
    if header and kind != HEADER:
        raise BadArchive("unexpected header entry")
    return r


def _entries(archive: bytes) -> tuple[list[Block], list[str], list[str]]:
    """Blocks, the names of the members in them, and the names of empty files."""
    r = _header(archive)
    blocks: list[Block] = []
    names: list[str] = []
    filled: list[bool] = []
    empty_files: list[bool] = []
    while r.at < len(r.data) and (kind := r.byte()) != END:
        if kind == ARCHIVE_PROPERTIES:
            while r.byte() != END:
                r.take(r.number())
        elif kind == MAIN_STREAMS:
            blocks = _blocks(r)
        elif kind == FILES:
            count = r.number()
            filled = [True] * count
            while (prop := r.byte()) != END:
                value = _Reader(r.take(r.number()))
                if prop == EMPTY_STREAM:
                    filled = [not empty for empty in value.bits(count)]
                elif prop == EMPTY_FILE:
                    empty_files = value.bits(filled.count(False))
                elif prop == NAMES:
                    value.expect(0)
                    names = value.data[1:].decode("utf-16-le").split("\0")[:count]
        else:
            raise BadArchive("unexpected header entry")
    if len(names) != len(filled) or sum(filled) != sum(len(b.members) for b in blocks):
        raise BadArchive("entries and blocks do not match")
    # What has no content and is not marked as a file is a folder.
    without = [name for name, f in zip(names, filled) if not f]
    return blocks, [name for name, f in zip(names, filled) if f], [name for name, is_file in zip(without, empty_files) if is_file]


def read_members(archive: bytes) -> Iterator[tuple[str, bytes]]:
    """Name and content of every file in the archive. Raises :class:`BadArchive`
    where the archive turns out to be unreadable, which may be after some members."""
    try:
        blocks, names, empty = _entries(archive)
        yield from zip(names, (data for b in blocks for data in _unpacked(archive, b)))
        yield from ((name, b"") for name in empty)
    except (lzma.LZMAError, UnicodeDecodeError, OverflowError, MemoryError) as e:
        raise BadArchive(str(e)) from e
