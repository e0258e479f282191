"""Reading real delivery files: text files in cp1252 with mixed line
breaks, split across many tasks, and archives unpacked on the executors.
All bytes are made up for the test."""

import io
import lzma
import struct
import zipfile
import zlib

import pytest

from lineforge import jobs
from lineforge.sources.archives import UnreadableArchive, _members, read_archive_lines, split_lines
from lineforge.sources.lines import read_flat_files

# Made-up record bytes: cp1252 umlauts and the euro sign, an undefined byte,
# blank and whitespace-only lines, CRLF, a lone CR and a long line.
LINES = [b"0417203 M\xfcller \x80", b"", b"   \t", b"x\x81y", b"A" * 5000, b"last"]


def python_lines(data: bytes) -> list[str]:
    return split_lines(data.decode("cp1252", errors="replace"))


def test_flat_files_numbered_across_splits(spark, tmp_path):
    data = b"\r\n".join(LINES[:3]) + b"\r" + b"\n".join(LINES[3:]) + b"\n"
    a, b = tmp_path / "203.0001", tmp_path / "200.0002"
    a.write_bytes(data)
    b.write_bytes(b"\n".join(LINES[::-1]))
    prev = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "256")
    try:
        df = read_flat_files(spark, [str(a), str(b)])
        got = {}
        for r in df.collect():
            got.setdefault(r.path.rsplit("/", 1)[-1], []).append((r.line_no, r.line))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", prev)
    for f in (a, b):
        want = list(enumerate(python_lines(f.read_bytes()), start=1))
        assert sorted(got[f.name]) == want


def test_archive_members_read_once(spark, tmp_path):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("203.0001", b"\n".join(LINES))
        z.writestr("sub/200.0002", b"r1\r\nr2\r\n")
        z.writestr("readme.txt", b"not data")
    path = tmp_path / "1003.zip"
    path.write_bytes(buf.getvalue())
    rows = sorted((r.member, r.line_no, r.line) for r in read_archive_lines(spark, [str(path)]).collect())
    want = [("203.0001", i, s) for i, s in enumerate(python_lines(b"\n".join(LINES)), start=1)]
    want += [("sub/200.0002", 1, "r1"), ("sub/200.0002", 2, "r2")]
    assert rows == sorted(want)


def test_unreadable_archive_fails(spark, tmp_path):
    path = tmp_path / "1004.zip"
    path.write_bytes(b"this is not an archive")
    with pytest.raises(Exception, match="1004.zip"):
        read_archive_lines(spark, [str(path)]).collect()
    with pytest.raises(UnreadableArchive):
        list(_members("x.zip", b"junk"))


def seven_zip(members: dict[str, bytes], coder: str, packed_header: bool = False) -> bytes:
    """A small 7z archive of one block; sizes below 128 * 128 only."""

    def number(n: int) -> bytes:
        return bytes([n]) if n < 128 else bytes([0x80 | n >> 8, n & 0xFF])

    def streams(at: int, packed: bytes, content: bytes, rest: bytes = b"") -> bytes:
        how = {"stored": b"\x01\x00", "lzma": b"\x23\x03\x01\x01\x05\x5d" + struct.pack("<I", 1 << 16), "lzma2": b"\x21\x21\x01\x08"}[coder]
        return (b"\x06" + number(at) + b"\x01\x09" + number(len(packed)) + b"\x00\x07\x0b\x01\x00\x01" + how
                + b"\x0c" + number(len(content)) + b"\x0a\x01" + struct.pack("<I", zlib.crc32(content)) + b"\x00" + rest + b"\x00")

    def pack(content: bytes) -> bytes:
        if coder == "stored":
            return content
        kind = {"id": lzma.FILTER_LZMA1 if coder == "lzma" else lzma.FILTER_LZMA2, "dict_size": 1 << 16}
        return lzma.compress(content, lzma.FORMAT_RAW, filters=[kind])

    content = b"".join(members.values())
    full = [m for m in members.values() if m]
    sizes = b"\x08\x0d" + number(len(full)) + b"\x09" + b"".join(number(len(m)) for m in full[:-1])
    sizes += b"\x0a\x01" + b"".join(struct.pack("<I", zlib.crc32(m)) for m in full) + b"\x00"
    names = b"\x00" + b"".join(n.encode("utf-16-le") + b"\0\0" for n in members)
    empty = bytes([sum(0x80 >> i for i, m in enumerate(members.values()) if not m)])
    files = b"\x05" + number(len(members)) + b"\x0e\x01" + empty + b"\x0f\x01\x80" + b"\x11" + number(len(names)) + names + b"\x00"
    body = pack(content)
    header = b"\x01\x04" + streams(0, body, content, sizes) + files + b"\x00"
    if packed_header:
        packed = pack(header)
        header, body = b"\x17" + streams(len(body), packed, header), body + packed
    start = struct.pack("<QQI", len(body), len(header), zlib.crc32(header))
    return b"7z\xbc\xaf\x27\x1c\x00\x04" + struct.pack("<I", zlib.crc32(start)) + start + body + header


@pytest.mark.parametrize("coder", ["stored", "lzma", "lzma2"])
@pytest.mark.parametrize("packed_header", [False, True])
def test_seven_zip_members(coder, packed_header):
    members = {"203.0001": b"\n".join(LINES), "sub/200.0002": b"r1\r\n" * 500, "232.0009": b"", "readme.txt": b"not data"}
    archive = seven_zip(members, coder, packed_header)
    assert dict(_members("1003.7z", archive)) == members
    # Any wrong byte after the format version and any cut make it unreadable.
    for at in range(8, len(archive), 37):
        damaged = bytearray(archive)
        damaged[at] ^= 0x10
        for bad in (bytes(damaged), archive[:at]):
            with pytest.raises(UnreadableArchive):
                list(_members("1003.7z", bad))


def test_unreadable_archives_are_reported(spark, small):
    got = {r.delivery: r for r in jobs.scan_archives(spark, small).groupBy("delivery").agg({"readable": "min", "line_no": "max", "*": "count"}).collect()}
    broken = got["1068"]
    assert (broken["min(readable)"], broken["max(line_no)"], broken["count(1)"]) == (False, None, 1)
    assert all(r["min(readable)"] and r["count(1)"] > 1 for d, r in got.items() if d != "1068")


def test_delivery_root_is_listed_from_storage(spark, tmp_path):
    from lineforge.sources.inventory import list_delivery_root

    for name in ("1000/200.0001", "1000/a/b/203.0001", "1000/readme.txt", ".hidden/200.0001", "_odd/200.0001", "1002/001.0001"):
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).touch()
    (tmp_path / "1001").mkdir()
    for name in ("1002.7z", "1003_Logistics.7z", "1003 x.7z"):
        (tmp_path / name).touch()
    got = {r.delivery: tuple(r)[1:] for r in list_delivery_root(spark, str(tmp_path)).collect()}
    assert got == {
        "1000": ("folder", "1000", None, 1, 2), "1001": ("folder", "1001", None, 2, 0), "1002.7z": ("archive", "1002", None, 3, None),
        "1002": ("folder", "1002", "archive_exists", None, 1), "1003_Logistics.7z": ("archive", "1003_Logistics", "logistics", None, None),
        "1003 x.7z": ("archive", "1003 x", "bad_name", None, None), ".hidden": ("folder", ".hidden", "hidden", None, 1), "_odd": ("folder", "_odd", None, 4, 1),
    }
    assert list_delivery_root(spark, str(tmp_path / "none")).collect() == []
