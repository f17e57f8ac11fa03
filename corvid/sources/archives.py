"""Text lines of members inside many ZIP archives, as one table.

Spark lists and reads the archives (``binaryFile``), spreading them over tasks.  These only cut out the matching
members, still compressed; the members are then spread over all tasks, which unpack them and send their lines
out in Arrow batches.  So one archive with many members keeps many tasks busy.  Directory entries
and members that do not match the glob are skipped.  An archive must stay below the binary-file size limit
(2 GiB).  Tasks hold archives and compressed members by Arrow batches; unpacked text passes through in parts.
"""

from __future__ import annotations

import fnmatch
import io
import struct
import zipfile
import zlib
from collections.abc import Iterator
from itertools import islice

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

LINES_SCHEMA = "archive string, member string, line_no long, line string"
MEMBERS_SCHEMA = "archive string, member string, place int, deflated boolean, crc long, content binary"
BATCH_ROWS = 10_000
READ_BYTES = 1 << 16
#: Of a member's own header: its length without name and extra field, and where the lengths of those two stand.
HEADER_BYTES, NAME_AND_EXTRA = 30, 26


class _Inflated(io.RawIOBase):
    """The unpacked bytes of a deflated member, checked against its checksum at the end."""

    def __init__(self, content: bytes, crc: int):
        self.packed, self.inflate, self.wanted, self.crc = io.BytesIO(content), zlib.decompressobj(-zlib.MAX_WBITS), crc, 0

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        part, out = b"-", b""
        while part and not out:
            part = self.inflate.unconsumed_tail or self.packed.read(READ_BYTES)
            out = self.inflate.decompress(part, len(buffer))
        self.crc = zlib.crc32(out, self.crc)
        if not out and (self.crc != self.wanted or not self.inflate.eof):
            raise zipfile.BadZipFile("damaged archive member")
        buffer[:len(out)] = out
        return len(out)


def _cut_out(member_glob: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                with zipfile.ZipFile(io.BytesIO(content)) as zf:
                    for place, info in enumerate(zf.infolist()):
                        if info.is_dir() or not fnmatch.fnmatch(info.filename, member_glob):
                            continue
                        deflated = info.compress_type == zipfile.ZIP_DEFLATED and not info.flag_bits & 1
                        if deflated:
                            names = struct.unpack_from("<HH", content, info.header_offset + NAME_AND_EXTRA)
                            start = info.header_offset + HEADER_BYTES + sum(names)
                            data = content[start:start + info.compress_size]
                        else:
                            data = zf.read(info)
                        yield pd.DataFrame({"archive": [path], "member": [info.filename], "place": [place], "deflated": [deflated],
                                            "crc": [info.CRC], "content": [data]})

    return run


def _split_lines(encoding: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                content = io.BufferedReader(_Inflated(row.content, row.crc), READ_BYTES) if row.deflated else io.BytesIO(row.content)
                lines = enumerate(io.TextIOWrapper(content, encoding, errors="replace", newline="\n"))
                while chunk := list(islice(lines, BATCH_ROWS)):
                    yield pd.DataFrame({"archive": row.archive, "member": row.member, "line_no": [n for n, _ in chunk],
                                        "line": [line.removesuffix("\n").removesuffix("\r") for _, line in chunk]})

    return run


def read_archive_lines(spark: SparkSession, path: str, member_glob: str = "*", archive_glob: str = "*.zip",
                       encoding: str = "utf-8") -> DataFrame:
    """Lines of matching members of the archives under ``path``; the file scan packs archives into tasks by size."""
    return archive_lines(spark.read.format("binaryFile").option("pathGlobFilter", archive_glob).load(path), member_glob, encoding)


def archive_lines(archives: DataFrame, member_glob: str = "*", encoding: str = "utf-8") -> DataFrame:
    """Lines of matching members of archives that are held as (path, content) rows."""
    members = archives.select("path", "content").mapInPandas(_cut_out(member_glob), MEMBERS_SCHEMA)
    return members.repartition("archive", "place").mapInPandas(_split_lines(encoding), LINES_SCHEMA)
