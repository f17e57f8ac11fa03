"""Lines of zipped members against the texts that were zipped."""

import os
import zipfile

import pytest

from pyspark.sql import functions as F

from corvid.sources.archives import archive_lines, read_archive_lines

#: Made-up texts: line ends of both kinds, none at the end, empty members, and one far longer than a read.
TEXTS = {"a.txt": "one\r\ntwo\n\nthree", "b.txt": "", "c.txt": "\n", "é.txt": "Zoë x\rstill the same line\n",
         "long.txt": "".join(f"{i * 7919 % 10007} line {i}\n" for i in range(60_000))}


def _lines(text):
    return [line.removesuffix("\r") for line in text.removesuffix("\n").split("\n")] if text else []


@pytest.mark.parametrize("method", [zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED, zipfile.ZIP_LZMA])
def test_lines_equal_the_zipped_texts(spark, scratch, method):
    for name in ("first", "second"):
        with zipfile.ZipFile(os.path.join(scratch, f"{name}.zip"), "w", method) as zf:
            zf.comment = b"made for a test"
            zf.writestr("folder/", "")
            zf.writestr("notes.md", "not wanted\n")
            for member, text in TEXTS.items():
                zf.writestr(f"folder/{member}", text)
    got = {}
    for r in read_archive_lines(spark, scratch, member_glob="folder/*.txt").orderBy("archive", "member", "line_no").collect():
        got.setdefault((os.path.basename(r["archive"]), r["member"]), []).append((r["line_no"], r["line"]))
    assert got == {(f"{name}.zip", f"folder/{member}"): list(enumerate(_lines(text)))
                   for name in ("first", "second") for member, text in TEXTS.items() if text}


def test_members_of_one_archive_are_read_by_many_tasks(spark, scratch):
    path = os.path.join(scratch, "one.zip")
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as zf:
        for i in range(40):
            zf.writestr(f"{i}.txt", f"{i}\n")
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(coalesce, "false")
    try:
        lines = read_archive_lines(spark, path).withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.set(coalesce, "true")
    assert len(lines) == 40 and len({r["task"] for r in lines}) > 1


def test_damaged_members_are_reported(spark, scratch):
    path = os.path.join(scratch, "damaged.zip")
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as zf:
        zf.writestr("a.txt", "some text\n" * 1000)
    with open(path, "rb") as f:
        content = bytearray(f.read())
    content[45] ^= 255
    with pytest.raises(Exception, match="damaged archive member|Error -3"):
        archive_lines(spark.createDataFrame([("x.zip", content)], "path string, content binary")).collect()
