"""Removes lines that repeat, exactly or with one character edited, across a whole corpus.

A line goes when an equal line, or one within an edit distance of one (a character inserted,
deleted or replaced), occurs earlier; documents are ordered by key, lines by position.  Lines shorter than
``min_chars`` only go when they repeat exactly, since one edit makes another word of them; those without
a letter or digit, like blank lines, brackets and list marks, carry structure and always stay.

Lines within one edit share a deletion variant: the text without one character.  Emitting every
variant of every line would cost the square of its length, so the place of the edit is narrowed
first.  One edit leaves all but one segment of a line intact; only lines that share such an
intact remainder with another line, first for halves, then for segments of about the root of the
length, emit the variants of that segment as hashed keys.  Equal variants are joined, the edit
distance is verified, and the earliest line stays.  Groups of like lines only pass on their
earliest member, so their cost is linear.

Null and empty texts stay as they are.  Rows repeated as a whole count as one document and lose the same
lines.  A document may end up with an empty text.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corvid.session import stored


def _contexts(lines: DataFrame, width: Callable[[Column], Column]) -> DataFrame:
    """Adds (ctx, g, cut, rest): for every segment of ``width(g)`` characters, a hash of the line without it.

    ``cut`` characters lie before the segment and ``rest`` after it.  ``g`` is the length whose
    segments are used: the line's own, and one less, where the line meets a partner that lacks
    one of its characters.
    """
    g, size, last = F.col("g"), F.length("line"), F.greatest(F.ceil(F.col("g") / F.col("step")).cast("int") - 1, F.lit(0))
    around = F.substring("line", F.lit(1), F.col("cut")), F.substring("line", size - F.col("rest") + 1, F.col("rest"))
    return (lines.withColumn("g", F.explode(F.array(size, size - 1)))
            .withColumn("step", F.greatest(width(g), F.lit(1)).cast("int"))
            .withColumn("segment", F.explode(F.sequence(F.lit(0), last)))
            .withColumn("cut", F.col("segment") * F.col("step"))
            .withColumn("rest", F.greatest(g - F.col("cut") - F.col("step"), F.lit(0)))
            .withColumn("ctx", F.xxhash64("g", "segment", *around)).drop("step", "segment", "line"))


def _shared(keyed: DataFrame, key: str) -> DataFrame:
    """Keys that more than one distinct line has."""
    return keyed.groupBy(key).agg(F.min("a").alias("low"), F.max("a").alias("high")).filter("low <> high").select(key)


def _near_earlier(lines: DataFrame) -> DataFrame:
    """(a, b) of lines with an earlier line within one edit; ``lines`` has (a, b, first, line), one row per line."""
    fine = stored(_contexts(lines.select("a", "b", "line"), lambda g: F.ceil(F.sqrt(g))), "line-segments")
    narrowed = fine.join(_shared(fine, "ctx"), "ctx", "left_semi").join(lines, ["a", "b"])
    segment = F.substring("line", F.col("cut") + 1, F.length("line") - F.col("cut") - F.col("rest"))
    longer = F.col("g") < F.length("line")
    # Place 0 is the segment as it is; place i lacks its i-th character.
    variants = (narrowed.select("a", "b", "first", "ctx", longer.alias("longer"), segment.alias("segment"))
                .select("*", F.explode(F.sequence(F.lit(0), F.length("segment"))).alias("place"))
                .filter("place > 0 or not longer")
                .select("a", "b", "first",
                        F.when(F.col("longer"), "longer").when(F.col("place") == 0, "shorter").otherwise("equal").alias("role"),
                        F.xxhash64("ctx", F.when(F.col("longer"), 0).otherwise(F.col("place")), F.when(
                            F.col("place") == 0, F.col("segment")).otherwise(F.concat(
                                F.substring("segment", F.lit(1), F.col("place") - 1),
                                F.substring("segment", F.col("place") + 1, F.length("segment"))))).alias("variant")))
    variants = stored(variants, "line-variants")
    # Lines of one length that lack the same place agree elsewhere; a longer line without a
    # character is the shorter line.  So the earliest of the matching role is a partner of all.
    earliest = stored(variants.groupBy("variant").agg(
        *[F.min(F.when(F.col("role") == role, F.col("first"))).alias(role) for role in ("equal", "shorter", "longer")]), "earliest-variants")
    partner = (F.when(F.col("role") == "equal", F.col("equal")).when(F.col("role") == "longer", F.col("shorter"))
               .otherwise(F.col("longer")))
    found = (variants.join(earliest, "variant").select("a", "b", "first", partner.alias("partner"))
             .filter("partner < first").groupBy("a", "b").agg(F.min("partner").alias("partner")))
    mine, other = lines.select("a", "b", "line"), lines.select(F.col("first").alias("partner"), F.col("line").alias("earlier"))
    return (found.join(mine, ["a", "b"]).join(other, "partner")
            .filter(F.levenshtein("line", "earlier", 1) >= 0).select("a", "b"))


def repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", min_chars: int = 10) -> DataFrame:
    """(doc, version, line_no, repeated) for every line; ``version`` is a hash of the text that ``doc`` had."""
    # The hash of the text is taken below the generator, once for each document.
    lines = docs.select(F.col(key).alias("doc"), F.xxhash64(text).alias("version"), F.split(text, "\n", -1).alias("lines")).select(
        "doc", "version", F.posexplode("lines").alias("line_no", "line"))
    long = F.length(F.trim("line")) >= min_chars
    counts = long | F.col("line").rlike(r"[\p{L}\p{N}]")
    marks = stored(lines.select(
        "doc", "version", "line_no", F.when(counts, F.xxhash64("line")).alias("a"), F.when(counts, F.xxhash64("line", F.lit(1))).alias("b")), "line-marks")
    place = F.struct("doc", "version", "line_no")
    firsts = stored(marks.filter("a is not null").groupBy("a", "b").agg(F.min(place).alias("first")), "distinct-lines")
    halves = _contexts(lines.filter(long).select(F.xxhash64("line").alias("a"), F.xxhash64("line", F.lit(1)).alias("b"), "line"),
                       lambda g: F.ceil(g / 2))
    suspects = halves.join(stored(_shared(halves, "ctx"), "shared-halves"), "ctx", "left_semi").select("a", "b").distinct()
    wanted = firsts.join(suspects, ["a", "b"]).select("a", "b", "first", "first.*")
    at = wanted.select("a", "b", "first", F.col("doc").alias("_doc"), F.col("version").alias("_version"), F.col("line_no").alias("_line_no"))
    here = F.col("doc").eqNullSafe(F.col("_doc")) & (F.col("version") == F.col("_version")) & (F.col("line_no") == F.col("_line_no"))
    texts = stored(lines.join(at, here).select("a", "b", "first", "line").dropDuplicates(["a", "b"]), "like-lines")
    near = _near_earlier(texts).withColumn("near", F.lit(True))
    verdicts = stored(firsts.join(near, ["a", "b"], "left").select("a", "b", "first", F.coalesce("near", F.lit(False)).alias("near")),
                      "line-verdicts")
    judged = marks.filter("a is not null").join(verdicts, ["a", "b"]).select(
        "doc", "version", "line_no", (F.col("near") | (place != F.col("first"))).alias("repeated"))
    return judged.unionByName(marks.filter("a is null").select("doc", "version", "line_no", F.lit(False).alias("repeated")))


def drop_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", min_chars: int = 10) -> DataFrame:
    """All rows and columns of ``docs``, the text without its repeated lines."""
    flags = (repeated_lines(docs, key, text, min_chars).groupBy("doc", "version")
             .agg(F.sort_array(F.collect_set(F.struct("line_no", "repeated"))).alias("_flags"), F.max("repeated").alias("_any"))
             .filter("_any").drop("_any"))
    kept = F.filter(F.split(text, "\n", -1), lambda line, i: ~F.col("_flags")[i]["repeated"])
    columns = [F.col(f"`{c}`") if c != text else F.when(F.col("_flags").isNull(), F.col(f"`{text}`")).otherwise(
        F.array_join(kept, "\n")).alias(text) for c in docs.columns]
    stored_flags = stored(flags, "line-flags").withColumnsRenamed({"doc": "_doc", "version": "_version"})
    same = F.col(f"`{key}`").eqNullSafe(F.col("_doc")) & (F.xxhash64(text) == F.col("_version"))
    return docs.join(stored_flags, same, "left").select(*columns)
