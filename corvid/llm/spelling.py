"""Groups rare spellings with the frequent word that they differ from by one character.

Two words are near if one inserted, deleted or replaced character turns one into the other.  That is so
exactly when their common prefix and suffix together reach the longer word's length less one.  One of
the two then covers half of that, so words are gathered by their first half and by their last half,
each for the two lengths that a pair with this word can have.  Inside such a group, words are rows of a
padded matrix of code points, and whole blocks of rows are compared with each other at once, column by
column.  Groups that are too large for one block are cut, and every pair of blocks is a task's own work.

Tasks report for every word how many near ones they found and the most frequent of them, never the
pairs themselves.  Null texts have no words, repeated rows count each time, and an empty table gives an
empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corvid.session import stored

LETTERS = r"[A-Za-zÀ-ÿ]"
BLOCK_ROWS = 1024
SHARED_ROWS = 64         # groups smaller than this are compared together
BLOCK_CELLS = 1 << 20    # characters in a block, so that very long words come in smaller ones


def count_words(docs: DataFrame, min_length: int = 7, min_count: int = 2, text: str = "text") -> DataFrame:
    """(word, n) of runs of Latin letters in all texts, with A-Z as a-z."""
    upper, lower = ("".join(map(chr, range(ord(a), ord(a) + 26))) for a in "Aa")
    runs = F.regexp_extract_all(text, F.lit(f"{LETTERS}{{{min_length},}}"), F.lit(0))
    words = docs.select(F.explode(runs).alias("word")).select(F.translate("word", upper, lower).alias("word"))
    return words.groupBy("word").agg(F.count("*").alias("n")).filter(F.col("n") >= min_count)


def _codes(words: list[str], width: int, at_end: bool) -> np.ndarray:
    """One column of code points per character place, so that a column is one contiguous row; short words are padded."""
    padded = [w.rjust(width, "\0") if at_end else w.ljust(width, "\0") for w in words]
    codes = np.frombuffer("".join(padded).encode("utf-32-le", "surrogatepass"), "<u4").reshape(len(words), width)
    return np.ascontiguousarray(codes.T)


def _common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Number of equal places before the first different one, for every row of one block and of the other."""
    same = np.ones((a.shape[1], b.shape[1]), bool)
    length = np.zeros(same.shape, np.int32)
    for left, right in zip(a, b):
        same &= left[:, None] == right[None, :]
        if not same.any():
            break
        length += same
    return length


def near_pairs(a: list[str], b: list[str], longest: int, by_suffix: bool) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``a`` and ``b`` of different words with one edit between them, of which one has ``longest`` characters.

    Each such pair shares its first half or, with ``by_suffix``, only its last half.
    """
    prefix = _common(_codes(a, longest, False), _codes(b, longest, False))
    suffix = _common(_codes(a, longest, True)[::-1], _codes(b, longest, True)[::-1])
    near = (prefix + suffix >= longest - 1) & (prefix < longest) & ((prefix >= longest // 2) != by_suffix)
    near &= np.maximum(np.array([len(w) for w in a])[:, None], np.array([len(w) for w in b])[None, :]) == longest
    return np.nonzero(near)


def _met(a: list[tuple[int, str]], b: list[tuple[int, str]], longest: int, by_suffix: bool) -> Iterator[tuple[str, int, str, int]]:
    """(word, near words, most frequent of them, its n) for two sorted blocks of (-n, word); a block may meet itself."""
    left, right = near_pairs([w for _, w in a], [w for _, w in b], longest, by_suffix)
    for own, other, at, met in ((a, b, left, right), (b, a, right, left))[:1 if a is b else 2]:
        # The smallest place in a block is that of the most frequent word, and of the first among equals.
        best = np.full(len(own), len(other))
        np.minimum.at(best, at, met)
        found = np.bincount(at, minlength=len(own))
        for i in np.flatnonzero(found):
            yield own[i][1], int(found[i]), other[best[i]][1], -other[best[i]][0]


def _compared(tiles: Iterator[tuple[tuple, list[tuple]]]) -> Iterator[tuple[str, int, str, int]]:
    """Near words of all tiles; small groups of one kind fill a block together, as no near pair lies across two groups."""
    held: list[tuple[int, str]] = []
    kind = last = None
    for (longest, by_suffix, affix, low, high), rows in tiles:
        if held and (kind != (longest, by_suffix) or last == affix or len(held) >= SHARED_ROWS):
            yield from _met(held := sorted(held), held, *kind)
            held = []
        kind, last = (longest, by_suffix), affix
        if low == high:
            held += [(-n, word) for n, word, _ in rows]
        else:
            a, b = (sorted((-n, word) for n, word, own in rows if own == block) for block in (low, high))
            yield from _met(a, b, *kind)
    if held:
        yield from _met(held := sorted(held), held, *kind)


def near_words(words: DataFrame) -> DataFrame:
    """(word, n_near, near, near_n) for each of the distinct (word, n) that has near words; ``near`` is the most frequent."""
    size = F.length("word")
    lengths = words.select("word", "n", F.explode(F.array(size, size + 1)).alias("longest"))
    sides = lengths.select("word", "n", "longest", F.explode(F.array(F.lit(False), F.lit(True))).alias("by_suffix"))
    affix = F.when(F.col("by_suffix"), F.expr("right(word, longest div 2)")).otherwise(F.expr("left(word, longest div 2)"))
    keyed = sides.withColumn("affix", F.xxhash64(affix))
    group = ["longest", "by_suffix", "affix"]
    # A group matters only if one of its words has the greater length.
    groups = stored(keyed.groupBy(*group).agg(F.count("*").alias("rows"), F.max(F.length("word")).alias("max_length")).filter(
        "rows > 1 and max_length = longest"), "affix-groups")
    block_rows = F.greatest(F.lit(1), F.least(F.lit(BLOCK_ROWS), F.floor(F.lit(BLOCK_CELLS) / F.col("longest"))))
    blocks = F.ceil(F.col("rows") / block_rows).cast("int")
    own = F.pmod(F.xxhash64("word"), blocks).cast("int")
    dealt = (keyed.join(groups, group).select("word", "n", *group, own.alias("own"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
             .withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")}))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        tiles = ((tile, [row[5:] for row in members]) for tile, members in groupby(rows, key=lambda row: row[:5]))
        found = _compared(tiles)
        while some := list(islice(found, 1 << 16)):
            types = [pa.string(), pa.int64(), pa.string(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*some), types)], ["word", "n_near", "near", "near_n"])

    tile = [*group, "low", "high"]
    met = dealt.select(*tile, "n", "word", "own").repartition(*tile).sortWithinPartitions(*tile).mapInArrow(compare, "word string, n_near long, near string, near_n long")
    # The greatest n comes first, then the smallest word.
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near"))
    return met.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", F.col("best.near").alias("near"), (-F.col("best.order")).alias("near_n"))


def group_spellings(words: DataFrame, times: int = 10) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for each of the distinct (word, n).

    ``form`` is the most frequent near word, if it is at least ``times`` as frequent as the word.  ``root``
    is where the forms lead.  Every step multiplies the frequency, so a few rounds reach the end.
    """
    if times < 2:
        raise ValueError("a form must be more frequent than its variants")
    words = stored(words, "spelled-words")
    is_form = F.col("near_n") >= times * F.col("n")
    formed = stored(words.join(near_words(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("near")).alias("form"),
        F.when(is_form, F.col("near_n")).alias("form_n")), "word-forms")
    ahead = stored(formed.filter("form is not null").select("word", F.col("form").alias("root")), "word-roots")
    while True:
        onward = ahead.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = stored(ahead.join(onward, "root", "left"), "word-roots")
        if moved.filter("further is not null").isEmpty():
            break
        ahead = moved.select("word", F.coalesce("further", "root").alias("root"))
    return formed.join(ahead, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
