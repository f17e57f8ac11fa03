"""Collocations: short phrases whose words occur together far more often than apart.

Words are counted per language first.  The most frequent ones get ranks, and a text becomes a row of
ranks.  Pairs of ranks fall into square tiles of a table with one cell per pair: a task counts a tile
that many pairs hit with one dense ``bincount``, and the pairs of all other tiles as sorted coordinate
lists.  Phrases of two words that are frequent are ranked in turn, and count as left sides of phrases of
three, and so on.  Tasks add up what they can before Spark sums the counts of all tasks.

Only a fixed number of words and phrases is ranked, so what every task holds does not grow with the
corpus; the others are known by 63-bit symbols, hashed so that no two words share one.  A phrase can
only be frequent if the shorter phrases in it are.  A bit table of fixed size tells those that cannot
be: with a very large corpus it lets more phrases through, and the counts stay exact.

``A-Z`` count as ``a-z``.  Phrases don't cross the marks ``.,;:!?`` or line ends.  Null texts are empty, a
null language is ``und``.  Repeated rows count each time.  An empty table gives an empty result.
"""

from __future__ import annotations

from array import array
from collections import Counter
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from corvid.session import stored

MARKS = b".,;:!?\n\v\f\r"
RANKED = 1 << 17         # words, and phrases of each length, that have a rank
TILE = 1 << 10           # ranks on either side of a tile
DENSE_HITS = 1 << 16     # pairs from which a tile is counted densely
HELD_WORDS = 1 << 21     # words that a task counts at once
FILTER_BITS = 27
_HASH_SEED = 42
_NAMED = 1 << 63         # set in every symbol, never in a rank
_TO_STOP = bytes.maketrans(MARKS, b"." * len(MARKS))


def words_and_stops(text: str | None) -> list[bytes]:
    """The words of a text in lower case, with ``.`` wherever a phrase must end."""
    return (text or "").encode("utf-8", "replace").lower().translate(_TO_STOP).replace(b".", b" . ").split()


def _rows(docs: DataFrame, text: str, lang: str) -> DataFrame:
    return docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"), F.col(text).alias("text"))


def count_words(rows: DataFrame) -> DataFrame:
    """(lang, word, n) of all words of (lang, text) rows."""

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, Counter] = {}

        def counted() -> Iterator[pa.RecordBatch]:
            for name, words in seen.items():
                words.pop(b".", None)
                yield pa.record_batch({"lang": pa.array([name] * len(words), pa.string()), "word": pa.array(list(words), pa.binary()).cast(pa.string()),
                                       "n": pa.array(list(words.values()), pa.int64())})

        for batch in batches:
            for name, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                seen.setdefault(name, Counter()).update(words_and_stops(text))
            if sum(map(len, seen.values())) > HELD_WORDS // 4:
                yield from counted()
                seen = {}
        yield from counted()

    return rows.mapInArrow(tally, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))


def _symbol(salt: int) -> Column:
    return F.xxhash64(F.concat(F.lit(f"{salt}\t"), "lang", F.lit("\t"), "word")).bitwiseOR(F.lit(-_NAMED))


def _most_frequent(counts: DataFrame, limit: int) -> list[tuple]:
    """At most ``limit`` rows, those of greatest n.

    A count of rows by size of n finds where to cut, so that no task sends rows that others outdo.
    """
    size = F.floor(8 * F.log2("n"))
    at_least, kept = None, 0
    for row in sorted(counts.groupBy(size.alias("size")).count().collect(), reverse=True):
        kept += row["count"]
        if kept > limit:
            break
        at_least = row["size"]
    return [] if at_least is None else [tuple(r) for r in counts.filter(size >= at_least).collect()]


class _Ranks(dict):
    """Ranks of one language's words; a word without a rank gives its symbol."""

    def __init__(self, lang: str, salt: int):
        super().__init__({b".": 0})
        self.prefix = f"{salt}\t{lang}\t".encode()

    def __missing__(self, word: bytes) -> int:
        return xxh64_intdigest(self.prefix + word, _HASH_SEED) | _NAMED


def _slots(symbols: list[np.ndarray]) -> np.ndarray:
    """The place of every phrase in the bit table; ``symbols`` has one array for each of its words."""
    mixed = np.zeros(len(symbols[0]), np.uint64)
    for column in symbols:
        mixed = (mixed ^ column) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
    return (mixed & np.uint64((1 << FILTER_BITS) - 1)).astype(np.int64)


def _bit_table(frequent: DataFrame) -> np.ndarray:
    """Bits that are set at the slots of all phrases of (phrase, n) rows."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                symbols = batch.column(0).flatten().to_numpy().view(np.uint64).reshape(batch.num_rows, -1)
                yield pa.record_batch({"slot": _slots(list(symbols.T))})

    slot = F.col("slot")
    table = np.zeros(1 << FILTER_BITS - 3, np.uint8).reshape(-1, 4096)
    parts = frequent.select("phrase").mapInArrow(place, "slot long").groupBy(F.shiftright(slot, 15).alias("part")).agg(
        F.bitmap_construct_agg(slot.bitwiseAND(F.lit(32767))).alias("bits"))
    for part, bits in parts.toLocalIterator():
        table[part] = np.frombuffer(bits, np.uint8)
    return table.reshape(-1)


def _may_be_frequent(table: np.ndarray, symbols: list[np.ndarray]) -> np.ndarray:
    slot = _slots(symbols)
    return table[slot >> 3] >> (slot & 7) & 1 > 0


def _left_ranks(ranks: list[np.ndarray], tables: list[np.ndarray]) -> np.ndarray:
    """Rank of the phrase made of the words with these ranks, one array per word; 0 without one.

    ``tables`` holds for two words, three and so on the pairs (rank of all but the last word, rank of the
    last one), sorted, with the rank of the whole phrase.
    """
    left = ranks[0]
    for right, (pairs, of_pair) in zip(ranks[1:], tables):
        asked = left << np.uint64(32) | right
        place = np.minimum(np.searchsorted(pairs, asked), len(pairs) - 1)
        left = np.where((pairs[place] == asked) & (left > 0) & (right > 0), of_pair[place], np.uint64(0))
    return left


def _tiled_counts(symbols: list[np.ndarray], left: np.ndarray, right: np.ndarray, phrases: np.ndarray,
                  words: np.ndarray) -> Iterator[tuple[list[np.ndarray], np.ndarray]]:
    """Distinct phrases and how often each occurs, as (one array of symbols per word, counts).

    ``left`` and ``right`` are ranks of all but the last word and of the last one, 0 for none;
    ``phrases`` and ``words`` give the symbols of every rank.
    """
    side, tile = RANKED // TILE + 1, np.uint64(TILE)
    both = (left > 0) & (right > 0)
    place = np.where(both, left // tile * np.uint64(side) + right // tile, np.uint64(side * side)).astype(np.int64)
    crowded = np.flatnonzero(np.bincount(place, minlength=side * side + 1)[:-1] >= DENSE_HITS)
    for at in crowded:
        inside = place == at
        cells = np.bincount((left[inside] % tile * tile + right[inside] % tile).astype(np.int64), minlength=TILE * TILE)
        hit = np.flatnonzero(cells)
        first, last = at // side * TILE + hit // TILE, at % side * TILE + hit % TILE
        yield [*phrases[first].T, words[last]], cells[hit]
    rest = ~np.isin(place, crowded)
    symbols = [s[rest] for s in symbols]
    if not len(symbols[0]):
        return
    mixed = symbols[0] * np.uint64(3)
    for column in symbols[1:]:
        mixed = (mixed ^ mixed >> np.uint64(29)) * np.uint64(0x9E3779B97F4A7C15) + column
    order = np.argsort(mixed)
    symbols = [s[order] for s in symbols]
    new = np.ones(len(order), bool)
    new[1:] = np.logical_or.reduce([s[1:] != s[:-1] for s in symbols])
    starts = np.flatnonzero(new)
    yield [s[starts] for s in symbols], np.diff(starts, append=len(order))


class _Counter:
    """Counts phrases one word longer than those found so far; sent to every task."""

    def __init__(self, salt: int, head: list[tuple[str, str, int]]):
        self.salt = salt
        self.ranks: dict[str, dict[bytes, int]] = {}
        for rank, (lang, word, _) in enumerate(head, 1):
            self.ranks.setdefault(lang, {})[word.encode()] = rank
        self.words = np.array([0, *(symbol % (1 << 64) for *_, symbol in head)], np.uint64)
        self.phrases = self.words[:, None]
        self.tables: list[tuple[np.ndarray, np.ndarray]] = []
        self.filters: list[np.ndarray] = []

    def rank_phrases(self, top: np.ndarray) -> None:
        """Ranks phrases by their order in ``top``, which has a row of symbols for each."""
        order = np.argsort(self.words)
        place = np.minimum(np.searchsorted(self.words[order], top), len(order) - 1)
        ranks = np.where(self.words[order][place] == top, order[place], 0).astype(np.uint64)
        left = _left_ranks(list(ranks[:, :-1].T), self.tables)
        ranked = (left > 0) & (ranks[:, -1] > 0)
        pairs = (left << np.uint64(32) | ranks[:, -1])[ranked]
        sort = np.argsort(pairs)
        none = np.zeros(1, np.uint64)
        self.phrases = np.concatenate([np.zeros((1, top.shape[1]), np.uint64), top[ranked]])
        self.tables.append((np.concatenate([none, pairs[sort]]), np.concatenate([none, (sort + 1).astype(np.uint64)])))

    def count(self, tokens: np.ndarray) -> Iterator[tuple[list[np.ndarray], np.ndarray]]:
        """Phrases in a row of ranks and symbols, in which 0 ends a phrase."""
        longest = len(self.filters)
        known = tokens < _NAMED
        ranks = np.where(known, tokens, np.uint64(0))
        symbols = np.where(known, self.words[ranks], tokens)
        fits = symbols > 0
        for size, table in enumerate(self.filters, 1):
            at = np.flatnonzero(fits)
            fits[at] = _may_be_frequent(table, [symbols[at + i] for i in range(size)])
            fits = fits[:-1] & fits[1:]
        at = np.flatnonzero(fits)
        window = [ranks[at + i] for i in range(longest + 1)]
        yield from _tiled_counts([symbols[at + i] for i in range(longest + 1)], _left_ranks(window[:-1], self.tables), window[-1],
                                 self.phrases, self.words)

    def of_documents(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookups: dict[str, _Ranks] = {}
        held = array("Q")

        def counted() -> Iterator[pa.RecordBatch]:
            for symbols, counts in self.count(np.frombuffer(held, np.uint64)) if held else ():
                names = [f"w{i}" for i in range(len(symbols))]
                table = pa.table([s.view(np.int64) for s in symbols] + [counts.astype(np.int64)], names=[*names, "n"])
                yield from table.to_batches(max_chunksize=1 << 17)

        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if lang not in lookups:
                    lookups[lang] = _Ranks(lang, self.salt)
                    lookups[lang].update(self.ranks.get(lang, {}))
                held.extend(map(lookups[lang].__getitem__, words_and_stops(text)))
                held.append(0)
                if len(held) >= HELD_WORDS:
                    yield from counted()
                    held = array("Q")
        yield from counted()


def count_phrases(rows: DataFrame, words: DataFrame, max_words: int, min_count: int) -> DataFrame:
    """(phrase, n) of all phrases of at most ``max_words`` words that occur ``min_count`` times; a phrase is its words' symbols.

    ``words`` is (lang, word, n, symbol), with a salt that no two words share a symbol under.
    """
    spark = rows.sparkSession
    salt = words.select("salt").first()
    found = [stored(words.filter(F.col("n") >= min_count).select(F.array("symbol").alias("phrase"), "n"), "frequent-words")]
    head = sorted(_most_frequent(words.select("n", "lang", "word", "symbol"), RANKED), key=lambda r: (-r[0], r[1:]))
    counter = _Counter(salt[0] if salt else 0, [r[1:] for r in head])
    for size in range(2, max_words + 1):
        counter.filters.append(_bit_table(found[-1]))
        if size > 2:
            top = sorted(_most_frequent(found[-1].select("n", "phrase"), RANKED), key=lambda r: (-r[0], r[1]))
            counter.rank_phrases(np.array([phrase for _, phrase in top], np.int64).reshape(-1, size - 1).view(np.uint64))
        sent = spark.sparkContext.broadcast(counter)
        names = [f"w{i}" for i in range(size)]
        counts = rows.mapInArrow(lambda batches, sent=sent: sent.value.of_documents(batches), ", ".join(f"{w} long" for w in [*names, "n"]))
        counts = counts.groupBy(*names).agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count)
        found.append(stored(counts.select(F.array(*names).alias("phrase"), "n"), "frequent-phrases"))
    out = found[0]
    for longer in found[1:]:
        out = out.unionByName(longer)
    return out


def _scored(phrases: DataFrame) -> DataFrame:
    """(phrase, a, k, l, r, score) of phrases of two words or more: the cut into two parts that holds them least together."""
    cuts = phrases.filter(F.size("phrase") > 1).select("phrase", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.size("phrase") - 1)).alias("k"))
    cuts = cuts.select("*", F.slice("phrase", F.lit(1), F.col("k")).alias("head"), F.slice("phrase", F.col("k") + 1, F.size("phrase")).alias("tail"))
    left = phrases.select(F.col("phrase").alias("head"), F.col("n").alias("l"))
    right = phrases.select(F.col("phrase").alias("tail"), F.col("n").alias("r"))
    sides = stored(cuts.join(left, "head").join(right, "tail"), "phrase-cuts")
    # Decimals hold the products exactly, where 64 bits would overflow.
    score = F.expr("cast(1000000 * (cast(a as decimal(15)) * cast(a as decimal(15))) div (cast(l as decimal(15)) * cast(r as decimal(15))) as long)")
    least = sides.withColumn("score", score).groupBy("phrase").agg(F.min(F.struct("score", "k", "l", "r", "a")).alias("cut"))
    return least.select("phrase", "cut.*")


def _absorbed(candidates: DataFrame, share: float) -> DataFrame:
    """Phrases that occur inside one longer phrase in at least ``share`` of all cases."""
    size, percent = F.size("phrase"), round(100 * share)
    inner = candidates.filter(size > 2).select("a", F.explode(F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda n: F.transform(
        F.sequence(F.lit(1), size - n + 1), lambda i: F.slice("phrase", i, n))))).alias("phrase"))
    longer = inner.groupBy("phrase").agg(F.max("a").alias("inside"))
    return candidates.join(longer, "phrase").filter(100 * F.col("inside") >= percent * F.col("a")).select("phrase")


def mine_collocations(docs: DataFrame, max_words: int = 3, min_count: int = 10, absorb_share: float = 0.5, top: int = 2000,
                      text: str = "text", lang: str = "lang") -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): every language's ``top`` phrases.

    ``a`` counts the phrase, ``l`` and ``r`` its two parts, ``n`` all words of the language.  ``score`` is
    a^2 / (l r) in millionths, rounded down, for the cut with the lowest score.  A phrase is left out if
    one longer phrase holds at least ``absorb_share`` of its occurrences.
    """
    rows = _rows(docs, text, lang)
    words = stored(count_words(rows), "word-counts")
    for salt in count():
        named = words.select("*", _symbol(salt).alias("symbol"), F.lit(salt).alias("salt"))
        if named.groupBy("symbol").count().filter("count > 1").isEmpty():
            break
    phrases = count_phrases(rows, named, max_words, min_count)
    candidates = stored(_scored(phrases), "candidate-phrases")
    kept = candidates.join(_absorbed(candidates, absorb_share), "phrase", "left_anti")
    names = stored(named.filter(F.col("n") >= min_count).select("symbol", "lang", "word"), "word-names")
    placed = kept.withColumn("symbol", F.col("phrase")[0]).join(names.drop("word"), "symbol")
    # Ties keep their place here, so that only the best phrases need their words for the final order.
    best = F.rank().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a")))
    first = stored(placed.withColumn("best", best).filter(F.col("best") <= top).drop("best", "symbol"), "best-phrases")
    spelled = (first.select("phrase", F.posexplode("phrase").alias("i", "symbol")).join(names.select("symbol", "word"), "symbol").groupBy("phrase")
               .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("i", "word"))), lambda w: w["word"]), " ").alias("words")))
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "words")
    return (first.join(spelled, "phrase").withColumn("rank", F.row_number().over(order).cast("long")).filter(F.col("rank") <= top).join(totals, "lang")
            .select("lang", "rank", F.col("words").alias("phrase"), "a", "l", "r", "n", "score"))
