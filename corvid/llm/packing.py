"""Packs documents into training sequences of a fixed length, keeping their order.

The token stream of a task's documents may be cut after a document, after a sentence, or, within
sentences of over ``LONG_SENTENCE`` tokens, at fixed steps.  Dynamic programming chooses the cuts with the
least sum of padding and truncation penalties.  The best predecessor of a cut is the cheapest cut
within one sequence length before it, which a monotone queue keeps at hand, so the work is linear
in the number of possible cuts.  Lengths that are a power of two need no padding.

Null and empty texts are the end id alone.  Repeated rows are packed like any others, next to each other
where the order is that of the keys.  An
empty table gives an empty result.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corvid.llm.batches import texts_of
from corvid.llm.tokens import text_encoder

LONG_SENTENCE, STEP = 256, 64
#: In tokens of padding: what a sequence costs by itself, and a cut after a sentence or inside one.
SEQUENCE_COST, SENTENCE_CUT, INNER_CUT = 32, 8, 64
#: Sequences are chosen over this many tokens at a time; the last ones stay open for what follows.
HORIZON = 1 << 18


def choose_cuts(places: list[int], penalties: list[int], length: int, start: int = 0) -> list[int]:
    """Ends of the cheapest sequences that cover the tokens from ``start`` to the last place.

    ``places`` ascend in steps of at most ``length``.
    """
    shorter = [1 << k for k in range(8, length.bit_length()) if 1 << k < length]
    cost, came = {start: 0}, {}
    queue = deque([(start, start)])  # (cost + place, place), both ascending: the head is the best in reach
    for place, penalty in zip(places, penalties):
        while queue[0][1] < place - length:
            queue.popleft()
        best, origin = queue[0][0] + length - place, queue[0][1]
        for n in shorter:
            if (other := cost.get(place - n)) is not None and other < best:
                best, origin = other, place - n
        cost[place] = best = best + penalty + SEQUENCE_COST
        came[place] = origin
        while queue and queue[-1][0] >= best + place:
            queue.pop()
        queue.append((best + place, place))
    cuts, place = [], places[-1] if places else start
    while place != start:
        cuts.append(place)
        place = came[place]
    return cuts[::-1]


def _possible_cuts(sentence_ends: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Places in a document of ``n`` tokens where it may be cut, its end last, and their penalties."""
    ends = np.append(sentence_ends[sentence_ends < n], n)
    gaps = np.diff(ends, prepend=0)
    inner = [np.arange(e - g + STEP, e, STEP) for e, g in zip(ends[gaps > LONG_SENTENCE], gaps[gaps > LONG_SENTENCE])]
    places = np.concatenate([ends, *inner])
    penalties = np.full(len(places), INNER_CUT)
    penalties[:len(ends)] = SENTENCE_CUT
    penalties[len(ends) - 1] = 0
    order = np.argsort(places, kind="stable")
    return places[order], penalties[order]


def pack(docs: Iterator[tuple[int, np.ndarray]], is_end: np.ndarray, length: int) -> Iterator[tuple]:
    """(key, start, n, ids, doc_tokens, sequence, offset) of every piece of a stream of (key, ids)."""
    held, places, penalties = deque(), [], []  # held: (key, ids, place of its first token)
    begin = total = sequence = 0

    def pieces(cuts: list[int]) -> Iterator[tuple]:
        nonlocal begin, sequence
        for cut in cuts:
            at = begin
            while at < cut:
                key, ids, first = held[0]
                to = min(cut, first + len(ids))
                yield key, at - first, to - at, ids[at - first:to - first].tobytes(), len(ids), sequence, at - begin
                if to == first + len(ids):
                    held.popleft()
                at = to
            begin, sequence = cut, sequence + 1

    for key, ids in docs:
        where, penalty = _possible_cuts(np.flatnonzero(is_end[ids]) + 1, len(ids))
        places += (where + total).tolist()
        penalties += penalty.tolist()
        held.append((key, ids, total))
        total += len(ids)
        if total - begin >= HORIZON:
            yield from pieces(choose_cuts(places, penalties, length, begin)[:-8])
            left = np.searchsorted(places, begin, "right")
            places, penalties = places[left:], penalties[left:]
    yield from pieces(choose_cuts(places, penalties, length, begin))


def pack_documents(docs: DataFrame, vocabulary: str, end_id: int, length: int = 4096, key: str = "doc_id",
                   text: str = "text", order: list[Column] | None = None) -> DataFrame:
    """(key, start, length, ids, doc_tokens, sequence_id, offset): one row per piece of a document.

    ``start`` is the piece's place in its document and ``offset`` its place in the sequence.
    Documents are packed in the order of the columns ``order``, or else of their keys.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(vocabulary, keeps_spaces=False)
        words = encoder.tokenizer.get_vocab()
        is_end = np.zeros(max([end_id, *words.values()]) + 1, bool)
        is_end[[i for w, i in words.items() if w.removesuffix("</w>").endswith((".", "!", "?"))]] = True
        end, first = np.array([end_id], "<u4").tobytes(), TaskContext.get().partitionId() << 32
        stream = ((k, np.frombuffer(encoder.ids(t) + end, "<u4")) for b in batches
                  for k, t in zip(b.column(0).to_pylist(), texts_of(b.column(1))))
        types = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        names = [key, "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]

        def block(rows: list[tuple]) -> pa.RecordBatch:
            columns = [*zip(*rows)]
            columns[5] = [first + s for s in columns[5]]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

        rows = []
        for piece in pack(stream, is_end, length):
            rows.append(piece)
            if len(rows) == 2048:
                yield block(rows)
                rows = []
        if rows:
            yield block(rows)

    places = {f"place{i}": c for i, c in enumerate(order or [])}
    return (docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"), *[c.alias(name) for name, c in places.items()])
            .repartitionByRange(*places or ["key"]).sortWithinPartitions(*places, "key", "text").select("key", "text").mapInArrow(
                run, f"`{key}` long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"))
