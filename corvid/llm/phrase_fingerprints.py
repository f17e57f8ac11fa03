"""Fingerprints of whole texts that tell how much two texts share, wherever it stands in them.

A text is parsed into a hierarchy of phrases by locally consistent parsing.  On each level, runs of an
equal name become one name, and deterministic coin tossing (Cole and Vishkin, 1986) gives every name one
of six labels that differs from its left neighbour's.  A phrase starts where the label is greater than
those beside it, and its own name is a hash of the names in it.  Labels depend on a few names to the left
and one to the right, so an equal passage gets equal phrases except at its edges, at any offset.

A fingerprint has ``SLOTS`` bytes for each of three levels, whose phrases are some 6, 15 and 35 characters
long: MinHash values of the level's phrases, written as hexadecimal digits.  The share of equal bytes
estimates how many phrases two texts have in common.

Equal texts have equal fingerprints.  Null texts count as empty ones, which are like each other and like
nothing else.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

LEVELS = (2, 3, 4)
SLOTS = 48
CHUNK_CHARACTERS = 1 << 17   # texts parsed at once, small enough for a processor's cache
EMPTY = "00" * SLOTS * len(LEVELS)

_ODD = np.uint64(0x9E3779B97F4A7C15)
_FACTORS = np.random.default_rng(7).integers(1, 1 << 63, (len(LEVELS), SLOTS), np.uint64) * np.uint64(2) + np.uint64(1)
_LOWEST_BIT = np.array([8, *((i & -i).bit_length() - 1 for i in range(1, 256))], np.uint8)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(32)) * _ODD
    return x ^ x >> np.uint64(29)


def _toss(label: np.ndarray, first: np.ndarray, lowest_bit) -> np.ndarray:
    """The lowest bit in which each label differs from the one before, and its value there."""
    before = np.empty_like(label)
    before[1:] = label[:-1]
    before[first] = ~label[first]
    place = lowest_bit(label ^ before)
    return (place * np.uint8(2) + (label >> place & label.dtype.type(1)).astype(np.uint8)).astype(np.uint8)


def labels(names: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A label below six for every name, unlike the one before it; ``first`` marks where texts begin.

    Neighbouring names of one text must differ.
    """
    label = _toss(names, first, lambda d: np.bitwise_count((d & (~d + np.uint64(1))) - np.uint64(1)))
    for _ in range(3):
        label = _toss(label, first, _LOWEST_BIT.__getitem__)
    return label


def next_level(names: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names of the phrases that these names form, and which of them begin a text."""
    changes = first.copy()
    changes[1:] |= names[1:] != names[:-1]
    at = np.flatnonzero(changes)
    runs = np.diff(at, append=len(names)).astype(np.uint64)
    names, first = _mixed(names[at] + runs * _ODD), first[at]
    label = labels(names, first)
    peak = np.ones(len(names), bool)
    peak[1:] = label[1:] > label[:-1]
    peak[:-1] &= (label[:-1] > label[1:]) | first[1:]
    starts = np.flatnonzero(peak | first)
    sizes = np.diff(starts, append=len(names))
    offset = (np.arange(len(names)) - np.repeat(starts, sizes)).astype(np.uint64)
    return _mixed(np.add.reduceat(_mixed(names + offset * _ODD), starts)), first[starts]


def _chunk_fingerprints(texts: list[str]) -> list[str]:
    """Fingerprints of texts none of which is empty."""
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    first = np.zeros(lengths.sum(), bool)
    first[np.cumsum(lengths) - lengths] = True
    names = _mixed(np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64) + _ODD)
    out = np.empty((len(texts), len(LEVELS), SLOTS), np.uint8)
    for level in range(1, max(LEVELS) + 1):
        names, first = next_level(names, first)
        if level in LEVELS:
            place, starts = LEVELS.index(level), np.flatnonzero(first)
            for slot, factor in enumerate(_FACTORS[place]):
                out[:, place, slot] = _mixed(np.minimum.reduceat(names * factor, starts)) & np.uint64(255)
    digits = out.tobytes().hex()
    return [digits[i:i + len(EMPTY)] for i in range(0, len(digits), len(EMPTY))]


def fingerprints(texts: Iterable[str | None]) -> Iterator[str]:
    """The fingerprint of every whole text, in order."""
    held: list[str] = []
    size = 0
    for text in texts:
        held.append(text or "")
        size += len(held[-1])
        if size >= CHUNK_CHARACTERS:
            yield from _with_empty(held)
            held, size = [], 0
    yield from _with_empty(held)


def _with_empty(texts: list[str]) -> Iterator[str]:
    full = [t for t in texts if t]
    found = iter(_chunk_fingerprints(full) if full else ())
    return (next(found) if t else EMPTY for t in texts)


def fingerprint(text: Column) -> Column:
    """Column of fingerprints for a column of texts."""

    @F.pandas_udf("string")
    def of_texts(texts: pd.Series) -> pd.Series:
        return pd.Series(list(fingerprints(texts)), dtype=object)

    return of_texts(text)


def likeness(a: Column, b: Column) -> Column:
    """How much two fingerprints have in common, from 0 to 1; equal ones have 1."""

    @F.pandas_udf("double")
    def share(x: pd.Series, y: pd.Series) -> pd.Series:
        left, right = (np.frombuffer("".join(s).encode(), np.uint16).reshape(len(s), -1) for s in (x, y))
        # One byte in 256 is equal by chance.
        return pd.Series(np.maximum(0.0, ((left == right).mean(axis=1) - 1 / 256) / (1 - 1 / 256)))

    return share(a, b)
