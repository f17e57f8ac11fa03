"""Language identification by nearest centroids of TF-IDF n-gram vectors.

A text becomes counts of its hashed letter 1- to 3-grams (anything between letters is one space),
damped by a logarithm, weighted by inverse document frequency and scaled to length one.  Every language has several centroids
(spherical k-means over a sample of its texts), so that registers of one language need not share
a centre.  A text gets the language of the centroid with the highest cosine, and is rejected
when even that one is too far away.  How far is learned for every language and text length: known
texts are compared with centroids fitted without them, and the limit lies a little below all but the most unlike hundredth.

Null texts and texts without a letter get ``und``, score 0, and are rejected.  Empty training
data gives a model that answers ``und`` to everything.  Rows are judged one by one, so repeated
rows get the same answer; ties go to the language first in code-point order.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corvid.llm.batches import texts_of

#: Letters among the first 65,536 code points; rarer scripts beyond them count as letters.
_LETTER = np.array([chr(i).isalpha() for i in range(1 << 16)] + [True])
#: Text lengths for which limits are learned; between them limits are interpolated.
LENGTHS = 16 << np.arange(11)
#: Room under the cosines of known texts for new ones that are a little less alike.
MARGIN = 0.9
BITS = 12
BUCKETS = 1 << BITS
UNKNOWN = "und"
_BLOCK = 256


@dataclass(frozen=True)
class LanguageModel:
    """Centroids (one row each, length one), their languages, the weight of every bucket, and the
    least cosine to each centroid that is accepted at each of ``LENGTHS``."""

    languages: list[str]
    centroids: np.ndarray
    idf: np.ndarray
    limits: np.ndarray

    def least_cosines(self, nearest: np.ndarray, length: np.ndarray) -> np.ndarray:
        """The limits of texts by their nearest centroids and lengths; under the first length they fall with its root."""
        at = np.log2(np.maximum(length, 1))
        limits = np.array([np.interp(x, np.log2(LENGTHS), self.limits[j]) for x, j in zip(at, nearest)])
        return limits * np.sqrt(np.minimum(1, length / LENGTHS[0]))


def has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def ngram_counts(text: str) -> np.ndarray:
    """Counts of the whole text's hashed letter 1-, 2- and 3-grams, case ignored."""
    c = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    letter = _LETTER[np.minimum(c, 1 << 16)]
    c = np.where(letter, c, 32)[letter | np.append(True, letter[:-1])[:len(c)]].astype(np.uint32) * np.uint32(2654435761)
    pairs = c[:-1] * np.uint32(31) + (c[1:] >> np.uint32(5))
    triples = pairs[:-1] * np.uint32(37) + (c[2:] >> np.uint32(7))
    counts = np.zeros(BUCKETS, np.int64)
    for grams in (c, pairs, triples):
        counts += np.bincount((grams * np.uint32(2246822519)) >> np.uint32(32 - BITS), minlength=BUCKETS)
    return counts


def _unit_rows(m: np.ndarray) -> np.ndarray:
    return m / np.maximum(np.linalg.norm(m, axis=1, keepdims=True), 1e-12)


def _vectors(texts: list[str], idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unit TF-IDF vectors of texts, and how many letters and spaces each has."""
    counts = np.stack([ngram_counts(t) for t in texts])
    return _unit_rows(np.log1p(counts, dtype=np.float32) * idf), counts.sum(axis=1) / 3


def _document_frequencies(texts: DataFrame) -> tuple[int, np.ndarray]:
    """Number of texts, and of texts that hold each bucket, over all rows."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, seen = 0, np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in texts_of(batch.column(0)):
                n += 1
                seen += ngram_counts(text) > 0
        yield pa.record_batch({"bucket": np.arange(-1, BUCKETS), "n": np.append(n, seen)})

    rows = (texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
            .toPandas().set_index("bucket")["n"])
    return int(rows.get(-1, 0)), rows.reindex(range(BUCKETS), fill_value=0).to_numpy()


def _kmeans(x: np.ndarray, k: int, rounds: int = 15) -> np.ndarray:
    """Spherical k-means; starts from rows that are far from those already chosen."""
    centres = [x.mean(axis=0)]
    nearest = np.full(len(x), -1.0)
    for _ in range(min(k, len(x)) - 1):
        nearest = np.maximum(nearest, x @ (centres[-1] / max(np.linalg.norm(centres[-1]), 1e-12)))
        centres.append(x[nearest.argmin()])
    c = _unit_rows(np.stack(centres))
    for _ in range(rounds):
        label = (x @ c.T).argmax(axis=1)
        c = _unit_rows(np.stack([x[label == j].mean(axis=0) if (label == j).any() else c[j] for j in range(len(c))]))
    return c


def _least_cosines(texts: list[str], idf: np.ndarray, clusters: int, unlike: float) -> np.ndarray:
    """For each of ``LENGTHS`` ``MARGIN`` times the cosine that a share ``unlike`` of a language's texts, cut to that length, stays below.

    Each half of the texts is compared with centroids of the other half.  Lengths that fewer than
    a quarter of the texts reach have the limit of the length before.
    """
    halves = [texts[::2], texts[1::2] or texts]
    centroids = [_kmeans(_vectors(half, idf)[0], clusters) for half in halves[::-1]]
    limits = []
    for n in LENGTHS:
        cut = [[t[:n] for t in half if (len(t) >= n or n == LENGTHS[0]) and has_letter(t[:n])] for half in halves]
        if limits and 4 * sum(map(len, cut)) < len(texts):
            limits.append(limits[-1])
            continue
        cosines = [(_vectors(part, idf)[0] @ c.T).max(axis=1) for part, c in zip(cut, centroids) if part]
        limits.append(MARGIN * float(np.quantile(np.concatenate(cosines), unlike)) if cosines else 0.0)
    return np.array(limits, np.float32)


def train_language_model(labelled: DataFrame, text: str = "text", lang: str = "lang", clusters: int = 6,
                         sample_per_language: int = 400, seed: int = 7, unlike: float = 0.01) -> LanguageModel:
    """Learn centroids from rows whose language is known.

    Document frequencies cover every labelled row.  The centroids of a language are fitted on
    about ``sample_per_language`` of its texts, drawn by a hash of the text; only the
    centroids, ``clusters`` rows per language, come back to the driver.  ``unlike`` is the share of a
    language's own texts that need not lie within its limits.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).filter(
        "text is not null and lang is not null")
    n, seen = _document_frequencies(rows.select("text"))
    idf = np.log((1 + n) / (1 + seen)).astype(np.float32) + np.float32(0.1)
    # One row per language, as in the model; without the hint, whole texts could be shuffled by language.
    sizes = F.broadcast(rows.groupBy("lang").count())
    picked = rows.join(sizes, "lang").filter(
        F.pmod(F.xxhash64("text", F.lit(seed)), F.lit(1_000_000)) * F.col("count") < sample_per_language * 1_000_000)

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        texts = sorted(t for t in group["text"] if has_letter(t))
        c = _kmeans(_vectors(texts, idf)[0], clusters) if texts else np.zeros((0, BUCKETS), np.float32)
        # Copies of one text would otherwise set the limits alone.
        limits = _least_cosines(sorted(set(texts)), idf, clusters, unlike) if texts else None
        return pd.DataFrame({"lang": group["lang"].iloc[0], "centroid": list(c.astype(np.float32)), "limits": [limits] * len(c)})

    # A text that occurs very often would otherwise fill one language's task.
    fitted = (picked.select("lang", "text").distinct().groupBy("lang")
              .applyInPandas(fit, "lang string, centroid array<float>, limits array<float>").toPandas()
              .sort_values("lang", kind="stable"))
    centroids = np.stack(fitted["centroid"]) if len(fitted) else np.zeros((0, BUCKETS), np.float32)
    limits = np.stack(fitted["limits"]) if len(fitted) else np.zeros((0, len(LENGTHS)), np.float32)
    return LanguageModel(list(fitted["lang"]), centroids.astype(np.float32), idf, limits)


def identify_language(docs: DataFrame, model: LanguageModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, lang_pred, score, rejected) for every row; ``score`` is the best cosine.

    ``rejected`` marks texts without letters and those whose nearest centroid has a cosine
    below the limit learned for its language and the text's length; they keep the name of the nearest language.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = sent.value
        for batch in batches:
            langs, scores = np.full(batch.num_rows, UNKNOWN, object), np.zeros(batch.num_rows)
            rejected = np.ones(batch.num_rows, bool)
            known = ((i, t) for i, t in enumerate(texts_of(batch.column(1))) if m.languages and has_letter(t))
            while block := [*islice(known, _BLOCK)]:
                part, texts = map(list, zip(*block))
                vectors, length = _vectors(texts, m.idf)
                cosines = vectors @ m.centroids.T
                best = cosines.argmax(axis=1)
                langs[part] = [m.languages[j] for j in best]
                scores[part] = np.clip(cosines[np.arange(len(part)), best], 0, 1)
                rejected[part] = scores[part] < m.least_cosines(best, length)
            yield pa.record_batch([batch.column(0), pa.array(langs, pa.string()), pa.array(scores), pa.array(rejected)],
                                  names=[key, "lang_pred", "score", "rejected"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(judge, f"`{key}` {kind}, lang_pred string, score double, rejected boolean")
