"""Document quality by attention-based multiple-instance learning.

A document is a bag of passages and only the bag has a label.  Every passage is described by
its share of character classes, its vocabulary, its repetition and the order of its words, so that shuffled
words don't pass for prose: which classes meet where two words do (a full stop and a capital, say), and how often
it has each of ``PAIR_BUCKETS`` hashed pairs of neighbouring words.  A gated attention layer
(Ilse et al., "Attention-based Deep Multiple Instance Learning", 2018) learns how much each
passage counts, and the weighted mean of the passage encodings is scored.

Null and empty texts are one passage without words and get the model's score for that.  Without
any label every score is 0.5.  Repeated rows get equal scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PASSAGE_WORDS = 128
HIDDEN = 16
#: Character classes by byte: other, lower case, upper case, digit, sentence mark, bracket or quote, symbol, multi-byte.
_CLASS = np.zeros(256, np.uint8)
for _i, _chars in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:?-",
                             b"()[]'\"", b"!#$%&*+/<=>@\\^_`{|}~", bytes(range(128, 256))), 1):
    _CLASS[list(_chars)] = _i
CONSTANT = 12
PLAIN_FEATURES, BORDERS, PAIR_BUCKETS = CONSTANT + 1, 64, 64
FEATURES = PLAIN_FEATURES + BORDERS + PAIR_BUCKETS
#: The many features of word order each say little, and rare ones stand out in short texts: their weights start
#: small, are held back more, and no feature counts as steadier than ``LEAST_SPREAD``.
ORDER_SCALE, ORDER_DECAY, LEAST_SPREAD = 0.1, 3e-3, 0.1
#: Odd multipliers that spread word pairs over the buckets.
_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)


def passages(text: str | None) -> np.ndarray:
    """One row of features for each run of ``PASSAGE_WORDS`` words of the whole text."""
    words = (text or "").split()
    out = np.zeros((max(1, -(-len(words) // PASSAGE_WORDS)), FEATURES))
    for row, start in zip(out, range(0, len(words), PASSAGE_WORDS)):
        part = words[start:start + PASSAGE_WORDS]
        joined = " ".join(part).encode("utf-8", "replace")
        classes = _CLASS[np.frombuffer(joined, np.uint8)]
        row[:8] = np.bincount(classes, minlength=8) / len(joined)
        gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
        borders = np.bincount(classes[gaps - 1] * 8 + classes[gaps + 1], minlength=BORDERS)
        row[PLAIN_FEATURES:-PAIR_BUCKETS] = np.sqrt(borders / len(part))
        row[8] = len(set(part)) / len(part)
        row[9] = sum(map(str.__eq__, part, part[1:])) / len(part)
        row[10] = np.log1p(len(joined) / len(part)) / 3
        row[11] = len(part) / PASSAGE_WORDS
        row[CONSTANT] = 1
    if len(words) > 1:
        codes = np.fromiter((crc32(w.encode("utf-8", "replace")) for w in words), np.uint64, len(words))
        buckets = ((codes[:-1] * _MIX[0] ^ codes[1:]) * _MIX[1] >> np.uint64(32)).astype(np.int64) % PAIR_BUCKETS
        counts = np.bincount(np.arange(len(buckets)) // PASSAGE_WORDS * PAIR_BUCKETS + buckets, minlength=len(out) * PAIR_BUCKETS)
        out[:, -PAIR_BUCKETS:] = np.sqrt(counts.reshape(len(out), PAIR_BUCKETS) / PASSAGE_WORDS)
    return out


@dataclass
class QualityModel:
    """Weights of the encoder, the two attention gates, the attention score and the output."""

    mean: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]


def _forward(w: dict[str, np.ndarray], x: np.ndarray, starts: np.ndarray, bag: np.ndarray) -> dict[str, np.ndarray]:
    h = np.tanh(x @ w["encode"])
    t, s = np.tanh(h @ w["tanh"]), 1 / (1 + np.exp(-(h @ w["gate"])))
    e = (t * s) @ w["attend"]
    e = np.exp(e - np.maximum.reduceat(e, starts)[bag])
    a = e / np.add.reduceat(e, starts)[bag]
    z = np.add.reduceat(a[:, None] * h, starts)
    p = 1 / (1 + np.exp(-np.clip(z @ w["out"] + w["bias"][0], -30, 30)))
    return {"h": h, "t": t, "s": s, "a": a, "z": z, "p": p}


def _gradients(w: dict[str, np.ndarray], x: np.ndarray, starts: np.ndarray, bag: np.ndarray,
               y: np.ndarray, weight: np.ndarray) -> dict[str, np.ndarray]:
    f = _forward(w, x, starts, bag)
    d = weight * (f["p"] - y)
    dz = d[:, None] * w["out"]
    da = (dz[bag] * f["h"]).sum(axis=1)
    de = f["a"] * (da - np.add.reduceat(f["a"] * da, starts)[bag])
    dts = de[:, None] * w["attend"]
    dt, ds = dts * f["s"] * (1 - f["t"] ** 2), dts * f["t"] * f["s"] * (1 - f["s"])
    dh = f["a"][:, None] * dz[bag] + dt @ w["tanh"].T + ds @ w["gate"].T
    return {"encode": x.T @ (dh * (1 - f["h"] ** 2)), "tanh": f["h"].T @ dt, "gate": f["h"].T @ ds,
            "attend": (f["t"] * f["s"]).T @ de, "out": f["z"].T @ d, "bias": np.array([d.sum()])}


def _bags(parts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    sizes = np.array([len(p) for p in parts])
    return np.concatenate(parts), np.cumsum(sizes) - sizes, np.repeat(np.arange(len(parts)), sizes)


def fit_quality_model(bags: list[np.ndarray], labels: list[int], steps: int = 600, rate: float = 0.02,
                      seed: int = 5) -> QualityModel:
    """Fit the weights by Adam on the ``passages`` of whole documents; both labels carry the same total weight."""
    rng = np.random.default_rng(seed)
    shapes = {"encode": (FEATURES, HIDDEN), "tanh": (HIDDEN, HIDDEN), "gate": (HIDDEN, HIDDEN), "attend": (HIDDEN,),
              "out": (HIDDEN,), "bias": (1,)}
    w = {k: rng.normal(0, 0.3, shape) for k, shape in shapes.items()}
    w["encode"][PLAIN_FEATURES:] *= ORDER_SCALE
    if not bags:
        return QualityModel(np.zeros(FEATURES), np.ones(FEATURES), w | {"out": np.zeros(HIDDEN), "bias": np.zeros(1)})
    x, starts, bag = _bags(bags)
    mean, scale = x.mean(axis=0), np.maximum(x.std(axis=0), 1e-2)
    scale[PLAIN_FEATURES:] = np.maximum(scale[PLAIN_FEATURES:], LEAST_SPREAD)
    mean[CONSTANT], scale[CONSTANT] = 0, 1
    # Single precision halves the time of the fit.
    x, w = np.clip((x - mean) / scale, -8, 8).astype(np.float32), {k: a.astype(np.float32) for k, a in w.items()}
    y = np.array(labels, np.float32)
    weight = np.where(y == 1, 0.5 / max(y.sum(), 1), 0.5 / max((1 - y).sum(), 1)).astype(np.float32)
    m, v = ({k: np.zeros_like(a) for k, a in w.items()} for _ in range(2))
    decay = dict.fromkeys(w, 1e-4) | {"encode": np.where(np.arange(FEATURES) < PLAIN_FEATURES, 1e-4, ORDER_DECAY)[:, None].astype(np.float32)}
    for step in range(1, steps + 1):
        for k, g in _gradients(w, x, starts, bag, y, weight).items():
            g = g + decay[k] * w[k]
            m[k], v[k] = 0.9 * m[k] + 0.1 * g, 0.999 * v[k] + 0.001 * g * g
            w[k] = w[k] - rate * (m[k] / (1 - 0.9 ** step)) / (np.sqrt(v[k] / (1 - 0.999 ** step)) + 1e-8)
    return QualityModel(mean, scale, {k: a.astype(float) for k, a in w.items()})


def train_quality_model(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                        label: str = "quality", sample_per_label: int = 1500, seed: int = 11) -> QualityModel:
    """Learn from the documents that ``labels`` marks 0 or 1.

    The fit uses about ``sample_per_label`` whole documents of each label, drawn by a hash
    of the key.  The drawn labels are few enough to be sent to the documents, whose texts are not
    shuffled, and only the features of the drawn documents' passages reach Spark's driver.
    """
    rows = labels.select(F.col(key).alias("key"), F.col(label).cast("int").alias("label")).filter("label in (0, 1)")
    sizes = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    share = F.when(F.col("label") == 1, sample_per_label / max(1, sizes.get(1, 0))).otherwise(
        sample_per_label / max(1, sizes.get(0, 0)))
    drawn = rows.filter(F.pmod(F.xxhash64("key", F.lit(seed)), F.lit(1_000_000)) < share * 1_000_000)
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(F.broadcast(drawn), "key")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bags = [passages(t).astype(np.float16).tobytes() for t in batch.column(0).to_pylist()]
            yield pa.record_batch([pa.array(bags, pa.binary()), batch.column(1)], names=["bag", "label"])

    sample = sorted((bytes(r["bag"]), r["label"]) for r in texts.select("text", "label").mapInArrow(describe, "bag binary, label int").collect())
    return fit_quality_model([np.frombuffer(b, np.float16).reshape(-1, FEATURES).astype(float) for b, _ in sample], [y for _, y in sample])


def score_quality(docs: DataFrame, model: QualityModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, score, n_passages, top_passage) for every row: the probability of label 1, and
    which passage (from 0) the attention weighs most."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = sent.value
        for batch in batches:
            if not batch.num_rows:
                continue
            x, starts, bag = _bags([passages(t) for t in batch.column(1).to_pylist()])
            f = _forward(m.weights, np.clip((x - m.mean) / m.scale, -8, 8), starts, bag)
            sizes = np.diff(np.append(starts, len(x)))
            top = [int(f["a"][i:i + n].argmax()) for i, n in zip(starts, sizes)]
            yield pa.record_batch([batch.column(0), pa.array(f["p"]), pa.array(sizes.astype(np.int32)),
                                   pa.array(top, pa.int32())], names=[key, "score", "n_passages", "top_passage"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(judge, f"`{key}` {kind}, score double, n_passages int, top_passage int")
