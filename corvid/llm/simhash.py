"""Near-duplicate documents by SimHash fingerprints, linked without missing a pair.

A fingerprint has one bit per bit position of the shingle hashes: 1 where more than half of the
text's shingles have it set.  Two documents are linked when their fingerprints differ in at most
``radius`` bits.  Covering masks (Pagh, "CoveringLSH", 2018) find the links: ``2^(radius+1) - 1``
structured bit masks, of which at least one avoids all differing bits of any pair within the
radius, so that the pair shares that mask's bucket.

Equal fingerprints are merged first, so exact copies cost nothing more.  Buckets are compared
inside tasks, a large one in pairs of blocks, and a task reports each fingerprint's smallest
partner instead of all pairs.

Null texts and texts without a word have fingerprint zero and are linked like any other.
Repeated rows share a fingerprint and a component.  Rows with a null key are linked too; a component of
nothing else has a null id.  Different texts under one key are linked only if they are alike.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from corvid.llm.batches import texts_of
from corvid.operators.components import connected_components
from corvid.session import stored

HASH_SEED = 42
_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The unsigned 64-bit fingerprint of a whole text; A-Z count as a-z."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) if len(words) > shingle_words else [
        b" ".join(words)]
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    columns = hashes.astype(">u8").view(np.uint8).reshape(-1, 8)
    ones = np.concatenate([np.bincount(columns[:, i], minlength=256) @ _BYTE_BITS for i in range(8)])
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 3) -> DataFrame:
    """(key, fp) for every row; ``fp`` holds the 64 bits as a signed long."""

    def hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = np.fromiter((fingerprint(t, shingle_words) for t in texts_of(batch.column(1))), np.uint64)
            yield pa.record_batch([batch.column(0), pa.array(fps.view(np.int64))], names=[key, "fp"])

    return docs.select(key, text).mapInArrow(hash_texts, f"`{key}` {docs.schema[key].dataType.simpleString()}, fp long")


def covering_masks(radius: int) -> list[int]:
    """Masks such that any set of at most ``radius`` bits lies wholly outside one of them.

    Every bit position gets a nonzero vector of ``radius + 1`` bits; mask v has the positions
    whose vector has odd parity with v.  Up to ``radius`` vectors are all even with some v.
    """
    n = (1 << (radius + 1)) - 1
    return [sum(1 << bit for bit in range(64) if ((1 + bit % n) & v).bit_count() % 2) for v in range(1, n + 1)]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def _smallest_partners(group: np.ndarray, node: np.ndarray, fp: np.ndarray, radius: int) -> np.ndarray:
    """For rows sorted by group: the smallest node each row is linked to, directly or through others of its group."""
    order = np.lexsort((node, group))
    group, fp = group[order], fp[order].view(np.uint64)
    root, step = np.arange(len(group)), 1
    while step < len(group) and (same := group[step:] == group[:-step]).any():
        left = np.flatnonzero(same)
        left = left[np.bitwise_count(fp[left] ^ fp[left + step]) <= radius]
        right = left + step
        while (apart := root[left] != root[right]).any():
            left, right = left[apart], right[apart]
            a, b = root[left], root[right]
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while (root[root] != root).any():
                root = root[root]
        step += 1
    out = np.empty(len(node), node.dtype)
    out[order] = node[order][root]
    return out


def link_fingerprints(marked: DataFrame, key: str = "doc_id", radius: int = 3, block_rows: int = 1024) -> DataFrame:
    """(fp, component_id) for every distinct fingerprint of (key, fp) rows.

    ``component_id`` is the smallest key reachable over links of at most ``radius`` bits.
    Buckets of more than ``block_rows`` fingerprints are cut into blocks, and every pair of
    blocks is compared by one task.
    """
    # Keys may be null or repeated, so fingerprints themselves are the nodes.
    classes = stored(marked.groupBy("fp").agg(F.min(key).alias("first")).withColumn("node", F.col("fp")), "fingerprints")
    tables = F.array(*[F.struct(F.lit(i).alias("mask"), F.col("fp").bitwiseAND(F.lit(_signed(m))).alias("bucket"))
                       for i, m in enumerate(covering_masks(radius))])
    keyed = classes.select("node", "fp", F.inline(tables))
    crowded = stored(keyed.groupBy("mask", "bucket").count().filter("count > 1"), "crowded-buckets")
    blocks = F.ceil(F.col("count") / block_rows).cast("int")
    own = F.pmod(F.xxhash64("node"), blocks).cast("int")
    pairs = (keyed.join(crowded, ["mask", "bucket"])
             .select("node", "fp", "mask", "bucket", own.alias("own"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
             .select("node", "fp", F.xxhash64("mask", "bucket", F.least("own", "other"), F.greatest("own", "other")).alias("group")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, np.int64)] * 3
        for batch in _with_end(batches):
            if batch is not None:
                held = [np.concatenate([h, batch.column(i).to_numpy()]) for i, h in enumerate(held)]
            group, node, fp = held
            ready = len(group) if batch is None else int(np.searchsorted(group, group[-1])) if len(group) else 0
            if not ready:
                continue
            partner = _smallest_partners(group[:ready], node[:ready], fp[:ready], radius)
            linked = partner != node[:ready]
            held = [h[ready:] for h in held]
            yield pa.record_batch({"src": node[:ready][linked], "dst": partner[linked]})

    edges = (pairs.select("group", "node", "fp").repartition("group").sortWithinPartitions("group")
             .mapInArrow(compare, "src long, dst long").distinct())
    components = connected_components(edges, classes.select(F.col("node").alias("node_id")))
    grouped = stored(classes.join(components, classes["node"] == components["node_id"]).select(
        "fp", "first", F.col("component_id").alias("component")), "fingerprint-components")
    named = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    return grouped.join(named, "component").select("fp", "component_id")


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 3,
                    radius: int = 3, former: DataFrame | None = None, former_id: str | None = None) -> DataFrame:
    """(key, fp, component_id) for every row; the documents of one component are near copies.

    ``former`` may hold (id, text) rows with texts from before they were changed.  A row is then compared by
    the former text of its id, which the expression ``former_id`` takes from its key; by its own if the id is null or
    has no former text or several.  Only fingerprints are joined for that, never texts.
    """
    marked = stored(fingerprints(docs, key, text, shingle_words), "document-fingerprints")
    if former is not None:
        name, before = former.columns
        of_id = stored(fingerprints(former, name, before, shingle_words).groupBy(F.col(name).alias("_of")).agg(
            F.count("*").alias("_texts"), F.first("fp").alias("_fp")).filter("_texts = 1"), "former-fingerprints")
        marked = stored(marked.join(of_id, F.expr(former_id) == F.col("_of"), "left").select(key, F.coalesce("_fp", "fp").alias("fp")),
                        "document-fingerprints")
    return marked.join(link_fingerprints(marked, key, radius), "fp").select(key, "fp", "component_id")
