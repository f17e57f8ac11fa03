"""Exact top-k inner products with a bit-sliced index.

Vectors become integers, ``floor(scale * x)``.  A block of rows is stored by bit: for every
component and every binary digit one bitmap over the rows (O'Neil and Quass, "Improved Query
Performance with Variant Indexes", 1997).  A query adds the bitmaps its own digits select with
carry-save adders, which gives the scores of all rows of the block as bitmaps again.  The best
rows are then picked from the most significant score bitmap downward, and rows that tie at the
boundary are settled by their exact order: smaller ids first.

Vectors that are null, hold null or non-finite components, or have no id take no part, neither as queries
nor as candidates.  Missing trailing components count as zero.  A query never meets rows of its
own id; repeated rows of another id are separate candidates.  Scores must fit a signed 64-bit
integer.  Empty tables give an empty result.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corvid.llm.vectors import as_matrix, is_finite
from corvid.session import stored

INDEX_SCHEMA = "block int, ids binary, low long, dims int, digits int, slices binary"


def build_slices(values: np.ndarray) -> tuple[int, np.ndarray]:
    """The smallest value, and bitmaps [component, digit, word] of the values above it."""
    low = int(values.min()) if values.size else 0
    above = (values - low).astype(np.uint64)
    digits = max(1, int(above.max()).bit_length() if above.size else 1)
    rows = -(-len(values) // 64) * 64
    bits = np.zeros((values.shape[1], digits, rows), np.uint8)
    for d in range(digits):
        bits[:, d, :len(values)] = ((above >> np.uint64(d)) & np.uint64(1)).T
    return low, np.packbits(bits, axis=2, bitorder="little").view(np.uint64)


def _add(columns: dict[int, np.ndarray]) -> list[tuple[int, np.ndarray]]:
    """Sum of bitmaps by binary weight, as one bitmap per weight, lowest first."""
    out, weight = [], min(columns, default=0)
    while columns:
        rows = columns.pop(weight, None)
        carries = []
        while rows is not None and len(rows) > 1:
            n = max(1, len(rows) // 3)
            a, b = rows[:n], rows[n:2 * n]
            c = rows[2 * n:3 * n]
            if len(c):
                x = a ^ b
                carries.append((a & b) | (x & c))
                rows = np.concatenate([x ^ c, rows[3 * n:]])
            else:
                carries.append(a & b)
                rows = a ^ b
        if carries:
            columns[weight + 1] = np.concatenate([*carries, *([columns[weight + 1]] if weight + 1 in columns else [])])
        if rows is not None:
            out.append((weight, rows[0]))
        weight += 1
    return out


def top_rows(slices: np.ndarray, low: int, query: np.ndarray, among: np.ndarray, k: int) -> tuple[np.ndarray, list[int]]:
    """Positions and scores of the ``k`` best rows of the bitmap ``among``, lower positions first in a tie."""
    query = query[:len(slices)]
    size, digits = np.abs(query), slices.shape[1]
    columns: dict[int, list[np.ndarray]] = {}
    for q in range(int(size.max()).bit_length() if len(size) else 0):
        chosen = np.flatnonzero((size >> q) & 1)
        flip = np.where(query[chosen] < 0, ~np.uint64(0), np.uint64(0))[:, None]
        for d in range(digits):
            columns.setdefault(q + d, []).append(slices[chosen, d] ^ flip)
    total = _add({w: np.concatenate(c) for w, c in columns.items() if sum(map(len, c))})
    sure, open_ = np.zeros_like(among), among
    for _, ones in reversed(total):
        with_ones = sure | (open_ & ones)
        n = int(np.bitwise_count(with_ones).sum())
        if n > k:
            open_ = open_ & ones
        else:
            sure, open_ = with_ones, open_ & ~ones
    unpack = lambda bitmap: np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))
    best = unpack(sure)
    rows = np.concatenate([best, unpack(open_)[:k - len(best)]])
    # Negative digits were added as complements; the constants turn the sum back into the score.
    base = sum(int(q) * low for q in query) + sum(int(q) * ((1 << digits) - 1) for q in query if q < 0)
    scores = [base + sum(int(ones[r >> 6] >> np.uint64(r & 63) & np.uint64(1)) << w for w, ones in total) for r in rows]
    return rows, scores


def _quantised(vectors: pd.Series, scale: float) -> np.ndarray:
    return np.floor(as_matrix(vectors) * scale).astype(np.int64)


def build_index(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", scale: float = 64.0,
                block_rows: int = 1 << 15) -> DataFrame:
    """One row of bitmaps for about ``block_rows`` vectors, ids ascending inside each."""
    table = rows.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector")).filter(is_finite("vector") & F.col("id").isNotNull())
    blocks = max(1, -(-table.count() // block_rows))

    def slice_block(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("id", kind="stable")
        low, slices = build_slices(_quantised(group["vector"], scale))
        return pd.DataFrame([{"block": group["block"].iloc[0], "ids": group["id"].to_numpy().tobytes(), "low": low,
                              "dims": slices.shape[0], "digits": slices.shape[1], "slices": slices.tobytes()}])

    return stored(table.withColumn("block", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(blocks)).cast("int"))
                  .groupBy("block").applyInPandas(slice_block, INDEX_SCHEMA), "bit-sliced-index")


def search(index: DataFrame, queries: DataFrame, k: int, key: str = "vec_id", vector: str = "embedding",
           scale: float = 64.0, batch_queries: int = 1 << 14) -> DataFrame:
    """(query_id, rank, key, score): the ``k`` best rows of the whole index for every query.

    Every block is sent once to each batch of queries.  A batch has up to ``batch_queries`` of them, fewer if
    there would otherwise be too few tasks for the session's cores.
    """
    asked = stored(queries.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"))
                   .filter(is_finite("vector") & F.col("id").isNotNull()).distinct(), "queries")
    last_block = index.agg(F.coalesce(F.max("block"), F.lit(0))).first()[0]
    n, tasks = asked.count(), 2 * asked.sparkSession.sparkContext.defaultParallelism
    batches = max(1, -(-n // batch_queries), min(-(-n // 256), -(-tasks // (last_block + 1))))
    sent = asked.select("id", "vector", F.xxhash64("vector").alias("query"),
                        F.pmod(F.xxhash64("id", F.lit(2)), F.lit(batches)).cast("int").alias("batch"),
                        F.explode(F.sequence(F.lit(0), F.lit(last_block))).alias("block"))
    held = index.withColumn("batch", F.explode(F.sequence(F.lit(0), F.lit(batches - 1))))

    def answer(block: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(block) and len(wanted):
            b = block.iloc[0]
            ids = np.frombuffer(b["ids"], np.int64)
            slices = np.frombuffer(b["slices"], np.uint64).reshape(b["dims"], b["digits"], -1)
            for id_, query, q in zip(wanted["id"], wanted["query"], _quantised(wanted["vector"], scale)):
                others = np.zeros(slices.shape[2] * 64, np.uint8)
                others[:len(ids)] = ids != id_
                rows, scores = top_rows(slices, int(b["low"]), q, np.packbits(others, bitorder="little").view(np.uint64), k)
                out.append(pd.DataFrame({"query_id": id_, "query": query, "id": ids[rows], "score": scores}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "query": [], "id": [], "score": []})

    best = held.groupBy("block", "batch").cogroup(sent.groupBy("block", "batch")).applyInPandas(
        answer, "query_id long, query long, id long, score long")
    order = Window.partitionBy("query_id", "query").orderBy(F.desc("score"), "id")
    return best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(key), "score")
