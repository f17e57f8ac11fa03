"""Near-duplicate vectors through an inverted multi-index.

Each half of the unit vectors has its own codebook, and the product of both codebooks is a grid
of cells (Babenko and Lempitsky, "The Inverted Multi-Index", 2012).  A vector lies in one cell
and visits the cells nearest to it, in the order of the multi-sequence algorithm, until the
target recall is reached.  How many cells that takes is measured on pairs made at exactly the least
cosine that links, which exist however rare near copies are.  Every vector met is verified by its exact cosine.

Equal vectors are merged first.  Cells are compared as blocks by matrix products, and a task
returns a link count and the smallest partner of each vector, never the pairs.

Vectors that are null, zero, have no id, or hold null or non-finite components link with nothing and keep
their own component, which is null without an id.  Missing trailing components count as zero.  Repeated rows link with each
other like any other copies; different vectors under one id share their links.  An empty table gives an empty result.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corvid.llm.vectors import as_matrix, is_finite
from corvid.operators.components import connected_components
from corvid.session import stored


#: Whole numbers, so that keys stay exact where it is joined to other results.
_NO_LINKS = pd.DataFrame({"node": [], "links": [], "partner": []}, dtype=np.int64)


@dataclass(frozen=True)
class MultiIndex:
    """Two codebooks, and how many cells a vector visits."""

    first: np.ndarray
    second: np.ndarray
    visits: int = 1

    def cells(self, unit: np.ndarray, visits: int) -> np.ndarray:
        """For every row the ``visits`` nearest cells of the grid, nearest first.

        Only pairs of the i-th and j-th nearest codewords with ``i * j <= visits`` can be among
        them, which is the region that the multi-sequence traversal walks through.
        """
        ranked = []
        for d in self._distances(unit):
            near = np.argsort(d, axis=1, kind="stable")[:, :visits]
            ranked.append((near, np.take_along_axis(d, near, axis=1)))
        (a, da), (b, db) = ranked
        i, j = np.array([(i, j) for i in range(a.shape[1]) for j in range(min(b.shape[1], visits // (i + 1)))]).T
        order = np.argsort(da[:, i] + db[:, j], axis=1, kind="stable")[:, :visits]
        return np.take_along_axis(a[:, i] * len(self.second) + b[:, j], order, axis=1)

    def nearer_cells(self, unit: np.ndarray, cell: np.ndarray) -> np.ndarray:
        """For every row how many cells of the grid are nearer to it than ``cell``."""
        first, second = self._distances(unit)
        rows = np.arange(len(unit))
        limit = first[rows, cell // len(self.second)] + second[rows, cell % len(self.second)] - 1e-9
        return np.array([np.searchsorted(np.sort(b), t - a).sum() for a, b, t in zip(first, second, limit)])

    def _distances(self, unit: np.ndarray) -> list[np.ndarray]:
        """Squared distances of both halves of every row to the codewords."""
        half = self.first.shape[1]
        return [(book ** 2).sum(axis=1) - 2 * part @ book.T + (part ** 2).sum(axis=1, keepdims=True)
                for book, part in ((self.first, unit[:, :half]), (self.second, unit[:, half:]))]


def _unit(vectors: pd.Series, dims: int) -> np.ndarray:
    m = as_matrix(vectors, dims)
    return m / np.linalg.norm(m, axis=1, keepdims=True)


def _codebook(x: np.ndarray, k: int, rng: np.random.Generator, rounds: int = 12) -> np.ndarray:
    c = x[rng.choice(len(x), k, replace=False)]
    for _ in range(rounds):
        label = ((c ** 2).sum(axis=1) - 2 * x @ c.T).argmin(axis=1)
        sums, counts = np.zeros_like(c), np.bincount(label, minlength=k)
        np.add.at(sums, label, x)
        c = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], c)
    return c


def _partners(x: np.ndarray, like: np.ndarray, cosine: float, rng: np.random.Generator) -> np.ndarray:
    """For every row of ``x`` a unit vector at exactly ``cosine``, moved in a direction in which the rows of ``like`` spread."""
    # The small even part gives a direction where all rows lie on one line.
    away = rng.normal(size=(len(x), len(like))) @ like / np.sqrt(len(like)) + 1e-3 * rng.normal(size=x.shape)
    away -= (away * x).sum(axis=1, keepdims=True) * x
    away /= np.linalg.norm(away, axis=1, keepdims=True)
    return cosine * x + np.sqrt(max(0.0, 1 - cosine ** 2)) * away


def build_multi_index(vectors: DataFrame, rows: int, dims: int, min_cosine: float, target_recall: float,
                      cell_rows: int, sample_rows: int = 20_000, pairs: int = 4096) -> MultiIndex:
    """Fit codebooks on about ``sample_rows`` vectors, then find how many cells must be visited.

    ``vectors`` has (node, vector).  The depth is the smallest at which ``target_recall`` of
    ``pairs`` sampled vectors and their made partners meet, by a visit from either side.
    """
    draw = F.pmod(F.xxhash64("node"), F.lit(1_000_003)) / 1_000_003.0
    sample = vectors.filter(draw < sample_rows / max(1, rows)).toPandas().sort_values("node")
    if not len(sample):
        return MultiIndex(np.zeros((1, dims - dims // 2)), np.zeros((1, dims // 2)))
    x, rng = _unit(sample["vector"], dims), np.random.default_rng(3)
    k = int(np.clip(np.sqrt(rows / cell_rows), 1, min(1024, len(np.unique(x, axis=0)))))
    half = dims - dims // 2
    index = MultiIndex(_codebook(x[:, :half], k, rng), _codebook(x[:, half:], k, rng))
    depths = []
    for _ in range(0, pairs, 512):
        one = x[rng.integers(0, len(x), 512)]
        other = _partners(one, x[rng.integers(0, len(x), 1024)], min_cosine, rng)
        depths.append(1 + np.minimum(index.nearer_cells(one, index.cells(other, 1)[:, 0]),
                                     index.nearer_cells(other, index.cells(one, 1)[:, 0])))
    return MultiIndex(index.first, index.second, int(np.quantile(np.concatenate(depths), target_recall, method="higher")))


def _compare(group: pd.DataFrame, dims: int, min_cosine: float, step: int) -> pd.DataFrame:
    """Links between the vectors of one block of a cell and one block of its visitors, ``step`` visitors at a time."""
    inside, visits = group[group["visitor"] == 0], group[group["visitor"] == 1]
    found = [_NO_LINKS]
    if len(inside):
        unit = _unit(inside["vector"], dims)
        found += [_links(inside, unit, visits.iloc[i:i + step], dims, min_cosine) for i in range(0, len(visits), step)]
    return pd.concat(found)


def _links(inside: pd.DataFrame, unit: np.ndarray, visits: pd.DataFrame, dims: int, min_cosine: float) -> pd.DataFrame:
    linked = (_unit(visits["vector"], dims) @ unit.T >= min_cosine) & (visits["node"].to_numpy()[:, None] != inside["node"].to_numpy())
    some_p, some_m = linked.any(axis=1), linked.any(axis=0)
    linked, visits, inside = linked[some_p][:, some_m], visits[some_p], inside[some_m]
    if not len(visits):
        return _NO_LINKS
    m, p = inside["node"].to_numpy(), visits["node"].to_numpy()
    # A member that visits the visitor's own cell counts the link there.
    back = np.array([np.isin(visits["home"].to_numpy(), own) for own in inside["cells"]]).T
    links_p = linked @ inside["copies"].to_numpy()
    links_m = visits["copies"].to_numpy() @ (linked & ~back)
    low_p, low_m, top = p.copy(), m.copy(), np.iinfo(np.int64).max
    while True:
        new_p = np.minimum(low_p, np.where(linked, low_m, top).min(axis=1))
        new_m = np.minimum(low_m, np.where(linked, new_p[:, None], top).min(axis=0))
        if (new_p == low_p).all() and (new_m == low_m).all():
            break
        low_p, low_m = new_p, new_m
    out = pd.DataFrame({"node": np.concatenate([p, m]), "links": np.concatenate([links_p, links_m]),
                        "partner": np.concatenate([low_p, low_m])})
    return out[(out["links"] > 0) | (out["partner"] != out["node"])]


def near_duplicate_vectors(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", min_cosine: float = 0.9,
                           target_recall: float = 0.995, cell_rows: int = 1024, block_rows: int = 2048) -> DataFrame:
    """(key, n_links, component_id, kept) for every row.

    ``n_links`` counts the other rows linked directly, ``component_id`` is the smallest key
    reachable over links, and ``kept`` marks the row that has it.  A vector is sent to every cell
    it visits, which costs as much as hundreds of comparisons, so cells are large.
    """
    table = rows.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"))
    usable = F.col("id").isNotNull() & is_finite("vector") & F.exists("vector", lambda x: x != 0)
    classes = stored(table.filter(usable).groupBy("vector").agg(F.min("id").alias("node"), F.count("*").alias("copies")),
                     "distinct-vectors")
    kind = rows.schema[vector].dataType.simpleString()
    n, dims = classes.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(2))).first()
    index = build_multi_index(classes.select("node", "vector"), n, max(2, dims), min_cosine, target_recall, cell_rows)
    dims = index.first.shape[1] + index.second.shape[1]

    def place(batches):
        for batch in batches:
            yield batch.assign(cells=list(index.cells(_unit(batch["vector"], dims), index.visits)))

    placed = stored(classes.mapInPandas(place, f"vector {kind}, node long, copies long, cells array<long>"),
                    "indexed-vectors")
    home = placed.withColumn("home", F.col("cells")[0])
    member = home.select("*", F.col("home").alias("cell"), F.lit(0).alias("visitor"))
    visitor = home.select("*", F.explode("cells").alias("cell"), F.lit(1).alias("visitor")).withColumn(
        "cells", F.lit(None).cast("array<long>"))
    both = member.unionByName(visitor)
    sizes = stored(both.groupBy("cell").agg(
        F.ceil(F.sum(1 - F.col("visitor")) / block_rows).cast("int").alias("members"),
        F.ceil(F.sum("visitor") / (8 * block_rows)).cast("int").alias("visitors")).filter("members > 0"), "cell-sizes")
    mine, others = (F.when(F.col("visitor") == 0, F.col(a)).otherwise(F.col(b))
                    for a, b in (("members", "visitors"), ("visitors", "members")))
    dealt = (both.join(sizes, "cell")
             .select("*", F.pmod(F.xxhash64("node"), mine).cast("int").alias("own"),
                     F.explode(F.sequence(F.lit(0), others - 1)).alias("other"))
             .withColumn("block", F.when(F.col("visitor") == 0, F.struct("own", "other")).otherwise(
                 F.struct(F.col("other").alias("own"), F.col("own").alias("other")))))
    found = stored(dealt.select("cell", "block", "visitor", "node", "vector", "copies", "home", "cells")
                   .groupBy("cell", "block")
                   .applyInPandas(lambda g: _compare(g, dims, min_cosine, block_rows), "node long, links long, partner long"),
                   "vector-links")
    components = connected_components(found.filter("partner <> node").select(F.col("node").alias("src"), F.col("partner").alias("dst")),
                                      classes.select(F.col("node").alias("node_id")))
    linked = found.groupBy("node").agg(F.sum("links").alias("links"))
    verdicts = stored(classes.join(components, classes["node"] == components["node_id"]).join(linked, "node", "left").select(
        "vector", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")), "vector-verdicts")
    judged = table.filter(usable).join(verdicts, "vector").select("id", "n_links", "component_id")
    alone = table.filter(~usable).select("id", F.lit(0).cast("long"), "id")
    return judged.union(alone).select(F.col("id").alias(key), "n_links", "component_id",
                                      F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))
