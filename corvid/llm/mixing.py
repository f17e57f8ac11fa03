"""Mixes sources to target weights by weighted fair queueing.

Every source is shuffled.  A document's virtual finish time is the number of words its source has
sent by then, divided by the source's weight; documents leave in the order of these times until
the total budget is spent: the times are sorted over all sources in ranges, and a running total over the
ranges finds the cut.  A source may be sent ``max_repeats`` times over; one that runs out leaves its
share to the others.

Null texts have size zero; documents without words are never taken.  A null source is a source of
its own.  Repeated rows are separate documents, and so are different texts under one key or without one.  Empty tables give an empty result.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corvid.session import stored

MAX_RANGES = 4096


def word_count(text: str) -> Column:
    """Number of runs without ASCII white space."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def share_budget(sizes: dict[str | None, int], weights: dict[str | None, float], budget: float,
                 max_repeats: float) -> dict[str | None, float]:
    """Target of every source.

    Sources share the budget by weight; none gets more than ``max_repeats`` times its size,
    and what is left over is shared again.
    """
    targets, left, open_ = {}, float(budget), {s for s, n in sizes.items() if n}
    while open_:
        level = left / sum(weights[s] for s in open_)
        full = {s for s in open_ if weights[s] * level >= max_repeats * sizes[s]}
        if not full:
            return {s: targets.get(s, weights[s] * level if s in open_ else 0.0) for s in sizes}
        for s in full:
            targets[s] = float(max_repeats * sizes[s])
            left -= targets[s]
        open_ -= full
    return {s: targets.get(s, 0.0) for s in sizes}


def within_budget(sent: DataFrame, budget: float, rows_per_range: int = 1 << 16) -> DataFrame:
    """The (row, finish, size) rows that come first by finish time and together stay within the budget."""
    ranges = min(MAX_RANGES, 1 + sent.count() // rows_per_range)
    bounds = sorted({0.0, *(sent.approxQuantile("finish", [i / ranges for i in range(1, ranges)], 0.1 / ranges) if ranges > 1 else ())})
    placed = Bucketizer(splits=[-float("inf"), *bounds, float("inf")], inputCol="finish", outputCol="range").transform(sent)
    earlier = F.coalesce(F.sum("words").over(Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    before = placed.groupBy("range").agg(F.sum("size").alias("words")).select("range", earlier.alias("before"))
    so_far = F.sum("size").over(Window.partitionBy("range").orderBy("finish", "source", "doc", "size").rowsBetween(Window.unboundedPreceding, 0))
    return placed.withColumn("so_far", so_far).join(before, "range").filter(F.col("before") + F.col("so_far") <= budget).drop("range", "so_far", "before")


def mix_sources(docs: DataFrame, weights: dict[str | None, float], budget_share: float = 1.5, max_repeats: int = 2,
                key: str = "doc_id", text: str = "text", source: str = "source", seed: int = 17, rows_per_part: int = 1 << 14) -> DataFrame:
    """(key, source, size, source_size, target, copies, taken, finish, round) for every document.

    ``weights`` names every source, so their number is what one configuration can hold.  The
    budget is ``budget_share`` times all words.  ``copies`` is how often the document is sent,
    ``taken`` its words in the mix, ``finish`` the virtual time of its first copy, and ``round``
    the time from one copy to the next.
    """
    spark = docs.sparkSession
    sized = stored(docs.select(F.col(key).alias("doc"), F.col(source).alias("source"), word_count(text).alias("size"))
                   .withColumn("row", F.monotonically_increasing_id()), "sizes")
    totals = {r["source"]: (r["n"], r["size"]) for r in sized.groupBy("source").agg(F.count("*").alias("n"), F.sum("size").alias("size")).collect()}
    sizes = {s: size for s, (_, size) in totals.items()}
    budget = budget_share * sum(sizes.values())
    targets = share_budget(sizes, weights, budget, max_repeats)
    facts = spark.createDataFrame([(s, float(weights[s]), sizes[s], targets[s], -(-n // rows_per_part)) for s, (n, _) in totals.items()],
                                  "source string, weight double, source_size long, target double, parts long")
    # Shuffled order is cut into parts; a part's running sum starts where the parts before it end.
    draw = F.xxhash64("doc", F.lit(seed)).bitwiseAND(F.lit((1 << 40) - 1))
    dealt = (sized.join(F.broadcast(facts), sized["source"].eqNullSafe(facts["source"])).drop(facts["source"])
             .withColumn("draw", draw).withColumn("part", F.floor(F.col("draw") * F.col("parts") / float(1 << 40))))
    before = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = dealt.groupBy("source", "part").agg(F.sum("size").alias("words")).select(
        F.col("source").alias("of"), F.col("part").alias("at"), F.coalesce(F.sum("words").over(before), F.lit(0)).alias("offset"))
    inside = Window.partitionBy("source", "part").orderBy("draw", "doc", "size").rowsBetween(Window.unboundedPreceding, 0)
    sent = dealt.withColumn("sent", F.sum("size").over(inside)).join(
        stored(offsets, "source-offsets"), F.col("source").eqNullSafe(F.col("of")) & (F.col("part") == F.col("at")))
    timed = stored(sent.select("row", "doc", "source", "size", "source_size", "target", ((F.col("offset") + F.col("sent")) / F.col("weight")).alias("finish"),
                               (F.col("source_size") / F.col("weight")).alias("round")), "finish-times")
    turns = timed.filter("size > 0").withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1)))).select(
        "row", "doc", "source", "size", (F.col("finish") + F.col("turn") * F.col("round")).alias("finish"))
    chosen = within_budget(turns, budget).groupBy("row").agg(F.count("*").cast("int").alias("copies"))
    copies = F.coalesce("copies", F.lit(0))
    return timed.join(chosen, "row", "left").select(F.col("doc").alias(key), F.col("source").alias(source), "size", "source_size", "target",
                                                    copies.alias("copies"), (copies * F.col("size")).alias("taken"), "finish", "round")


def cyclic_weights(docs: DataFrame, cycle: tuple[float, ...], source: str = "source") -> dict[str | None, float]:
    """Weights for the sources in code-point order, null last, taken from ``cycle`` again and again."""
    names = sorted((r[0] for r in docs.select(source).distinct().collect()), key=lambda s: (s is None, s or ""))
    return {s: cycle[i % len(cycle)] for i, s in enumerate(names)}


def mixed_documents(docs: DataFrame, weights: dict[str | None, float], **options) -> DataFrame:
    """The rows of the mix with all columns of ``docs``, each document as often as it is sent, in sending order."""
    key, text, source = (F.col(f"`{options.pop(name, default)}`") for name, default in (("key", "doc_id"), ("text", "text"), ("source", "source")))
    row = F.struct(key.alias("doc"), F.xxhash64(text).alias("version"))
    rows = docs.select(row.alias("row_key"), text.alias("text"), source.alias("source"))
    mix = stored(mix_sources(rows, weights, key="row_key", **options).filter("copies > 0").groupBy(F.col("row_key.doc").alias("_doc"), F.col(
        "row_key.version").alias("_version")).agg(F.max("copies").alias("_copies"), F.min("finish").alias("_finish"), F.min("round").alias("_round")), "mix")
    same = key.eqNullSafe(F.col("_doc")) & (F.xxhash64(text) == F.col("_version"))
    return (docs.join(mix, same).withColumn("_turn", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
            .orderBy(F.col("_finish") + (F.col("_turn") - 1) * F.col("_round"), "_doc", "_version").select(*[F.col(f"`{c}`") for c in docs.columns]))
