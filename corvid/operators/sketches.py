"""Bounded-memory estimates over the rating log.

* Distinct raters per movie: a HyperLogLog sketch per movie (``hll_sketch_agg``), which
  is exact while a movie's sketch is still in its small list mode and within a few
  percent after; sketches merge in the partial aggregation.
* Rating quantiles per movie: ``percentile_approx`` with a rank error of 1/accuracy.
* Most-rated movies: a frequent-item sketch (``approx_top_k``), merged from one per task.  With
  ``tracked`` counters over N rows an estimate is off by at most about 3.5 N / tracked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HLL_LG_K = 14


def distinct_raters(ratings: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    return ratings.groupBy("movie_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).cast("long").alias("raters_est")
    )


def rating_quantiles(ratings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    rated = ratings.filter(F.col("rating").isNotNull())
    return rated.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("rated"),
        F.percentile_approx("rating", [0.5, 0.9], accuracy).alias("_q"),
    ).select("movie_id", "rated", F.col("_q")[0].alias("median"), F.col("_q")[1].alias("p90"))


def heavy_hitters(ratings: DataFrame, k: int = 100, tracked: int = 10_000) -> DataFrame:
    """The k movies with the largest estimated row counts."""
    top = ratings.filter("movie_id is not null").agg(F.expr(f"approx_top_k(movie_id, {int(k)}, {int(tracked)})").alias("top"))
    return top.select(F.inline("top")).select(F.col("item").alias("movie_id"), F.col("count").alias("count_est")).orderBy(
        F.desc("count_est"), "movie_id")
