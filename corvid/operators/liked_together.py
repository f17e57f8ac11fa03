"""Rules of the form "who likes these movies also likes that one", for sets of movies of any size.

Spark's parallel FP-growth finds the sets that enough users like: it needs no candidate sets, and splits
the work by movie.  The rules of every set are then joined with the counts of their parts.
"""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corvid.session import stored


def frequent_sets(liked: DataFrame, min_users: int) -> DataFrame:
    """(movies, users) of all sets that at least ``min_users`` users of distinct (user_id, movie_id) rows like; ids ascend."""
    spark = liked.sparkSession
    # Movies that too few users like are in no frequent set: leaving them out keeps the baskets short.
    common = stored(liked.groupBy("movie_id").agg(F.count("*").alias("n")).filter(F.col("n") >= min_users).select("movie_id"), "liked-movies")
    baskets = stored(liked.join(common, "movie_id", "left_semi").groupBy("user_id").agg(F.collect_list("movie_id").alias("items")), "liked-baskets")
    # The support is a share of the baskets; half a user less keeps rounding from excluding a set.
    share = (min_users - 0.5) / max(1, baskets.count())
    if share >= 1:
        return spark.createDataFrame([], "movies array<long>, users long")
    found = FPGrowth(itemsCol="items", minSupport=share, numPartitions=int(spark.conf.get("spark.sql.shuffle.partitions"))).fit(baskets)
    return found.freqItemsets.select(F.array_sort("items").alias("movies"), F.col("freq").alias("users"))


def liked_together(current: DataFrame, min_rating: float = 4.0, min_users: int = 5, min_share: float = 0.001,
                   min_confidence: float = 0.1) -> DataFrame:
    """(antecedent, consequent, users, confidence, lift) from one current rating per user and movie.

    A set counts if at least ``min_users`` users, and at least ``min_share`` of all who like any movie, like all of it.
    """
    liked = stored(current.filter(F.col("rating") >= min_rating).select("user_id", "movie_id"), "likes")
    everyone = liked.agg(F.count_distinct("user_id")).first()[0]
    sets = stored(frequent_sets(liked, max(min_users, math.ceil(round(everyone * min_share, 6)))), "liked-sets")
    rules = sets.filter(F.size("movies") > 1).select("movies", "users", F.explode("movies").alias("consequent")).select(
        F.array_remove("movies", F.col("consequent")).alias("antecedent"), "consequent", "users")
    parts = sets.select(F.col("movies").alias("antecedent"), F.col("users").alias("like_antecedent"))
    single = sets.filter(F.size("movies") == 1).select(F.col("movies")[0].alias("consequent"), F.col("users").alias("like_consequent"))
    confidence = F.col("users") / F.col("like_antecedent")
    return (rules.join(parts, "antecedent").filter(F.col("users") >= min_confidence * F.col("like_antecedent")).join(single, "consequent")
            .select("antecedent", "consequent", "users", confidence.alias("confidence"),
                    (confidence * F.lit(float(everyone)) / F.col("like_consequent")).alias("lift")))
