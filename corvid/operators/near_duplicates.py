"""Near-duplicate rating profiles: all pairs of movies whose sets of raters are alike, without comparing all pairs.

A movie's profile is the set of users who rated it.  Movies with equal profiles are merged into
one first, by two order-free hashes over their raters.  The others are found by a set-similarity join with
prefix filtering (Chaudhuri, Ganti and Kaushik, 2006).  Users are ordered from those in few profiles to those
in many.  Two sets with a Jaccard index of at least t share so much that one of their common members stands
among the first (1 - t) n + 1 of each set of n, two among the first (1 - t) n + 2, and so on.  So only the first
members are joined, which are the users that few other profiles hold, and a pair must share ``SHARED_FIRST`` of them: most
unlike movies have one or two raters in common by chance.  Pairs whose sizes rule the index out are dropped, and
the rest are verified exactly.

Where a set's first part ends is found from its number of members at each place of the order, so that no task has
to sort a blockbuster's audience.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corvid.session import stored

MIN_SIMILARITY = 0.5
#: Users in equally many profiles are dealt into this many places of the order.
PLACES_PER_COUNT = 64
#: Common members that two like sets must have among their first ones, or all they need if that is fewer.
SHARED_FIRST = 4


def _least_shared(n: str, min_similarity: float) -> Column:
    """How many members a set of ``n`` shares with any set that is alike enough, at least."""
    return F.ceil(F.lit(min_similarity) * F.col(n) - 1e-9)


def rating_profiles(audience: DataFrame) -> DataFrame:
    """(movie_id, profile, n) from distinct (movie_id, user_id); movies with the same raters have the same ``profile``, the smallest of their ids."""
    mixed = [F.bit_xor(F.xxhash64(F.lit(-i), "user_id")).alias(f"x{i}") for i in (1, 2)]
    signed = stored(audience.groupBy("movie_id").agg(*mixed, F.count("*").alias("n")), "audience-hashes")
    profiles = stored(signed.groupBy("n", "x1", "x2").agg(F.min("movie_id").alias("profile")), "profiles")
    return signed.join(profiles, ["n", "x1", "x2"]).select("movie_id", "profile", "n")


def _first_members(members: DataFrame, min_similarity: float) -> DataFrame:
    """(profile, user_id, n) for the members of (profile, user_id, n) that a partner can share first."""
    spread = stored(members.groupBy("user_id").agg(F.count("*").alias("profiles")).filter("profiles > 1"), "profiles-per-user")
    # A user in one profile is shared with no other, but takes a place among the first ones.
    placed = members.join(spread, "user_id", "left").withColumn(
        "place", F.coalesce(F.col("profiles") * PLACES_PER_COUNT + F.pmod(F.xxhash64("user_id"), F.lit(PLACES_PER_COUNT)), F.lit(0)))
    placed = stored(placed.select("profile", "user_id", "n", "place"), "placed-raters")
    shared = _least_shared("n", min_similarity)
    needed = F.col("n") - shared + F.least(shared, F.lit(SHARED_FIRST))
    so_far = F.sum("members").over(Window.partitionBy("profile").orderBy("place"))
    ends = stored(placed.groupBy("profile", "n", "place").agg(F.count("*").alias("members")).withColumn("so_far", so_far)
                  .filter(F.col("so_far") >= needed).groupBy("profile").agg(F.min("place").alias("end")), "profile-ends")
    return placed.filter("place > 0").join(ends, "profile").filter("place <= end").select("profile", "user_id", "n")


def _candidates(members: DataFrame, min_similarity: float) -> DataFrame:
    """(a, b, na, nb) with a < b for every pair of profiles that may be alike enough."""
    first = stored(_first_members(members, min_similarity), "first-raters")
    a, b = (first.select("user_id", F.col("profile").alias(p), F.col("n").alias(n)) for p, n in (("a", "na"), ("b", "nb")))
    alike = F.least("na", "nb") >= F.lit(min_similarity) * F.greatest("na", "nb") - 1e-9
    enough = F.least(_least_shared("na", min_similarity), _least_shared("nb", min_similarity), F.lit(SHARED_FIRST))
    shared = a.join(b, "user_id").filter((F.col("a") < F.col("b")) & alike).groupBy("a", "b", "na", "nb").agg(F.count("*").alias("shared"))
    return shared.filter(F.col("shared") >= enough).select("a", "b", "na", "nb")


def _verified(members: DataFrame, candidates: DataFrame) -> DataFrame:
    """(a, b, similarity): the exact Jaccard index of each candidate pair; the smaller set is looked up in the other."""
    a_first = F.col("na") <= F.col("nb")
    pairs = stored(candidates.select("a", "b", "na", "nb", F.when(a_first, F.col("a")).otherwise(F.col("b")).alias("small"),
                                     F.when(a_first, F.col("b")).otherwise(F.col("a")).alias("large")), "like-profiles")
    of_small, of_large = (members.select(F.col("profile").alias(side), "user_id") for side in ("small", "large"))
    shared = pairs.join(of_small, "small").join(of_large, ["large", "user_id"]).groupBy("a", "b", "na", "nb").agg(F.count("*").alias("shared"))
    return shared.select("a", "b", (F.col("shared") / (F.col("na") + F.col("nb") - F.col("shared"))).alias("similarity"))


def near_duplicate_movies(ratings: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """(movie_a, movie_b, similarity) with movie_a < movie_b, for every pair whose sets of raters have a Jaccard index of at least ``min_similarity``."""
    if not 0 < min_similarity <= 1:
        raise ValueError("the similarity must be above 0 and at most 1")
    audience = stored(ratings.select("movie_id", "user_id").distinct(), "audiences")
    profiles = stored(rating_profiles(audience), "movie-profiles")
    members = stored(audience.join(profiles.filter("movie_id = profile").select("movie_id", "profile", "n"), "movie_id").select("profile", "user_id", "n"),
                     "profile-members")
    found = _verified(members, _candidates(members, min_similarity)).filter(F.col("similarity") >= min_similarity)
    equal = profiles.select(F.col("profile").alias("a"), F.col("profile").alias("b"), F.lit(1.0).alias("similarity")).distinct()
    first, second = (profiles.select(F.col("profile").alias(p), F.col("movie_id").alias(m)) for p, m in (("a", "x"), ("b", "y")))
    return (equal.unionByName(found).join(first, "a").join(second, "b").filter((F.col("a") != F.col("b")) | (F.col("x") < F.col("y")))
            .select(F.least("x", "y").alias("movie_a"), F.greatest("x", "y").alias("movie_b"), "similarity"))
