"""Movie scores that allow for strict and generous raters."""

from __future__ import annotations

from math import sqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corvid.operators.passing import blocks_of, keep_links, pass_on
from corvid.session import stored


def fair_scores(current: DataFrame, damping: float = 10.0, tolerance: float = 5e-4, max_rounds: int = 1000) -> DataFrame:
    """(movie_id, raters, mean_rating, score) of every rated movie, from one current rating per user and movie.

    A rating is taken as the overall mean plus the user's generosity plus the movie's lift.  Each of the two
    is the sum of what the other leaves of its ratings, divided by their number plus ``damping``, which holds
    back users and movies with few ratings.  Generosity is put into the equations of the movies, and those are
    solved by conjugate gradients: each round passes the movies' values to their raters and back.
    It ends when no score can be off by more than ``tolerance``.  Null ratings don't count.
    """
    rated = stored(current.filter("rating IS NOT NULL").select("user_id", "movie_id", F.col("rating").cast("double").alias("rating")), "rated")
    mean = F.lit(rated.agg(F.avg("rating")).first()[0]).cast("double")

    movies = stored(rated.groupBy("movie_id").agg(F.count("*").alias("raters"), F.avg("rating").alias("mean_rating"), blocks_of(F.count("*")).alias("blocks")), "rated-movies")
    by_movie = keep_links(rated, "movie_id", F.col("user_id"), movies)
    by_user = keep_links(rated, "user_id", F.col("movie_id"))

    def back_from_users(sums: DataFrame) -> DataFrame:
        """What each movie gets back if its raters' ratings have these sums (user_id, value)."""
        part = F.col("value") / (F.size("ends") + damping)
        return by_user.join(sums.hint("shuffle_hash"), "user_id").select(part.alias("part"), F.explode("ends").alias("movie_id")).groupBy("movie_id").agg(
            F.sum("part").alias("back"))

    back = back_from_users(rated.groupBy("user_id").agg(F.sum(F.col("rating") - mean).alias("value")))
    weight = F.col("raters") + damping
    left = F.col("raters") * (F.col("mean_rating") - mean) - F.col("back")
    step = stored(movies.join(back.hint("shuffle_hash"), "movie_id").select("*", weight.alias("weight"), F.lit(0.0).alias("lift"), left.alias("left"),
                                                       (left / weight).alias("way")).drop("back"), "lifts")
    most_rated, busiest = movies.agg(F.max("raters")).first()[0], by_user.agg(F.max(F.size("ends"))).first()[0]
    if most_rated is None:
        return step.select("movie_id", "raters", "mean_rating", F.col("lift").alias("score"))
    # At least this share of any values is lost on their way through the raters and back.
    damped = 1 - most_rated / (most_rated + damping) * busiest / (busiest + damping)
    for _ in range(max_rounds):
        sums = pass_on(step.withColumn("value", F.col("way")), by_movie, "movie_id").groupBy(F.col("end").alias("user_id")).agg(F.sum("value").alias("value"))
        step = stored(step.join(back_from_users(sums).hint("shuffle_hash"), "movie_id").withColumn("pull", F.col("weight") * F.col("way") - F.col("back")).drop("back"), "lifts")
        along, size, mixed, pulled = step.agg(*[F.sum(F.expr(e)) for e in (
            "way * pull", "left * left / weight", "left * pull / weight", "pull * pull / weight")]).first()
        length = size / along if along else 0.0
        remaining = max(size - 2 * length * mixed + length * length * pulled, 0.0)
        rest = F.col("left") - length * F.col("pull")
        step = step.select("movie_id", "raters", "mean_rating", "blocks", "weight", (F.col("lift") + length * F.col("way")).alias("lift"), rest.alias("left"),
                           (rest / F.col("weight") + (remaining / size if size else 0.0) * F.col("way")).alias("way"))
        if sqrt(remaining) <= tolerance * damped * sqrt(1 + damping):
            by_movie.unpersist()
            by_user.unpersist()
            return step.select("movie_id", "raters", "mean_rating", (mean + F.col("lift")).alias("score"))
    raise RuntimeError("scores did not converge")
