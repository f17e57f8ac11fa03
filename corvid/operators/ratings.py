"""Catalogue and rating-log operators.

Every ranking here aggregates the rating log per movie *before* joining it to the
catalogue.  The log is the large, skewed table (one blockbuster can hold a large share of
all rows); partial aggregation shrinks it to one row per movie on the map side, so the
join and the final sort only ever see catalogue-sized inputs and no task holds a hot key.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corvid.functions.terms import contains_any
from corvid.sources.tables import POSITION


def list_catalog(movies: DataFrame) -> DataFrame:
    """The whole catalogue as stored: repeats, nulls, spaces and case untouched."""
    return movies.select("movie_id", "title", "genres")


def count_catalog(movies: DataFrame) -> DataFrame:
    """One row: the number of catalogue rows."""
    return movies.agg(F.count(F.lit(1)).alias("count"))


def tag_filter(movies: DataFrame, terms: str) -> DataFrame:
    """Catalogue rows whose genres contain any comma-separated term (case-sensitive substring)."""
    return list_catalog(movies).filter(contains_any(F.col("genres"), terms))


def rated_items(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Catalogue rows joined to their rating rows (inner: unrated rows and orphan ratings drop)."""
    return list_catalog(movies).join(ratings.select("movie_id", "user_id", "rating"), "movie_id")


def _ratings_per_movie(ratings: DataFrame) -> DataFrame:
    return ratings.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("rating_rows"),
        F.count("rating").alias("rated"),
        F.sum("rating").alias("rating_sum"),
    )


def _listing_copies(movies: DataFrame) -> DataFrame:
    """Distinct catalogue rows with how often each is listed."""
    return movies.groupBy("movie_id", "title", "genres").agg(F.count(F.lit(1)).alias("copies"))


def rating_counts(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Ratings per catalogue row, most rated first.

    Equal to grouping the inner join of catalogue and log by (movie_id, title, genres) and
    counting: a listing repeated c times with n ratings contributes c * n joined rows.
    """
    per_movie = ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"))
    return (
        _listing_copies(movies)
        .join(per_movie, "movie_id")
        .select(
            (F.col("copies") * F.col("n")).alias("count_ratings"),
            "genres",
            "title",
            "movie_id",
        )
        .orderBy(F.desc("count_ratings"), F.asc("movie_id"))
    )


def genre_rating_totals(movies: DataFrame, ratings: DataFrame, terms: str) -> DataFrame:
    """Sum of ratings per matching catalogue row; null when all its ratings are null."""
    per_movie = ratings.groupBy("movie_id").agg(F.sum("rating").alias("rating_sum"))
    return (
        _listing_copies(tag_filter(movies, terms))
        .join(per_movie, "movie_id")
        .select("title", "genres", "movie_id", (F.col("rating_sum") * F.col("copies")).alias("rating"))
        .orderBy(F.desc_nulls_last("rating"), F.asc("genres"), F.asc("movie_id"))
    )


def title_dictionary(movies_in_order: DataFrame) -> DataFrame:
    """movie_id -> title of its last catalogue row (table order) with a non-empty title.

    ``movies_in_order`` must carry the table-order column ``_pos``.
    """
    return (
        movies_in_order.filter(F.col("title").isNotNull() & (F.col("title") != ""))
        .groupBy("movie_id")
        .agg(F.max_by("title", POSITION).alias("title"))
    )


def attach_titles(df: DataFrame, titles: DataFrame) -> DataFrame:
    """Add each row's dictionary title by movie_id (null when the id has none).

    ``df`` is expected to be at most one row per movie (an aggregate), so this join is
    between two catalogue-sized tables and Spark chooses its strategy by their sizes.
    """
    return df.join(titles.select("movie_id", "title"), "movie_id", "left")


def popular_movies(ratings: DataFrame, titles: DataFrame) -> DataFrame:
    """Rating rows per movie id in the log, with the dictionary title (null if unknown)."""
    counts = ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("count_ratings"))
    return (
        attach_titles(counts, titles)
        .select("movie_id", "title", "count_ratings")
        .orderBy(F.desc("count_ratings"), F.asc("movie_id"))
    )


#: Rating rows that one task groups by user and movie, so that its memory doesn't grow with the log.
ROWS_PER_TASK = 1 << 18


def _dealt(ratings: DataFrame, *keys: str) -> DataFrame:
    """The log dealt by ``keys`` to as many tasks as its rows fill.

    Few rows share a user and a movie, so grouping by both before the shuffle would hold nearly every row in memory.
    """
    return ratings.repartition(ceil(ratings.count() / ROWS_PER_TASK) or 1, *keys)


def movie_profile(ratings: DataFrame, titles: DataFrame) -> DataFrame:
    """Per rated movie: rows, distinct raters, rated rows, total and mean rating.

    Distinct raters use two aggregation levels, (movie, user) then movie, so a movie with
    a huge audience is spread over many tasks in the first level.
    """
    per_user = _dealt(ratings, "movie_id", "user_id").groupBy("movie_id", "user_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("rating").alias("rated"),
        F.sum("rating").alias("total"),
    )
    per_movie = per_user.groupBy("movie_id").agg(
        F.sum("rows").alias("rating_rows"),
        F.count(F.lit(1)).alias("raters"),
        F.sum("rated").alias("rated"),
        F.sum("total").alias("total"),
    )
    return attach_titles(per_movie, titles).select(
        "movie_id",
        "title",
        "rating_rows",
        "raters",
        "rated",
        F.when(F.col("rated") > 0, F.col("total")).alias("total"),
        F.when(F.col("rated") > 0, F.try_divide(F.col("total"), F.col("rated"))).alias("mean"),
    )


def last_listing_genres(movies_in_order: DataFrame) -> DataFrame:
    """movie_id -> genres of its last catalogue row in table order (may be null)."""
    return movies_in_order.groupBy("movie_id").agg(F.max_by("genres", POSITION).alias("genres"))


NO_GENRE = "(no genres listed)"


def _movie_genre_pairs(movies_in_order: DataFrame) -> DataFrame:
    return (
        last_listing_genres(movies_in_order)
        .select("movie_id", F.explode(F.split(F.col("genres"), r"\|", -1)).alias("genre"))
        .filter((F.col("genre") != "") & (F.col("genre") != NO_GENRE))
        .distinct()
    )


def genre_summary(movies_in_order: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per genre: movies having it, their rating rows and mean non-null rating."""
    return (
        _movie_genre_pairs(movies_in_order).join(_ratings_per_movie(ratings), "movie_id", "left")
        .groupBy("genre")
        .agg(
            F.count(F.lit(1)).alias("movies"),
            F.coalesce(F.sum("rating_rows"), F.lit(0)).cast("long").alias("rating_rows"),
            F.sum("rating_sum").alias("_sum"),
            F.sum("rated").alias("_rated"),
        )
        .select(
            "genre",
            "movies",
            "rating_rows",
            F.when(F.col("_rated") > 0, F.try_divide(F.col("_sum"), F.col("_rated"))).alias("mean_rating"),
        )
    )


def user_taste_profile(movies_in_order: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per user and genre (of each movie's last listing): rated rows and their mean rating.

    Ratings are first reduced per (user, movie), then spread over the movie's genres, so
    the join with the small movie-genre table carries one row per user and movie.
    """
    per_user_movie = _dealt(ratings.filter(F.col("rating").isNotNull()), "user_id").groupBy("user_id", "movie_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s")
    )
    return (
        per_user_movie.join(_movie_genre_pairs(movies_in_order), "movie_id")
        .groupBy("user_id", "genre")
        .agg(F.sum("n").alias("ratings"), (F.sum("s") / F.sum("n")).alias("mean_rating"))
    )


RATING_COLUMNS = ["user_id", "movie_id", "rating", "rated_at"]


def dedup_ratings(ratings: DataFrame) -> DataFrame:
    """Drop exact repeats over all four columns (null ratings compare equal)."""
    return ratings.select(*RATING_COLUMNS).dropDuplicates()


def _newest_key() -> Column:
    """Order of versions of one (user, movie) rating: time, then rated over null, then value."""
    return F.struct(F.col("rated_at"), F.col("rating").isNotNull(), F.col("rating"))


def latest_ratings(log: DataFrame) -> DataFrame:
    """One current row per (user, movie): the newest by rated_at, ties to the greater rating.

    ``max`` over a struct is a plain partial aggregate, so repeated keys collapse map-side.
    """
    newest = F.max(F.struct(_newest_key().alias("k"), F.col("rating"), F.col("rated_at")))
    return log.groupBy("user_id", "movie_id").agg(newest.alias("_v")).select(
        "user_id", "movie_id", F.col("_v.rating").alias("rating"), F.col("_v.rated_at").alias("rated_at")
    )


def merge_latest(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a batch of ratings into a stored current-ratings table.

    A stored row is replaced only by a strictly newer version, so merging any split of a
    log batch by batch gives the same table as one merge of the whole log.
    """
    return latest_ratings(stored.select(*RATING_COLUMNS).unionByName(batch.select(*RATING_COLUMNS)))


def _utc_month(time: str) -> Column:
    """First day of a timestamp's UTC month, whatever the session's time zone."""
    return F.trunc(F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86_400).cast("int")), "month")


def retention(ratings: DataFrame) -> DataFrame:
    """Of the users who began rating in a month, how many rate in each month from then to the log's last.

    Users are reduced to the months in which they rated, so the tables after that have one row per pair of months.
    """
    months = ratings.select("user_id", _utc_month("rated_at").alias("month")).distinct()
    began = months.withColumn("cohort", F.min("month").over(Window.partitionBy("user_id")))
    active = began.groupBy("cohort", "month").agg(F.count("*").alias("active"))
    later = F.sequence("cohort", F.max("month").over(Window.partitionBy()), F.expr("INTERVAL 1 MONTH"))
    cohorts = active.withColumn("later", later).filter("cohort = month").select(
        "cohort", F.col("active").alias("users"), F.posexplode("later").alias("months_later", "month"))
    still = F.coalesce("active", F.lit(0)).alias("active")
    return cohorts.join(active, ["cohort", "month"], "left").select("cohort", "months_later", "users", still, (still / F.col("users")).alias("share"))


def monthly_charts(ratings: DataFrame, titles: DataFrame) -> DataFrame:
    """Per UTC month and movie rated in it: its rows, its place by them, its place in the month before
    and its rows so far.

    The log is counted per month and movie first; the rankings see one row for each.
    """
    counts = ratings.groupBy(_utc_month("rated_at").alias("month"), "movie_id").agg(F.count("*").alias("count_ratings"))
    placed = counts.withColumn("place", F.row_number().over(Window.partitionBy("month").orderBy(F.desc("count_ratings"), "movie_id")))
    history = Window.partitionBy("movie_id").orderBy("month")
    follows = F.lag("month").over(history) == F.add_months("month", -1)
    charted = placed.select("*", F.when(follows, F.lag("place").over(history)).alias("previous_place"),
                            F.sum("count_ratings").over(history).alias("total_ratings"))
    return attach_titles(charted, titles).select("month", "movie_id", "title", "count_ratings", "place", "previous_place", "total_ratings")


def genre_top_movies(movies_in_order: DataFrame, ratings: DataFrame, titles: DataFrame, k: int = 10, min_raters: int = 50) -> DataFrame:
    """The k best movies of every genre by mean current rating, among those with more than ``min_raters`` raters."""
    means = latest_ratings(ratings).filter("rating is not null").groupBy("movie_id").agg(
        F.count("*").alias("raters"), F.avg("rating").alias("mean_rating")).filter(F.col("raters") > min_raters)
    best = Window.partitionBy("genre").orderBy(F.desc("mean_rating"), F.desc("raters"), "movie_id")
    top = means.join(_movie_genre_pairs(movies_in_order), "movie_id").withColumn("place", F.row_number().over(best)).filter(F.col("place") <= k)
    return attach_titles(top, titles).select("genre", "place", "movie_id", "title", "mean_rating", "raters")
