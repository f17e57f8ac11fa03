"""Named jobs over the ``movies`` and ``ratings`` tables of a data folder.

Each job takes ``(spark, data_dir)``, reads what it needs and returns a DataFrame.  Jobs
with an output side effect (an export, a stored table) write under the session's shared
checkpoint folder and return the rows they wrote.

The ``*_SQL`` constants state the same results as plain SQL over tables registered under
their own names; the test suite runs them with DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.operators import ratings as R
from corvid.operators.fair_scores import fair_scores
from corvid.session import work_path
from corvid.sinks.files import write_json_lines, write_parquet
from corvid.sources.tables import read_table

GENRE_TERMS = "Comedy,Romance"
TAG_TERMS = "Drama,Sci-Fi"


def _movies(spark: SparkSession, data_dir: str, ordered: bool = False) -> DataFrame:
    return read_table(spark, data_dir, "movies", with_position=ordered)


def _ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ratings")


def titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.title_dictionary(_movies(spark, data_dir, ordered=True))


RATING_COUNTS_SQL = """
SELECT count(*) AS count_ratings, m.genres, m.title, m.movie_id
FROM movies m JOIN ratings r ON m.movie_id = r.movie_id
GROUP BY m.movie_id, m.title, m.genres
ORDER BY count_ratings DESC, m.movie_id
"""


def rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship ranking: catalogue rows by number of ratings."""
    return R.rating_counts(_movies(spark, data_dir), _ratings(spark, data_dir))


CATALOG_LISTING_SQL = "SELECT movie_id, title, genres FROM movies"


def catalog_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalogue as stored, also exported as JSON lines (movieId, title, genres)."""
    listing = R.list_catalog(_movies(spark, data_dir))
    out = work_path(spark, "catalog-json")
    write_json_lines(listing.select(F.col("movie_id").alias("movieId"), "title", "genres"), out)
    return listing


CATALOG_COUNT_SQL = "SELECT count(*) AS count FROM movies"


def catalog_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.count_catalog(_movies(spark, data_dir))


GENRE_RATING_TOTALS_SQL = """
SELECT m.title, m.genres, m.movie_id, sum(r.rating) AS rating
FROM movies m JOIN ratings r ON m.movie_id = r.movie_id
WHERE contains(m.genres, 'Comedy') OR contains(m.genres, 'Romance')
GROUP BY m.title, m.genres, m.movie_id
ORDER BY rating DESC NULLS LAST, m.genres, m.movie_id
"""


def genre_rating_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.genre_rating_totals(_movies(spark, data_dir), _ratings(spark, data_dir), GENRE_TERMS)


TAG_FILTER_SQL = """
SELECT movie_id, title, genres FROM movies
WHERE contains(genres, 'Drama') OR contains(genres, 'Sci-Fi')
"""


def tag_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.tag_filter(_movies(spark, data_dir), TAG_TERMS)


def title_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    return titles(spark, data_dir)


def popular_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.popular_movies(_ratings(spark, data_dir), titles(spark, data_dir))


def results_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Popular movies as JSON objects (movie_id, title, count_ratings), written as JSON lines."""
    popular = popular_movies(spark, data_dir)
    write_json_lines(popular, work_path(spark, "popular-json"))
    return popular.select(
        "movie_id", F.to_json(F.struct("movie_id", "title", "count_ratings")).alias("json")
    )


def movie_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.movie_profile(_ratings(spark, data_dir), titles(spark, data_dir))


def genre_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.genre_summary(_movies(spark, data_dir, ordered=True), _ratings(spark, data_dir))


RATINGS_DEDUP_SQL = "SELECT DISTINCT user_id, movie_id, rating, rated_at FROM ratings"


def ratings_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact repeats removed; the result is written as a table and read back."""
    out = write_parquet(R.dedup_ratings(_ratings(spark, data_dir)), work_path(spark, "ratings-dedup"))
    return spark.read.parquet(out)


RATINGS_UPSERT_SQL = """
SELECT user_id, movie_id, rating, rated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, movie_id
                               ORDER BY rated_at DESC, rating DESC NULLS LAST) AS rn
  FROM ratings) WHERE rn = 1
"""

# The two loads of the upsert job: ratings before / from 2020-01-01T00:00:00Z (epoch seconds).
UPSERT_SPLIT_EPOCH = 1_577_836_800


def ratings_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current rating per (user, movie), merged into a stored table in two loads.

    The log is loaded as an older and a newer part by ``rated_at``; each load merges into
    the stored table, which only accepts strictly newer versions of a row.
    """
    log = _ratings(spark, data_dir)
    split = F.timestamp_seconds(F.lit(UPSERT_SPLIT_EPOCH))
    first = write_parquet(R.latest_ratings(log.filter(F.col("rated_at") < split)), work_path(spark, "ratings-current"))
    merged = R.merge_latest(spark.read.parquet(first), log.filter(F.col("rated_at") >= split))
    second = write_parquet(merged, work_path(spark, "ratings-current"))
    return spark.read.parquet(second)


def user_taste_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.user_taste_profile(_movies(spark, data_dir, ordered=True), _ratings(spark, data_dir))


MONTHLY_MOVIE_CHARTS_SQL = """
WITH counts AS (
  SELECT CAST(date_trunc('month', rated_at) AS DATE) AS month, movie_id, count(*) AS n FROM ratings GROUP BY 1, 2
), placed AS (
  SELECT *, row_number() OVER (PARTITION BY month ORDER BY n DESC, movie_id) AS place FROM counts
), listed AS (
  SELECT movie_id, title, row_number() OVER () AS pos FROM movies
), named AS (
  SELECT movie_id, arg_max(title, pos) AS title FROM listed WHERE title <> '' GROUP BY 1
)
SELECT p.month, p.movie_id, named.title, p.n, p.place, b.place,
       (SELECT sum(n) FROM counts c WHERE c.movie_id = p.movie_id AND c.month <= p.month)
FROM placed p
LEFT JOIN placed b ON b.movie_id = p.movie_id AND b.month = p.month - INTERVAL 1 MONTH
LEFT JOIN named ON named.movie_id = p.movie_id
"""


def monthly_movie_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.monthly_charts(_ratings(spark, data_dir), titles(spark, data_dir))


def fair_movie_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies ranked by a score that strict and generous raters don't distort."""
    scores = fair_scores(R.latest_ratings(_ratings(spark, data_dir)))
    return R.attach_titles(scores, titles(spark, data_dir)).select("movie_id", "title", "raters", "mean_rating", "score").orderBy(F.desc("score"), "movie_id")


RATER_RETENTION_SQL = """
WITH months AS (
  SELECT DISTINCT user_id, CAST(date_trunc('month', rated_at) AS DATE) AS month FROM ratings
), began AS (
  SELECT *, min(month) OVER (PARTITION BY user_id) AS cohort FROM months
), active AS (
  SELECT cohort, date_diff('month', cohort, month) AS months_later, count(*) AS active FROM began GROUP BY ALL
), cohorts AS (
  SELECT cohort, active AS users, unnest(range(0, date_diff('month', cohort, (SELECT max(month) FROM months)) + 1)) AS months_later
  FROM active WHERE months_later = 0
)
SELECT cohort, CAST(months_later AS INTEGER) AS months_later, users, coalesce(active, 0) AS active, coalesce(active, 0) / users AS share
FROM cohorts LEFT JOIN active USING (cohort, months_later)
"""


def rater_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of those who began rating in a month still rate in each later month."""
    return R.retention(_ratings(spark, data_dir))


GENRE_TOP_MOVIES_SQL = """
WITH listed AS (
  SELECT *, row_number() OVER () AS pos FROM movies
), named AS (
  SELECT movie_id, arg_max(title, pos) AS title FROM listed WHERE title <> '' GROUP BY 1
), last_listing AS (
  SELECT movie_id, genres FROM listed QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY pos DESC) = 1
), tagged AS (
  SELECT DISTINCT movie_id, unnest(string_split(genres, '|')) AS genre FROM last_listing
), newest AS (
  SELECT movie_id, rating FROM ratings QUALIFY row_number() OVER (
    PARTITION BY user_id, movie_id ORDER BY rated_at DESC, rating DESC NULLS LAST) = 1
), means AS (
  SELECT movie_id, count(rating) AS raters, avg(rating) AS mean_rating FROM newest GROUP BY 1 HAVING count(rating) > 50
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY genre ORDER BY mean_rating DESC, raters DESC, movie_id) AS place
  FROM means JOIN tagged USING (movie_id) WHERE genre NOT IN ('', '(no genres listed)')
)
SELECT genre, place, movie_id, title, mean_rating, raters FROM ranked LEFT JOIN named USING (movie_id) WHERE place <= 10
"""


def genre_top_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.genre_top_movies(_movies(spark, data_dir, ordered=True), _ratings(spark, data_dir), titles(spark, data_dir))
