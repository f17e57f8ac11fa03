import pytest
from pyspark.sql import functions as F

from corvid.functions.terms import split_terms
from corvid.operators import ratings as R
from corvid.plans import ratings_jobs as J
from tests.helpers import duck, norm_rows, rows, same_bag


def test_rating_counts_matches_sql(spark, table_dir):
    got = rows(J.rating_counts(spark, table_dir))
    want = norm_rows(duck(table_dir, J.RATING_COUNTS_SQL))
    assert got and same_bag(got, want)
    counts = [r[0] for r in got]
    assert counts == sorted(counts, reverse=True)


def test_genre_totals_and_tags_match_sql(spark, table_dir):
    assert same_bag(rows(J.genre_rating_totals(spark, table_dir)), norm_rows(duck(table_dir, J.GENRE_RATING_TOTALS_SQL)))
    assert same_bag(rows(J.tag_filter(spark, table_dir)), norm_rows(duck(table_dir, J.TAG_FILTER_SQL)))


def test_catalog_count_equals_listing(spark, sf01):
    n = J.catalog_count(spark, sf01).collect()[0]["count"]
    assert n == J.catalog_listing(spark, sf01).count() == duck(sf01, J.CATALOG_COUNT_SQL)[0][0]


def test_split_terms_follows_java_split():
    assert split_terms("Comedy,Romance") == ["Comedy", "Romance"]
    assert split_terms("Romance,") == ["Romance"]
    assert split_terms("") == [""]
    assert split_terms(",,") == []
    assert split_terms("Romance, Comedy") == ["Romance", " Comedy"]


def test_tag_filter_cases(spark):
    movies = spark.createDataFrame(
        [(1, "A", "Comedy|Drama"), (2, "B", None), (3, "C", "Romance|Comedy")], "movie_id long, title string, genres string"
    )
    ids = lambda t: sorted(r[0] for r in R.tag_filter(movies, t).collect())
    assert ids("Comedy,Romance") == [1, 3]
    assert ids("Dram") == [1]
    assert ids("") == [1, 3]
    assert ids("comedy") == []
    assert ids("Romance, Comedy") == [3]
    assert ids("Romance,") == [3]


def test_title_dictionary_last_non_empty_wins(spark, table_dir):
    got = dict(J.title_dictionary(spark, table_dir).collect())
    import duckdb, os
    con = duckdb.connect()
    recs = con.execute(
        f"SELECT movie_id, title FROM read_parquet('{os.path.join(table_dir, 'movies.parquet')}', file_row_number=true) "
        "WHERE title IS NOT NULL AND title <> '' ORDER BY file_row_number"
    ).fetchall()
    want = {}
    for mid, title in recs:
        want[mid] = title
    assert got == want


def test_popular_and_profile_counts(spark, table_dir):
    pop = {r["movie_id"]: r["count_ratings"] for r in J.popular_movies(spark, table_dir).collect()}
    want = dict(duck(table_dir, "SELECT movie_id, count(*) FROM ratings GROUP BY movie_id"))
    assert pop == want
    prof = {r["movie_id"]: r for r in J.movie_profile(spark, table_dir).collect()}
    sql = ("SELECT movie_id, count(*), count(DISTINCT user_id), count(rating), sum(rating), avg(rating) "
           "FROM ratings GROUP BY movie_id")
    for mid, n, raters, rated, total, mean in duck(table_dir, sql):
        p = prof[mid]
        assert (p["rating_rows"], p["raters"], p["rated"]) == (n, raters, rated)
        assert (p["total"] is None) == (total is None)
        if total is not None:
            assert abs(p["total"] - total) < 1e-6 and abs(p["mean"] - mean) < 1e-9


def test_genre_summary_small(spark):
    movies = spark.createDataFrame(
        [(1, "A", "X|Y"), (2, "B", "(no genres listed)"), (1, "A2", "X|Z"), (3, "C", None), (4, "D", "X||X")],
        "movie_id long, title string, genres string",
    ).withColumn("_pos", F.struct(F.lit("f").alias("file"), F.monotonically_increasing_id().alias("row")))
    ratings = spark.createDataFrame(
        [(1, 1, 4.0), (2, 1, None), (1, 4, 2.0), (5, 9, 5.0)], "user_id long, movie_id long, rating double"
    )
    got = {r["genre"]: (r["movies"], r["rating_rows"], r["mean_rating"]) for r in R.genre_summary(movies.coalesce(1), ratings).collect()}
    assert got == {"X": (2, 3, 3.0), "Z": (1, 2, 4.0)}


def test_ratings_dedup_and_upsert_match_sql(spark, table_dir):
    assert same_bag(rows(J.ratings_dedup(spark, table_dir)), norm_rows(duck(table_dir, J.RATINGS_DEDUP_SQL)))
    assert same_bag(rows(J.ratings_upsert(spark, table_dir)), norm_rows(duck(table_dir, J.RATINGS_UPSERT_SQL)))


def test_merge_latest_any_split(spark):
    from datetime import datetime

    t = lambda d: datetime(2020, 1, d)
    log = [(1, 1, 3.0, t(1)), (1, 1, None, t(2)), (1, 1, 4.0, t(2)), (1, 2, 5.0, t(5)), (1, 2, 1.0, t(3)), (2, 1, None, t(9))]
    schema = "user_id long, movie_id long, rating double, rated_at timestamp"
    whole = sorted(rows(R.latest_ratings(spark.createDataFrame(log, schema))))
    for cut in range(len(log) + 1):
        a = R.latest_ratings(spark.createDataFrame(log[:cut] or [], schema))
        b = spark.createDataFrame(log[cut:] or [], schema)
        assert sorted(rows(R.merge_latest(a, b))) == whole
    assert (1, 1, 4.0) in [r[:3] for r in whole]


def test_title_file_and_views(spark, scratch):
    import os

    from corvid.sources.tables import query_views
    from corvid.sources.title_files import read_item_titles

    # Made-up title file with short lines, a bad id, repeats and invalid UTF-8 bytes.
    with open(os.path.join(scratch, "titles.txt"), "wb") as fh:
        fh.write(b"1|Toy Story (1995)|x\n2\nx|Bad\n1|Toy Story again|y\n3|Caf\xe9 (2001)\n1||\n4||Drama\n")
    got = dict(read_item_titles(spark, scratch).collect())
    assert got[1] == "Toy Story again" and set(got) == {1, 3, 4} and got[3] == "Caf\ufffd (2001)" and got[4] == ""
    movies = spark.createDataFrame([(1, "A", "X"), (2, "B", "Y")], "movie_id long, title string, genres string")
    out = query_views(spark, "SELECT title FROM m WHERE movie_id = :id", {"id": 2}, m=movies).collect()
    assert [r[0] for r in out] == ["B"]
    ratings = spark.createDataFrame([(9, 1, 4.0), (9, 7, 1.0)], "user_id long, movie_id long, rating double")
    assert R.rated_items(movies, ratings).count() == 1


def test_catalogue_csv_round_trip(spark, scratch):
    from corvid.sources.catalog_csv import read_csv_catalog, write_csv_catalog

    # Made-up titles with quotes, line breaks of every kind, spaces, empty texts and nulls.
    listed = [(1, "a\r\nb", "x"), (2, "", None), (3, None, ""), (4, 'say "hi", ok', "q\rz"), (5, " sp ", "\n"), (None, "n", "m\\")]
    path = write_csv_catalog(spark.createDataFrame(listed, "movie_id long, title string, genres string"), scratch + "/csv")
    with open(path + "/zz-malformed.csv", "w") as f:
        f.write("movieId,title,genres\n2,B\n4,D,Z,extra\n")
    back = read_csv_catalog(spark, path)
    want = [(None if m is None else str(m), t, g) for m, t, g in listed]
    assert same_bag([tuple(r) for r in back.collect()], want)
    assert back.count() == len(listed)


def test_catalog_listing_matches_sql(spark, sf01):
    assert same_bag(rows(J.catalog_listing(spark, sf01)), norm_rows(duck(sf01, J.CATALOG_LISTING_SQL)))


def test_user_taste_profile_matches_sql(spark, table_dir):
    import duckdb, os

    con = duckdb.connect()
    m = os.path.join(table_dir, "movies.parquet")
    r = os.path.join(table_dir, "ratings.parquet")
    want = con.execute(f"""
        WITH last AS (SELECT movie_id, genres FROM (
            SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY file_row_number DESC) rn
            FROM read_parquet('{m}', file_row_number=true)) WHERE rn = 1),
        mg AS (SELECT DISTINCT movie_id, g AS genre FROM last, unnest(string_split(genres, '|')) t(g)
               WHERE g <> '' AND g <> '(no genres listed)')
        SELECT r.user_id, mg.genre, count(*), avg(r.rating)
        FROM read_parquet('{r}') r JOIN mg USING (movie_id) WHERE r.rating IS NOT NULL GROUP BY 1, 2""").fetchall()
    got = rows(J.user_taste_profile(spark, table_dir))
    assert got and same_bag(got, norm_rows(want))


@pytest.mark.parametrize("name", ["MONTHLY_MOVIE_CHARTS", "GENRE_TOP_MOVIES", "RATER_RETENTION"])
def test_charts_match_sql(spark, table_dir, name):
    got = rows(getattr(J, name.lower())(spark, table_dir))
    assert same_bag(got, norm_rows(duck(table_dir, getattr(J, name + "_SQL"))))


def test_months_are_those_of_utc(spark):
    # Made-up log around a month's end and a month without ratings.
    log = spark.sql("""SELECT * FROM VALUES (1L, TIMESTAMP'2020-01-31 23:59:59Z'), (1L, TIMESTAMP'2020-02-01 00:00:00Z'),
        (2L, TIMESTAMP'2020-02-03 00:00:00Z'), (2L, TIMESTAMP'2020-02-04 00:00:00Z'), (1L, TIMESTAMP'2020-04-01 00:00:00Z') AS t(movie_id, rated_at)""")
    got = R.monthly_charts(log, spark.createDataFrame([(1, "A")], "movie_id long, title string")).orderBy("month", "place").collect()
    assert [(str(r[0]), *r[1:]) for r in got] == [
        ("2020-01-01", 1, "A", 1, 1, None, 1), ("2020-02-01", 2, None, 2, 1, None, 2), ("2020-02-01", 1, "A", 1, 2, 1, 2),
        ("2020-04-01", 1, "A", 1, 1, None, 3)]


def test_longer_logs_are_grouped_by_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(R, "ROWS_PER_TASK", 10)
    log = spark.createDataFrame([(u, m, 3.0) for u in range(20) for m in range(5)], "user_id long, movie_id long, rating double")
    titles = spark.createDataFrame([(1, "One")], "movie_id long, title string")
    listed = spark.createDataFrame([(m, "Drama", m) for m in range(5)], "movie_id long, genres string, _pos long")
    for grouped in R.movie_profile(log, titles), R.user_taste_profile(listed, log):
        assert ", 10)" in grouped._jdf.queryExecution().optimizedPlan().toString().split("RepartitionByExpression")[1].split("\n")[0] + ")"
    assert {(r["raters"], r["mean"]) for r in R.movie_profile(log, titles).collect()} == {(20, 3.0)}
    assert {(r["ratings"], r["mean_rating"]) for r in R.user_taste_profile(listed, log).collect()} == {(5, 3.0)}
