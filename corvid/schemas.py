"""Fixed schemas of the stored tables and the documents built from them."""

from pyspark.sql import types as T

MOVIES = T.StructType([
    T.StructField("movie_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("genres", T.StringType()),
])

RATINGS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("rated_at", T.TimestampType()),
])

TEXT_LINES = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

RACKS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("produced", T.FloatType()),
    T.StructField("currentHour", T.LongType()),
])

GPUS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("rackId", T.StringType()),
    T.StructField("produced", T.FloatType()),
    T.StructField("installedAt", T.LongType()),
])

REQUESTS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("endpoint", T.StringType()),
    T.StructField("body", T.StringType()),
])

GPU_DOC = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("rackId", T.StringType()),
    T.StructField("produced", T.FloatType()),
    T.StructField("installedAt", T.StringType()),
])

TABLE_SCHEMAS = {
    "movies": MOVIES,
    "ratings": RATINGS,
    "hero_names": TEXT_LINES,
    "hero_links": TEXT_LINES,
    "racks": RACKS,
    "gpus": GPUS,
    "inventory_requests": REQUESTS,
}
