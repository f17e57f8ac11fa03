"""Catalogue CSV files: header ``movieId,title,genres``, RFC 4180 quoting.

Records are read as text.  Records with fewer or more than three fields are dropped.
A quoted empty field is an empty text, an unquoted one is null, and line breaks inside quotes are
kept as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CATALOG_CSV = T.StructType([
    T.StructField("movieId", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("genres", T.StringType()),
])


#: Stands for an unquoted empty field while reading, so that a quoted empty text stays a text.
_NO_VALUE = "\x00null\x00"


def read_csv_catalog(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Well-formed catalogue records as text; an empty unquoted field is null.

    ``multi_line`` allows quoted line breaks inside fields; it makes each file one task.
    """
    return (
        spark.read.schema(CATALOG_CSV)
        .option("header", "true")
        .option("mode", "DROPMALFORMED")
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", str(multi_line).lower())
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("enforceSchema", "false")
        .option("nullValue", _NO_VALUE)
        .option("emptyValue", "")
        .option("lineSep", "\n")
        .csv(path)
    )


def write_csv_catalog(movies: DataFrame, path: str) -> str:
    """Write (movie_id, title, genres) as catalogue CSV, quoting only where needed."""
    (
        movies.selectExpr("CAST(movie_id AS STRING) AS movieId", "title", "genres")
        .write.option("header", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )
    return path
