"""Parquet table access with optional table order.

Some rules depend on the order rows were stored in ("the last listing wins").  Parquet
files carry no row number column, so the order is recovered from the scan itself as
``(file path, row index within the file)``; files of one table are ordered by name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.schemas import TABLE_SCHEMAS

POSITION = "_pos"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, with_position: bool = False) -> DataFrame:
    """Read one stored table; with ``with_position`` add ``_pos`` giving its table order."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(table_path(data_dir, name))
    if with_position:
        df = df.withColumn(
            POSITION,
            F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")),
        )
    return df


def tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, n) for n in names]


def query_views(spark: SparkSession, sql: str, args: dict | None = None, **views: DataFrame) -> DataFrame:
    """Register DataFrames as temporary views under the given names and run SQL over them.

    Values are passed as named parameters (``:name`` in the text), never spliced in.
    """
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql, args=args or {})
