"""Rating-log streams: running per-movie counts and a de-duplicating ingest.

Both are restartable: progress is kept in the stream checkpoint, and every output write
is keyed by the micro-batch id (``batch_id=N`` folders overwritten on replay), or made
idempotent by construction, so a replayed batch never counts or stores a row twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from corvid.operators.ratings import RATING_COLUMNS
from corvid.schemas import RATINGS


def rating_stream(spark: SparkSession, folder: str, glob: str | None = None, files_per_batch: int = 1) -> DataFrame:
    reader = spark.readStream.schema(RATINGS).option("maxFilesPerTrigger", files_per_batch)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(folder)


def start_rating_counts(ratings: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Per-movie counts kept in the stream's state; each batch writes the counts it changed.

    No watermark: late rows still count.  The state holds one row per movie.
    """
    counts = ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("count_ratings"))

    def write(updates: DataFrame, batch_id: int) -> None:
        updates.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    return (
        counts.writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def current_counts(spark: SparkSession, out: str) -> DataFrame:
    """The latest count of every movie across the written update batches."""
    updates = spark.read.parquet(out)
    return updates.groupBy("movie_id").agg(F.max_by("count_ratings", "batch_id").alias("count_ratings"))


def utc_month(ts):
    """``yyyy-MM`` of a timestamp in UTC, whatever the session time zone."""
    day = F.floor(F.unix_seconds(ts) / F.lit(86_400)).cast("int")
    return F.date_format(F.date_from_unix_date(day), "yyyy-MM")


def _same_row(left: str, right: str):
    """Null-safe equality of all rating columns (and the month partition) of two aliases."""
    cond = F.col(f"{left}.rated_month") == F.col(f"{right}.rated_month")
    for c in RATING_COLUMNS:
        cond = cond & F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
    return cond


def ingest_batch(table: str):
    """foreachBatch function appending a batch's new distinct rows to a table.

    The table is partitioned by rating month; a batch is compared only with the stored
    partitions of the months it contains, so each batch reads a bounded slice of the table,
    and each batch writes about one file per month it touches (AQE splits a crowded month).
    A replayed batch finds its own rows already stored and appends nothing.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.select(*RATING_COLUMNS).dropDuplicates().withColumn("rated_month", utc_month(F.col("rated_at")))
        months = [r[0] for r in rows.select("rated_month").distinct().collect()]
        if not months:
            return
        try:
            stored = spark.read.parquet(table).filter(F.col("rated_month").isin(months))
        except Exception as exc:
            if "PATH_NOT_FOUND" not in str(exc) and "UNABLE_TO_INFER_SCHEMA" not in str(exc):
                raise
            stored = None
        if stored is not None:
            rows = rows.alias("n").join(stored.alias("s"), _same_row("n", "s"), "left_anti")
        rows.hint("rebalance", "rated_month").write.mode("append").partitionBy("rated_month").parquet(table)

    return write


def start_ratings_ingest(ratings: DataFrame, table: str, checkpoint: str) -> StreamingQuery:
    return (
        ratings.writeStream.foreachBatch(ingest_batch(table))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def ingested(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(table).select(*RATING_COLUMNS)
