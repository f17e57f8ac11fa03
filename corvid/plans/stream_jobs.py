"""Named streaming jobs: each runs its stream over a table file until it is caught up,
then returns the resulting table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from corvid.session import work_path
from corvid.sources.tables import read_table
from corvid.streaming import rating_streams as RS
from corvid.streaming.inventory_stream import InventoryStore, request_stream, start_inventory_stream

#: A stored table may have very many files; a micro-batch takes this many of them.
FILES_PER_BATCH = 1000


def _table_path(data_dir: str, table: str) -> str:
    """A glob for the table, which streams read whether it is one file or a folder of files."""
    return f"{data_dir}/{{{table}}}.parquet"


def inventory_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the request log as a stream onto the stored tables; one outcome row per request."""
    store = InventoryStore(spark, work_path(spark, "inventory-state"),
                           read_table(spark, data_dir, "racks"), read_table(spark, data_dir, "gpus"))
    source = request_stream(spark, _table_path(data_dir, "inventory_requests"), files_per_batch=FILES_PER_BATCH)
    start_inventory_stream(source, store, work_path(spark, "inventory-stream-checkpoint")).awaitTermination()
    return store.outcomes()


def rating_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    out = work_path(spark, "rating-count-updates")
    source = RS.rating_stream(spark, _table_path(data_dir, "ratings"), files_per_batch=FILES_PER_BATCH)
    RS.start_rating_counts(source, out, work_path(spark, "rating-count-checkpoint")).awaitTermination()
    return RS.current_counts(spark, out)


def ratings_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    table = work_path(spark, "ratings-ingested")
    source = RS.rating_stream(spark, _table_path(data_dir, "ratings"), files_per_batch=FILES_PER_BATCH)
    RS.start_ratings_ingest(source, table, work_path(spark, "ratings-ingest-checkpoint")).awaitTermination()
    return RS.ingested(spark, table)
