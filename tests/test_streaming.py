import json
import os
from datetime import datetime

import pytest

from pyspark.sql import functions as F
from corvid.plans import inventory_jobs as IJ
from corvid.plans import stream_jobs as SJ
from corvid.schemas import REQUESTS
from corvid.sources.tables import read_table
from corvid.streaming import inventory_stream
from corvid.streaming import rating_streams as RS
from corvid.streaming.inventory_stream import InventoryStore, request_stream, start_inventory_stream
from tests.helpers import rows, same_bag


def _split(df, folder, bounds, key):
    """Write ``df`` as one Parquet file per key range into ``folder``."""
    paths = []
    for i, (lo, hi) in enumerate(bounds):
        part = df.filter((F.col(key) >= lo) & (F.col(key) < hi))
        path = os.path.join(folder, f"part-{i:03d}")
        part.coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _move_in(src, dst_folder, name):
    files = [f for f in os.listdir(src) if f.endswith(".parquet")]
    os.link(os.path.join(src, files[0]), os.path.join(dst_folder, name))


@pytest.mark.parametrize("buckets", [1, 16])
def test_inventory_stream_restart_equals_batch(spark, sf001, scratch, buckets):
    reqs = read_table(spark, sf001, "inventory_requests")
    staged = os.path.join(scratch, "staged")
    feed = os.path.join(scratch, "feed")
    os.makedirs(feed)
    parts = _split(reqs, staged, [(0, 120), (120, 250), (250, 10**9)], "seq")
    store = InventoryStore(spark, os.path.join(scratch, "state"), read_table(spark, sf001, "racks"),
                           read_table(spark, sf001, "gpus"), buckets=buckets)
    ckpt = os.path.join(scratch, "ckpt")
    _move_in(parts[0], feed, "a.parquet")
    start_inventory_stream(request_stream(spark, feed), store, ckpt).awaitTermination()
    first = store.last_commit()
    # Restart after a stop with more files.
    _move_in(parts[1], feed, "b.parquet")
    _move_in(parts[2], feed, "c.parquet")
    start_inventory_stream(request_stream(spark, feed), store, ckpt).awaitTermination()
    assert store.last_commit().batch_id > first.batch_id
    # Replaying a committed batch changes nothing.
    store.apply_batch(reqs, first.batch_id)
    batch = IJ.apply_log(spark, sf001)
    want = rows(batch.outcomes.select("seq", "endpoint", "error", "rack_id", "gpu_id"))
    got = rows(store.outcomes())
    assert len(got) == len({r[0] for r in got}) and same_bag(got, want)
    assert same_bag(rows(store.racks(), 3), rows(batch.racks, 3))
    assert same_bag(rows(store.gpus(), 3), rows(batch.gpus, 3))


def test_inventory_stream_late_requests(spark, sf001, scratch):
    reqs = read_table(spark, sf001, "inventory_requests")
    staged = os.path.join(scratch, "staged")
    feed = os.path.join(scratch, "feed")
    os.makedirs(feed)
    # The second file holds requests older than the first one's: every seq below 100.
    parts = _split(reqs, staged, [(100, 10**9), (0, 100)], "seq")
    _move_in(parts[0], feed, "a.parquet")
    _move_in(parts[1], feed, "b.parquet")
    store = InventoryStore(spark, os.path.join(scratch, "state"), read_table(spark, sf001, "racks"), read_table(spark, sf001, "gpus"))
    start_inventory_stream(request_stream(spark, feed), store, os.path.join(scratch, "ckpt")).awaitTermination()
    batch = IJ.apply_log(spark, sf001)
    assert same_bag(rows(store.outcomes()), rows(batch.outcomes.select("seq", "endpoint", "error", "rack_id", "gpu_id")))
    assert same_bag(rows(store.racks(), 3), rows(batch.racks, 3))
    assert same_bag(rows(store.gpus(), 3), rows(batch.gpus, 3))


def _request(seq, rack, endpoint="/api/racks"):
    # Made-up request: a registration, or a GPU of production 1 installed when it was received.
    body = {"id": rack} if endpoint == "/api/setup" else {"rackId": rack, "produced": 1.0}
    return seq, datetime(2024, 5, 1, 12, 0, seq), endpoint, json.dumps(body)


def test_inventory_stream_touches_only_the_racks_of_a_batch(spark, scratch):
    racks = spark.createDataFrame([(r, 2.0, 0) for r in ("north", "south", "west")], "id string, produced float, currentHour long")
    gpus = spark.createDataFrame([("south-gpu-4", "south", 2.0, 0)], "id string, rackId string, produced float, installedAt long")
    store = InventoryStore(spark, os.path.join(scratch, "state"), racks, gpus, buckets=64)
    send = lambda n, *requests: store.apply_batch(spark.createDataFrame(list(requests), REQUESTS), n)
    send(0, _request(10, "north"), _request(11, "south"), _request(12, "east"))
    send(1, _request(20, "south"))
    assert store.last_commit().versions.count(1) == 1
    # South's new GPUs are numbered after those of earlier batches, although no batch reads the GPU table.
    assert {r["gpu_id"] for r in store.outcomes().collect()} == {"north-gpu-0", "south-gpu-5", "south-gpu-6", None}
    # A late registration of east changes the outcome of its earlier request, and only east is applied again.
    send(2, _request(5, "east", "/api/setup"))
    assert spark.read.parquet(store._path("outcomes", 2)).select("seq").distinct().count() == 2
    assert {(r["seq"], r["error"], r["gpu_id"]) for r in store.outcomes().filter("rack_id = 'east'").collect()} == {
        (5, None, None), (12, None, "east-gpu-0")}
    assert {(r["id"], r["produced"]) for r in store.racks().collect()} == {("north", 1.0), ("south", 4.0), ("west", 2.0), ("east", 1.0)}
    # A later batch without new requests, and one late for a rack that was late before.
    send(3, _request(20, "south"))
    send(4, _request(6, "east"))
    assert {(r["seq"], r["gpu_id"]) for r in store.outcomes().filter("rack_id = 'east'").collect()} == {
        (5, None), (6, "east-gpu-0"), (12, "east-gpu-1")}
    assert store.gpus().count() == store.gpus().select("id").distinct().count() == 6


def test_inventory_stream_job(spark, sf001):
    got = SJ.inventory_stream(spark, sf001)
    want = IJ.apply_log(spark, sf001).outcomes.select("seq", "endpoint", "error", "rack_id", "gpu_id")
    assert same_bag(rows(got), rows(want))


def test_rating_streams_restart(spark, sf001, scratch):
    ratings = read_table(spark, sf001, "ratings")
    staged = os.path.join(scratch, "staged")
    feed = os.path.join(scratch, "feed")
    os.makedirs(feed)
    n = ratings.count()
    parts = _split(ratings.withColumn("_k", F.abs(F.hash("user_id", "movie_id", "rated_at")) % 3),
                   staged, [(0, 1), (1, 2), (2, 3)], "_k")
    out, table = os.path.join(scratch, "counts"), os.path.join(scratch, "table")
    c1, c2 = os.path.join(scratch, "c1"), os.path.join(scratch, "c2")
    _move_in(parts[0], feed, "a.parquet")
    src = lambda: RS.rating_stream(spark, feed).drop("_k")
    RS.start_rating_counts(src(), out, c1).awaitTermination()
    RS.start_ratings_ingest(src(), table, c2).awaitTermination()
    _move_in(parts[1], feed, "b.parquet")
    _move_in(parts[2], feed, "c.parquet")
    RS.start_rating_counts(src(), out, c1).awaitTermination()
    RS.start_ratings_ingest(src(), table, c2).awaitTermination()
    base = read_table(spark, sf001, "ratings")
    want = rows(base.groupBy("movie_id").agg(F.count(F.lit(1)).alias("c")))
    assert same_bag(rows(RS.current_counts(spark, out)), want)
    assert same_bag(rows(RS.ingested(spark, table)), rows(base.dropDuplicates()))
    # Re-running a batch's writer with the same rows appends nothing.
    RS.ingest_batch(table)(base, 99)
    assert RS.ingested(spark, table).count() == base.dropDuplicates().count() and n > 0


def test_rating_stream_jobs(spark, sf001):
    base = read_table(spark, sf001, "ratings")
    assert same_bag(rows(SJ.rating_counts_stream(spark, sf001)),
                    rows(base.groupBy("movie_id").agg(F.count(F.lit(1)))))
    assert SJ.ratings_ingest_stream(spark, sf001).count() == base.dropDuplicates().count()


def test_inventory_stream_batch_redone_after_crash(spark, sf001, scratch):
    reqs = read_table(spark, sf001, "inventory_requests")

    class Crashing(InventoryStore):
        """Stops after the data of a batch is written, before its commit record."""

        def _path(self, kind, batch_id=None):
            if kind == "commits" and batch_id == 1:
                raise RuntimeError("stopped before commit")
            return super()._path(kind, batch_id)

    root = os.path.join(scratch, "state")
    racks, gpus = read_table(spark, sf001, "racks"), read_table(spark, sf001, "gpus")
    crashing = Crashing(spark, root, racks, gpus)
    crashing.apply_batch(reqs.filter("seq < 150"), 0)
    try:
        crashing.apply_batch(reqs.filter("seq >= 150"), 1)
    except RuntimeError:
        pass
    store = InventoryStore(spark, root, racks, gpus)
    assert store.last_commit().batch_id == 0
    store.apply_batch(reqs.filter("seq >= 150"), 1)
    store.apply_batch(reqs.filter("seq >= 150"), 1)
    batch = IJ.apply_log(spark, sf001)
    assert same_bag(rows(store.outcomes()), rows(batch.outcomes.select("seq", "endpoint", "error", "rack_id", "gpu_id")))
    assert same_bag(rows(store.racks(), 3), rows(batch.racks, 3))


def test_stream_jobs_read_tables_of_several_files(spark, data_root, scratch):
    source, folder = os.path.join(data_root, "sf0.001"), os.path.join(scratch, "tables")
    for table in ("ratings", "racks", "gpus", "inventory_requests"):
        spark.read.parquet(f"{source}/{table}.parquet").repartition(3).write.parquet(f"{folder}/{table}.parquet")
    for job in (SJ.rating_counts_stream, SJ.ratings_ingest_stream, SJ.inventory_stream):
        one, many = (sorted(map(str, job(spark, d).collect())) for d in (source, folder))
        assert one and one == many
