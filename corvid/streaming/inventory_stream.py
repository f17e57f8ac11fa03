"""The mixed inventory request log as a restartable Structured Streaming job.

Each micro-batch is applied with the rules of ``apply_requests`` on top of the state left by the
committed batches.  That state has one row per rack (its values, GPU count, next GPU number and GPU
total) and lies in hash buckets, so a batch reads and rewrites only the buckets of the racks that it
names; the GPU table is read once, before the first batch.  Everything is in one shared folder:

    state/batch_id=N/bucket=B  the racks of bucket B after batch N (-1: the starting tables)
    log/batch_id=N             requests first seen in batch N (one row per seq), parsed and sorted by bucket
    gpus/batch_id=N            GPUs that batch N installed
    outcomes/batch_id=N        one outcome row per request that batch N applied
    commits/batch_id=N         written last, with the latest version of every bucket; a batch
                               without it is ignored and redone

* Redeliveries: a request whose seq was applied before is dropped, in or across batches;
  the stored log is only consulted for the seq range where a repeat can occur.
* Late requests: if a batch holds a seq below one already applied to the same rack, all requests of that
  rack are applied again from its starting state, and what earlier batches wrote for it no longer counts.
  The tables thus always equal applying every request seen so far in seq order.  Nothing is dropped.
* Restarts: Spark's checkpoint replays an uncommitted batch; a batch whose commit
  record exists is skipped, so each batch takes effect exactly once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from corvid.operators.apply_requests import (
    EVENT_SCHEMA,
    STATE_SCHEMA,
    apply_events,
    event_outcomes,
    installed_gpus,
    invalid_outcomes,
    rack_state,
    racks_of,
    request_events,
    state_after,
)
from corvid.schemas import REQUESTS
from corvid.session import stored
from corvid.sources.requests import INSTALL, SETUP, distinct_requests, parse_gpu_requests, parse_rack_requests

START = -1
BATCH = "batch_id long"
SCHEMAS = {
    "state": f"{STATE_SCHEMA}, last_seq long, replayed_in long, bucket int, {BATCH}",
    "log": f"{EVENT_SCHEMA}, endpoint string, error string, bucket int, {BATCH}",
    "gpus": f"id string, rackId string, produced float, installedAt long, {BATCH}",
    "outcomes": f"seq long, endpoint string, error string, rack_id string, gpu_id string, {BATCH}",
    "commits": f"versions array<long>, max_seq long, {BATCH}",
}
OUTCOME_COLUMNS = ["seq", "endpoint", "error", "rack_id", "gpu_id"]


@dataclass
class Commit:
    batch_id: int
    versions: list[int]   # per bucket, the batch that wrote its latest state
    max_seq: int | None


class InventoryStore:
    """Committed inventory state under one folder, starting from the given tables.

    ``buckets`` counts for a new folder only.  A bucket should hold no more racks than a task can write.
    """

    def __init__(self, spark: SparkSession, root: str, racks: DataFrame, gpus: DataFrame, buckets: int = 32):
        self.spark = spark
        self.buckets = buckets
        self.root = root.rstrip("/")
        self.racks0 = racks.select("id", "produced", "currentHour")
        self.gpus0 = gpus.select("id", "rackId", "produced", "installedAt")

    def _path(self, kind: str, batch_id: int | None = None) -> str:
        return f"{self.root}/{kind}" if batch_id is None else f"{self.root}/{kind}/batch_id={batch_id}"

    def _read(self, kind: str, batches: list[int] | None = None) -> DataFrame:
        """The stored rows of a kind, of all batches or the given ones."""
        paths = [self._path(kind)] if batches is None else [self._path(kind, b) for b in batches]
        try:
            return self.spark.read.schema(SCHEMAS[kind]).option("basePath", self._path(kind)).parquet(*paths)
        except Exception as exc:
            if batches is None and "PATH_NOT_FOUND" in str(exc):
                return self.spark.createDataFrame([], SCHEMAS[kind])
            raise

    def last_commit(self) -> Commit | None:
        row = self._read("commits").orderBy(F.desc("batch_id")).select("batch_id", "versions", "max_seq").first()
        return None if row is None else Commit(*row)

    def _bucket(self, key: str, buckets: int) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int").alias("bucket")

    def _state(self, versions: list[int], only: list[int] | None = None) -> DataFrame:
        """The latest state of all buckets, or of the given ones."""
        wanted = list(range(len(versions))) if only is None else only
        latest = F.element_at(F.lit(versions), F.col("bucket") + 1) == F.col("batch_id")
        return self._read("state", sorted({versions[b] for b in wanted})).filter(latest & F.col("bucket").isin(wanted)).drop("batch_id")

    def _write_state(self, state: DataFrame, batch_id: int) -> None:
        state.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(self._path("state", batch_id))

    def _write_start(self) -> list[int]:
        no_request = {name: F.lit(None).cast("long") for name in ("last_seq", "replayed_in")}
        start = rack_state(self.racks0, self.gpus0).withColumns(no_request)
        self._write_state(start.select("*", self._bucket("key", self.buckets)), START)
        return [START] * self.buckets

    def racks(self, commit: Commit | None = None) -> DataFrame:
        commit = commit if commit is not None else self.last_commit()
        return self.racks0 if commit is None else racks_of(self._state(commit.versions))

    def _in_force(self, kind: str, rack: str, commit: Commit) -> DataFrame:
        """Rows that committed batches wrote, without those of racks that were replayed later."""
        replayed = self._state(commit.versions).filter("replayed_in IS NOT NULL").select(F.col("key").alias(rack), "replayed_in")
        rows = self._read(kind).filter(F.col("batch_id") <= commit.batch_id)
        return rows.join(replayed, rack, "left").filter("replayed_in IS NULL OR batch_id >= replayed_in")

    def gpus(self, commit: Commit | None = None) -> DataFrame:
        commit = commit if commit is not None else self.last_commit()
        if commit is None:
            return self.gpus0
        return self.gpus0.unionByName(self._in_force("gpus", "rackId", commit).select(*self.gpus0.columns))

    def outcomes(self, commit: Commit | None = None) -> DataFrame:
        commit = commit if commit is not None else self.last_commit()
        out = self._read("outcomes") if commit is None else self._in_force("outcomes", "rack_id", commit)
        return out.filter(F.lit(commit is not None)).select(*OUTCOME_COLUMNS)

    def _log_batch(self, batch: DataFrame, batch_id: int, commit: Commit | None, buckets: int) -> DataFrame:
        """Store the requests of a batch that no earlier batch had, parsed, and return them."""
        requests = distinct_requests(batch.select(*REQUESTS.fieldNames()))
        if commit is not None and commit.max_seq is not None:
            # Only seqs up to the highest applied one can be redeliveries, and only log
            # rows from the batch's lowest seq on can match: a range the scan can skip to.
            lowest = requests.agg(F.min("seq")).first()[0]
            if lowest is not None and lowest <= commit.max_seq:
                seen = self._read("log").filter((F.col("batch_id") <= commit.batch_id) & (F.col("seq") >= lowest))
                requests = requests.join(seen.select("seq"), "seq", "left_anti")
        # Parsed once and stored: valid and invalid requests go separate ways below, and dealing them out by range reads them twice.
        setups = stored(parse_rack_requests(requests).select("seq", "id", "produced", "now", "error"), "parsed-setups")
        installs = stored(parse_gpu_requests(requests).select("seq", "rackId", "produced", "installedAt", "now", "error"), "parsed-installs")
        invalid = invalid_outcomes(setups, SETUP).unionByName(invalid_outcomes(installs, INSTALL)).select("seq", "endpoint", "error")
        parsed = request_events(setups, installs).unionByName(invalid, allowMissingColumns=True)
        (parsed.select("*", self._bucket("key", buckets)).repartitionByRange("bucket", "seq").sortWithinPartitions("bucket", "seq")
         .write.mode("overwrite").parquet(self._path("log", batch_id)))
        return self._read("log", [batch_id])

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch of raw requests; a no-op if it was committed already."""
        commit = self.last_commit()
        if commit is not None and batch_id <= commit.batch_id:
            return
        versions = list(commit.versions) if commit is not None else self._write_start()
        fresh = self._log_batch(batch, batch_id, commit, len(versions))
        highest, touched = fresh.agg(F.max("seq"), F.collect_set(F.when(F.col("error").isNull(), F.col("bucket")))).first()
        if highest is not None:
            self._apply(fresh, batch_id, versions, sorted(touched))
            versions = [batch_id if b in set(touched) else v for b, v in enumerate(versions)]
        seqs = [s for s in (highest, commit.max_seq if commit is not None else None) if s is not None]
        record = self.spark.createDataFrame([(versions, max(seqs, default=None))], "versions array<long>, max_seq long")
        record.write.mode("overwrite").parquet(self._path("commits", batch_id))

    def _apply(self, fresh: DataFrame, batch_id: int, versions: list[int], touched: list[int]) -> None:
        """Write the outcomes, GPUs and new bucket states that the fresh requests lead to."""
        state, events = self._state(versions, touched), fresh.filter("error IS NULL")
        first = events.groupBy("key").agg(F.min("seq").alias("first"))
        late = stored(state.join(first, "key").filter("first < last_seq").select("key"), "late-racks")
        before = state
        if not late.isEmpty():
            log = self._read("log").filter((F.col("batch_id") <= batch_id) & F.col("bucket").isin(touched) & F.col("error").isNull())
            events = events.join(late, "key", "left_anti").unionByName(log.join(late, "key", "left_semi"))
            start = self._state([START] * len(versions), touched).join(late, "key", "left_semi")
            before = state.join(late, "key", "left_anti").unionByName(start)
        columns = [c.split()[0] for c in EVENT_SCHEMA.split(", ")]
        applied = apply_events(events.select(*columns), before.drop("bucket", "last_seq", "replayed_in"), materialize=True)
        installed_gpus(applied).write.mode("overwrite").parquet(self._path("gpus", batch_id))
        invalid = fresh.filter("error IS NOT NULL").select("seq", "endpoint", "error")
        (event_outcomes(applied).select(*OUTCOME_COLUMNS).unionByName(invalid, allowMissingColumns=True)
         .write.mode("overwrite").parquet(self._path("outcomes", batch_id)))
        marks = state.select("key", "replayed_in").join(late.withColumn("now_late", F.lit(True)), "key", "left").select(
            "key", F.when(F.col("now_late"), F.lit(batch_id)).otherwise(F.col("replayed_in")).cast("long").alias("replayed_in"))
        after = state_after(applied).join(marks, "key", "left").select("*", self._bucket("key", len(versions)))
        self._write_state(state.join(after.select("key"), "key", "left_anti").unionByName(after), batch_id)


def start_inventory_stream(requests: DataFrame, store: InventoryStore, checkpoint: str,
                           available_now: bool = True) -> StreamingQuery:
    """Start applying a streaming DataFrame of raw requests to ``store``."""
    writer = requests.writeStream.foreachBatch(store.apply_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def request_stream(spark: SparkSession, folder: str, glob: str | None = None, files_per_batch: int = 1) -> DataFrame:
    """Raw request files in a folder as a stream, a few files per micro-batch."""
    reader = spark.readStream.schema(REQUESTS).option("maxFilesPerTrigger", files_per_batch)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(folder)
