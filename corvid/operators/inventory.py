"""Rack and GPU tables: reports, nested documents and set-based table maintenance.

Tables are immutable DataFrames; every change takes the current table and a batch and
returns the new table (plus rejected rows), so one batch replaces many single-row writes.
GPUs are aggregated per rack *before* being joined to racks: the per-rack side then has
one row per key, and a rack with an empty GPU list gets ``[]``, not a list with one
all-null entry.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corvid.functions.timetext import format_time_ms
from corvid.session import stored

# Fixed profit per GPU-hour used by the service, as a 32-bit float.
PROFIT_PER_GPU = 0.1235567
MS_PER_HOUR = 3_600_000


def rate() -> Column:
    return F.lit(PROFIT_PER_GPU).cast("float")


def accrued_production(produced: Column, installed_ms: Column, rack_ms: Column) -> Column:
    """A GPU's production: the given amount unless it is 0, then the rate times the whole
    hours from the rack's registration to the install, plus one, in float arithmetic."""
    hours = F.floor((installed_ms - rack_ms) / F.lit(MS_PER_HOUR)).cast("long")
    return F.when(produced != 0, produced).otherwise(rate() * (hours + 1).cast("float")).cast("float")


# ---------------------------------------------------------------- reads


def rack_by_id(racks: DataFrame, rack_id: str) -> DataFrame:
    return racks.filter(F.col("id") == rack_id).select("id", "produced", "currentHour")


def racks_at(racks: DataFrame, ms: int) -> DataFrame:
    return racks.filter(F.col("currentHour") == ms)


def gpus_by_rack(gpus: DataFrame, rack_id: str) -> DataFrame:
    return gpus.filter(F.col("rackId") == rack_id).select("id", "rackId", "produced", "installedAt")


def gpu_documents(gpus: DataFrame) -> DataFrame:
    """GPU rows with the install time as time text."""
    return gpus.select("id", "rackId", "produced", format_time_ms(F.col("installedAt")).alias("installedAt"))


def gpu_totals(gpus: DataFrame) -> DataFrame:
    """Per rackId: GPU count and production total (summed in double, returned as float)."""
    return gpus.groupBy("rackId").agg(
        F.count(F.lit(1)).alias("gpu_count"), F.sum("produced").alias("_total")
    ).select(F.col("rackId").alias("id"), "gpu_count", F.col("_total").cast("float").alias("produced"))


def rack_totals(racks: DataFrame, gpus: DataFrame) -> DataFrame:
    """Per rack: GPUs with exactly its id and their production total; 0 for none."""
    return racks.select("id").join(gpu_totals(gpus), "id", "left").select(
        "id",
        F.coalesce("gpu_count", F.lit(0)).cast("long").alias("gpu_count"),
        F.coalesce("produced", F.lit(0.0).cast("float")).alias("produced"),
    )


def nested_gpu_lists(gpus: DataFrame) -> DataFrame:
    """Per rackId, its GPU documents ordered by (length of id, id): creation order."""
    doc = F.struct(
        F.length("id").alias("_len"),
        F.col("id"),
        F.col("rackId"),
        F.col("produced"),
        format_time_ms(F.col("installedAt")).alias("installedAt"),
    )
    return gpus.groupBy("rackId").agg(F.array_sort(F.collect_list(doc)).alias("_docs")).select(
        F.col("rackId").alias("id"),
        F.transform("_docs", lambda d: F.struct(d["id"].alias("id"), d["rackId"].alias("rackId"),
                                                d["produced"].alias("produced"), d["installedAt"].alias("installedAt"))).alias("gpuList"),
    )


def rack_documents(racks: DataFrame, gpus: DataFrame) -> DataFrame:
    """One rack document per rack: stored fields, time text and the nested GPU list."""
    lists = nested_gpu_lists(gpus.join(racks.select(F.col("id").alias("rackId")), "rackId", "left_semi"))
    return racks.join(lists, "id", "left").select(
        "id",
        "produced",
        format_time_ms(F.col("currentHour")).alias("currentHour"),
        F.coalesce("gpuList", F.array().cast(
            "array<struct<id:string,rackId:string,produced:float,installedAt:string>>")).alias("gpuList"),
    )


def setup_report(racks: DataFrame, gpus: DataFrame) -> DataFrame:
    """Rack documents with the fixed profit rate, one row per rack."""
    docs = rack_documents(racks, gpus)
    return docs.select(rate().alias("profitPerGpu"), *docs.columns)


def _widened(doc: Column) -> Column:
    """A rack document with floats widened to double, as the JSON writer prints them."""
    return F.struct(
        doc["id"].alias("id"),
        doc["produced"].cast("double").alias("produced"),
        doc["currentHour"].alias("currentHour"),
        F.transform(doc["gpuList"], lambda g: F.struct(
            g["id"].alias("id"), g["rackId"].alias("rackId"),
            g["produced"].cast("double").alias("produced"), g["installedAt"].alias("installedAt"),
        )).alias("gpuList"),
    )


def rack_json(docs: DataFrame) -> DataFrame:
    """(id, json) with keys id, produced, currentHour, gpuList in that order."""
    return docs.select("id", F.to_json(_widened(F.struct(*[F.col(c) for c in ("id", "produced", "currentHour", "gpuList")]))).alias("json"))


def setup_document_lines(docs: DataFrame) -> DataFrame:
    """The single setup document as ordered text lines (``_key``, ``line``).

    The document is ``{"profitPerGpu":...,"rackList":[ rack, rack, ... ]}`` with racks by
    id.  Instead of gathering every rack into one value, each rack is one line.  Every
    line lacks its final ``}``, which the writer puts after it as the line separator, so
    the files in order are the exact document and many tasks write it.
    """
    spark = docs.sparkSession
    header = '{"profitPerGpu":' + spark.range(1).select(rate().cast("double").cast("string")).first()[0] + ',"rackList":['
    first_id, last_id = docs.agg(F.min("id"), F.max("id")).first()
    if first_id is None:
        return spark.createDataFrame([("", header + "]")], "_key string, line string")
    before = F.when(F.col("id") == first_id, header).otherwise(",")
    open_rack = F.substring("json", F.lit(1), F.length("json") - 1)
    return rack_json(docs).select(
        F.col("id").alias("_key"),
        F.concat(before, F.when(F.col("id") == last_id, F.concat("json", F.lit("]"))).otherwise(open_rack)).alias("line"),
    ).orderBy("_key")


def daily_installs(racks: DataFrame, gpus: DataFrame) -> DataFrame:
    """Per rack and UTC install day: GPUs installed and their production (known racks only)."""
    day = F.date_from_unix_date(F.floor(F.col("installedAt") / F.lit(86_400_000)).cast("int"))
    known = gpus.join(racks.select(F.col("id").alias("rackId")), "rackId", "left_semi")
    return known.groupBy("rackId", day.alias("day")).agg(
        F.count(F.lit(1)).alias("gpus"), F.sum("produced").cast("float").alias("produced")
    )


def production_history(added_gpus: DataFrame) -> DataFrame:
    """Per rack and UTC install day: GPUs a batch of requests installed, their production,
    and both running totals over the rack's days.

    The running totals are windows over the per-day rows, so a rack's window holds one
    row per day, however many GPUs it received.
    """
    day = F.date_from_unix_date(F.floor(F.col("installedAt") / F.lit(86_400_000)).cast("int"))
    daily = added_gpus.groupBy("rackId", day.alias("day")).agg(
        F.count(F.lit(1)).alias("gpus"), F.sum("produced").alias("_produced")
    )
    so_far = Window.partitionBy("rackId").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select(
        "rackId",
        "day",
        "gpus",
        F.col("_produced").cast("float").alias("produced"),
        F.sum("gpus").over(so_far).alias("gpus_to_date"),
        F.sum("_produced").over(so_far).cast("float").alias("produced_to_date"),
    )


# ---------------------------------------------------------------- checks


def orphan_gpus(gpus: DataFrame, racks: DataFrame) -> DataFrame:
    """GPUs whose rackId equals no rack id exactly."""
    return gpus.join(racks.select(F.col("id").alias("rackId")), "rackId", "left_anti").select("id", "rackId", "produced")


def reconcile(racks: DataFrame, gpus: DataFrame, tolerance: float = 1e-4) -> DataFrame:
    """Racks whose stored production disagrees with the sum of their GPUs."""
    totals = rack_totals(racks, gpus)
    joined = racks.select("id", F.col("produced").alias("stored")).join(totals, "id")
    computed = F.col("produced").cast("double")
    return joined.filter(
        F.abs(F.col("stored").cast("double") - computed) > F.lit(tolerance) * F.greatest(F.lit(1.0), F.abs(computed))
    ).select("id", "stored", F.col("produced").alias("computed"), "gpu_count")


# ---------------------------------------------------------------- table maintenance


def _first_per_key(batch: DataFrame, key: str) -> DataFrame:
    """Mark rows whose key already appeared at a smaller seq in the batch.

    The first seq of each key is a partial (map-side) minimum, so a key repeated very
    often costs no more than any other key.  They are stored, so that Spark can split such a key in the join.
    """
    first = stored(batch.groupBy(key).agg(F.min("seq").alias("_first_seq")), "first-per-key")
    return batch.join(first, key).withColumn("_dup", F.col("seq") > F.col("_first_seq")).drop("_first_seq")


def append_rows(table: DataFrame, batch: DataFrame, columns: list[str], not_null: list[str]) -> tuple[DataFrame, DataFrame]:
    """Insert a batch under UNIQUE(id) and NOT NULL rules.

    ``batch`` has ``seq`` plus the table columns.  Rejected rows get ``null_field`` (a
    required value is null) or ``duplicate_id`` (the id is stored, or came at a smaller
    seq among insertable rows).  Returns (new table, rejects(seq, id, error)).
    """
    has_nulls = F.lit(False)
    for c in not_null:
        has_nulls = has_nulls | F.col(c).isNull()
    # The rows are stored, since they are read several times and may have to be parsed from raw text; once they are
    # compared with the table, both the new table and the rejects take them from there.
    checked = stored(batch.withColumn("_null", has_nulls), "append-batch")
    insertable = _first_per_key(checked.filter(~F.col("_null")), "id")
    known = table.select(F.col("id").alias("_sid"), F.lit(True).alias("_stored"))
    marked = stored(insertable.join(known, insertable.id == known._sid, "left").withColumn(
        "error", F.when(F.col("_stored").isNotNull() | F.col("_dup"), F.lit("duplicate_id"))
    ), "append-marked")
    accepted = marked.filter(F.col("error").isNull()).select(*columns)
    rejects = marked.filter(F.col("error").isNotNull()).select("seq", "id", "error").unionByName(
        checked.filter(F.col("_null")).select("seq", "id", F.lit("null_field").alias("error"))
    )
    return table.select(*columns).unionByName(accepted), rejects


def update_racks(racks: DataFrame, patches: DataFrame) -> DataFrame:
    """Apply (seq, id, produced, currentHour) patches; null fields set nothing.

    Per rack and field the patch with the greatest seq wins; unknown ids change nothing.
    """
    latest = patches.groupBy("id").agg(
        F.max_by("produced", F.when(F.col("produced").isNotNull(), F.col("seq"))).alias("_p"),
        F.max_by("currentHour", F.when(F.col("currentHour").isNotNull(), F.col("seq"))).alias("_h"),
    )
    return racks.join(latest, "id", "left").select(
        "id",
        F.coalesce("_p", "produced").cast("float").alias("produced"),
        F.coalesce("_h", "currentHour").cast("long").alias("currentHour"),
    )


def refresh_racks(racks: DataFrame, gpus: DataFrame, ids: DataFrame, now: int) -> DataFrame:
    """Set the chosen racks' produced to their GPU total and currentHour to ``now``."""
    chosen = ids.select("id").distinct().withColumn("_chosen", F.lit(True))
    totals = gpu_totals(gpus.join(chosen.select(F.col("id").alias("rackId")), "rackId", "left_semi"))
    return (
        racks.join(chosen, "id", "left")
        .join(totals.select("id", F.col("produced").alias("_total")), "id", "left")
        .select(
            "id",
            F.when(F.col("_chosen"), F.coalesce("_total", F.lit(0.0).cast("float"))).otherwise(F.col("produced")).alias("produced"),
            F.when(F.col("_chosen"), F.lit(now).cast("long")).otherwise(F.col("currentHour")).alias("currentHour"),
        )
    )


def delete_by_key(table: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """Rows of ``table`` whose ``column`` is not among ``keys`` (no cascade)."""
    doomed = keys.select(F.col(keys.columns[0]).alias(column)).distinct()
    return table.join(doomed, column, "left_anti").select(*table.columns)
