"""Named jobs over the ``racks``, ``gpus`` and ``inventory_requests`` tables of a data folder.

Jobs that change a table return the new table (or the per-request outcome) and also
write it, with the rejected requests, under the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.functions.timetext import format_time_ms, parse_time_text
from corvid.operators import inventory as I
from corvid.operators.apply_requests import apply_requests
from corvid.operators import rack_history as H
from corvid.session import work_path
from corvid.sinks.files import write_parquet, write_text_lines
from corvid.sources.requests import (
    parse_gpu_requests,
    parse_rack_requests,
    raw_gpu_fields,
    raw_rack_fields,
)
from corvid.sources.tables import read_table

RACK_ID = "rack-1"
RETIRE_BEFORE = "2024-02-01T00:00:00.000Z"


def _racks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "racks")


def _gpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "gpus")


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "inventory_requests")


def _none(requests: DataFrame) -> DataFrame:
    return requests.filter(F.lit(False))


def _write(df: DataFrame, purpose: str) -> DataFrame:
    spark = df.sparkSession
    return spark.read.parquet(write_parquet(df, work_path(spark, purpose)))


# ---------------------------------------------------------------- reports


def setup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rack with its GPUs nested; also writes the single setup document."""
    racks, gpus = _racks(spark, data_dir), _gpus(spark, data_dir)
    write_text_lines(I.setup_document_lines(I.rack_documents(racks, gpus)), "line", work_path(spark, "setup-document"), separator="}")
    return I.setup_report(racks, gpus)


def rack_report_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Racks registered at exactly the latest registration time, given as time text."""
    racks, gpus = _racks(spark, data_dir), _gpus(spark, data_dir)
    at_text = racks.agg(format_time_ms(F.max("currentHour"))).first()[0]
    return report_at(racks, gpus, at_text)


def report_at(racks: DataFrame, gpus: DataFrame, at_text: str | None) -> DataFrame:
    spark = racks.sparkSession
    ms = spark.range(1).select(parse_time_text(F.lit(at_text))).first()[0] if at_text is not None else None
    if ms is None:
        raise ValueError(f"not a time text: {at_text!r}")
    return I.rack_documents(I.racks_at(racks, ms), gpus)


def gpu_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.gpu_documents(_gpus(spark, data_dir))


def rack_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.rack_totals(_racks(spark, data_dir), _gpus(spark, data_dir))


def rack_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.rack_by_id(_racks(spark, data_dir), RACK_ID)


def gpus_by_rack(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.gpus_by_rack(_gpus(spark, data_dir), RACK_ID)


def inventory_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rack documents as JSON lines plus the single setup document."""
    docs = I.rack_documents(_racks(spark, data_dir), _gpus(spark, data_dir))
    out = I.rack_json(docs)
    write_text_lines(out.orderBy("id"), "json", work_path(spark, "rack-json"))
    write_text_lines(I.setup_document_lines(docs), "line", work_path(spark, "setup-document"), separator="}")
    return out


def rack_daily_installs(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.daily_installs(_racks(spark, data_dir), _gpus(spark, data_dir))


RACK_DAILY_INSTALLS_SQL = """
SELECT g.rackId, CAST(to_timestamp(g.installedAt / 1000) AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS gpus,
       CAST(sum(g.produced) AS FLOAT) AS produced
FROM gpus g WHERE g.rackId IN (SELECT id FROM racks) GROUP BY 1, 2
"""


def inventory_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.reconcile(_racks(spark, data_dir), _gpus(spark, data_dir))


def orphan_gpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.orphan_gpus(_gpus(spark, data_dir), _racks(spark, data_dir))


def redelivered_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        _requests(spark, data_dir)
        .groupBy("seq")
        .agg(F.first("endpoint").alias("endpoint"), F.count(F.lit(1)).alias("deliveries"))
        .filter(F.col("deliveries") > 1)
        .select("seq", "endpoint", "deliveries")
    )


def time_text_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored times rendered and parsed back, and request time texts parsed, with a bad flag."""
    g = _gpus(spark, data_dir).select(
        F.lit("gpus").alias("source"), F.col("id").alias("ref"), format_time_ms(F.col("installedAt")).alias("text")
    )
    r = raw_gpu_fields(_requests(spark, data_dir)).filter(F.col("installedAt").isNotNull()).select(
        F.lit("requests").alias("source"), F.col("seq").cast("string").alias("ref"), F.col("installedAt").alias("text")
    )
    both = g.unionByName(r).withColumn("ms", parse_time_text(F.col("text")))
    return both.withColumn("bad", F.col("ms").isNull())


# ---------------------------------------------------------------- request parsing


def rack_request_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed = parse_rack_requests(_requests(spark, data_dir))
    write_parquet(parsed.filter(F.col("error").isNotNull()).select("seq", "error"), work_path(spark, "rack-quarantine"))
    return parsed.select("seq", "id", "produced", "currentHour", "gpu_count", "error")


def gpu_request_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed = parse_gpu_requests(_requests(spark, data_dir))
    write_parquet(parsed.filter(F.col("error").isNotNull()).select("seq", "error"), work_path(spark, "gpu-quarantine"))
    return parsed.select("seq", "gpu_id", "rackId", "produced", "installedAt", "error")


# ---------------------------------------------------------------- batch application


def rack_registration(spark: SparkSession, data_dir: str) -> DataFrame:
    requests = _requests(spark, data_dir)
    applied = apply_requests(
        _racks(spark, data_dir), _gpus(spark, data_dir), parse_rack_requests(requests), parse_gpu_requests(_none(requests)),
        materialize=True,
    )
    write_parquet(applied.outcomes.filter(F.col("error").isNotNull()), work_path(spark, "rack-rejects"))
    return _write(applied.racks, "racks")


def gpu_installation(spark: SparkSession, data_dir: str) -> DataFrame:
    requests = _requests(spark, data_dir)
    applied = apply_requests(
        _racks(spark, data_dir), _gpus(spark, data_dir), parse_rack_requests(_none(requests)), parse_gpu_requests(requests),
        materialize=True,
    )
    outcome = _write(applied.outcomes, "gpu-outcomes")
    write_parquet(applied.gpus, work_path(spark, "gpus"))
    write_parquet(applied.racks, work_path(spark, "racks"))
    write_parquet(outcome.filter(F.col("error").isNotNull()).select("seq", "rack_id", "error"), work_path(spark, "gpu-rejects"))
    return outcome.select(
        "seq", F.col("rack_id").alias("rackId"), "error", "gpu_id", "produced", "installedAt"
    )


def apply_log(spark: SparkSession, data_dir: str):
    """The whole mixed request log applied as one batch."""
    requests = _requests(spark, data_dir)
    return apply_requests(
        _racks(spark, data_dir), _gpus(spark, data_dir), parse_rack_requests(requests), parse_gpu_requests(requests)
    )


def rack_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every state each rack passed through while the log was applied, and the request that made it."""
    requests = _requests(spark, data_dir)
    return H.rack_versions(_racks(spark, data_dir), _gpus(spark, data_dir), parse_rack_requests(requests), parse_gpu_requests(requests))


def unknown_rack_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why GPU requests named an unknown rack: registered only later, misspelt, or never known."""
    requests = _requests(spark, data_dir)
    return H.unknown_rack_causes(_racks(spark, data_dir), _gpus(spark, data_dir), parse_rack_requests(requests), parse_gpu_requests(requests))


def request_outcome_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome counts per endpoint after applying the whole log (equal to the stream's result)."""
    return summarize_outcomes(apply_log(spark, data_dir).outcomes)


def rack_production_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rack and UTC day, the GPUs the whole request log installed and the production
    they added, with running totals: the growth the log brings, apart from stored GPUs."""
    return I.production_history(apply_log(spark, data_dir).added_gpus)


def summarize_outcomes(outcomes: DataFrame) -> DataFrame:
    return outcomes.groupBy("endpoint", F.coalesce("error", F.lit("accepted")).alias("outcome")).agg(
        F.count(F.lit(1)).alias("requests"), F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq")
    )


# ---------------------------------------------------------------- table maintenance


def append_racks(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed = parse_rack_requests(_requests(spark, data_dir)).filter(F.col("error").isNull())
    batch = parsed.select("seq", "id", "produced", F.unix_millis("received_at").alias("currentHour"))
    table, rejects = I.append_rows(_racks(spark, data_dir), batch, ["id", "produced", "currentHour"],
                                   ["id", "produced", "currentHour"])
    write_parquet(rejects, work_path(spark, "rack-append-rejects"))
    return _write(table, "racks")


def append_gpus(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = raw_gpu_fields(_requests(spark, data_dir)).filter(F.col("id").isNotNull() & F.col("rackId").isNotNull())
    batch = raw.select(
        "seq", "id", "rackId",
        F.coalesce("produced", F.lit(0.0).cast("float")).alias("produced"),
        parse_time_text(F.col("installedAt")).alias("installedAt"),
    )
    cols = ["id", "rackId", "produced", "installedAt"]
    table, rejects = I.append_rows(_gpus(spark, data_dir), batch, cols, cols)
    write_parquet(rejects, work_path(spark, "gpu-append-rejects"))
    return _write(table, "gpus")


def update_racks(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = raw_rack_fields(_requests(spark, data_dir))
    patches = raw.select("seq", "id", "produced", parse_time_text(F.col("currentHour")).alias("currentHour"))
    return I.update_racks(_racks(spark, data_dir), patches)


def refresh_racks(spark: SparkSession, data_dir: str) -> DataFrame:
    requests = _requests(spark, data_dir)
    ids = raw_rack_fields(requests).select("id")
    now = requests.agg(F.max(F.unix_millis("received_at"))).first()[0]
    return I.refresh_racks(_racks(spark, data_dir), _gpus(spark, data_dir), ids, now)


def delete_racks(spark: SparkSession, data_dir: str) -> DataFrame:
    racks = _racks(spark, data_dir)
    cutoff = spark.range(1).select(parse_time_text(F.lit(RETIRE_BEFORE))).first()[0]
    retired = racks.filter(F.col("currentHour") < cutoff).select("id")
    return I.delete_by_key(racks, retired, "id")


def delete_gpus(spark: SparkSession, data_dir: str) -> DataFrame:
    gpus, racks = _gpus(spark, data_dir), _racks(spark, data_dir)
    early = gpus.join(racks.select(F.col("id").alias("rackId"), F.col("currentHour")), "rackId").filter(
        F.col("installedAt") < F.col("currentHour")
    ).select("id")
    return I.delete_by_key(gpus, early, "id")


def delete_gpus_by_rack(spark: SparkSession, data_dir: str) -> DataFrame:
    gpus, racks = _gpus(spark, data_dir), _racks(spark, data_dir)
    unknown = I.orphan_gpus(gpus, racks).select("rackId")
    return I.delete_by_key(gpus, unknown, "rackId")


RACK_TOTALS_SQL = """
SELECT r.id, count(g.id) AS gpu_count, CAST(coalesce(sum(g.produced), 0) AS FLOAT) AS produced
FROM racks r LEFT JOIN gpus g ON g.rackId = r.id GROUP BY r.id
"""

ORPHAN_GPUS_SQL = "SELECT id, rackId, produced FROM gpus WHERE rackId NOT IN (SELECT id FROM racks)"

RACK_BY_ID_SQL = "SELECT id, produced, currentHour FROM racks WHERE id = 'rack-1'"

GPUS_BY_RACK_SQL = "SELECT id, rackId, produced, installedAt FROM gpus WHERE rackId = 'rack-1'"

REDELIVERED_REQUESTS_SQL = """
SELECT seq, any_value(endpoint) AS endpoint, count(*) AS deliveries FROM inventory_requests
GROUP BY seq HAVING count(*) > 1
"""

DELETE_RACKS_SQL = "SELECT * FROM racks WHERE currentHour >= 1706745600000"

DELETE_GPUS_SQL = """
SELECT g.* FROM gpus g WHERE NOT EXISTS (
  SELECT 1 FROM racks r WHERE r.id = g.rackId AND g.installedAt < r.currentHour)
"""

DELETE_GPUS_BY_RACK_SQL = "SELECT g.* FROM gpus g WHERE g.rackId IN (SELECT id FROM racks)"

INVENTORY_RECONCILIATION_SQL = """
WITH t AS (
  SELECT r.id, r.produced AS stored, CAST(coalesce(sum(g.produced), 0) AS FLOAT) AS computed, count(g.id) AS gpu_count
  FROM racks r LEFT JOIN gpus g ON g.rackId = r.id GROUP BY r.id, r.produced)
SELECT * FROM t WHERE abs(stored - computed) > 0.0001 * greatest(1, abs(computed))
"""
