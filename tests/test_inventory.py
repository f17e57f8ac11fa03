import glob
import json
import os
import uuid

import numpy as np
import pytest
from pyspark.sql import functions as F

from corvid.functions.timetext import format_time_ms, parse_time_text
from corvid.operators import inventory as I
from corvid.plans import inventory_jobs as J
from tests.helpers import duck, norm_rows, rows, same_bag
from tests.sequential_model import apply_sequentially

T = 1_714_564_805_250  # 2024-05-01T12:00:05.250Z
REQ_SCHEMA = "seq long, received_at timestamp, endpoint string, body string"
RACK_SCHEMA = "id string, produced float, currentHour long"
GPU_SCHEMA = "id string, rackId string, produced float, installedAt long"


def test_time_round_trip(spark):
    df = spark.createDataFrame([(T,), (5,), (-1,), (None,)], "ms long")
    out = df.select(format_time_ms(F.col("ms")).alias("t")).select("t", parse_time_text(F.col("t")).alias("back")).collect()
    assert out[0]["t"] == "2024-05-01T12:00:05.250Z" and out[0]["back"] == T
    assert out[1]["t"] == "1970-01-01T00:00:00.005Z" and out[1]["back"] == 5
    assert out[2]["t"] == "1969-12-31T23:59:59.999Z" and out[2]["back"] == -1
    assert out[3]["t"] is None
    bad = spark.createDataFrame([("yesterday",), ("2024-13-01T00:00:00.000Z",), ("2024-02-30T00:00:00.000Z",),
                                 ("2024-01-01T00:00:00.12Z",), ("2024-01-01T00:00:00.120",)], "t string")
    assert [r[0] for r in bad.select(parse_time_text(F.col("t"))).collect()] == [None] * 5


def _requests(spark, items):
    from datetime import datetime, timezone

    return spark.createDataFrame(
        [(s, datetime.fromtimestamp(now / 1000, timezone.utc), ep, body) for s, now, ep, body in items], REQ_SCHEMA
    )


def _state(spark, data_dir):
    racks = {r["id"]: [r["produced"], r["currentHour"]] for r in J._racks(spark, data_dir).collect()}
    gpus = [list(r) for r in J._gpus(spark, data_dir).collect()]
    reqs = {}
    for r in J._requests(spark, data_dir).select("seq", F.unix_millis("received_at").alias("now"), "endpoint", "body").collect():
        reqs[r["seq"]] = tuple(r)
    return racks, gpus, list(reqs.values())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_whole_log_equals_one_at_a_time(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    racks, gpus, reqs = _state(spark, data_dir)
    want_racks, want_gpus, want_out = apply_sequentially(racks, gpus, reqs)
    applied = J.apply_log(spark, data_dir)
    out = {r["seq"]: (r["error"], r["rack_id"], r["gpu_id"]) for r in applied.outcomes.collect()}
    assert len(out) == applied.outcomes.count()
    assert out == want_out
    got_racks = {r["id"]: (r["produced"], r["currentHour"]) for r in applied.racks.collect()}
    assert set(got_racks) == set(want_racks)
    for k, (p, h) in want_racks.items():
        assert got_racks[k][1] == h and abs(got_racks[k][0] - float(p)) <= 1e-3 * max(1.0, abs(float(p))), k
    got_gpus = {r["id"]: r for r in applied.gpus.collect()}
    assert len(got_gpus) == len(want_gpus)
    for gid, rid, p, at in want_gpus:
        g = got_gpus[gid]
        assert (g["rackId"], g["installedAt"]) == (rid, at) and abs(g["produced"] - float(p)) <= 1e-5 * max(1.0, abs(float(p)))


def test_registration_and_installation_jobs(spark, sf001):
    racks = J.rack_registration(spark, sf001)
    assert racks.count() == racks.select("id").distinct().count()
    inst = J.gpu_installation(spark, sf001)
    assert inst.count() == J._requests(spark, sf001).filter("endpoint = '/api/racks'").select("seq").distinct().count()
    assert inst.filter("error is null and gpu_id is null").count() == 0


def test_appended_racks_keep_ids_unique(spark):
    # Made-up batch: an id that comes first without a time and then whole, one that comes twice, and one that is stored.
    racks = spark.createDataFrame([("cellar", 7.5, T)], RACK_SCHEMA)
    batch = spark.createDataFrame([(1, "attic", 1.0, None), (2, "attic", 2.0, T), (3, "porch", 3.0, T), (4, "porch", 4.0, T), (5, "cellar", 5.0, T), (6, None, 6.0, T)],
                                  "seq long, id string, produced float, currentHour long")
    columns = ["id", "produced", "currentHour"]
    table, rejects = I.append_rows(racks, batch, columns, columns)
    assert sorted(map(tuple, table.collect())) == [("attic", 2.0, T), ("cellar", 7.5, T), ("porch", 3.0, T)]
    assert sorted((r["seq"], r["error"]) for r in rejects.collect()) == [(1, "null_field"), (4, "duplicate_id"), (5, "duplicate_id"), (6, "null_field")]


def test_appended_rows_are_computed_once(spark):
    # Made-up batch: its ids need computing, and the stored table holds one of them and a row without id.
    racks = spark.createDataFrame([("CELLAR", 7.5, T), (None, 1.0, T)], RACK_SCHEMA)
    batch = spark.createDataFrame([(1, "attic", 1.0, T), (2, "Attic", 2.0, T), (3, "cellar", 3.0, T), (4, None, 4.0, T), (5, "", 5.0, T)],
                                  "seq long, id string, produced float, currentHour long").withColumn("id", F.upper("id"))
    columns = ["id", "produced", "currentHour"]
    table, rejects = I.append_rows(racks, batch, columns, columns)
    assert not any("upper(" in df._jdf.queryExecution().optimizedPlan().toString() for df in (table, rejects))
    assert same_bag(rows(table), [("CELLAR", 7.5, T), (None, 1.0, T), ("ATTIC", 1.0, T), ("", 5.0, T)])
    assert same_bag(rows(rejects), [(2, "ATTIC", "duplicate_id"), (3, "CELLAR", "duplicate_id"), (4, None, "null_field")])
    # A batch without rows leaves the table as it is.
    table, rejects = I.append_rows(racks, batch.filter("seq < 0"), columns, columns)
    assert table.count() == 2 and rejects.isEmpty()


def test_patches_and_refreshes_touch_only_what_they_name(spark):
    racks = spark.createDataFrame([("cellar", 7.5, T), ("attic", 1.0, T), ("porch", 2.0, T)], RACK_SCHEMA)
    # Out of order: the latest patch of a field wins, a patch without values changes nothing.
    patches = spark.createDataFrame([(9, "cellar", None, 900), (3, "cellar", 30.0, 300), (5, "attic", None, None), (4, "garage", 1.0, 1)],
                                    "seq long, id string, produced float, currentHour long")
    assert sorted(map(tuple, I.update_racks(racks, patches).select("id", "produced", "currentHour").collect())) == [
        ("attic", 1.0, T), ("cellar", 30.0, 900), ("porch", 2.0, T)]
    gpus = spark.createDataFrame([("a", "cellar", 0.25, T), ("b", "cellar", 0.5, T), ("c", "porch", 8.0, T)], GPU_SCHEMA)
    chosen = spark.createDataFrame([("cellar",), ("cellar",), ("garage",)], "id string")
    assert sorted(map(tuple, I.refresh_racks(racks, gpus, chosen, T + 5).select("id", "produced", "currentHour").collect())) == [
        ("attic", 1.0, T), ("cellar", 0.75, T + 5), ("porch", 2.0, T)]


@pytest.mark.parametrize("name", ["RACK_TOTALS", "ORPHAN_GPUS", "RACK_BY_ID", "GPUS_BY_RACK", "REDELIVERED_REQUESTS",
                                  "DELETE_RACKS", "DELETE_GPUS", "DELETE_GPUS_BY_RACK", "INVENTORY_RECONCILIATION",
                                  "RACK_DAILY_INSTALLS"])
def test_inventory_jobs_match_sql(spark, sf01, name):
    job = getattr(J, name.lower())
    assert same_bag(rows(job(spark, sf01), 3), norm_rows(duck(sf01, getattr(J, name + "_SQL")), 3))


def test_legacy_and_table_time_helpers(spark):
    from corvid.functions.timetext import format_time_columns, parse_time_columns

    df = spark.createDataFrame([(T, 1515012397005)], "a long, b long")
    legacy = format_time_columns(df, ["a", "b"], legacy=True).first()
    assert (legacy["a"], legacy["b"]) == ("2024-05-01T12:00:05.250Z", "2018-01-03T20:46:37.05Z")
    back = parse_time_columns(format_time_columns(df, ["a", "b"], legacy=True), ["a", "b"], legacy=True).first()
    assert (back["a"], back["b"], back["time_error"]) == (T, 1515012397005, None)
    texts = spark.createDataFrame([("2024-05-01T12:00:05.250Z", "nope")], "a string, b string")
    row = parse_time_columns(texts, ["a", "b"]).first()
    assert (row["a"], row["b"], row["time_error"]) == (T, None, "bad_time:b")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_production_history_equals_one_at_a_time(spark, data_root, folder):
    import datetime as dt

    data_dir = os.path.join(data_root, folder)
    racks, gpus, reqs = _state(spark, data_dir)
    _, want_gpus, _ = apply_sequentially(racks, gpus, reqs)
    added = want_gpus[len(gpus):]
    daily = {}
    for _, rid, p, at in added:
        day = dt.date(1970, 1, 1) + dt.timedelta(days=at // 86_400_000)
        n, total = daily.get((rid, day), (0, 0.0))
        daily[(rid, day)] = (n + 1, total + float(p))
    got = {(r["rackId"], r["day"]): r for r in J.rack_production_history(spark, data_dir).collect()}
    assert set(got) == set(daily)
    for rid in {k[0] for k in daily}:
        gpus_so_far, produced_so_far = 0, 0.0
        for day in sorted(d for r, d in daily if r == rid):
            n, total = daily[(rid, day)]
            gpus_so_far, produced_so_far = gpus_so_far + n, produced_so_far + total
            row = got[(rid, day)]
            assert (row["gpus"], row["gpus_to_date"]) == (n, gpus_so_far)
            assert abs(row["produced"] - total) <= 1e-4 * max(1.0, total)
            assert abs(row["produced_to_date"] - produced_so_far) <= 1e-4 * max(1.0, produced_so_far)
