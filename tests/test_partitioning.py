"""Results must not depend on how many shuffle partitions the session uses."""

import pytest

from corvid.plans import inventory_jobs, ratings_jobs
from tests.helpers import rows, same_bag


ZONE_JOBS = [
    ratings_jobs.ratings_upsert,
    inventory_jobs.gpu_listing,
    inventory_jobs.setup_report,
    inventory_jobs.time_text_roundtrip,
    inventory_jobs.gpu_installation,
    inventory_jobs.rack_daily_installs,
    inventory_jobs.rack_request_parse,
]


@pytest.mark.parametrize("job", ZONE_JOBS, ids=lambda j: j.__name__)
def test_same_result_in_any_session_time_zone(spark, sf001, job):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        utc = rows(job(spark, sf001), 4)
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        other = rows(job(spark, sf001), 4)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert utc and same_bag(utc, other)
