"""Rack versions against a model that applies one request at a time."""

import os

import pytest
from corvid.plans import inventory_jobs as J
from tests.helpers import rows, same_bag
from tests.sequential_model import apply_sequentially
from tests.test_inventory import _state


def _expected(racks, gpus, requests):
    states, out = [], {}
    apply_sequentially(racks, gpus, requests, states)
    for seq, rack, *values in states:
        out.setdefault(rack, []).append((seq, values))
    return {(rack, i + 1): (seq, past[i + 1][0] if i + 1 < len(past) else None, *values)
            for rack, past in out.items() for i, (seq, values) in enumerate(past)}


def test_last_versions_are_the_final_racks(spark, sf001):
    last = J.rack_versions(spark, sf001).filter("to_seq is null").select("rack_id", "produced", "currentHour")
    assert same_bag(rows(last), rows(J.apply_log(spark, sf001).racks))


def test_every_unknown_rack_has_a_cause(spark, sf01):
    causes = J.unknown_rack_causes(spark, sf01)
    rejected = J.request_outcome_summary(spark, sf01).filter("outcome = 'unknown_rack'").first()["requests"]
    assert causes.count() == causes.select("seq").distinct().count() == rejected
    assert causes.filter("cause = 'registered_later' AND NOT registered_seq > seq").isEmpty()
