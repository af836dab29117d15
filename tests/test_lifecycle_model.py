"""The set-based status rule equals inserting rows one at a time with triggers."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from claimwise.operators import lifecycle
from claimwise.schema import FEED_SCHEMAS
from tests.fixture import golden_tables

STATUSES = ["finished", "pending", "rejected", "Finished", None]
T0 = dt.datetime(2025, 7, 1)


def row_at_a_time(existing, services, claims, batch):
    """Insert each row, then run the approval trigger and the purge trigger."""
    rows = list(existing)
    approved = set()
    next_id = max(r[0] for r in rows) + 1
    for service_id, status in batch:
        if status is None:
            continue
        rows.append((next_id, service_id, status))
        next_id += 1
        claim = services.get(service_id)
        if claim is None or claim not in claims:
            continue
        mine = [r for r in rows if services.get(r[1]) == claim]
        if all(r[2] == "finished" for r in mine):
            approved.add(claim)
            rows = [r for r in rows if services.get(r[1]) != claim]
    return approved, sorted(r[1:] for r in rows)


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.sampled_from([1, 2, 3, 4, 5, 6, 7, 99]), st.sampled_from(STATUSES)),
                min_size=1, max_size=8))
def test_batch_rule_equals_row_at_a_time(spark, batch):
    t = golden_tables(spark)
    data = [(i + 1, sid, status, None, T0 + dt.timedelta(seconds=i), T0 + dt.timedelta(seconds=i))
            for i, (sid, status) in enumerate(batch)]
    feed = spark.createDataFrame(data, FEED_SCHEMAS["status_feed"])
    out = lifecycle.apply_status_feed(t, feed)
    services = {r.id: r.claim_id for r in t.medical_services.collect()}
    claims = {r.id for r in t.claims.collect()}
    existing = [(r.id, r.medical_service_id, r.status) for r in t.service_status.collect()]
    want_approved, want_rows = row_at_a_time(existing, services, claims, batch)
    assert {r.claim_id for r in out.approved.collect()} == want_approved
    got_rows = sorted((r.medical_service_id, r.status) for r in out.tables.service_status.collect())
    assert got_rows == want_rows
    approved_now = {r.id for r in out.tables.claims.collect() if r.overall_status == "approved"}
    assert want_approved <= approved_now
