"""Folders of changes: appended rows, removed ids, merges that can be repeated."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F

from claimwise import load_tables
from claimwise.operators import lifecycle
from claimwise.plans import jobs
from claimwise.schema import FEED_SCHEMAS, MERGED_UPDATES, SCHEMAS
from claimwise.sources import changes
from claimwise.sources.changes import Change
from claimwise.sources.snapshot import write_tables
from claimwise.sources.tables import table_path
from tests.compare import assert_same_rows
from tests.conftest import data_root
from tests.fixture import frame, golden_tables

T0 = dt.datetime(2025, 7, 1)


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def stored(spark, folder: str, **overrides: str) -> str:
    write_tables(golden_tables(spark, **overrides), folder)
    return folder


def last_run(spark, job: str) -> str:
    """The folder that the newest run of ``job`` wrote."""
    from claimwise.sources.workspace import checkpoint_root

    runs = os.path.join(checkpoint_root(spark).removeprefix("file:"), "claimwise-runs", job)
    return max((os.path.join(runs, name) for name in os.listdir(runs)), key=os.path.getmtime)


def test_changes_are_merged_in_order(spark, scratch):
    base = stored(spark, os.path.join(scratch, "base"))
    root = changes.start_changes(spark, os.path.join(scratch, "changed"), base)
    ids = lambda *values: spark.createDataFrame([(v,) for v in values], "id bigint")
    before = rows(load_tables(spark, base).insurers)
    assert rows(load_tables(spark, root).insurers) == before
    changes.write_change(spark, root, {"insurers": Change(frame(spark, "insurers", "3,Delta\n4,Elm"), ids(3))})
    changes.write_change(spark, root, {"insurers": Change(removed=ids(1, 4)), "hospitals": Change(frame(spark, "hospitals", "9,Hill"))})
    changes.write_change(spark, root, {"insurers": Change(frame(spark, "insurers", "4,Fir"))})
    assert rows(load_tables(spark, root).insurers) == [(2, "Borealis"), (3, "Delta"), (4, "Fir")]
    assert rows(load_tables(spark, root, upto=1).insurers) == [(1, "Acme"), (2, "Borealis"), (3, "Delta"), (4, "Elm")]
    assert load_tables(spark, root).hospitals.count() == 5 and load_tables(spark, root).claims.count() == 8
    # Changes to changed tables.
    upper = changes.start_changes(spark, os.path.join(scratch, "upper"), root)
    changes.write_change(spark, upper, {"insurers": Change(removed=ids(4))})
    assert rows(load_tables(spark, upper).insurers) == [(2, "Borealis"), (3, "Delta")]
    assert rows(load_tables(spark, base).insurers) == before


def test_a_repeated_or_stopped_change_is_stored_once(spark, scratch):
    root = changes.start_changes(spark, os.path.join(scratch, "changed"), stored(spark, os.path.join(scratch, "base")))
    # What a stop before the end leaves behind.
    frame(spark, "insurers", "7,Half").write.parquet(os.path.join(root, "_attempt-stopped", "table=insurers", "kind=added"))
    for _ in range(2):
        assert changes.write_change(spark, root, {"insurers": Change(frame(spark, "insurers", "7,Whole"))}, number=1) == 1
    assert rows(load_tables(spark, root).insurers.where("id = 7")) == [(7, "Whole")] and changes.last_change(spark, root) == 1


def test_appending_keeps_pushdown_and_needs_no_join(spark, scratch):
    root = changes.start_changes(spark, os.path.join(scratch, "changed"), stored(spark, os.path.join(scratch, "base")))
    changes.write_change(spark, root, {"service_status": Change(frame(spark, "service_status", "9,7,rejected,late"))})
    found = load_tables(spark, root).service_status.where("status = 'rejected'")
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert found.count() == 5 and "Join" not in plan and plan.count("EqualTo(status,rejected)") == 2


def test_service_feed_output_holds_old_and_new_rows(spark):
    data = os.path.join(data_root(), "odd")
    inserted = jobs.apply_service_feed(spark, data)
    old, new = load_tables(spark, data), load_tables(spark, last_run(spark, "apply_service_feed"))
    added = inserted.count()
    assert added > 0 and new.medical_services.count() == old.medical_services.count() + added
    assert new.service_status.count() == old.service_status.count() + added
    assert rows(new.medical_services.join(inserted.select("id"), "id")) == rows(inserted.select(*SCHEMAS["medical_services"].names))


def test_seeded_rows_are_appended(spark, scratch):
    base = stored(spark, os.path.join(scratch, "base"))
    services = spark.createDataFrame([(7,), (2,)], "medical_service_id bigint")
    assert rows(jobs.seed_pending_status(spark, base, services, ["medical_service_id"])) == [(10, 7, "pending", None), (9, 2, "pending", None)]
    assert load_tables(spark, last_run(spark, "seed_pending_status")).service_status.count() == 10


def test_merging_a_feed_again_changes_nothing(spark, scratch):
    # Claim 20 is new and approved, and one of its services has a status row already.
    base = stored(spark, os.path.join(scratch, "base"), medical_services="1,1,lab,40.00\n2,20,lab,40.00",
                  service_status="1,1,pending,\n2,2,pending,")
    day = dt.date(2024, 8, 1)
    feed = [(1, "upsert", 20, 1, 1, 1, day, day, "approved", Decimal(5), T0), (2, "upsert", 1, 1, 1, 1, day, day, "approved", Decimal(6), T0),
            (3, "delete", 2, *[None] * 7, T0)]
    spark.createDataFrame(feed, FEED_SCHEMAS["claim_updates"]).write.parquet(table_path(base, "claim_updates"))
    first = rows(jobs.merge_claim_updates(spark, base))
    once = last_run(spark, "merge_claim_updates")
    assert rows(load_tables(spark, once).service_status) == [(2, 2, "pending", None)]
    assert rows(jobs.merge_claim_updates(spark, once)) == first
    assert rows(load_tables(spark, last_run(spark, "merge_claim_updates")).service_status) == [(2, 2, "pending", None)]


def test_merging_in_parts_of_any_order_equals_merging_at_once(spark, scratch):
    from claimwise.sources.tables import load_feed

    data = os.path.join(data_root(), "odd")
    start, feed = load_tables(spark, data), load_feed(spark, data, "claim_updates")
    root = changes.start_changes(spark, os.path.join(scratch, "changed"), data)
    for part in (2, 0, 1, 0):
        t = load_tables(spark, root)
        merged = changes.record(spark, root, "merged_updates", MERGED_UPDATES)
        updates = feed.where(F.col("feed_id") % 3 == part)
        changes.write_change(spark, root, lifecycle.claim_update_changes(t, updates, merged, start))
    want, got = lifecycle.merge_claim_updates(start, feed), load_tables(spark, root)
    assert_same_rows(got.claims.collect(), want.claims.collect())
    assert_same_rows(got.service_status.collect(), want.service_status.collect())
