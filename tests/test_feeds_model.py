"""All feeds together, and lists of changes, against a model that applies one row at a time."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from claimwise import load_tables
from claimwise.operators.feeds import apply_all_feeds
from claimwise.operators.rules import Insert, Update, apply_changes
from claimwise.schema import FEED_SCHEMAS, SCHEMAS
from claimwise.sources.changes import after
from claimwise.sources.snapshot import write_tables
from tests.fixture import golden_tables

T0 = dt.datetime(2025, 7, 1)
CLAIMS = 150
DAY = dt.date(2025, 1, 1)


class Model:
    """The tables as plain rows, changed by single inserts, updates and deletes."""

    def __init__(self, claims, services, statuses):
        self.claims, self.services, self.statuses = dict(claims), dict(services), list(statuses)
        self.given = dict(services)
        self.approvals, self.deleted, self.touched = {}, {}, set()
        self.next_service, self.next_status = max(services) + 1, max(s[0] for s in statuses) + 1

    def purge(self, claim):
        kept = [s for s in self.statuses if self.services.get(s[1]) != claim]
        self.deleted[claim] = self.deleted.get(claim, 0) + len(self.statuses) - len(kept)
        self.statuses = kept

    def add_status(self, service, status):
        self.statuses.append((self.next_status, service, status))
        self.next_status += 1

    def service(self, row):
        self.services[self.next_service] = row[1]
        self.add_status(self.next_service, "pending")
        self.next_service += 1
        self.touched.add(row[1])

    def status(self, row):
        self.add_status(row[1], row[2])
        claim = self.given.get(row[1])
        self.touched.add(claim)
        if claim in self.claims and all(s[2] == "finished" for s in self.statuses if self.services.get(s[1]) == claim):
            self.claims[claim] = "approved"
            self.approvals[claim] = self.approvals.get(claim, 0) + 1
            self.purge(claim)

    def update(self, row):
        claim = row[2]
        self.touched.add(claim)
        existed = self.claims.pop(claim, "none") != "none"
        if row[1] == "upsert":
            self.claims[claim] = row[8]
            if existed and row[8] == "approved":
                self.purge(claim)


def random_rows(rng: random.Random):
    """Made-up tables and feeds in which many claims go through several states."""
    claims = {c: rng.choice([None, "rejected", "approved"]) for c in range(1, CLAIMS) if rng.random() < 0.8}
    services = {s: rng.choice([None, *range(1, CLAIMS)]) for s in range(1, 3 * CLAIMS)}
    statuses = [(i, rng.choice([None, 9999, *services]), rng.choice(["finished"] * 6 + ["pending", "Finished", None])) for i in range(1, 2 * CLAIMS)]
    at = lambda: T0 + dt.timedelta(seconds=rng.randint(0, 300))
    service_feed = [(i, rng.choice([None, *range(1, CLAIMS + 9)]), rng.choice(["lab"] * 9 + [None]), rng.choice([Decimal(1)] * 9 + [None]), T0, at())
                    for i in range(60)]
    status_feed = [(i, rng.choice([None, 9999, *services]), rng.choice(["finished"] * 12 + ["pending", "done", None]), None, T0, at()) for i in range(1500)]
    updates = [(i, op, rng.randint(1, CLAIMS + 9), 1, 1, 1, rng.choice([DAY] * 12 + [None]), None, rng.choice([None, "rejected", "approved", "approved", "Approved"]),
                rng.choice([Decimal(i)] * 12 + [None]), at()) for i in range(400) for op in [rng.choice(["upsert", "upsert", "delete"])]]
    return claims, services, statuses, service_feed, status_feed, updates


@pytest.mark.parametrize("seed", [1, 2])
def test_all_feeds_equal_one_row_at_a_time(spark, seed):
    rng = random.Random(seed)
    claims, services, statuses, service_feed, status_feed, updates = random_rows(rng)
    t = golden_tables(spark)
    t = t.with_table("claims", spark.createDataFrame([(c, 1, 1, 1, DAY, None, s, Decimal(1)) for c, s in claims.items()], SCHEMAS["claims"]))
    t = t.with_table("medical_services", spark.createDataFrame([(s, c, "lab", Decimal(1)) for s, c in services.items()], SCHEMAS["medical_services"]))
    # Exact repeats count once.
    t = t.with_table("service_status", spark.createDataFrame([(*s, None) for s in statuses + statuses[:20]], SCHEMAS["service_status"]))
    frames = [spark.createDataFrame(rows + rows[:15], FEED_SCHEMAS[name]).repartition(3) for name, rows in
              (("service_feed", service_feed), ("status_feed", status_feed), ("claim_updates", updates))]
    out = apply_all_feeds(t, *frames)

    model = Model(claims, services, statuses)
    listed = (None, "rejected", "approved", "partially approved")
    events = [(r[5], 0, r[0], r, model.service) for r in service_feed if r[2] and r[3]]
    events += [(r[5], 1, r[0], r, model.status) for r in status_feed if r[2] in ("finished", "pending", "progress", "rejected")]
    events += [(r[10], 2, r[0], r, model.update) for r in updates if r[1] == "delete" or (None not in (r[6], r[9]) and r[8] in listed)]
    for *_, row, apply in sorted(events, key=lambda e: e[:3]):
        apply(row)

    left = Counter(model.services.get(service) for _, service, _ in model.statuses)
    want = sorted((c, model.approvals.get(c, 0), model.deleted.get(c, 0), left[c], c in model.claims) for c in model.touched if c is not None)
    assert sorted(map(tuple, out.claims.collect())) == want
    assert sum(r[1] for r in want) > 50 and sum(r[2] for r in want) > 100
    result = after(t, out.changes)
    assert sorted((r.id, r.medical_service_id or 0, r.status or "") for r in result.service_status.distinct().collect()) == sorted(
        (i, s or 0, status or "") for i, s, status in model.statuses)
    assert {r.id: r.overall_status for r in result.claims.collect()} == model.claims and result.claims.count() == len(model.claims)
    assert {r.id: r.claim_id for r in result.medical_services.collect()} == model.services
    assert [out.refused[name].count() for name in ("service_feed", "status_feed", "claim_updates")] == [
        60 - sum(e[1] == 0 for e in events), 1500 - sum(e[1] == 1 for e in events), 400 - sum(e[1] == 2 for e in events)]


def test_list_of_changes_fires_the_rules(spark, scratch):
    base, root = os.path.join(scratch, "base"), os.path.join(scratch, "changed")
    write_tables(golden_tables(spark), base)
    one = lambda ddl, *row: lambda t: spark.createDataFrame([row], ddl)
    hill = Insert("hospitals", one("hospital_name string", "Hill"), ["hospital_name"])
    finished = Insert("service_status", lambda t: t.medical_services.select(F.col("id").alias("medical_service_id"), F.lit("finished").alias("status")).distinct(),
                      ["medical_service_id"])
    report = apply_changes(spark, base, root, [
        hill, hill,
        Update("patients", F.lit(True), {"gender": "X"}),
        Insert("medical_services", one("service_type string, claim_id bigint, price int", "lab", 8, 5), ["claim_id"]),
        Update("claims", F.col("id").isin(2, 4), {"overall_status": "approved"}),
        Update("claims", F.col("id") == 1, {"total": F.col("total") + 1}),
        finished,
        Update("hospitals", F.col("id") == 1, {"hospital_name": "South"}),
    ])
    # Claims 1, 7 and 8 are approved at first.  Rows of claims 2 and 4 go with change 5, that
    # of claim 1 with 6.  Then claims 1, 2 and 4 have no rows, and each finished row approves
    # again and goes; claims 3, 6 and 8 have unfinished rows and keep theirs.
    assert [r[:5] for r in report] == [
        (1, True, 1, 8, 3), (2, False, 0, 8, 3), (3, False, 0, 8, 3), (4, True, 1, 9, 3), (5, True, 2, 4 + 1, 5), (6, True, 1, 4, 5),
        (7, True, 8, 7, 5), (8, False, 0, 7, 5)]
    assert "unique" in report[1][5] and "allowed" in report[2][5] and report[0][5] is None
    t = load_tables(spark, root)
    assert sorted(r.medical_service_id for r in t.service_status.collect()) == [5, 5, 5, 7, 7, 8, 8]
    assert t.hospitals.count() == 5 and t.claims.where("id = 1").first()["total"] == Decimal(101)
