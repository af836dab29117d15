"""Payments over services, statements, episodes, erased patients and merged providers on small made-up rows."""

from __future__ import annotations

import datetime as dt

from claimwise import load_tables
from claimwise.operators import accounts, upkeep
from claimwise.plans import jobs
from claimwise.schema import FEED_NAMES
from claimwise.sources.tables import load_feed
from tests.fixture import frame, golden_tables


def test_payments_settle_services_in_order_across_stretches(spark):
    far = 3 * accounts.STRETCH_IDS
    t = golden_tables(spark, medical_services=f"1,1,lab,40.00\n2,1,lab,\n{far},1,lab,50.00\n{far + 1},1,lab,30.00\n{2 * far},1,lab,5.00\n7,2,lab,-3.00\n8,2,lab,9.00\n9,,lab,1.00\n7,2,lab,-3.00",
                      payments="1,1,120.00\n2,1,-20.00\n2,1,-20.00\n3,2,-5.00\n4,2,")
    got = {r.service_id: (float(r.due), float(r.covered), float(r.open_amount)) for r in accounts.allocate_payments(t).collect()}
    assert got == {1: (40, 40, 0), 2: (0, 0, 0), far: (50, 50, 0), far + 1: (30, 10, 20), 2 * far: (5, 0, 5), 7: (0, 0, 0), 8: (9, 0, 9)}


def test_a_statement_runs_in_order_of_date(spark):
    t = golden_tables(spark, claims="1,1,1,1,2024-08-01,,approved,100.00\n2,1,1,2,2024-09-01,,approved,50.00\n3,1,1,2,2024-09-01,,approved,\n1,1,1,1,2024-08-01,,approved,100.00",
                      payments="1,1,60.00\n2,1,40.00\n3,2,50.00\n4,9,1.00")
    dates = frame(spark, "payment_dates", "1,2024-09-01\n3,2024-08-15")
    got = [(r.entry_no, r.kind, r.ref_id, float(r.balance)) for r in accounts.patient_statements(t, dates).orderBy("entry_no").collect()]
    assert got == [(1, "claim", 1, 100), (2, "payment", 3, 50), (3, "claim", 2, 100), (4, "payment", 1, 40), (5, "payment", 2, 0)]


def test_an_episode_may_be_longer_than_its_gaps(spark):
    days = ["2024-01-01", "2024-01-31", "2024-03-01", "2024-04-01", "2024-04-01"]
    t = golden_tables(spark, claims="\n".join(f"{i},1,1,{i % 2 + 1},{day},,approved,10.00" for i, day in enumerate(days)))
    got = sorted(tuple(r)[1:] for r in accounts.care_episodes(t).collect())
    assert [(a, b, n, h, float(s)) for a, b, n, h, s in got] == [
        (dt.date(2024, 1, 1), dt.date(2024, 3, 1), 3, 2, 30), (dt.date(2024, 4, 1), dt.date(2024, 4, 1), 2, 2, 20)]


def test_the_usual_price_is_the_lower_median(spark):
    t = golden_tables(spark, medical_services="1,1,lab,1.00\n2,1,lab,2.00\n3,1,lab,0.00\n4,1,lab,10.01\n5,1,lab,1.00\n6,1,,3.00\n7,1,,30.00\n8,1,,30.01\n9,1,,3.00")
    assert {(r.service_id, float(r.usual_price)) for r in accounts.overpriced_services(t).collect()} == {(4, 1), (8, 3)}


def test_nothing_refers_to_erased_patients(spark, data_dir):
    t = load_tables(spark, data_dir)
    before = dict(t.items()) | {name: load_feed(spark, data_dir, name) for name in FEED_NAMES}
    people = t.patients.orderBy("id").limit(5).select("id")
    left = upkeep.erase_patients(before, people)
    gone = [r.id for r in people.collect()]
    assert left["claims"].where(left["claims"]["patient_id"].isin(gone)).count() == 0
    again = upkeep.erase_patients(before | left, people)
    assert {name: rows.count() for name, rows in again.items()} == {name: rows.count() for name, rows in left.items()}
    assert jobs.erase_patients(spark, data_dir, people.where("id < 0")).where("rows_deleted > 0").count() == 0


def test_providers_merged_once_stay_merged(spark):
    t = golden_tables(spark, hospitals="1,North\n2, north\t\n3,Élan\n4,élan\n5,Elan", insurers="1,Acme\n2,ACME \n3,Cedar")
    updates = frame(spark, "claim_updates", "")
    changed, report = upkeep.merge_providers(t, updates)
    assert sorted(map(tuple, report.collect())) == [("hospitals", 2, 1, 3), ("hospitals", 4, 3, 0), ("insurers", 2, 1, 3)]
    claims = {r.id: (r.insurer_id, r.hospital_id) for r in changed["claims"].collect()}
    assert claims[4] == (1, 1) and claims[6] == (3, 3) and len(claims) == 8
    for name in ("claims", "hospitals", "insurers"):
        t = t.with_table(name, changed[name])
    assert upkeep.merge_providers(t, updates)[1].count() == 0
