"""De-identified claims, mended codes, repeated billings and forecasts on small made-up rows."""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from claimwise.operators import audits, codes, history, payments, privacy
from claimwise.schema import FEED_SCHEMAS, SCHEMAS
from claimwise.sources.changes import after
from tests.fixture import frame, golden_tables


def test_claims_show_only_what_enough_patients_share(spark):
    people = ["1,A,A,F,34,Peru", "2,B,B,F,39,Peru", "3,C,C,F,31,Peru", "3,C,C,F,38,Peru", "4,D,D,M,95,Peru", "5,E,E,M,150,Peru",
              "6,F,F,F,35,Peru", "6,F,F,F,45,Peru", "7,G,G,,,Chad", "8,H,H,,,Chad", "9,I,I,F,33,Peru", "10,J,J,M,-1,Peru"]
    claims = [f"{i},{p},1,2,2024-08-{i:02},,approved,9.00" for i, p in enumerate([1, 2, 3, 3, 4, 5, 6, 7, 8, 10, 99, ""], 1)]
    t = golden_tables(spark, patients="\n".join(people), claims="\n".join(claims))
    got = {r.patient_key: r for r in privacy.deidentify_claims(t, b"key", k=2).collect()}
    key = lambda i: hmac.new(b"key", str(i).encode(), hashlib.sha256).hexdigest()
    shown = {i: tuple(got[key(i)])[1:4] for i in (1, 2, 3, 4, 5, 6, 7, 8, 10, 99)}
    none = (None, None, None)
    assert shown == {1: ("F", 30, "Peru"), 2: ("F", 30, "Peru"), 3: ("F", 30, "Peru"), 4: ("M", 90, "Peru"), 5: ("M", 90, "Peru"),
                     6: none, 7: (None, None, "Chad"), 8: (None, None, "Chad"), 10: none, 99: none}
    assert got[None].gender is None and got[key(1)].submit_month == dt.date(2024, 8, 1)
    strict = privacy.deidentify_claims(t, b"key", k=4)
    assert strict.count() == 12 and strict.where("country IS NOT NULL").count() == 0
    with pytest.raises(ValueError):
        privacy.deidentify_claims(t, b"")


def test_mended_codes_need_no_second_mending(spark):
    statuses = "1,1,Finished,\n2,1, done,\n3,1,pending ,\n4,1,finished,\n5,1,,\n5,1,,\n6,1,Finished,"
    t = golden_tables(spark, service_status=statuses, claims="1,1,1,1,2024-08-01,,Partially_Approved,1.00\n2,1,1,1,2024-08-01,,partially  approved,1.00")
    changes, report = codes.standardize_codes(t)
    assert sorted(map(tuple, report.collect())) == [
        ("claims", "overall_status", "Partially_Approved", "partially approved", 1), ("claims", "overall_status", "partially  approved", None, 1),
        ("service_status", "status", " done", None, 1), ("service_status", "status", "Finished", "finished", 2),
        ("service_status", "status", "pending ", "pending", 1)]
    mended = after(t, changes)
    assert sorted((r.id, r.status or "") for r in mended.service_status.collect()) == [
        (1, "finished"), (2, " done"), (3, "pending"), (4, "finished"), (5, ""), (5, ""), (6, "finished")]
    again = codes.standardize_codes(mended)[1]
    assert again.where("new_value IS NOT NULL").count() == 0
    assert {r.value for r in audits.audit_domains(mended).collect()} == {r.old_value for r in again.collect()}


def test_a_billing_is_compared_with_the_one_just_before(spark):
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=d) for d in (0, 30, 30, 61, 91, 92, 300)]
    t = golden_tables(spark).with_table("claims", spark.createDataFrame(
        [(i, 1, 1, 1, day, None, None, Decimal(1)) for i, day in enumerate(days, 1)] * 2, SCHEMAS["claims"]))
    t = t.with_table("medical_services", spark.createDataFrame(
        [(i, i, "lab", Decimal(5)) for i in range(1, 8)] + [(9, 1, "lab", Decimal(5)), (10, 2, "lab", Decimal(6))], SCHEMAS["medical_services"]))
    found = sorted(tuple(r)[3:] for r in payments.repeated_billings(t).collect())
    assert found == [(2, 1, 30), (3, 2, 0), (5, 4, 30), (6, 5, 1)]
    assert sorted(tuple(r)[3:] for r in payments.repeated_billings(t, days=0).collect()) == [(3, 2, 0)]


def test_forecast_of_a_triangle_worked_out_by_hand(spark):
    # Quarter 1 has 100 at first, 150 a quarter later and 165 after two; quarter 2 has
    # 200, then 300; quarter 3 has 80.  Growth is (150 + 300) / (100 + 200) = 1.5, then 1.1.
    t = golden_tables(spark, claims="1,1,1,1,2024-01-10,,,1.00\n2,1,1,1,2024-04-10,,,1.00\n3,1,1,1,2024-07-10,,,1.00",
                      payments="1,1,100.00\n2,1,50.00\n3,1,15.00\n4,2,200.00\n5,2,100.00\n6,3,80.00\n7,3,44.00\n8,3,9.00\n9,77,9.00")
    dates = frame(spark, "payment_dates", "1,2024-01-01\n2,2024-05-01\n3,2024-08-01\n4,2024-05-01\n5,2024-09-01\n6,2024-09-01\n7,2024-12-01\n8,\n9,2024-05-01\n1,2024-01-01")
    got = sorted(tuple(r) for r in payments.forecast_claim_payments(t, dates, dt.date(2024, 9, 30)).collect())
    assert [(r[0].month, float(r[1]), round(r[2], 6), float(r[3])) for r in got] == [(1, 165, 165, 0), (4, 300, 330, 0), (7, 80, 132, 44)]


def test_history_periods_follow_each_other(spark):
    at = lambda day: dt.datetime(2025, 7, day)
    rows = [(1, "upsert", 1, "approved", 1), (2, "upsert", 1, "rejected", 2), (3, "upsert", 1, "rejected", 3), (4, "delete", 1, None, 4),
            (5, "upsert", 1, "rejected", 5), (6, "upsert", 9, None, 1), (7, "upsert", 9, "approved", 1), (8, "delete", 3, None, 2)]
    feed = spark.createDataFrame([(i, op, claim, *[None] * 5, status, None, at(day)) for i, op, claim, status, day in rows + rows[:2]],
                                 FEED_SCHEMAS["claim_updates"])
    periods = history.claim_status_history(golden_tables(spark), feed).where(F.col("claim_id").isin(1, 3, 9)).collect()
    assert sorted(map(tuple, periods), key=str) == sorted([
        (1, "approved", None, at(2)), (1, "rejected", at(2), at(4)), (1, "rejected", at(5), None), (3, "rejected", None, at(2)),
        (9, "approved", at(1), None)], key=str)
