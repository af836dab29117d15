"""Changes, lifecycle chains and planted violations on the hand-made database."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from claimwise.operators import audits, changes, lifecycle, reports
from claimwise.schema import FEED_SCHEMAS
from tests.fixture import golden_tables

T0 = dt.datetime(2025, 7, 1, 12, 0, 0)


def status_feed(spark, rows):
    """Status events for the tests: (medical_service_id, status) in arrival order."""
    data = [(i + 1, sid, status, None, T0 + dt.timedelta(minutes=i), T0 + dt.timedelta(minutes=i))
            for i, (sid, status) in enumerate(rows)]
    return spark.createDataFrame(data, FEED_SCHEMAS["status_feed"])


def statuses(t):
    return sorted(tuple(r) for r in t.service_status.collect())


def claim(t, claim_id):
    return t.claims.where(F.col("id") == claim_id).collect()[0]


def test_a_new_service_gets_next_ids_and_a_pending_row(spark):
    t = golden_tables(spark)
    feed = spark.createDataFrame([(1, 5, "lab", Decimal("10.00"), T0, T0)], FEED_SCHEMAS["service_feed"])
    out = lifecycle.apply_service_feed(t, feed)
    assert [tuple(r) for r in out.inserted.collect()] == [(8, 1, 5, "lab", Decimal("10.00"), 9)]
    assert (9, 8, "pending", None) in statuses(out.tables)


def test_b_finished_insert_is_blocked_by_the_old_pending_row(spark):
    t = golden_tables(spark)
    out = lifecycle.apply_status_feed(t, status_feed(spark, [(7, "finished")]))
    assert out.approved.count() == 0
    assert claim(out.tables, 6)["overall_status"] is None


def test_c_update_fires_nothing_but_shows_in_finished_claims(spark):
    t = changes.mark_service_finished(golden_tables(spark), 7)
    assert claim(t, 6)["overall_status"] is None
    assert (1, 6) in [tuple(r) for r in reports.finished_claims(t).collect()]


def test_d_then_a_finished_insert_approves_and_purges(spark):
    t = changes.mark_service_finished(golden_tables(spark), 7)
    out = lifecycle.apply_status_feed(t, status_feed(spark, [(7, "finished")]))
    assert [tuple(r) for r in out.approved.collect()] == [(6, 1, 2)]
    row = claim(out.tables, 6)
    assert row["overall_status"] == "approved" and row["responded"] is None
    assert all(r[1] != 7 for r in statuses(out.tables))


def test_e_finished_then_pending_keeps_only_the_pending_row(spark):
    t = changes.mark_service_finished(golden_tables(spark), 7)
    out = lifecycle.apply_status_feed(t, status_feed(spark, [(7, "finished"), (7, "pending")]))
    assert claim(out.tables, 6)["overall_status"] == "approved"
    assert [r for r in statuses(out.tables) if r[1] == 7] == [(10, 7, "pending", None)]


def test_f_pending_then_finished_changes_nothing(spark):
    t = changes.mark_service_finished(golden_tables(spark), 7)
    out = lifecycle.apply_status_feed(t, status_feed(spark, [(7, "pending"), (7, "finished")]))
    assert out.approved.count() == 0
    assert len([r for r in statuses(out.tables) if r[1] == 7]) == 3


def test_g_updating_an_approved_claim_purges_its_statuses(spark):
    t = golden_tables(spark)
    updates = spark.createDataFrame(
        [(1, "upsert", 1, 1, 1, 1, dt.date(2024, 8, 1), dt.date(2024, 8, 11), "approved",
          Decimal("101.00"), T0)], FEED_SCHEMAS["claim_updates"])
    merged = lifecycle.merge_claim_updates(t, updates)
    assert claim(merged, 1)["total"] == Decimal("101.00")
    assert all(r[0] != 1 for r in statuses(merged))
    assert len(statuses(merged)) == 7


def test_h_deleting_by_prefix_leaves_dangling_claims_and_premiums(spark):
    t = changes.delete_patients_by_prefix(golden_tables(spark), "Ey")
    assert sorted(r.id for r in t.patients.collect()) == [3, 4]
    dangling = audits.audit_foreign_keys(t).groupBy("table_name").count()
    assert {r.table_name: r["count"] for r in dangling.collect()} == {"claims": 6, "premiums": 4}


def test_i_delete_keeps_rows_whose_condition_is_null(spark):
    t = changes.delete_where(golden_tables(spark), "premiums", F.col("amount") < 50)
    assert sorted(r.id for r in t.premiums.collect()) == [1, 2, 4, 5]


def test_j_planted_violations_are_found(spark):
    from tests.fixture import ROWS

    t = golden_tables(
        spark,
        patients=ROWS["patients"] + "\n5,,Doe,f,33,Chad",
        claims=ROWS["claims"] + "\n8,3,1,2,2024-01-10,2024-01-13,approved,31.00",
        hospitals=ROWS["hospitals"] + "\n5,North")
    assert [(r.table_name, r.column_name, r.row_id) for r in audits.audit_not_null(t).collect()] == [
        ("patients", "first_name", 5)]
    assert [(r.column_name, r.value) for r in audits.audit_domains(t).collect()] == [("gender", "f")]
    assert sorted((r.table_name, r.row_id) for r in audits.audit_primary_keys(t).collect()) == [
        ("claims", 8), ("claims", 8)]
    assert sorted(r.row_id for r in audits.audit_unique_names(t).collect()) == [1, 5]


def test_ascii_case_prefix_keeps_accents_and_spaces(spark):
    # Made-up names for the test.
    t = golden_tables(spark, patients="1,EYra,A,F,1,X\n2,éya,B,F,1,X\n3, Eyla,C,F,1,X\n4,eY,D,M,1,X\n5,,E,M,1,X")
    kept = sorted(r.id for r in changes.delete_patients_by_prefix(t, "Ey").patients.collect())
    assert kept == [2, 3, 5]


def test_refused_batch_leaves_patients_unchanged(spark):
    t = golden_tables(spark)
    batch = spark.createDataFrame([(1, "Ana", "Ruiz", 30, "X", "Peru")],
                                  "ordinal int, first_name string, last_name string, age int, gender string, country string")
    try:
        changes.insert_rows(t, "patients", batch, ["ordinal"])
        raise AssertionError("batch should be refused")
    except changes.BatchRefused:
        pass
    good = spark.createDataFrame([(2, "Ana", "Ruiz", 30, "F", "Peru"), (1, "Ben", "Ode", 40, "M", "Chad")],
                                 "ordinal int, first_name string, last_name string, age int, gender string, country string")
    after = changes.insert_rows(t, "patients", good, ["ordinal"]).patients
    assert sorted((r.id, r.first_name) for r in after.where(F.col("id") > 4).collect()) == [(5, "Ben"), (6, "Ana")]


def test_batch_missing_a_required_column_is_refused(spark):
    t = golden_tables(spark)
    batch = spark.createDataFrame([(1, "Ana", "Ruiz", 30, "F")],
                                  "ordinal int, first_name string, last_name string, age int, gender string")
    assert changes.batch_problems("patients", batch).count() == 1
    try:
        changes.insert_rows(t, "patients", batch, ["ordinal"])
        raise AssertionError("batch without country should be refused")
    except changes.BatchRefused:
        pass


def test_taken_hospital_names_are_refused(spark):
    t = golden_tables(spark, hospitals="1,North")
    for names in (["North"], ["South", "South"]):
        batch = spark.createDataFrame(list(enumerate(names)), "ordinal int, hospital_name string")
        with pytest.raises(changes.BatchRefused):
            changes.insert_rows(t, "hospitals", batch, ["ordinal"])
    batch = spark.createDataFrame([(1, "South"), (2, "north")], "ordinal int, hospital_name string")
    assert changes.insert_rows(t, "hospitals", batch, ["ordinal"]).hospitals.count() == 3


def test_updates_keep_allowed_values_and_required_columns(spark):
    t = golden_tables(spark, patients="1,Ana,A,F,1,X\n2,Ben,B,M,1,X")
    everyone, nobody = F.col("id") > 0, F.col("id") > 9
    for values in ({"gender": "X"}, {"gender": None}, {"gender": F.lower("gender")}, {"country": F.lit(None).cast("string")}):
        with pytest.raises(changes.BatchRefused):
            changes.update_where(t, "patients", everyone, values)
        assert changes.update_where(t, "patients", nobody, values).patients.count() == 2
    changed = changes.update_where(t, "patients", F.col("id") == 1, {"gender": "M", "age": F.col("age") + 1}).patients
    assert sorted((r.id, r.gender, r.age) for r in changed.collect()) == [(1, "M", 2), (2, "M", 1)]


def test_key_audit_keeps_every_copy_and_missing_id(spark):
    t = golden_tables(spark, patients="1,A,A,F,1,X\n1,B,B,M,1,X\n2,C,C,M,1,X\n,D,D,M,1,X\n,E,E,M,1,X")
    found = audits.audit_primary_keys(t).where("table_name = 'patients'").collect()
    assert sorted((r.row_id or 0, r.value) for r in found if r.value) == [(1, "1"), (1, "1")]
    assert sum(r.row_id is None for r in found) == 2
