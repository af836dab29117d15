"""Typed scans, snapshot round trips, SQL registration and plan shapes."""

from __future__ import annotations

import os
import re

import pytest
from pyspark.sql import functions as F

from claimwise import load_tables
from claimwise.plans import jobs
from claimwise.plans.catalog import register_views
from claimwise.schema import SCHEMAS, TABLE_NAMES
from claimwise.sources import snapshot
from claimwise.sources.snapshot import write_once, write_snapshot
from claimwise.sources.tables import SchemaMismatch, table_path
from tests.conftest import data_root

READ_ONLY = [
    "out_of_pocket", "out_of_pocket_corrected", "partially_covered", "per_service",
    "patient_claims_summary", "patient_claims_summary_corrected", "repeatedly_rejected_patients",
    "top_out_of_pocket", "top_insurer", "monthly_revenue", "monthly_revenue_corrected",
    "claims_per_month", "rejected_services", "top_rejection_reasons", "most_rejected_service_types",
    "service_type_rejection_rate", "delay_by_coverage", "delay_by_payment_coverage",
    "insurer_response_time", "frequent_claimants", "claim_status_counts", "finished_claims",
    "finished_claims_latest", "current_service_status", "patient_demographics", "top_demographic",
    "top_demographic_patients", "hospital_claim_volume", "premium_loss_ratio", "insurer_month_trend",
    "insurer_rejection_trend", "costliest_services", "fastest_slowest_hospitals", "claim_ledger",
    "insurer_scorecard", "hospital_scorecard", "premium_tracking", "open_claims_aging",
    "payment_overruns", "premium_arrears", "approx_distinct_claimants",
    "response_days_quantiles", "audit_not_null", "audit_domains", "audit_primary_keys",
    "audit_unique_names", "audit_foreign_keys", "replay_status_history",
]
FORBIDDEN = re.compile(r"CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython|ArrowEvalPython")


@pytest.mark.parametrize("name", READ_ONLY)
def test_plan_has_no_cartesian_product_or_python(spark, name):
    path = os.path.join(data_root(), "sf0.001")
    plan = getattr(jobs, name)(spark, path)._jdf.queryExecution().executedPlan().toString()
    assert not FORBIDDEN.search(plan), plan


def test_status_filter_reaches_the_parquet_scan(spark):
    t = load_tables(spark, os.path.join(data_root(), "sf0.001"))
    from claimwise.operators import reports

    plan = reports.rejected_services(t)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,rejected)" in plan


def test_mistyped_or_missing_column_is_refused(spark, scratch):
    claims = load_tables(spark, os.path.join(data_root(), "sf0.001")).claims
    claims.withColumn("total", F.col("total").cast("double")).write.parquet(table_path(scratch, "claims"))
    with pytest.raises(SchemaMismatch):
        load_tables(spark, scratch).claims
    claims.drop("responded").write.parquet(table_path(scratch, "payments"))
    with pytest.raises(SchemaMismatch):
        load_tables(spark, scratch).payments


def test_every_part_file_is_checked_on_every_load(spark, scratch):
    payments = load_tables(spark, os.path.join(data_root(), "sf0.001")).payments
    path = table_path(os.path.join(scratch, "a folder"), "payments")
    payments.coalesce(1).write.parquet(path)
    payments.coalesce(1).write.mode("append").parquet(path)
    assert load_tables(spark, os.path.dirname(path)).payments.count() == 2 * payments.count()
    payments.drop("covered_amount").coalesce(1).write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatch, match="covered_amount"):
        load_tables(spark, os.path.dirname(path)).payments


def test_opening_a_table_takes_as_many_jobs_for_many_files_as_for_one(spark, scratch):
    payments = load_tables(spark, os.path.join(data_root(), "sf0.001")).payments
    jobs_of = {}
    for files in (2, 40):
        root = os.path.join(scratch, str(files))
        payments.repartition(files).write.parquet(table_path(root, "payments"))
        spark.sparkContext.setJobGroup(f"open-{files}", "")
        load_tables(spark, root).payments
        jobs_of[files] = len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"open-{files}"))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    # Spark itself lists more than 32 files with a job of its own at the most.
    assert 0 < jobs_of[40] <= jobs_of[2] + 2


def test_write_stopped_before_its_end_leaves_no_rows_behind(spark, scratch, monkeypatch):
    rows, path, located = spark.range(10), os.path.join(scratch, "result"), snapshot._located

    def stop(*_):
        raise KeyboardInterrupt

    # Stopped when all files are written but the result does not have its name yet.
    with monkeypatch.context() as patched:
        patched.setattr(snapshot, "_located", lambda session, p: stop() if "_attempt-" in p else located(session, p))
        with pytest.raises(KeyboardInterrupt):
            write_once(rows, path)
    assert spark.read.schema("id long").parquet(scratch).count() == 0
    assert write_once(rows, path) and spark.read.parquet(path).count() == 10
    # Stopped after that: the result is complete, and a rerun leaves it alone.
    assert not write_once(rows, path) and spark.read.parquet(path).count() == 10


def test_snapshot_round_trip_keeps_rows_and_types(spark, scratch):
    t = load_tables(spark, os.path.join(data_root(), "odd"))
    back = write_snapshot(t, os.path.join(scratch, "snap"))
    for name in TABLE_NAMES:
        a, b = t.table(name), back.table(name)
        assert [(f.name, f.dataType) for f in b.schema] == [(f.name, f.dataType) for f in SCHEMAS[name]]
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_registered_views_answer_sql(spark):
    t = load_tables(spark, os.path.join(data_root(), "sf0.001"))
    names = {(r.name, r.kind) for r in register_views(spark, t).collect()}
    assert len(names) == 12 and ("per_service", "view") in names
    assert spark.sql("SELECT * FROM out_of_pocket").count() == t.claims.sparkSession.table(
        "out_of_pocket").count()
    from claimwise.operators import views

    assert spark.sql("SELECT * FROM partially_covered").exceptAll(views.partially_covered(t)).count() == 0
