"""Laws the jobs promise: idempotence, totals, and independence from partitioning."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from claimwise import load_tables
from claimwise.operators import ingest, lifecycle, reports, views
from claimwise.sources.tables import load_feed
from tests.compare import assert_same_rows
from tests.conftest import data_root


def odd(spark):
    return load_tables(spark, os.path.join(data_root(), "odd"))


def test_results_ignore_shuffle_partitions(spark):
    t = odd(spark)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append([views.patient_claims_summary(t).collect(),
                            reports.top_rejection_reasons(t).collect(),
                            lifecycle.replay_status_history(t).collect()])
        for a, b in zip(*results):
            assert_same_rows(a, b)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_corrected_monthly_revenue_sums_to_all_claim_totals(spark):
    t = odd(spark)
    by_month = reports.monthly_revenue_corrected(t).agg(F.sum("total_revenue")).first()[0]
    assert by_month == t.claims.agg(F.sum("total")).first()[0]


def test_dedupe_is_idempotent_and_never_grows(spark):
    t = odd(spark)
    once = ingest.dedupe(t)
    twice = ingest.dedupe(once)
    for name, df in t.items():
        assert once.table(name).count() <= df.count()
        assert twice.table(name).count() == once.table(name).count()


def test_kept_plus_quarantined_equals_distinct_rows(spark):
    t = odd(spark)
    for name, (kept, quarantined) in ingest.split_by_rules(t).items():
        assert kept.count() + quarantined.count() == t.table(name).distinct().count()


def test_merging_the_same_feed_twice_changes_nothing(spark):
    path = os.path.join(data_root(), "odd")
    t = load_tables(spark, path)
    feed = load_feed(spark, path, "claim_updates")
    once = lifecycle.merge_claim_updates(t, feed)
    twice = lifecycle.merge_claim_updates(once, feed)
    assert_same_rows(once.claims.collect(), twice.claims.collect())
    assert_same_rows(once.service_status.collect(), twice.service_status.collect())


def test_corrected_approval_rate_stays_between_0_and_100(spark):
    rates = [r.approval_rate for r in views.patient_claims_summary_corrected(odd(spark)).collect()]
    assert rates and all(0 <= r <= 100 for r in rates)


def test_corrected_flag_gives_the_corrected_reading(spark):
    t = odd(spark)
    pairs = [(views.out_of_pocket, views.out_of_pocket_corrected),
             (views.patient_claims_summary, views.patient_claims_summary_corrected),
             (reports.monthly_revenue, reports.monthly_revenue_corrected),
             (reports.most_rejected_service_types, reports.service_type_rejection_rate),
             (reports.delay_by_coverage, reports.delay_by_payment_coverage),
             (reports.top_demographic, reports.top_demographic_patients),
             (reports.insurer_month_trend, reports.insurer_rejection_trend),
             (reports.finished_claims, reports.finished_claims_latest)]
    for quirky, corrected in pairs:
        assert_same_rows(quirky(t, corrected=True).collect(), corrected(t).collect())
