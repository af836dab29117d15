"""Views and reports agree with their reference SQL on clean and odd data."""

from __future__ import annotations

import pytest

from claimwise import load_tables
from claimwise.operators import audits, estimates, reports, scorecards, views
from claimwise.operators.sqlfiles import reference_sql
from tests.compare import compare_with_sql

CASES = {
    "out_of_pocket_corrected": views.out_of_pocket_corrected,
    "per_service": views.per_service,
    "patient_claims_summary_corrected": views.patient_claims_summary_corrected,
    "repeatedly_rejected_patients": reports.repeatedly_rejected_patients,
    "top_insurer": reports.top_insurer,
    "monthly_revenue_corrected": reports.monthly_revenue_corrected,
    "claims_per_month": reports.claims_per_month,
    "rejected_services": reports.rejected_services,
    "service_type_rejection_rate": reports.service_type_rejection_rate,
    "delay_by_coverage": reports.delay_by_coverage,
    "delay_by_payment_coverage": reports.delay_by_payment_coverage,
    "insurer_response_time": reports.insurer_response_time,
    "frequent_claimants": reports.frequent_claimants,
    "claim_status_counts": reports.claim_status_counts,
    "current_service_status": reports.current_service_status,
    "finished_claims_latest": reports.finished_claims_latest,
    "top_demographic_patients": reports.top_demographic_patients,
    "hospital_claim_volume": reports.hospital_claim_volume,
    "premium_loss_ratio": reports.premium_loss_ratio,
    "insurer_rejection_trend": reports.insurer_rejection_trend,
    "costliest_services": reports.costliest_services,
    "audit_not_null": audits.audit_not_null,
    "audit_domains": audits.audit_domains,
    "audit_primary_keys": audits.audit_primary_keys,
    "audit_unique_names": audits.audit_unique_names,
    "audit_foreign_keys": audits.audit_foreign_keys,
    "audit_summary": audits.audit_summary,
    "claim_ledger": scorecards.claim_ledger,
    "insurer_scorecard": scorecards.insurer_scorecard,
    "hospital_scorecard": scorecards.hospital_scorecard,
    "premium_tracking": scorecards.premium_tracking,
    "open_claims_aging": scorecards.open_claims_aging,
    "payment_overruns": scorecards.payment_overruns,
    "premium_arrears": scorecards.premium_arrears,
    "response_days_quantiles": estimates.response_days_quantiles,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_dir, name):
    tables = load_tables(spark, data_dir)
    compare_with_sql(CASES[name](tables), data_dir, reference_sql(name))


def test_approx_distinct_claimants_within_five_percent(spark, data_dir):
    from tests.compare import duckdb_over

    got = {r.insurer_id: (r.num_claims, r.approx_patients)
           for r in estimates.approx_distinct_claimants(load_tables(spark, data_dir)).collect()}
    exact = duckdb_over(data_dir).execute(
        "SELECT insurer_id, COUNT(*), COUNT(DISTINCT patient_id) FROM claims "
        "WHERE insurer_id IS NOT NULL GROUP BY insurer_id").fetchall()
    assert len(got) == len(exact)
    for insurer_id, n, distinct in exact:
        num_claims, approx = got[insurer_id]
        assert num_claims == n
        assert abs(approx - distinct) <= 0.05 * distinct
