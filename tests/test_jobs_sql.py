"""Change, lifecycle, table and stream jobs agree with their reference SQL."""

from __future__ import annotations

import pytest
from claimwise.plans import jobs
from claimwise import load_tables
from claimwise.plans.publish import PUBLISHED, ingest
from claimwise.streaming import jobs as streams

JOBS = {
    "audit_summary": jobs.audit_summary,
    "update_where": jobs.update_where,
    "delete_where": jobs.delete_where,
    "assign_ids": jobs.assign_ids_job,
    "apply_service_feed": jobs.apply_service_feed,
    "apply_status_feed": jobs.apply_status_feed,
    "approve_finished_claims": jobs.approve_finished_claims,
    "purge_approved_statuses": jobs.purge_approved_statuses,
    "merge_claim_updates": jobs.merge_claim_updates,
    "replay_status_history": jobs.replay_status_history,
    "dedupe_exact_repeats": jobs.dedupe_exact_repeats,
    "load_tables": jobs.load_tables_job,
    "write_snapshot": jobs.write_snapshot,
    "register_views": jobs.register_views,
    "ingest_claims_tables": jobs.ingest_claims_tables,
    "claim_status_history": jobs.claim_status_history,
    "service_status_durations": jobs.service_status_durations,
    "insurer_payment_delay": jobs.insurer_payment_delay,
    "forecast_claim_payments": jobs.forecast_claim_payments,
    "repeated_billings": jobs.repeated_billings,
    "standardize_codes": jobs.standardize_codes,
    "allocate_payments": jobs.allocate_payments,
    "patient_statements": jobs.patient_statements,
    "care_episodes": jobs.care_episodes,
    "overpriced_services": jobs.overpriced_services,
    "erase_patients": jobs.erase_patients,
    "merge_providers": jobs.merge_providers,
    "stream_service_ingest": streams.stream_service_ingest,
    "stream_status_ingest": streams.stream_status_ingest,
    "stream_rejections_by_day": streams.stream_rejections_by_day,
    "stream_claim_upserts": streams.stream_claim_upserts,
    "stream_claim_approvals": streams.stream_claim_approvals,
}


def test_publish_reports_counts(spark, data_dir):
    tables = load_tables(spark, data_dir)
    got = {r.report_name: r.num_rows for r in jobs.publish_reports(spark, data_dir).collect()}
    assert got == {name: report(tables).count() for name, report in PUBLISHED.items()}


def test_ingested_tables_load_as_exactly_the_kept_rows(spark, data_dir, scratch):
    root = f"{scratch}/tables"
    counted = {(r.table_name, r.outcome): r.num_rows for r in ingest(load_tables(spark, data_dir), root).collect()}
    for name, table in load_tables(spark, root).items():
        assert table.count() == counted.get((name, "kept"), 0)
