"""One function per job, each ``(spark, path) -> DataFrame``.

``path`` is the folder holding the tables as ``<name>.parquet``.  Read-only
reports return a lazy DataFrame.  Jobs that change or publish data write into
a new run folder under the session's checkpoint location (never over their
input) and return the rows they wrote, read back from storage, which also
cuts the lineage of long change chains.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwise.operators import (accounts, audits, changes, codes, estimates, history, ingest, lifecycle, payments, privacy, reports,
                                 rules, scorecards, upkeep, views)
from claimwise.operators.ids import assign_ids
from claimwise.plans.parallel import run_all
from claimwise.schema import FEED_NAMES, MERGED_UPDATES, SCHEMAS
from claimwise.sources.changes import Change, added_rows, record, start_changes, write_change
from claimwise.sources.snapshot import row_counts, write_table, write_tables
from claimwise.sources.tables import Tables, load_feed, load_tables, table_path
from claimwise.sources.workspace import checkpoint_root, new_run_dir


def _t(spark: SparkSession, path: str) -> Tables:
    return load_tables(spark, path)


def _write(df: DataFrame, root: str, name: str, layout: str | None = None) -> DataFrame:
    target = table_path(root, name)
    write_table(df, target, layout)
    return df.sparkSession.read.parquet(target)


# ---------------------------------------------------------------- views

def out_of_pocket(spark: SparkSession, path: str) -> DataFrame:
    return views.out_of_pocket(_t(spark, path))


def out_of_pocket_corrected(spark: SparkSession, path: str) -> DataFrame:
    return views.out_of_pocket_corrected(_t(spark, path))


def partially_covered(spark: SparkSession, path: str) -> DataFrame:
    return views.partially_covered(_t(spark, path))


def per_service(spark: SparkSession, path: str) -> DataFrame:
    return views.per_service(_t(spark, path))


def patient_claims_summary(spark: SparkSession, path: str) -> DataFrame:
    return views.patient_claims_summary(_t(spark, path))


def patient_claims_summary_corrected(spark: SparkSession, path: str) -> DataFrame:
    return views.patient_claims_summary_corrected(_t(spark, path))


# ---------------------------------------------------------------- reports

def repeatedly_rejected_patients(spark: SparkSession, path: str) -> DataFrame:
    return reports.repeatedly_rejected_patients(_t(spark, path))


def top_out_of_pocket(spark: SparkSession, path: str) -> DataFrame:
    return reports.top_out_of_pocket(_t(spark, path))


def top_insurer(spark: SparkSession, path: str) -> DataFrame:
    return reports.top_insurer(_t(spark, path))


def monthly_revenue(spark: SparkSession, path: str) -> DataFrame:
    return reports.monthly_revenue(_t(spark, path))


def monthly_revenue_corrected(spark: SparkSession, path: str) -> DataFrame:
    return reports.monthly_revenue_corrected(_t(spark, path))


def claims_per_month(spark: SparkSession, path: str) -> DataFrame:
    return reports.claims_per_month(_t(spark, path))


def rejected_services(spark: SparkSession, path: str) -> DataFrame:
    return reports.rejected_services(_t(spark, path))


def top_rejection_reasons(spark: SparkSession, path: str) -> DataFrame:
    return reports.top_rejection_reasons(_t(spark, path))


def most_rejected_service_types(spark: SparkSession, path: str) -> DataFrame:
    return reports.most_rejected_service_types(_t(spark, path))


def service_type_rejection_rate(spark: SparkSession, path: str) -> DataFrame:
    return reports.service_type_rejection_rate(_t(spark, path))


def delay_by_coverage(spark: SparkSession, path: str) -> DataFrame:
    return reports.delay_by_coverage(_t(spark, path))


def delay_by_payment_coverage(spark: SparkSession, path: str) -> DataFrame:
    return reports.delay_by_payment_coverage(_t(spark, path))


def insurer_response_time(spark: SparkSession, path: str) -> DataFrame:
    return reports.insurer_response_time(_t(spark, path))


def frequent_claimants(spark: SparkSession, path: str) -> DataFrame:
    return reports.frequent_claimants(_t(spark, path))


def claim_status_counts(spark: SparkSession, path: str) -> DataFrame:
    return reports.claim_status_counts(_t(spark, path))


def finished_claims(spark: SparkSession, path: str) -> DataFrame:
    return reports.finished_claims(_t(spark, path))


def finished_claims_latest(spark: SparkSession, path: str) -> DataFrame:
    return reports.finished_claims_latest(_t(spark, path))


def current_service_status(spark: SparkSession, path: str) -> DataFrame:
    return reports.current_service_status(_t(spark, path))


def patient_demographics(spark: SparkSession, path: str) -> DataFrame:
    return reports.patient_demographics(_t(spark, path))


def top_demographic(spark: SparkSession, path: str) -> DataFrame:
    return reports.top_demographic(_t(spark, path))


def top_demographic_patients(spark: SparkSession, path: str) -> DataFrame:
    return reports.top_demographic_patients(_t(spark, path))


def hospital_claim_volume(spark: SparkSession, path: str) -> DataFrame:
    return reports.hospital_claim_volume(_t(spark, path))


def premium_loss_ratio(spark: SparkSession, path: str) -> DataFrame:
    return reports.premium_loss_ratio(_t(spark, path))


def insurer_month_trend(spark: SparkSession, path: str) -> DataFrame:
    return reports.insurer_month_trend(_t(spark, path))


def insurer_rejection_trend(spark: SparkSession, path: str) -> DataFrame:
    return reports.insurer_rejection_trend(_t(spark, path))


def costliest_services(spark: SparkSession, path: str) -> DataFrame:
    return reports.costliest_services(_t(spark, path))


def fastest_slowest_hospitals(spark: SparkSession, path: str) -> DataFrame:
    return reports.fastest_slowest_hospitals(_t(spark, path))


def claim_ledger(spark: SparkSession, path: str) -> DataFrame:
    return scorecards.claim_ledger(_t(spark, path))


def insurer_scorecard(spark: SparkSession, path: str) -> DataFrame:
    return scorecards.insurer_scorecard(_t(spark, path))


def hospital_scorecard(spark: SparkSession, path: str) -> DataFrame:
    return scorecards.hospital_scorecard(_t(spark, path))


def premium_tracking(spark: SparkSession, path: str) -> DataFrame:
    return scorecards.premium_tracking(_t(spark, path))


def approx_distinct_claimants(spark: SparkSession, path: str) -> DataFrame:
    return estimates.approx_distinct_claimants(_t(spark, path))


def response_days_quantiles(spark: SparkSession, path: str) -> DataFrame:
    return estimates.response_days_quantiles(_t(spark, path))


def replay_status_history(spark: SparkSession, path: str) -> DataFrame:
    return lifecycle.replay_status_history(_t(spark, path))


# ---------------------------------------------------------------- audits

def audit_not_null(spark: SparkSession, path: str) -> DataFrame:
    return audits.audit_not_null(_t(spark, path))


def audit_domains(spark: SparkSession, path: str) -> DataFrame:
    return audits.audit_domains(_t(spark, path))


def audit_primary_keys(spark: SparkSession, path: str) -> DataFrame:
    return audits.audit_primary_keys(_t(spark, path))


def audit_unique_names(spark: SparkSession, path: str) -> DataFrame:
    return audits.audit_unique_names(_t(spark, path))


def audit_foreign_keys(spark: SparkSession, path: str) -> DataFrame:
    return audits.audit_foreign_keys(_t(spark, path))


def audit_summary(spark: SparkSession, path: str) -> DataFrame:
    """Write every audit's violation rows (one folder per audit), then count them."""
    from claimwise.plans.parallel import run_all

    run = new_run_dir(spark, "audit_summary")
    target = f"{run}/violations"
    t = _t(spark, path)
    run_all([lambda audit=audit, fn=fn: fn(t).write.parquet(f"{target}/audit={audit}")
             for audit, fn in audits.AUDITS.items()])
    written = spark.read.parquet(target)
    return audits.audit_summary(_t(spark, path), written).select(
        "audit", "table_name", "column_name", "num_violations")


# ---------------------------------------------------------------- table jobs

def load_tables_job(spark: SparkSession, path: str) -> DataFrame:
    """Scan the eight tables with their declared schemas and count their rows."""
    t = _t(spark, path)
    parts = [df.groupBy().count().select(F.lit(name).alias("table_name"),
                                         F.col("count").alias("num_rows"))
             for name, df in t.items()]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def write_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Persist the eight tables unchanged into a new, laid-out snapshot."""
    run = new_run_dir(spark, "write_snapshot")
    write_tables(_t(spark, path), run)
    return row_counts(spark, run)


def register_views(spark: SparkSession, path: str) -> DataFrame:
    """Register the tables and the four views under their names for SQL."""
    from claimwise.plans.catalog import register_views as register

    return register(spark, _t(spark, path))


def dedupe_exact_repeats(spark: SparkSession, path: str) -> DataFrame:
    """Write each table without exact repeated rows; report rows in and out."""
    t = _t(spark, path)
    run = new_run_dir(spark, "dedupe_exact_repeats")
    write_tables(ingest.dedupe(t), run)
    counted_in = load_tables_job(spark, path).withColumnRenamed("num_rows", "rows_in")
    counted_out = row_counts(spark, run).withColumnRenamed("num_rows", "rows_out")
    return counted_in.join(counted_out, "table_name").select("table_name", "rows_in", "rows_out")


def ingest_claims_tables(spark: SparkSession, path: str) -> DataFrame:
    """Keep rows that satisfy the schema's rules, quarantine the rest; write both."""
    from claimwise.plans.publish import ingest

    run = new_run_dir(spark, "ingest_claims_tables")
    return ingest(_t(spark, path), run)


def publish_reports(spark: SparkSession, path: str) -> DataFrame:
    """Run every view and report over one snapshot; write each to its folder."""
    from claimwise.plans.publish import publish

    run = new_run_dir(spark, "publish_reports")
    return publish(_t(spark, path), run)


# ---------------------------------------------------------------- changes

def update_where(spark: SparkSession, path: str, service_id: int = 533) -> DataFrame:
    """Mark every status record of one service finished; write the table."""
    t = changes.mark_service_finished(_t(spark, path), service_id)
    run = new_run_dir(spark, "update_where")
    return _write(t.service_status, run, "service_status", "service_status")


def finish_claim_services(spark: SparkSession, path: str, claim_id: int) -> DataFrame:
    """Mark every status record of every service of one claim finished."""
    t = changes.finish_claim_services(_t(spark, path), claim_id)
    run = new_run_dir(spark, "finish_claim_services")
    return _write(t.service_status, run, "service_status", "service_status")


def delete_where(spark: SparkSession, path: str, prefix: str = "Ey") -> DataFrame:
    """Delete patients whose first name starts with ``prefix``; write the table."""
    t = changes.delete_patients_by_prefix(_t(spark, path), prefix)
    run = new_run_dir(spark, "delete_where")
    return _write(t.patients, run, "patients", "patients")


def insert_rows(spark: SparkSession, path: str, batch: DataFrame, order_by: list[str]) -> DataFrame:
    """Append a batch of new patients with fresh ids, or refuse it whole."""
    t = _t(spark, path)
    run = new_run_dir(spark, "insert_rows")
    try:
        t = changes.insert_rows(t, "patients", batch, order_by)
    except changes.BatchRefused:
        pass
    return _write(t.patients, run, "patients", "patients")


def assign_ids_job(spark: SparkSession, path: str) -> DataFrame:
    """Number the distinct service_feed rows after the largest service id."""
    t = _t(spark, path)
    feed = load_feed(spark, path, "service_feed").dropDuplicates(["feed_id"])
    return assign_ids(t.medical_services, feed, [F.col("received_at"), F.col("feed_id")]).select(
        "feed_id", "id")


def seed_pending_status(spark: SparkSession, path: str, new_services: DataFrame,
                        order_by: list[str]) -> DataFrame:
    """Append one pending status row per newly inserted service to service_status."""
    rows = lifecycle.seed_pending_status(_t(spark, path), new_services, order_by)
    run = start_changes(spark, new_run_dir(spark, "seed_pending_status"), path)
    number = write_change(spark, run, {"service_status": Change(rows)})
    return added_rows(spark, run, number, "service_status", SCHEMAS["service_status"])


# ---------------------------------------------------------------- lifecycle

def apply_service_feed(spark: SparkSession, path: str) -> DataFrame:
    """Append the service feed with fresh ids and pending rows; write refused rows beside the tables."""
    outcome = lifecycle.apply_service_feed(_t(spark, path), load_feed(spark, path, "service_feed"))
    run = start_changes(spark, new_run_dir(spark, "apply_service_feed"), path)
    inserted = _write(outcome.inserted, run, "inserted")
    write_change(spark, run, lifecycle.services_with_pending_rows(inserted))
    outcome.refused.write.parquet(table_path(run, "service_feed_quarantine"))
    return inserted


def apply_status_feed(spark: SparkSession, path: str) -> DataFrame:
    """Apply the status feed with approval and purge; write the changed rows and refusals."""
    outcome = lifecycle.apply_status_feed(_t(spark, path), load_feed(spark, path, "status_feed"))
    run = start_changes(spark, new_run_dir(spark, "apply_status_feed"), path)
    approved = _write(outcome.approved, run, "approved")
    write_change(spark, run, outcome.changes)
    outcome.refused.write.parquet(table_path(run, "status_feed_quarantine"))
    return approved.select("claim_id", "removed_rows")


def apply_all_feeds(spark: SparkSession, path: str) -> DataFrame:
    """Apply the three feeds together in order of time; write the changed tables and refused rows."""
    from claimwise.operators.feeds import apply_all_feeds as apply

    names = ("service_feed", "status_feed", "claim_updates")
    outcome = apply(_t(spark, path), *[load_feed(spark, path, name) for name in names])
    run = start_changes(spark, new_run_dir(spark, "apply_all_feeds"), path)
    write_change(spark, run, outcome.changes)
    for name, rows in outcome.refused.items():
        rows.write.parquet(table_path(run, f"{name}_quarantine"))
    return _write(outcome.claims, run, "claims_touched")


def apply_changes(spark: SparkSession, path: str, changes: list[rules.Insert | rules.Update]) -> DataFrame:
    """Apply inserts and updates in order with the lifecycle rules; write the tables and a report with reasons."""
    run = new_run_dir(spark, "apply_changes")
    report = rules.apply_changes(spark, path, run, changes)
    written = _write(spark.createDataFrame(report, "position bigint, accepted boolean, changed_rows bigint, "
                                           "status_rows bigint, approved_claims bigint, reason string"), run, "report")
    return written.drop("reason")


def approve_finished_claims(spark: SparkSession, path: str) -> DataFrame:
    """Append the status feed and approve claims whose rows are all finished."""
    t = _t(spark, path)
    outcome = lifecycle.approve_finished_claims(t, load_feed(spark, path, "status_feed"))
    run = new_run_dir(spark, "approve_finished_claims")
    approved = _write(outcome.approved, run, "approved")
    write_tables(outcome.tables, f"{run}/tables", ("claims", "service_status"))
    return approved


def purge_approved_statuses(spark: SparkSession, path: str) -> DataFrame:
    """Delete status rows of claims the change feed sets to approved; write them."""
    t = _t(spark, path)
    tables, deleted = lifecycle.purge_approved_statuses(t, load_feed(spark, path, "claim_updates"))
    run = new_run_dir(spark, "purge_approved_statuses")
    written = _write(deleted, run, "deleted")
    write_tables(tables, f"{run}/tables", ("service_status",))
    return written


def merge_claim_updates(spark: SparkSession, path: str) -> DataFrame:
    """Merge the claim change feed into claims, latest change wins.

    ``path`` may be the result of an earlier merge, which remembers what it
    merged; merging the same feed again then changes nothing.
    """
    merged = record(spark, path, "merged_updates", MERGED_UPDATES)
    changes_ = lifecycle.claim_update_changes(_t(spark, path), load_feed(spark, path, "claim_updates"), merged)
    run = start_changes(spark, new_run_dir(spark, "merge_claim_updates"), path)
    write_change(spark, run, changes_)
    return _t(spark, run).claims


def predict_claim_outcome(spark: SparkSession, path: str) -> DataFrame:
    """Train on answered claims and predict the overall status of open ones."""
    from claimwise.operators.prediction import predict_claim_outcome as predict

    return predict(_t(spark, path))


def open_claims_aging(spark: SparkSession, path: str) -> DataFrame:
    """Open claims per insurer by days waited since submission."""
    return scorecards.open_claims_aging(_t(spark, path))


def payment_overruns(spark: SparkSession, path: str) -> DataFrame:
    """Claims whose payments add up to more than their total."""
    return scorecards.payment_overruns(_t(spark, path))


def premium_arrears(spark: SparkSession, path: str) -> DataFrame:
    """Patients with an unpaid premium and an open claim."""
    return scorecards.premium_arrears(_t(spark, path))


# ---------------------------------------------------------------- history, payments, clean-up

def claim_status_history(spark: SparkSession, path: str) -> DataFrame:
    """Write every status that each claim has had, with the time in which it held."""
    result = history.claim_status_history(_t(spark, path), load_feed(spark, path, "claim_updates"))
    return _write(result, new_run_dir(spark, "claim_status_history"), "claim_status_history")


def service_status_durations(spark: SparkSession, path: str) -> DataFrame:
    """How many status rows services took until their final state, per service type."""
    return history.service_status_durations(_t(spark, path))


def insurer_payment_delay(spark: SparkSession, path: str) -> DataFrame:
    """Days from each insurer's answer until the payment."""
    return payments.insurer_payment_delay(_t(spark, path), load_feed(spark, path, "payment_dates"))


def forecast_claim_payments(spark: SparkSession, path: str) -> DataFrame:
    """What insurers will still pay on the claims of each quarter."""
    return payments.forecast_claim_payments(_t(spark, path), load_feed(spark, path, "payment_dates"))


def repeated_billings(spark: SparkSession, path: str) -> DataFrame:
    """Services billed again for the same patient in another claim within 30 days."""
    return payments.repeated_billings(_t(spark, path))


def deidentify_claims(spark: SparkSession, path: str, secret: bytes) -> DataFrame:
    """Write the claims without names, claim ids and patient ids."""
    result = privacy.deidentify_claims(_t(spark, path), secret)
    return _write(result, new_run_dir(spark, "deidentify_claims"), "deidentified_claims")


def standardize_codes(spark: SparkSession, path: str) -> DataFrame:
    """Mend misspelt codes in the tables; write the mended rows and report the values outside the lists."""
    changed, report = codes.standardize_codes(_t(spark, path))
    run = start_changes(spark, new_run_dir(spark, "standardize_codes"), path)
    write_change(spark, run, changed)
    return _write(report, run, "report")


# ---------------------------------------------------------------- accounts, upkeep

def allocate_payments(spark: SparkSession, path: str) -> DataFrame:
    """How much of each service the payments on its claim cover."""
    return accounts.allocate_payments(_t(spark, path))


def patient_statements(spark: SparkSession, path: str) -> DataFrame:
    """Write each patient's statement of account, sorted so that a reader of one patient skips the other files."""
    result = accounts.patient_statements(_t(spark, path), load_feed(spark, path, "payment_dates"))
    by_patient = result.repartitionByRange("patient_id", "entry_no").sortWithinPartitions("patient_id", "entry_no")
    return _write(by_patient, new_run_dir(spark, "patient_statements"), "patient_statements")


def care_episodes(spark: SparkSession, path: str) -> DataFrame:
    """Each patient's claims grouped into episodes of care."""
    return accounts.care_episodes(_t(spark, path))


def overpriced_services(spark: SparkSession, path: str) -> DataFrame:
    """Services billed far above the usual price of their type."""
    return accounts.overpriced_services(_t(spark, path))


def erase_patients(spark: SparkSession, path: str, patients: DataFrame | None = None) -> DataFrame:
    """Write all tables and feeds without any row about some patients, and count the rows that went.

    ``patients`` has one column of ids; by default, the patients whose first name starts with "Ey".
    """
    t = _t(spark, path)
    if patients is None:
        patients = t.patients.where(changes.starts_with_ignoring_ascii_case("first_name", "Ey")).select("id")
    checkpoint_root(spark)
    before = dict(t.items()) | {name: load_feed(spark, path, name) for name in FEED_NAMES}
    left = upkeep.erase_patients(before, patients)
    run = new_run_dir(spark, "erase_patients")
    # The tables that say nothing about patients come along, so that the folder can be loaded.
    run_all([lambda name=name: write_table(left.get(name, before[name]), table_path(run, name), name) for name in before])
    counted = [before[name].agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("n")) for name in left]
    return (reduce(DataFrame.union, counted).join(row_counts(spark, run, tuple(left)), "table_name")
            .select("table_name", (F.col("n") - F.col("num_rows")).alias("rows_deleted"), F.col("num_rows").alias("rows_left")))


def merge_providers(spark: SparkSession, path: str) -> DataFrame:
    """Merge hospitals and insurers of the same name; write the changed tables and what was merged."""
    checkpoint_root(spark)
    changed, report = upkeep.merge_providers(_t(spark, path), load_feed(spark, path, "claim_updates"))
    run = new_run_dir(spark, "merge_providers")
    run_all([lambda name=name, rows=rows: write_table(rows, table_path(run, name), name) for name, rows in changed.items()])
    return _write(report, run, "merged_providers")
