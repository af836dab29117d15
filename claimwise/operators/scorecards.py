"""Per-entity scorecards for tracking claims, insurers, hospitals and premiums.

These reports serve the tracking goals of a claims system (covered amounts
per claim, premium payments, response times) with one row per claim,
insurer, hospital or patient, plus follow-up lists for open claims,
overpayments and unpaid premiums.  Rows repeated exactly in a source
table count once where the scorecard says "distinct".
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwise.functions import days_between, is_exactly, money
from claimwise.operators.views import payments_by_claim
from claimwise.schema import REJECTED
from claimwise.sources.tables import Tables


def claim_ledger(t: Tables) -> DataFrame:
    """Per distinct claims row: claimed, billed in services, paid, and balance.

    Columns: claim_id, patient_id, overall_status, total, num_services,
    service_sum, num_payments, total_paid, balance.
    """
    services = (t.medical_services.distinct().where(F.col("claim_id").isNotNull())
                .groupBy(F.col("claim_id").alias("s_claim"))
                .agg(F.count(F.lit(1)).alias("num_services"), F.sum("price").alias("service_sum")))
    payments = (t.payments.distinct().where(F.col("claim_id").isNotNull())
                .groupBy(F.col("claim_id").alias("p_claim"))
                .agg(F.count(F.lit(1)).alias("num_payments"),
                     F.sum("covered_amount").alias("total_paid")))
    claims = t.claims.distinct()
    joined = (claims.join(services, claims["id"] == services["s_claim"], "left")
              .join(payments, claims["id"] == payments["p_claim"], "left"))
    paid = F.coalesce(F.col("total_paid"), F.lit(0))
    return joined.select(
        F.col("id").alias("claim_id"), "patient_id", "overall_status", "total",
        F.coalesce(F.col("num_services"), F.lit(0)).alias("num_services"),
        money(F.coalesce(F.col("service_sum"), F.lit(0))).alias("service_sum"),
        F.coalesce(F.col("num_payments"), F.lit(0)).alias("num_payments"),
        money(paid).alias("total_paid"),
        money(F.col("total") - paid).alias("balance"))


def _claim_measures(t: Tables, key: str) -> DataFrame:
    """Per ``key`` of claims: counts, response days and amounts, repeats included."""
    pay = payments_by_claim(t)
    both_dates = F.col("submitted").isNotNull() & F.col("responded").isNotNull()
    days = F.when(both_dates, days_between("responded", "submitted"))
    return (t.claims.where(F.col(key).isNotNull())
            .join(pay, t.claims["id"] == pay["claim_id"], "left")
            .groupBy(key)
            .agg(F.count(F.lit(1)).alias("num_claims"),
                 F.count("responded").alias("num_answered"),
                 F.count_if(is_exactly("overall_status", REJECTED)).alias("num_rejected"),
                 F.sum(days).alias("day_sum"), F.count(days).alias("day_count"),
                 F.sum("total").alias("billed"), F.sum("paid").alias("paid")))


def _mean_days():
    return F.try_divide(F.col("day_sum").cast("double"), F.col("day_count").cast("double"))


def insurer_scorecard(t: Tables) -> DataFrame:
    """Per insurers row: claims received, answered, rejected, mean days, paid.

    Columns: insurer_id, insurer_company, num_claims, num_answered,
    num_rejected, avg_response_days, total_paid.
    """
    measures = _claim_measures(t, "insurer_id")
    joined = t.insurers.join(measures, t.insurers["id"] == measures["insurer_id"], "left")
    return joined.select(
        t.insurers["id"].alias("insurer_id"), "insurer_company",
        F.coalesce(F.col("num_claims"), F.lit(0)).alias("num_claims"),
        F.coalesce(F.col("num_answered"), F.lit(0)).alias("num_answered"),
        F.coalesce(F.col("num_rejected"), F.lit(0)).alias("num_rejected"),
        _mean_days().alias("avg_response_days"),
        money(F.coalesce(F.col("paid"), F.lit(0))).alias("total_paid"))


def hospital_scorecard(t: Tables) -> DataFrame:
    """Per hospitals row: claims, amount billed, mean days, rejected statuses.

    ``num_rejected_status`` counts distinct rejected status rows whose service
    belongs to one of the hospital's claim ids.

    Columns: hospital_id, hospital_name, num_claims, total_billed,
    avg_response_days, num_rejected_status.
    """
    measures = _claim_measures(t, "hospital_id")
    rejected = (t.service_status.distinct()
                .where((F.col("status") == F.lit(REJECTED)) & F.col("medical_service_id").isNotNull())
                .groupBy("medical_service_id").agg(F.count(F.lit(1)).alias("r")))
    services = (t.medical_services.where(F.col("claim_id").isNotNull())
                .select(F.col("id").alias("service_id"), "claim_id").distinct())
    per_claim = (rejected.join(services, rejected["medical_service_id"] == services["service_id"])
                 .groupBy("claim_id").agg(F.sum("r").alias("r")))
    claim_ids = (t.claims.where(F.col("hospital_id").isNotNull() & F.col("id").isNotNull())
                 .select(F.col("id").alias("cid"), F.col("hospital_id").alias("hid")).distinct())
    per_hospital = (per_claim.join(claim_ids, per_claim["claim_id"] == claim_ids["cid"])
                    .groupBy("hid").agg(F.sum("r").alias("num_rejected_status")))
    joined = (t.hospitals.join(measures, t.hospitals["id"] == measures["hospital_id"], "left")
              .join(per_hospital, t.hospitals["id"] == per_hospital["hid"], "left"))
    return joined.select(
        t.hospitals["id"].alias("hospital_id"), "hospital_name",
        F.coalesce(F.col("num_claims"), F.lit(0)).alias("num_claims"),
        money(F.coalesce(F.col("billed"), F.lit(0))).alias("total_billed"),
        _mean_days().alias("avg_response_days"),
        F.coalesce(F.col("num_rejected_status"), F.lit(0)).cast("long").alias("num_rejected_status"))


def premium_tracking(t: Tables) -> DataFrame:
    """Per patient id: premium records, unpaid premiums, premiums paid, claimed.

    Columns: patient_id, num_premiums, num_unpaid, num_monthly, paid_amount,
    total_claimed.
    """
    premiums = (t.premiums.distinct().where(F.col("patient_id").isNotNull())
                .groupBy(F.col("patient_id").alias("pp"))
                .agg(F.count(F.lit(1)).alias("num_premiums"),
                     F.count_if(F.col("amount").isNull()).alias("num_unpaid"),
                     F.count_if(is_exactly("frequency", "monthly")).alias("num_monthly"),
                     F.sum("amount").alias("paid_amount")))
    claims = (t.claims.distinct().where(F.col("patient_id").isNotNull())
              .groupBy(F.col("patient_id").alias("cp"))
              .agg(F.sum("total").alias("total_claimed")))
    patients = t.patients.where(F.col("id").isNotNull()).select(F.col("id").alias("patient_id")).distinct()
    joined = (patients.join(premiums, patients["patient_id"] == premiums["pp"], "left")
              .join(claims, patients["patient_id"] == claims["cp"], "left"))
    return joined.select(
        "patient_id",
        F.coalesce(F.col("num_premiums"), F.lit(0)).alias("num_premiums"),
        F.coalesce(F.col("num_unpaid"), F.lit(0)).alias("num_unpaid"),
        F.coalesce(F.col("num_monthly"), F.lit(0)).alias("num_monthly"),
        money(F.coalesce(F.col("paid_amount"), F.lit(0))).alias("paid_amount"),
        money(F.coalesce(F.col("total_claimed"), F.lit(0))).alias("total_claimed"))


AGE_BUCKETS = ((30, "0-30"), (90, "31-90"), (365, "91-365"))


def open_claims_aging(t: Tables) -> DataFrame:
    """Open claims per insurer by days waited since submission.

    A claim is open while ``responded`` is NULL.  Days are counted up to the
    latest submission date in the table (a scalar subquery, computed once),
    and fall in the buckets '0-30', '31-90', '91-365' and 'over 365'.  Exact
    repeats of a row count once.

    Columns: insurer_id, age_bucket, num_open, open_amount.
    """
    as_of = t.claims.select(F.max("submitted")).scalar()
    waited = days_between(as_of, F.col("submitted"))
    bucket = F.lit("over 365")
    for limit, label in reversed(AGE_BUCKETS):
        bucket = F.when(waited <= limit, F.lit(label)).otherwise(bucket)
    return (t.claims.distinct().where(F.col("responded").isNull() & F.col("submitted").isNotNull())
            .groupBy("insurer_id", bucket.alias("age_bucket"))
            .agg(F.count(F.lit(1)).alias("num_open"), money(F.sum("total")).alias("open_amount")))


def payment_overruns(t: Tables) -> DataFrame:
    """Claims whose payments add up to more than the claim total.

    Exact repeats of a payment or a claim count once.

    Columns: claim_id, insurer_id, total, total_paid, excess.
    """
    pay = payments_by_claim(t.with_table("payments", t.payments.distinct()))
    claims = t.claims.distinct()
    joined = claims.join(pay, claims["id"] == pay["claim_id"])
    return (joined.where(F.col("paid") > F.col("total"))
            .select(F.col("id").alias("claim_id"), "insurer_id", "total",
                    money("paid").alias("total_paid"),
                    money(F.col("paid") - F.col("total")).alias("excess")))


def premium_arrears(t: Tables) -> DataFrame:
    """Patients with an unpaid premium who also have an open claim.

    Exact repeats of a premium or a claim count once.

    Columns: patient_id, num_unpaid, num_open_claims, open_amount.
    """
    unpaid = (t.premiums.distinct().where(F.col("amount").isNull() & F.col("patient_id").isNotNull())
              .groupBy("patient_id").agg(F.count(F.lit(1)).alias("num_unpaid")))
    open_claims = (t.claims.distinct().where(F.col("responded").isNull() & F.col("patient_id").isNotNull())
                   .groupBy(F.col("patient_id").alias("cp"))
                   .agg(F.count(F.lit(1)).alias("num_open_claims"), money(F.sum("total")).alias("open_amount")))
    return (unpaid.join(open_claims, unpaid["patient_id"] == open_claims["cp"])
            .select("patient_id", "num_unpaid", "num_open_claims", "open_amount"))
