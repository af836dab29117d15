"""The four views of the claims database, plus corrected readings.

``out_of_pocket``, ``partially_covered``, ``per_service`` and
``patient_claims_summary`` keep their classic definitions, quirks included;
each quirk is named in the docstring.  Aggregates are taken
per claim or per patient *before* joining, so a claim with many payments or
services (or a patient with many claims) never multiplies rows in a shuffle,
and Spark combines each hot key map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwise.functions import is_exactly, money, rounded_ratio
from claimwise.schema import APPROVED
from claimwise.sources.tables import Tables


def payments_by_claim(t: Tables) -> DataFrame:
    """Per non-NULL claim_id of payments: payment rows and their covered sum.

    ``paid`` skips NULL amounts and is NULL when every amount is NULL.
    """
    return (t.payments.where(F.col("claim_id").isNotNull())
            .groupBy("claim_id")
            .agg(F.count(F.lit(1)).alias("num_payments"),
                 F.sum("covered_amount").alias("paid")))


def services_by_claim(t: Tables) -> DataFrame:
    """Per non-NULL claim_id of medical_services: service rows and price sum."""
    return (t.medical_services.where(F.col("claim_id").isNotNull())
            .groupBy("claim_id")
            .agg(F.count(F.lit(1)).alias("num_services"),
                 F.sum("price").alias("service_sum")))


def _claims_with_payments(t: Tables) -> DataFrame:
    """Every claims row with its claim's payment count and covered sum."""
    pay = payments_by_claim(t)
    return t.claims.join(pay, t.claims["id"] == pay["claim_id"], "left")


def out_of_pocket(t: Tables, corrected: bool = False) -> DataFrame:
    """Per patient: all claim totals minus all payments received.

    ``sum_total`` adds the totals of every claim of the patient, whatever its
    status; ``total_covered`` adds every payment matched to one of those
    claims rows.  A patient with no matched payment is absent (an inner join
    of the two sums), although such a patient paid everything out of pocket; ``out_of_pocket_corrected`` keeps them.

    Columns: patient_id, sum_total, total_covered, out_of_pocket.

    ``corrected=True`` returns ``out_of_pocket_corrected`` instead.
    """
    if corrected:
        return out_of_pocket_corrected(t)
    joined = _claims_with_payments(t).where(F.col("patient_id").isNotNull())
    per_patient = (joined.groupBy("patient_id")
                   .agg(F.sum("total").alias("sum_total"),
                        F.sum("paid").alias("total_covered"),
                        F.max(F.col("claim_id").isNotNull()).alias("matched")))
    return (per_patient.where("matched")
            .select("patient_id",
                    money("sum_total").alias("sum_total"),
                    money("total_covered").alias("total_covered"),
                    money(F.col("sum_total") - F.col("total_covered")).alias("out_of_pocket")))


def out_of_pocket_corrected(t: Tables) -> DataFrame:
    """Per claimant: claim totals minus payments, never-reimbursed included.

    One row per non-NULL patient_id of claims.  Missing sums count as 0, so
    a patient without payments shows their whole claimed amount.
    """
    joined = _claims_with_payments(t).where(F.col("patient_id").isNotNull())
    per_patient = (joined.groupBy("patient_id")
                   .agg(F.coalesce(F.sum("total"), F.lit(0)).alias("sum_total"),
                        F.coalesce(F.sum("paid"), F.lit(0)).alias("total_covered")))
    return per_patient.select(
        "patient_id",
        money("sum_total").alias("sum_total"),
        money("total_covered").alias("total_covered"),
        money(F.col("sum_total") - F.col("total_covered")).alias("out_of_pocket"))


def partially_covered(t: Tables) -> DataFrame:
    """Claims whose service prices, summed, differ from the claim total.

    Groups are (claims.id, claims.total); every claims row of a group pairs
    with every service of the claim, so two identical claims rows count each
    service twice.  "Covered" compares service prices with the total and never
    reads payments; a sum above the total counts as partial too.  Claims with
    no service are absent.

    Columns: total_covered, claim_id, total_claim.
    """
    services = services_by_claim(t)
    claims = (t.claims.where(F.col("id").isNotNull())
              .groupBy("id", "total").agg(F.count(F.lit(1)).alias("copies")))
    paired = claims.join(services, claims["id"] == services["claim_id"])
    covered = F.round(F.col("service_sum") * F.col("copies"), 2)
    return (paired.withColumn("total_covered", money(covered))
            .where(F.col("total_covered") != F.col("total"))
            .select("total_covered", F.col("id").alias("claim_id"),
                    F.col("total").alias("total_claim")))


def per_service(t: Tables) -> DataFrame:
    """One row per status record with its service's claim and type.

    Repeated rows stay; services without a status row are absent.

    Columns: claim_id, service_type, status.
    """
    services = t.medical_services.select(F.col("id").alias("service_id"),
                                         "claim_id", "service_type")
    statuses = t.service_status.select("medical_service_id", "status")
    return (services.join(statuses, services["service_id"] == statuses["medical_service_id"])
            .select("claim_id", "service_type", "status"))


def patient_claims_summary(t: Tables, corrected: bool = False) -> DataFrame:
    """Per patient with claims, measures summed over the joined rows.

    The view joins claims to patients, then LEFT JOINs payments and the
    out_of_pocket view, and aggregates the product.  Its measures are
    kept as they come out of that join: ``total_claims`` counts payment rows,
    a claim's total repeats once per payment, the patient's balance repeats
    once per joined row, and ``approval_rate`` (approved rows per payment
    row, in percent) can pass 100 and is NULL without payments.

    Instead of materialising the product, each claims row is weighted by the
    number of rows it would produce (its payment count, or 1), so the result
    is the same but no claim with many payments fans out.

    Columns: patient_id, first_name, total_claims, total_claim_amount,
    total_paid, outstanding_balance, approval_rate.

    ``corrected=True`` returns ``patient_claims_summary_corrected`` instead.
    """
    if corrected:
        return patient_claims_summary_corrected(t)
    rows = F.greatest(F.coalesce(F.col("num_payments"), F.lit(0)), F.lit(1))
    per_claim = (_claims_with_payments(t).where(F.col("patient_id").isNotNull())
                 .select("patient_id",
                         rows.alias("rows"),
                         F.coalesce(F.col("num_payments"), F.lit(0)).alias("paid_rows"),
                         (F.col("total") * rows).alias("weighted_total"),
                         F.col("paid"),
                         F.when(is_exactly("overall_status", APPROVED), rows)
                         .otherwise(0).alias("approved_rows")))
    per_patient = (per_claim.groupBy("patient_id")
                   .agg(F.sum("rows").alias("rows"),
                        F.sum("paid_rows").alias("paid_rows"),
                        F.sum("weighted_total").alias("weighted_total"),
                        F.sum("paid").alias("paid"),
                        F.sum("approved_rows").alias("approved_rows")))
    balance = out_of_pocket(t).select(F.col("patient_id").alias("oop_patient_id"),
                                      "out_of_pocket")
    patients = t.patients.select(F.col("id").alias("pid"), "first_name")
    joined = (patients.join(per_patient, patients["pid"] == per_patient["patient_id"])
              .join(balance, F.col("patient_id") == F.col("oop_patient_id"), "left"))
    grouped = (joined.groupBy("patient_id", "first_name")
               .agg(F.sum("paid_rows").alias("total_claims"),
                    F.sum("weighted_total").alias("total_claim_amount"),
                    F.sum("paid").alias("total_paid"),
                    F.sum(F.col("out_of_pocket") * F.col("rows")).alias("outstanding_balance"),
                    F.sum("approved_rows").alias("approved_rows")))
    return grouped.select(
        "patient_id", "first_name",
        F.col("total_claims").cast("long").alias("total_claims"),
        money("total_claim_amount").alias("total_claim_amount"),
        money("total_paid").alias("total_paid"),
        money("outstanding_balance").alias("outstanding_balance"),
        rounded_ratio(F.col("approved_rows") * 100, F.col("total_claims")).alias("approval_rate"))


def patient_claims_summary_corrected(t: Tables) -> DataFrame:
    """Per patient with claims, each claim and payment counted once.

    Groups are the distinct (patients.id, first_name) pairs that have claims.
    ``total_claims`` counts claims rows, ``outstanding_balance`` is claimed
    minus paid and ``approval_rate`` is the percentage of claims approved,
    always between 0 and 100.
    """
    per_claim = (_claims_with_payments(t).where(F.col("patient_id").isNotNull())
                 .select("patient_id", "total", "paid",
                         is_exactly("overall_status", APPROVED).cast("long").alias("approved")))
    per_patient = (per_claim.groupBy("patient_id")
                   .agg(F.count(F.lit(1)).alias("total_claims"),
                        F.coalesce(F.sum("total"), F.lit(0)).alias("amount"),
                        F.coalesce(F.sum("paid"), F.lit(0)).alias("paid"),
                        F.sum("approved").alias("approved")))
    patients = t.patients.select(F.col("id").alias("pid"), "first_name").distinct()
    joined = patients.join(per_patient, patients["pid"] == per_patient["patient_id"])
    return joined.select(
        "patient_id", "first_name",
        F.col("total_claims").cast("long").alias("total_claims"),
        money("amount").alias("total_claim_amount"),
        money("paid").alias("total_paid"),
        money(F.col("amount") - F.col("paid")).alias("outstanding_balance"),
        rounded_ratio(F.col("approved") * 100, F.col("total_claims")).alias("approval_rate"))


VIEWS = {
    "out_of_pocket": out_of_pocket,
    "partially_covered": partially_covered,
    "per_service": per_service,
    "patient_claims_summary": patient_claims_summary,
}

__all__ = [
    "VIEWS",
    "out_of_pocket",
    "out_of_pocket_corrected",
    "partially_covered",
    "patient_claims_summary",
    "patient_claims_summary_corrected",
    "payments_by_claim",
    "per_service",
    "services_by_claim",
]
