"""Upkeep of the stored tables: forgetting patients and merging providers entered twice."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimwise.sources.tables import Tables


def erase_patients(tables: dict[str, DataFrame], patients: DataFrame) -> dict[str, DataFrame]:
    """The tables and feeds without any row about the ``patients`` (one column of ids).

    A claim is a patient's if any row of ``claims`` or ``claim_updates`` says so.
    With it go its services, their statuses, its payments and their dates.
    Rows that refer to nothing erased stay as they are.
    """
    def ids(rows: DataFrame, column: str) -> DataFrame:
        return rows.where(F.col(column).isNotNull()).select(F.col(column).alias("_gone")).distinct()

    def of(name: str, column: str, gone: DataFrame, how: str = "left_semi") -> DataFrame:
        return tables[name].join(gone, F.col(column) == F.col("_gone"), how)

    people = ids(patients, patients.columns[0]).checkpoint()
    claims = ids(of("claims", "patient_id", people).select("id")
                 .union(of("claim_updates", "patient_id", people).select("claim_id")), "id").checkpoint()
    services = ids(of("medical_services", "claim_id", claims), "id").checkpoint()
    payments = ids(of("payments", "claim_id", claims), "id").checkpoint()
    about = {
        "patients": ("id", people), "premiums": ("patient_id", people),
        "claims": ("id", claims), "claim_updates": ("claim_id", claims), "service_feed": ("claim_id", claims),
        "medical_services": ("id", services), "service_status": ("medical_service_id", services), "status_feed": ("medical_service_id", services),
        "payments": ("id", payments), "payment_dates": ("payment_id", payments),
    }
    return {name: of(name, column, gone, "left_anti") for name, (column, gone) in about.items()}


def _same_name(column: str) -> Column:
    """Equal for names that differ only in case or in white space around them."""
    return F.lower(F.btrim(F.col(column), F.lit(" \t\r\n")))


def _merged_ids(rows: DataFrame, name: str) -> DataFrame:
    """(old_id, new_id) of the rows that go because one with a lower id has the same name."""
    named = rows.where(F.col(name).isNotNull()).select(F.col("id").alias("old_id"), _same_name(name).alias("name"))
    stays = named.groupBy("name").agg(F.min("old_id").alias("new_id"))
    return named.join(stays, "name").where("old_id != new_id").select("old_id", "new_id").distinct()


def merge_providers(t: Tables, updates: DataFrame) -> tuple[dict[str, DataFrame], DataFrame]:
    """Hospitals and insurers of the same name become one, that with the lowest id.

    Returns the changed tables (claims and claim updates with the ids that stay)
    and a report: table_name, old_id, new_id, num_claims.
    """
    changed = {"claims": t.claims, "claim_updates": updates}
    reports = []
    for table, name, key in (("hospitals", "hospital_name", "hospital_id"), ("insurers", "insurer_company", "insurer_id")):
        merged = _merged_ids(t.table(table), name).checkpoint()
        changed[table] = t.table(table).join(merged, F.col("id") == F.col("old_id"), "left_anti")
        claims = t.claims.groupBy(F.col(key).alias("_key")).agg(F.count(F.lit(1)).alias("n"))
        reports.append(merged.join(claims, F.col("old_id") == F.col("_key"), "left").select(
            F.lit(table).alias("table_name"), "old_id", "new_id", F.coalesce("n", F.lit(0)).alias("num_claims")))
        for own in ("claims", "claim_updates"):
            rows = changed[own]
            changed[own] = (rows.join(merged, F.col(key) == F.col("old_id"), "left")
                            .withColumn(key, F.coalesce("new_id", key)).select(rows.columns))
    return changed, reports[0].union(reports[1])
