"""Claims without what reveals who the patients are."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimwise.sources.tables import Tables

_BLOCK = 64


def keyed_hash(value: Column, secret: bytes) -> Column:
    """HMAC-SHA256 of the value's text in hexadecimal; NULL for NULL.

    Without the secret nobody can compute it, not even by trying all ids.  The
    secret's two pads are part of the query plan, so keep plans and event logs as safe as it.
    """
    if not secret or len(secret) > _BLOCK:
        raise ValueError(f"the secret must have 1 to {_BLOCK} bytes")
    inner, outer = (F.lit(bytearray(b ^ pad for b in secret.ljust(_BLOCK, b"\0"))) for pad in (0x36, 0x5C))
    digest = F.unhex(F.sha2(F.concat(inner, value.cast("string").cast("binary")), 256))
    return F.sha2(F.concat(outer, digest), 256)


def deidentify_claims(t: Tables, secret: bytes, k: int = 11) -> DataFrame:
    """Claims with a key for each patient, and gender, age band and country where enough patients share them.

    Age bands span ten years, the last one all ages from 90 on.  The three values
    are NULL if the patient is unknown, if its rows disagree on one of them, or if
    fewer than ``k`` patients with claims share all three.
    """
    band = F.least((F.floor(F.col("age") / 10) * 10).cast("int"), F.lit(90))
    shown = F.struct("gender", F.when(F.col("age").isNotNull(), band).alias("age_band"), "country")
    patients = (t.patients.where(F.col("id").isNotNull()).groupBy(F.col("id").alias("_patient"))
                .agg(F.min(shown).alias("shown"), F.max(shown).alias("other"))
                .where(F.col("shown").eqNullSafe(F.col("other"))).drop("other"))
    with_claims = patients.join(t.claims.select("patient_id"), F.col("_patient") == F.col("patient_id"), "left_semi")
    common = with_claims.groupBy("shown").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= k).select(F.col("shown").alias("common"))
    safe = with_claims.join(common, F.col("shown").eqNullSafe(F.col("common")), "left_semi")
    return t.claims.join(safe, t.claims["patient_id"] == safe["_patient"], "left").select(
        keyed_hash(F.col("patient_id"), secret).alias("patient_key"), "shown.gender", "shown.age_band", "shown.country",
        "insurer_id", "hospital_id", F.trunc("submitted", "month").alias("submit_month"), "overall_status", "total")
