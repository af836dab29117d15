"""When insurers pay: delays, payments still to come, and services billed again."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimwise.sources.tables import Tables


def insurer_payment_delay(t: Tables, dates: DataFrame) -> DataFrame:
    """Per insurer, the days from its answer to a claim until each payment.

    ``dates`` has the day of each payment (payment_id, paid_on).  Days are negative
    for payments before the answer.  Each combination of payment, insurer and
    day of answer counts once, so repeated rows change nothing.
    """
    paid = t.payments.select("id", "claim_id").join(
        dates.where(F.col("paid_on").isNotNull()).distinct(), F.col("id") == F.col("payment_id")).drop("payment_id")
    answered = t.claims.where(F.col("responded").isNotNull()).select(F.col("id").alias("_claim"), "insurer_id", "responded").distinct()
    days = (paid.join(answered, F.col("claim_id") == F.col("_claim")).select("id", "insurer_id", "responded", "paid_on").distinct()
            .groupBy("insurer_id").agg(F.count(F.lit(1)).alias("n"), F.avg(F.datediff("paid_on", "responded")).alias("avg_days"),
                                       F.max(F.datediff("paid_on", "responded")).alias("max_days")))
    return t.insurers.join(days, t.insurers["id"] == days["insurer_id"], "left").select(
        t.insurers["id"].alias("insurer_id"), "insurer_company", F.coalesce("n", F.lit(0)).alias("num_payments"), "avg_days", "max_days")


def _quarter(date: str | Column) -> Column:
    """Quarters since year 0."""
    return F.year(date) * 4 + F.quarter(date) - 1


def forecast_claim_payments(t: Tables, dates: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """What insurers will have paid in the end on the claims of each quarter, by the chain-ladder method.

    Payments known by ``as_of`` (default: the latest submission) are added up by
    quarter of submission and age in quarters.  How much the sums of older
    quarters grew from one age to the next gives the growth that younger ones still
    have ahead.  ``paid_later``, what was paid after ``as_of``, shows how good a
    past forecast was.  Payments without amount, day or known claim are left out.
    """
    as_of = F.lit(as_of or t.claims.agg(F.max("submitted")).first()[0])
    submitted = t.claims.groupBy(F.col("id").alias("_claim")).agg(F.min("submitted").alias("submitted"))
    paid_on = dates.dropDuplicates(["payment_id"])
    rows = (t.payments.dropDuplicates(["id"]).join(paid_on, F.col("id") == F.col("payment_id"))
            .join(submitted, F.col("claim_id") == F.col("_claim"))
            .where(F.col("covered_amount").isNotNull() & F.col("paid_on").isNotNull() & (F.col("submitted") <= as_of)))
    known = F.col("paid_on") <= as_of
    # From here on: one row per quarter and age, however many payments there are.
    sums = (rows.groupBy(F.trunc("submitted", "quarter").alias("quarter"),
                         F.when(known, F.greatest(_quarter("paid_on") - _quarter("submitted"), F.lit(0))).alias("age"))
            .agg(F.sum("covered_amount").alias("amount")))
    totals = (sums.groupBy("quarter").agg(
        *[F.coalesce(F.sum(F.when(c, F.col("amount"))), F.lit(0)).cast("decimal(38,2)").alias(name)
          for c, name in ((F.col("age").isNotNull(), "paid"), (F.col("age").isNull(), "paid_later"))])
        .withColumn("reached", _quarter(as_of) - _quarter("quarter")))
    ages = totals.select("quarter", F.explode(F.sequence(F.lit(0), "reached")).alias("age"))
    so_far = Window.partitionBy("quarter").orderBy("age")
    triangle = (ages.join(sums, ["quarter", "age"], "left")
                .withColumn("total", F.sum(F.coalesce("amount", F.lit(0))).over(so_far))
                .withColumn("next", F.lead("total").over(so_far)).where(F.col("next").isNotNull()))
    growth = triangle.groupBy("age").agg(F.coalesce(
        F.try_divide(F.sum("next").cast("double"), F.sum("total").cast("double")), F.lit(1.0)).alias("growth"))
    # One row per age, so this window is small.
    ahead = growth.select(F.col("age").alias("reached"), F.product("growth").over(Window.orderBy(F.desc("age"))).alias("factor"))
    return totals.join(ahead, "reached", "left").select(
        "quarter", "paid", (F.col("paid").cast("double") * F.coalesce("factor", F.lit(1.0))).alias("projected"), "paid_later")


def repeated_billings(t: Tables, days: int = 30) -> DataFrame:
    """Services billed again for the same patient, at the same price, in another claim soon after.

    A billing is repeated when the one just before it, by the claims' submission
    and then claim id, is at most ``days`` days older.  Repeated rows and a service
    that a claim lists several times change nothing.  Billings are compared
    within stretches of ``days`` days and with the last one of the stretch before, so a
    patient with very many billings is split over time.
    """
    submitted = t.claims.groupBy(F.col("patient_id"), F.col("id").alias("claim_id")).agg(F.min("submitted").alias("billed"))
    services = t.medical_services.where(F.col("service_type").isNotNull() & F.col("price").isNotNull()).select(
        "claim_id", "service_type", "price").distinct()
    same = ["patient_id", "service_type", "price"]
    width = max(days, 1)
    billings = (services.join(submitted.where(F.col("patient_id").isNotNull() & F.col("billed").isNotNull()), "claim_id")
                .withColumn("stretch", F.floor(F.unix_date("billed") / width)))
    at = F.struct("billed", "claim_id")
    last = billings.groupBy(*same, (F.col("stretch") + 1).alias("stretch")).agg(F.max(at).alias("before"))
    in_stretch = Window.partitionBy(*same, "stretch").orderBy("billed", "claim_id")
    compared = (billings.withColumn("previous", F.lag(at).over(in_stretch)).join(last, [*same, "stretch"], "left")
                .withColumn("earlier", F.coalesce("previous", "before"))
                .withColumn("days_apart", F.datediff("billed", F.col("earlier.billed"))))
    return compared.where(F.col("days_apart") <= days).select(
        *same, "claim_id", F.col("earlier.claim_id").alias("earlier_claim_id"), "days_apart")


