"""Accounts: what payments cover, statements, episodes of care and unusual prices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimwise.functions.columns import money
from claimwise.sources.tables import Tables

#: Service ids that one stretch of a claim's services spans.
STRETCH_IDS = 100_000


def _before_stretch(rows: DataFrame, key: str, stretch: str, sums: dict[str, Column]) -> DataFrame:
    """(key, stretch, and each sum over the earlier stretches of the key).

    Running totals need the rows of one key in order.  A key may have a large share
    of all rows, so only its stretches, one row each, are ordered as a whole.
    """
    earlier = Window.partitionBy(key).orderBy(stretch).rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy(key, stretch).agg(*[total.alias(name) for name, total in sums.items()])
    return totals.select(key, stretch, *[F.coalesce(F.sum(name).over(earlier), F.lit(0)).alias(name) for name in sums])


def allocate_payments(t: Tables) -> DataFrame:
    """How much of each service the payments on its claim cover, and what is still open.

    Services are settled in order of id until the money is used up.  Reversals
    count against the payments; a negative sum covers nothing.  A missing or
    negative price is nothing due.  Exact repeats of rows count once.
    """
    paid = (t.payments.distinct().groupBy(F.col("claim_id").alias("_claim"))
            .agg(F.greatest(F.coalesce(F.sum("covered_amount"), F.lit(0)), F.lit(0)).alias("paid")))
    services = (t.medical_services.where(F.col("claim_id").isNotNull()).distinct()
                .select(F.col("id").alias("service_id"), "claim_id", F.greatest(F.coalesce(money("price"), F.lit(0)), F.lit(0)).alias("due"),
                        F.floor(F.col("id") / STRETCH_IDS).alias("stretch")))
    before = _before_stretch(services, "claim_id", "stretch", {"before": F.sum("due")})
    left = before.join(paid, F.col("claim_id") == F.col("_claim"), "left").select(
        "claim_id", "stretch", (F.coalesce("paid", F.lit(0)) - F.col("before")).alias("left"))
    earlier = Window.partitionBy("claim_id", "stretch").orderBy("service_id").rowsBetween(Window.unboundedPreceding, -1)
    covered = F.greatest(F.least("due", F.col("left") - F.coalesce(F.sum("due").over(earlier), F.lit(0))), F.lit(0))
    return services.join(left, ["claim_id", "stretch"]).withColumn("covered", covered).select(
        "service_id", "claim_id", *[amount.cast("decimal(18,2)").alias(name) for name, amount in (
            ("due", F.col("due")), ("covered", F.col("covered")), ("open_amount", F.col("due") - F.col("covered")))])


def patient_statements(t: Tables, dates: DataFrame) -> DataFrame:
    """Each patient's claims and payments in order of date, with the balance after each.

    ``dates`` has the day of each payment (payment_id, paid_on); entries without
    a day come last.  Claims come before payments of the same day.  Entries
    without a patient or an amount are left out, and repeated ones count once.
    """
    claims = t.claims.where("patient_id IS NOT NULL")
    billed = claims.where("total IS NOT NULL").select(
        "patient_id", F.lit("claim").alias("kind"), F.col("id").alias("ref_id"), F.col("submitted").alias("entry_date"), F.col("total").alias("amount"))
    patients = claims.select("patient_id", F.col("id").alias("_claim")).distinct()
    paid_on = dates.select("payment_id", "paid_on").distinct()
    paid = (t.payments.where("covered_amount IS NOT NULL").distinct().join(patients, F.col("claim_id") == F.col("_claim"))
            .join(paid_on, F.col("id") == F.col("payment_id"), "left")
            .select("patient_id", F.lit("payment").alias("kind"), F.col("id").alias("ref_id"), F.col("paid_on").alias("entry_date"),
                    (-F.col("covered_amount")).alias("amount")))
    # A day is a stretch; the days of unknown date come after all others.
    day = F.coalesce(F.unix_date("entry_date"), F.lit(2**31 - 1))
    entries = billed.union(paid).distinct().withColumn("day", day)
    before = _before_stretch(entries, "patient_id", "day", {"entries": F.count(F.lit(1)), "owed": F.sum(money("amount"))})
    so_far = Window.partitionBy("patient_id", "day").orderBy("kind", "ref_id", "amount").rowsBetween(Window.unboundedPreceding, 0)
    return entries.join(before, ["patient_id", "day"]).select(
        "patient_id", (F.col("entries") + F.count(F.lit(1)).over(so_far)).alias("entry_no"), "entry_date", "kind", "ref_id",
        F.col("amount").cast("decimal(18,2)").alias("amount"), money(F.col("owed") + F.sum(money("amount")).over(so_far)).alias("balance"))


def care_episodes(t: Tables, days: int = 30) -> DataFrame:
    """Each patient's claims in episodes: a claim at most ``days`` days after the one before continues its episode.

    Claims without a patient or a day of submission are left out.  Episodes are
    found among the days on which a patient has claims, which are few.
    """
    claims = t.claims.where("patient_id IS NOT NULL AND submitted IS NOT NULL").distinct()
    by_day = Window.partitionBy("patient_id").orderBy("submitted")
    gap = F.datediff("submitted", F.lag("submitted").over(by_day))
    first_day = F.max(F.when(F.coalesce(F.col("gap") > days, F.lit(True)), F.col("submitted"))).over(by_day)
    episodes = (claims.select("patient_id", "submitted").distinct().withColumn("gap", gap)
                .select("patient_id", "submitted", first_day.alias("first_day")))
    return (claims.join(episodes, ["patient_id", "submitted"]).groupBy("patient_id", "first_day")
            .agg(F.max("submitted").alias("last_day"), F.countDistinct("id").alias("num_claims"), F.countDistinct("hospital_id").alias("num_hospitals"),
                 money(F.coalesce(F.sum("total"), F.lit(0))).alias("total_claimed")))


def overpriced_services(t: Tables, factor: int = 10) -> DataFrame:
    """Services that cost more than ``factor`` times the usual price of their type.

    The usual price is the (lower) median of the type's prices above zero, taken
    from the number of services at each price.  Services without a type are a
    type of their own.  Exact repeats count once.
    """
    services = t.medical_services.where("price > 0").distinct()
    up_to = Window.partitionBy("service_type").orderBy("price")
    usual = (services.groupBy("service_type", "price").agg(F.count(F.lit(1)).alias("n"))
             .select("service_type", "price", F.sum("n").over(up_to).alias("up_to"), F.sum("n").over(Window.partitionBy("service_type")).alias("all"))
             .where("2 * up_to >= all").groupBy(F.col("service_type").alias("_type")).agg(F.min("price").alias("usual_price")))
    return (services.join(usual, F.col("service_type").eqNullSafe(F.col("_type"))).where(F.col("price") > F.lit(factor) * F.col("usual_price"))
            .select(F.col("id").alias("service_id"), "claim_id", "service_type", *[F.col(c).cast("decimal(18,2)").alias(c) for c in ("price", "usual_price")]))
