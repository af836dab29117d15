"""Distinct counts and response-time quantiles per insurer.

``approx_distinct_claimants`` uses Spark's HyperLogLog++ sketch, which is
merged map-side, so a huge insurer costs one small sketch per partition.
``response_days_quantiles`` is exact: response days are whole numbers in a
narrow range, so a histogram of (insurer, days) counts, summed map-side and
then accumulated per insurer, gives every quantile without sorting raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimwise.functions import days_between
from claimwise.sources.tables import Tables


def approx_distinct_claimants(t: Tables, relative_sd: float = 0.01) -> DataFrame:
    """Approximate distinct patients with claims per insurer_id.

    ``relative_sd`` is the sketch's relative standard error (1% by default,
    so the estimate is within 5% with overwhelming probability).

    Columns: insurer_id, num_claims, approx_patients.
    """
    return (t.claims.where(F.col("insurer_id").isNotNull())
            .groupBy("insurer_id")
            .agg(F.count(F.lit(1)).alias("num_claims"),
                 F.approx_count_distinct("patient_id", relative_sd).cast("double")
                 .alias("approx_patients")))


def _quantile(q_num: int, q_den: int) -> Column:
    """Smallest day value whose running count reaches q_num/q_den of the total."""
    reached = F.col("running") * q_den >= F.col("n") * q_num
    return F.min(F.when(reached, F.col("days"))).cast("double")


def response_days_quantiles(t: Tables) -> DataFrame:
    """Median and 90th percentile of response days per insurer name.

    The q-quantile is the smallest d with at least q x n values <= d.

    Columns: insurer_company, n_answered, p50_days, p90_days.
    """
    days = (t.claims.where(F.col("submitted").isNotNull() & F.col("responded").isNotNull())
            .select("insurer_id", days_between("responded", "submitted").alias("days")))
    per_insurer = days.groupBy("insurer_id", "days").agg(F.count(F.lit(1)).alias("k"))
    histogram = (t.insurers.join(per_insurer, t.insurers["id"] == per_insurer["insurer_id"])
                 .groupBy("insurer_company", "days").agg(F.sum("k").alias("k")))
    ordered = Window.partitionBy("insurer_company").orderBy("days").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy("insurer_company")
    running = (histogram.withColumn("running", F.sum("k").over(ordered))
               .withColumn("n", F.sum("k").over(whole)))
    return (running.groupBy("insurer_company")
            .agg(F.max("n").cast("long").alias("n_answered"),
                 _quantile(1, 2).alias("p50_days"), _quantile(9, 10).alias("p90_days")))
