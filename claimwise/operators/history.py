"""What happened to claims and services over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimwise.sources.tables import Tables


def claim_status_history(t: Tables, updates: DataFrame) -> DataFrame:
    """Every status that a claim has had and when it held.

    A claim starts with its status in ``claims`` (rows that disagree: the first
    in code point order, NULL last) and changes with each update; of updates at
    the same time only that of the highest feed_id counts.  A period ends with
    a different status or when the claim is deleted.  ``valid_from`` is NULL for
    the start, ``valid_to`` for what still holds.
    """
    start = t.claims.where(F.col("id").isNotNull()).groupBy(F.col("id").alias("claim_id")).agg(
        F.min("overall_status").alias("overall_status"))
    last = F.max_by(F.struct("op", "overall_status"), "feed_id").alias("u")
    changes = updates.groupBy("claim_id", "updated_at").agg(last).select(
        "claim_id", F.col("u.overall_status").alias("overall_status"), F.col("updated_at").alias("valid_from"),
        (F.col("u.op") == F.lit("delete")).alias("deleted"))
    versions = start.withColumns({"valid_from": F.lit(None).cast("timestamp"), "deleted": F.lit(False)}).unionByName(changes)
    # Spark sorts NULL first, so the start comes before all updates.
    by_time = Window.partitionBy("claim_id").orderBy("valid_from")
    before = F.lag(F.struct("deleted", F.when(~F.col("deleted"), F.col("overall_status")).alias("status"))).over(by_time)
    now = F.struct("deleted", F.when(~F.col("deleted"), F.col("overall_status")).alias("status"))
    turns = versions.withColumn("_turn", ~now.eqNullSafe(before)).where("_turn")
    return (turns.withColumn("valid_to", F.lead("valid_from").over(by_time)).where(~F.col("deleted"))
            .select("claim_id", "overall_status", "valid_from", "valid_to"))


def service_status_durations(t: Tables) -> DataFrame:
    """Per service type and final state, how many status rows services with two or more of them took.

    Exact repeats count once, and status rows of unknown services not at all.
    """
    rows = t.service_status.distinct().groupBy("medical_service_id").agg(
        F.count(F.lit(1)).alias("n"), F.max_by("status", "id").alias("final_status")).where("n >= 2")
    services = t.medical_services.select("id", "service_type").distinct()
    return (services.join(rows, services["id"] == rows["medical_service_id"]).groupBy("service_type", "final_status")
            .agg(F.count(F.lit(1)).alias("num_services"), F.sum("n").alias("num_rows"))
            .withColumn("avg_rows", F.col("num_rows") / F.col("num_services")))
