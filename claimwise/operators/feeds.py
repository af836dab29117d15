"""The three change feeds applied together in order of time.

A claim's status rows are all deleted at certain moments: when a finished row
arrives while the claim exists and has no unfinished row, and when an existing
claim is replaced by an approved one.  So what is left of a claim is what came
after the last such moment.  Replacements and deletes of a claim cut its time
into stretches, in each of which the first unfinished row ends all approvals.
That takes only minima and maxima per claim and stretch, never a walk through
all rows of a claim, so a claim with a large share of all rows is combined where
its rows are.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimwise.functions import not_exactly
from claimwise.operators import lifecycle
from claimwise.operators.ids import current_max_id, number_rows
from claimwise.schema import APPROVED, DOMAINS, FINISHED, PENDING, SCHEMAS
from claimwise.sources.changes import Change
from claimwise.sources.tables import Tables

SERVICE, STATUS, UPDATE = 0, 1, 2


@dataclass(frozen=True)
class FeedsOutcome:
    """changes: of the tables; claims: one row per claim that the feeds are about; refused: rows by feed."""

    changes: dict[str, Change]
    claims: DataFrame
    refused: dict[str, DataFrame]


def _moment(at: str, kind: int) -> Column:
    return F.struct(F.col(at).alias("at"), F.lit(kind).alias("kind"), F.col("feed_id"))


def _accepted(feed: DataFrame, good: Column) -> tuple[DataFrame, DataFrame]:
    rows, good = feed.dropDuplicates(["feed_id"]), F.coalesce(good, F.lit(False))
    return rows.where(good), rows.where(~good)


def _versions(t: Tables, updates: DataFrame) -> DataFrame:
    """The updates with ``moment``, ``existed`` (their claim, just before), ``exists`` (after) and ``stretch``.

    A replacement of an existing claim by an approved one starts a new stretch.
    """
    ids = t.claims.select(F.col("id").alias("_id")).distinct()
    by_claim = Window.partitionBy("claim_id").orderBy("moment")
    upsert = F.col("op") == F.lit("upsert")
    return (updates.withColumn("moment", _moment("updated_at", UPDATE))
            .join(ids, updates["claim_id"] == ids["_id"], "left")
            .withColumn("exists", upsert)
            .withColumn("existed", F.coalesce(F.lag("exists").over(by_claim), F.col("_id").isNotNull())).drop("_id")
            .withColumn("purges", upsert & F.col("existed") & F.coalesce(F.col("overall_status") == F.lit(APPROVED), F.lit(False)))
            .withColumn("stretch", F.sum(F.col("purges").cast("long")).over(by_claim)).checkpoint())


def _new_rows(t: Tables, services: DataFrame, statuses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The new services with ids, and all new status rows with ``moment``, claim and ids in order of time."""
    first_service = current_max_id(t.medical_services) + 1
    services = number_rows(services.withColumn("moment", _moment("received_at", SERVICE)), ["moment"], "_seq").select(
        (F.col("_seq") + F.lit(first_service - 1)).alias("id"), "claim_id", "service_type", "price", "moment")
    pending = services.select(F.col("id").alias("medical_service_id"), F.lit(PENDING).alias("status"),
                              F.lit(None).cast("string").alias("reason"), "claim_id", "moment")
    known = lifecycle.service_claims(t)
    reported = (statuses.withColumn("moment", _moment("received_at", STATUS))
                .join(known, statuses["medical_service_id"] == known["_sid"], "left")
                .select("medical_service_id", "status", "reason", F.col("_claim").alias("claim_id"), "moment"))
    first_status = current_max_id(t.service_status) + 1
    rows = number_rows(pending.unionByName(reported), ["moment"], "_seq")
    return services, rows.withColumn("id", F.col("_seq") + F.lit(first_status - 1)).drop("_seq")


def apply_all_feeds(t: Tables, service_feed: DataFrame, status_feed: DataFrame, claim_updates: DataFrame) -> FeedsOutcome:
    """Apply new services, new statuses and claim changes one by one in order of arrival.

    Redelivered rows (same feed_id) count once.  Rows that arrive at the same time go
    by feed in the order of the arguments, then by feed_id.  Rows that would write a NULL into a
    required column or a value outside its list are refused.  Services of the
    status feed are looked up in medical_services as it was before.  ``claims``
    has claim_id, approvals (by finished status rows), deleted_rows, status_rows
    (left at the end, exact repeats once) and in_claims (at the end).
    """
    services, bad_services = _accepted(service_feed, F.col("service_type").isNotNull() & F.col("price").isNotNull())
    statuses, bad_statuses = _accepted(status_feed, F.col("status").isin(*DOMAINS["service_status", "status"]))
    fits = (F.col("submitted").isNotNull() & F.col("total").isNotNull()
            & (F.col("overall_status").isNull() | F.col("overall_status").isin(*DOMAINS["claims", "overall_status"])))
    updates, bad_updates = _accepted(claim_updates, (F.col("op") == F.lit("delete")) | fits)

    new_services, new_rows = _new_rows(t, services, statuses)
    versions = _versions(t, updates)
    touched = (new_rows.select("claim_id").unionByName(versions.select("claim_id"))
               .where(F.col("claim_id").isNotNull()).distinct())
    ids = t.claims.select(F.col("id").alias("_id")).distinct()
    marks = versions.groupBy("claim_id").agg(F.sort_array(F.collect_list(F.struct("moment", "exists", "stretch"))).alias("marks"))
    states = (touched.join(ids, touched["claim_id"] == ids["_id"], "left").join(marks, "claim_id", "left")
              .select(F.col("claim_id").alias("_claim"), F.col("_id").isNotNull().alias("at_start"), "marks").checkpoint())

    pairs = lifecycle.service_claims(t).join(states.select("_claim"), "_claim", "left_semi")
    old = t.service_status.distinct()
    old = old.join(pairs, old["medical_service_id"] == pairs["_sid"]).select(
        *SCHEMAS["service_status"].names, F.col("_claim").alias("claim_id"), F.lit(None).cast(new_rows.schema["moment"].dataType).alias("moment"))
    mark = F.try_element_at(F.filter("marks", lambda m: m["moment"] < F.col("moment")), F.lit(-1))
    rows = (old.unionByName(new_rows.where(F.col("claim_id").isNotNull()))
            .join(states, F.col("claim_id") == F.col("_claim")).withColumn("_mark", mark)
            .withColumn("exists", F.coalesce(F.col("_mark.exists"), F.col("at_start")))
            .withColumn("stretch", F.coalesce(F.col("_mark.stretch"), F.lit(0)))
            .drop("_claim", "_mark", "marks", "at_start").checkpoint())

    unfinished = (rows.where(not_exactly("status", FINISHED)).groupBy("claim_id", "stretch")
                  .agg(F.bool_or(F.col("moment").isNull()).alias("from_start"), F.min("moment").alias("first_unfinished")))
    approving = (rows.where((F.col("moment.kind") == STATUS) & (F.col("status") == F.lit(FINISHED)) & F.col("exists"))
                 .join(unfinished, ["claim_id", "stretch"], "left")
                 .where(~F.coalesce("from_start", F.lit(False))
                        & (F.col("first_unfinished").isNull() | (F.col("moment") < F.col("first_unfinished")))))
    wiped = (approving.select("claim_id", "moment", F.lit(True).alias("approval"))
             .unionByName(versions.where("purges").select("claim_id", "moment", F.lit(False).alias("approval")))
             .groupBy("claim_id").agg(F.max("moment").alias("last_wipe"), F.count_if("approval").alias("approvals"),
                                      F.max(F.when(F.col("approval"), F.col("moment"))).alias("last_approval")).checkpoint())

    gone = F.col("last_wipe").isNotNull() & (F.col("moment").isNull() | (F.col("moment") <= F.col("last_wipe")))
    judged = rows.join(wiped.select("claim_id", "last_wipe"), "claim_id", "left").withColumn("gone", gone)
    counts = judged.groupBy("claim_id").agg(F.count_if("gone").alias("deleted_rows"), F.count_if(~F.col("gone")).alias("status_rows"))
    claims = (states.withColumnRenamed("_claim", "claim_id").join(counts, "claim_id", "left").join(wiped, "claim_id", "left")
              .select("claim_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("approvals", "deleted_rows", "status_rows")],
                      F.coalesce(F.try_element_at("marks", F.lit(-1))["exists"], F.col("at_start")).alias("in_claims")))

    status_columns = SCHEMAS["service_status"].names
    kept = judged.where(F.col("moment").isNotNull() & ~F.col("gone")).select(*status_columns).unionByName(
        new_rows.where(F.col("claim_id").isNull()).select(*status_columns))
    changes = {"medical_services": Change(new_services.select(*SCHEMAS["medical_services"].names)),
               "service_status": Change(kept, judged.where(F.col("moment").isNull() & F.col("gone")).select("id")),
               "claims": _claims_after(t, versions, wiped)}
    return FeedsOutcome(changes, claims, {"service_feed": bad_services, "status_feed": bad_statuses, "claim_updates": bad_updates})


def _claims_after(t: Tables, versions: DataFrame, wiped: DataFrame) -> Change:
    """Claims as their last update left them, approved if a finished status row came later."""
    values = [c for c in SCHEMAS["claims"].names if c != "id"]
    last = (versions.groupBy("claim_id").agg(F.max_by(F.struct("exists", *values), "moment").alias("v"), F.max("moment").alias("changed")))
    approved = wiped.where(F.col("last_approval").isNotNull()).select("claim_id", "last_approval")
    updated = last.join(approved, "claim_id", "left").where("v.exists").select(F.col("claim_id").alias("id"), *[
        F.when(F.col("last_approval") > F.col("changed"), F.lit(APPROVED)).otherwise(F.col(f"v.{c}")).alias(c)
        if c == "overall_status" else F.col(f"v.{c}") for c in values])
    others = lifecycle.approval_of(t, approved.join(last, "claim_id", "left_anti").select("claim_id"))
    removed = [others.removed, last.select(F.col("claim_id").alias("id"))]
    return Change(others.added.unionByName(updated), reduce(DataFrame.unionByName, removed))
