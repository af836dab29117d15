"""The claim lifecycle: pending seeding, approval on finish, purge on approval.

A claims database reacts to single-row writes with three rules:

* a new service gets a 'pending' status row (``seed_pending_status``);
* after a status row is inserted, its claim is approved when every status row
  of the claim's services is exactly 'finished' (``approve_finished_claims``);
* after a claim is updated to 'approved', every status row of its services is
  deleted (``purge_approved_statuses``).

Here they are set-based jobs over a batch of changes, with the same result as
applying the rows one at a time.  A batch of status rows
is applied per claim in arrival order without a loop: a claim whose existing
rows are all finished is approved by its first new row exactly when that row
is finished, and then the leading run of finished new rows is deleted with
the existing rows while the rest are kept (the first unfinished row blocks any
later approval).  That needs only per-claim aggregates (the first new row and
the first unfinished new row, both in arrival order), never a window over a
claim, so a claim holding a large share of all rows is combined map-side.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimwise.functions import not_exactly
from claimwise.operators.ids import current_max_id, number_rows
from claimwise.schema import APPROVED, CLAIM_PROGRESS, FINISHED, LANDED_STATUSES, MERGED_UPDATES, PENDING, SCHEMAS
from claimwise.sources.changes import Change, after
from claimwise.sources.tables import Tables
from claimwise.sources.workspace import checkpoint_root

STATUS_COLUMNS = [f.name for f in SCHEMAS["service_status"].fields]
CLAIM_COLUMNS = [f.name for f in SCHEMAS["claims"].fields]


def service_claims(t: Tables) -> DataFrame:
    """Distinct (service id, claim id) pairs of medical_services."""
    return (t.medical_services.where(F.col("id").isNotNull() & F.col("claim_id").isNotNull())
            .select(F.col("id").alias("_sid"), F.col("claim_id").alias("_claim")).distinct())


def _with_claim(rows: DataFrame, t: Tables, known_only: bool) -> DataFrame:
    """Attach each status-like row's claim id (``_claim``) through its service."""
    pairs = service_claims(t)
    joined = rows.join(pairs, rows["medical_service_id"] == pairs["_sid"], "left").drop("_sid")
    if known_only:
        claims = t.claims.where(F.col("id").isNotNull()).select(F.col("id").alias("_cid")).distinct()
        joined = (joined.join(claims, joined["_claim"] == claims["_cid"], "left")
                  .withColumn("_claim", F.when(F.col("_cid").isNotNull(), F.col("_claim")))
                  .drop("_cid"))
    return joined


def _existing_per_claim(t: Tables, claims: DataFrame) -> DataFrame:
    """For the given ``_claim`` ids: existing status rows and whether any blocks."""
    pairs = service_claims(t).join(claims, "_claim", "left_semi")
    statuses = t.service_status.select("medical_service_id", "status")
    rows = statuses.join(pairs, statuses["medical_service_id"] == pairs["_sid"])
    return (rows.groupBy("_claim")
            .agg(F.count(F.lit(1)).alias("existing_rows"),
                 F.bool_or(not_exactly("status", FINISHED)).alias("blocked")))


def _first_runs(batch: DataFrame, order: Column) -> DataFrame:
    """Per ``_claim``: batch size, first row's order, first unfinished row's order."""
    return (batch.where(F.col("_claim").isNotNull())
            .groupBy("_claim")
            .agg(F.count(F.lit(1)).alias("new_rows"),
                 F.min(order).alias("first_order"),
                 F.min(F.when(not_exactly("status", FINISHED), order)).alias("first_unfinished")))


@dataclass(frozen=True)
class StatusBatchOutcome:
    """Result of applying a batch of status rows.

    ``tables`` holds the updated claims and service_status; ``approved`` has one
    row per approved claim (claim_id, new_rows, removed_rows); ``refused`` holds
    the batch rows that were not accepted; ``changes`` are the added and removed
    rows alone.
    """

    tables: Tables
    approved: DataFrame
    refused: DataFrame
    changes: dict[str, Change] = field(default_factory=dict)


def arrival_order() -> Column:
    return F.struct("received_at", "feed_id")


def accept_status_feed(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Redeliveries count once; rows with a NULL status are refused."""
    distinct = feed.dropDuplicates(["feed_id"])
    return distinct.where(F.col("status").isNotNull()), distinct.where(F.col("status").isNull())


def _evaluate(t: Tables, batch: DataFrame, order: Column) -> DataFrame:
    """Per-claim outcome of a batch with ``_claim`` attached.

    One row per touched known claim: its batch size, the order of its first
    and first unfinished new row, its existing rows and an ``approved`` flag.
    """
    runs = _first_runs(batch, order)
    existing = _existing_per_claim(t, runs.select("_claim"))
    outcome = (runs.join(existing, "_claim", "left")
               .withColumn("existing_rows", F.coalesce(F.col("existing_rows"), F.lit(0)))
               .withColumn("approved",
                           ~F.coalesce(F.col("blocked"), F.lit(False))
                           & (F.col("first_unfinished").isNull()
                              | (F.col("first_unfinished") > F.col("first_order")))))
    return outcome


def approve_finished_claims(t: Tables, new_statuses: DataFrame,
                            order: Column | None = None) -> StatusBatchOutcome:
    """Approve claims whose status rows are all finished after a batch insert.

    Every batch row is appended (ids follow the current maximum in arrival
    order).  A claim is approved when its existing rows and its first batch row
    are exactly 'finished'; every claims row with its id becomes 'approved'
    and ``responded`` is kept.  No status row is deleted (the purge rule is
    ``purge_approved_statuses``).  ``approved`` lists claim_id and new_rows.
    """
    order = order if order is not None else arrival_order()
    accepted, refused = accept_status_feed(new_statuses)
    checkpoint_root(accepted.sparkSession)
    batch = _with_claim(accepted, t, known_only=True)
    outcome = _evaluate(t, batch, order)
    approved = (outcome.where("approved").select(F.col("_claim").alias("claim_id"), "new_rows")
                .checkpoint(eager=True))
    statuses = _append_statuses(t, accepted, order)
    claims = _approve_claims(t, approved)
    return StatusBatchOutcome(t.with_table("service_status", statuses).with_table("claims", claims),
                              approved.select("claim_id", F.col("new_rows").cast("long")), refused)


def _append_statuses(t: Tables, rows: DataFrame, order: Column) -> DataFrame:
    start = current_max_id(t.service_status)
    numbered = number_rows(rows, [order], "_seq")
    new_rows = numbered.select((F.col("_seq") + F.lit(start)).alias("id"), "medical_service_id",
                               "status", "reason")
    return t.service_status.unionByName(new_rows)


def _approve_claims(t: Tables, approved: DataFrame) -> DataFrame:
    ids = approved.select(F.col("claim_id").alias("_approved")).withColumn("_hit", F.lit(True))
    joined = t.claims.join(ids, t.claims["id"] == ids["_approved"], "left")
    return joined.select(*[
        F.when(F.col("_hit"), F.lit(APPROVED)).otherwise(F.col(c)).alias(c) if c == "overall_status"
        else F.col(c) for c in CLAIM_COLUMNS])


def approval_of(t: Tables, claim_ids: DataFrame) -> Change:
    """The change that sets every claims row of ``claim_ids`` (``claim_id``) to 'approved'."""
    rows = t.claims.join(claim_ids, t.claims["id"] == claim_ids["claim_id"], "left_semi")
    return Change(rows.withColumn("overall_status", F.lit(APPROVED)), claim_ids.select(F.col("claim_id").alias("id")))


def insert_statuses(t: Tables, rows: DataFrame) -> tuple[dict[str, Change], DataFrame]:
    """The changes that inserting status rows makes, one row at a time in id order.

    ``rows`` has the columns of service_status with new ids.  Each row that leaves all status
    rows of its claim 'finished' approves the claim and so deletes them.  Also
    returns the approved claims: claim_id, new_rows and removed_rows.
    """
    checkpoint_root(rows.sparkSession)
    # The batch and the per-claim outcome (one row per touched claim) feed
    # several writes; checkpointing them computes each once.
    batch = _with_claim(rows, t, known_only=True).checkpoint(eager=True)
    outcome = _evaluate(t, batch, F.col("id")).checkpoint(eager=True)
    approved = outcome.where("approved")
    bounds = approved.select("_claim", "first_unfinished", F.lit(True).alias("_is_approved"))
    tagged = batch.join(bounds, "_claim", "left")
    leading = F.col("first_unfinished").isNull() | (F.col("id") < F.col("first_unfinished"))
    purged_new = F.coalesce(F.col("_is_approved"), F.lit(False)) & leading
    removed_new = tagged.where(purged_new).groupBy("_claim").agg(F.count(F.lit(1)).alias("removed_new"))
    claim_ids = approved.select(F.col("_claim").alias("claim_id"))
    changes = {"service_status": Change(tagged.where(~purged_new).select(*STATUS_COLUMNS),
                                        _statuses_of_claims(t, claim_ids).select("id")),
               "claims": approval_of(t, claim_ids)}
    summary = (approved.join(removed_new, "_claim", "left")
               .select(F.col("_claim").alias("claim_id"), F.col("new_rows").cast("long"),
                       (F.col("existing_rows") + F.coalesce(F.col("removed_new"), F.lit(0)))
                       .cast("long").alias("removed_rows")))
    return changes, summary


def apply_status_feed(t: Tables, feed: DataFrame, order: Column | None = None) -> StatusBatchOutcome:
    """Insert a batch of status rows and apply approval and purge per claim.

    Redeliveries (same feed_id) count once and rows with a NULL status are
    refused.  Accepted rows are taken in arrival order (received_at, then
    feed_id).  Rows with no known service or claim are appended.  For an
    approved claim, every claims row becomes 'approved' (``responded`` kept),
    its existing status rows and the leading run of finished new rows are
    deleted, and the remaining new rows are appended.  ``approved`` lists
    claim_id, new_rows and removed_rows (existing plus new rows deleted).
    New rows take ids after the current maximum in arrival order.
    """
    accepted, refused = accept_status_feed(feed)
    start = current_max_id(t.service_status)
    numbered = number_rows(accepted, [order if order is not None else arrival_order()], "_seq")
    changes, approved = insert_statuses(t, numbered.select(
        (F.col("_seq") + F.lit(start)).alias("id"), "medical_service_id", "status", "reason"))
    return StatusBatchOutcome(after(t, changes), approved, refused, changes)


def _statuses_of_claims(t: Tables, claim_ids: DataFrame) -> DataFrame:
    """Status rows of the services of the given ``claim_id`` values, with the claim."""
    pairs = service_claims(t).join(claim_ids, F.col("_claim") == claim_ids["claim_id"], "left_semi")
    return t.service_status.join(pairs, t.service_status["medical_service_id"] == pairs["_sid"])


def purge_of(t: Tables, claim_ids: DataFrame) -> Change:
    """The change that deletes the status rows of the services of ``claim_ids``."""
    return Change(removed=_statuses_of_claims(t, claim_ids).select("id"))


def _purge_services_of(t: Tables, claim_ids: DataFrame) -> DataFrame:
    """service_status without the rows of the services of ``claim_ids``."""
    pairs = service_claims(t).join(claim_ids, F.col("_claim") == claim_ids["claim_id"], "left_semi")
    return t.service_status.join(pairs, t.service_status["medical_service_id"] == pairs["_sid"],
                                 "left_anti")


def seed_pending_status(t: Tables, new_services: DataFrame, order_by: list[str | Column]) -> DataFrame:
    """One 'pending' status row (reason NULL) per newly inserted service.

    ``new_services`` has ``medical_service_id`` and the ``order_by`` columns
    (insertion order); ids follow the current maximum status id.  A pending row
    never approves a claim, so no other rule fires.
    """
    start = current_max_id(t.service_status)
    numbered = number_rows(new_services, order_by, "_seq")
    return numbered.select((F.col("_seq") + F.lit(start)).alias("id"),
                           F.col("medical_service_id").cast("long"),
                           F.lit(PENDING).alias("status"),
                           F.lit(None).cast("string").alias("reason"))


@dataclass(frozen=True)
class ServiceFeedOutcome:
    """The tables after the feed, its ``inserted`` services with their status_id, and the ``refused`` rows."""

    tables: Tables
    inserted: DataFrame
    refused: DataFrame


def apply_service_feed(t: Tables, feed: DataFrame) -> ServiceFeedOutcome:
    """Insert a feed of new services with fresh ids, each with a pending row.

    Redeliveries count once; rows with a NULL service_type or price are
    refused; a NULL or unknown claim_id is accepted.  Accepted rows in arrival
    order get service ids and status ids after the current maxima.
    ``inserted`` has id, feed_id, claim_id, service_type, price, status_id.
    """
    distinct = feed.dropDuplicates(["feed_id"])
    ok = F.col("service_type").isNotNull() & F.col("price").isNotNull()
    accepted, refused = distinct.where(ok), distinct.where(~ok)
    service_start = current_max_id(t.medical_services)
    status_start = current_max_id(t.service_status)
    numbered = number_rows(accepted, [arrival_order()], "_seq")
    inserted = numbered.select((F.col("_seq") + F.lit(service_start)).alias("id"), "feed_id",
                               "claim_id", "service_type", "price",
                               (F.col("_seq") + F.lit(status_start)).alias("status_id"))
    return ServiceFeedOutcome(after(t, services_with_pending_rows(inserted)), inserted, refused)


def services_with_pending_rows(inserted: DataFrame) -> dict[str, Change]:
    """The changes that add services, each with a 'pending' row of id ``status_id``."""
    return {"medical_services": Change(inserted.select("id", "claim_id", "service_type", "price")),
            "service_status": Change(inserted.select(
                F.col("status_id").alias("id"), F.col("id").alias("medical_service_id"), F.lit(PENDING).alias("status"),
                F.lit(None).cast("string").alias("reason")))}


def winning_changes(updates: DataFrame) -> DataFrame:
    """Per claim_id, the change with the latest updated_at (ties: higher feed_id).

    Redeliveries count once.  ``max_by`` is an aggregate, so a claim with many
    changes is reduced map-side.
    """
    distinct = updates.dropDuplicates(["feed_id"])
    columns = [c for c in distinct.columns]
    latest = F.max_by(F.struct(*columns), F.struct("updated_at", "feed_id"))
    return distinct.groupBy("claim_id").agg(latest.alias("_w")).select("_w.*")


def _approved_replacements(t: Tables, winners: DataFrame) -> DataFrame:
    """Winning upserts that replace an existing claim and set it to 'approved'."""
    existing = t.claims.where(F.col("id").isNotNull()).select(F.col("id").alias("_existing"))
    return (winners.where((F.col("op") == F.lit("upsert"))
                          & (F.col("overall_status") == F.lit(APPROVED)))
            .join(existing, F.col("claim_id") == existing["_existing"], "left_semi")
            .select("claim_id"))


def purge_approved_statuses(t: Tables, updates: DataFrame) -> tuple[Tables, DataFrame]:
    """Delete all status rows of claims that an update sets to 'approved'.

    Updated claims are the winning changes that upsert an existing claim id
    with overall_status exactly 'approved' (a claim that was approved already
    counts too).  New claims and deletes purge nothing.  Returns the new
    tables and the deleted rows (with their claim_id).
    """
    claim_ids = _approved_replacements(t, winning_changes(updates))
    deleted = _statuses_of_claims(t, claim_ids).select(*STATUS_COLUMNS, F.col("_claim").alias("claim_id"))
    return t.with_table("service_status", _purge_services_of(t, claim_ids)), deleted


def claim_update_changes(t: Tables, updates: DataFrame, merged: DataFrame | None = None,
                         start: Tables | None = None) -> dict[str, Change]:
    """The changes that merging a feed of claim updates makes, with the record ``merged_updates``.

    ``merged`` is that record of earlier merges: changes that are not newer than
    the one merged last for their claim do nothing, so a feed can be merged
    again, or in parts that arrive in any order.  With ``start``, the tables before the first part,
    claims count as existing if they did so there, and status rows deleted for a
    claim come back when a later part shows that its newest change does not
    approve it.
    """
    checkpoint_root(updates.sparkSession)
    winners = winning_changes(updates)
    merged = merged if merged is not None else updates.sparkSession.createDataFrame([], MERGED_UPDATES)
    known = merged.select(F.col("id").alias("_known"), F.struct("updated_at", "feed_id").alias("_newest"), "purged")
    existing = (start or t).claims.select(F.col("id").alias("_existing")).distinct()
    existing = existing.join(winners, existing["_existing"] == winners["claim_id"], "left_semi")
    purges = (F.col("op") == F.lit("upsert")) & (F.col("overall_status") == F.lit(APPROVED)) & F.col("_existing").isNotNull()
    news = (winners.join(known, winners["claim_id"] == known["_known"], "left")
            .where(F.col("_newest").isNull() | (F.struct("updated_at", "feed_id") > F.col("_newest")))
            .join(existing, F.col("claim_id") == existing["_existing"], "left")
            .withColumn("_purges", F.coalesce(purges, F.lit(False))).checkpoint(eager=True))
    ids = news.select(F.col("claim_id").alias("id"))
    upserts = news.where(F.col("op") == F.lit("upsert")).select(
        F.col("claim_id").alias("id"), *[c for c in CLAIM_COLUMNS if c != "id"])
    purged = _statuses_of_claims(t, news.where("_purges").select("claim_id")).select("id")
    back = None if start is None else _statuses_of_claims(
        start, news.where("purged AND NOT _purges").select("claim_id")).select(*STATUS_COLUMNS)
    return {"claims": Change(upserts, ids), "service_status": Change(back, purged),
            "merged_updates": Change(news.select(F.col("claim_id").alias("id"), "updated_at", "feed_id",
                                                 F.col("_purges").alias("purged")), ids)}


def merge_claim_updates(t: Tables, updates: DataFrame) -> Tables:
    """Merge a change feed into claims by claim id, latest change wins.

    A winning delete removes every claims row with the id; a winning upsert
    replaces them with one row of the change's values (NULLs included) or adds
    it.  Claims without a change are kept as they are.  Status rows of claims
    replaced with overall_status 'approved' are deleted.  ``claim_update_changes``
    also keeps a record, with which merging a feed again changes nothing.
    """
    return after(t, claim_update_changes(t, updates))


def replay_status_history(t: Tables) -> DataFrame:
    """Replay every status row in id order through the approval and purge rules.

    Starting from no status rows, inserting a claim's rows one by one approves
    the claim (and deletes its rows) whenever all its present rows are
    finished; so a claim is approved exactly when its first row is finished,
    its leading run of finished rows is deleted and later rows stay.

    Columns: claim_id, approved, kept_rows, deleted_rows.
    """
    rows = t.service_status.where(F.col("id").isNotNull()).dropDuplicates(["id"])
    with_claim = _with_claim(rows, t, known_only=False).where(F.col("_claim").isNotNull())
    runs = _first_runs(with_claim, F.col("id"))
    bounded = with_claim.join(runs.select("_claim", "first_unfinished", "new_rows"), "_claim")
    leading = F.col("first_unfinished").isNull() | (F.col("id") < F.col("first_unfinished"))
    counted = (bounded.groupBy("_claim")
               .agg(F.count(F.lit(1)).alias("n"), F.count_if(leading).alias("deleted_rows")))
    return counted.select(F.col("_claim").alias("claim_id"),
                          (F.col("deleted_rows") > 0).alias("approved"),
                          (F.col("n") - F.col("deleted_rows")).alias("kept_rows"),
                          F.col("deleted_rows").cast("long"))


def _approves(progress: str = "") -> Column:
    """Whether a claim's progress approves it: nothing blocks it and its first event is finished."""
    first, unfinished = F.col(f"{progress}first_order"), F.col(f"{progress}first_unfinished")
    return ~F.col(f"{progress}blocked") & (unfinished.isNull() | (unfinished > first))


def status_event_changes(start: Tables, events: DataFrame, landed: DataFrame, progress: DataFrame) -> dict[str, Change]:
    """The changes that bring the tables from earlier status events up to date with more of them.

    ``start`` are the tables before the first event; ``landed`` and ``progress`` are the
    records that earlier calls left, and ``events`` are new accepted rows of the status
    feed.  Afterwards the tables are as if ``apply_status_feed`` had got all events at
    once.  An event that arrives late can only change what happened after it, so
    only landed events that follow the earliest new one are read again.
    """
    checkpoint_root(events.sparkSession)
    fresh = (_with_claim(events, start, known_only=True)
             .select(F.col("feed_id").alias("id"), F.col("_claim").alias("claim_id"), "medical_service_id", "status",
                     "reason", "received_at").checkpoint(eager=True))
    order = F.struct("received_at", F.col("id").alias("feed_id"))
    earliest = fresh.agg(F.min(order).alias("o")).first()["o"]
    if earliest is None:
        return {}
    after_it = (F.col("received_at") >= F.lit(earliest.received_at)) & (
        (F.col("received_at") > F.lit(earliest.received_at)) | (F.col("id") > F.lit(earliest.feed_id)))
    later = landed.where(after_it).checkpoint(eager=True)
    # Ids of status rows follow the order of arrival, so later ones move on.
    first_id = later.agg(F.min("status_id")).first()[0]
    if first_id is None:
        first_id = (current_max_id(landed, "status_id") or current_max_id(start.service_status)) + 1
    numbered = (number_rows(later.drop("status_id").unionByName(fresh), [order], "_seq")
                .withColumn("status_id", F.col("_seq") + F.lit(first_id - 1)))

    new = _first_runs(fresh.withColumnRenamed("claim_id", "_claim"), order).drop("new_rows")
    known = progress.join(new, progress["id"] == new["_claim"], "left_semi")
    unknown = new.join(known.select(F.col("id").alias("_claim")), "_claim", "left_anti")
    existing = (unknown.select("_claim").join(_existing_per_claim(start, unknown.select("_claim")), "_claim", "left")
                .select(F.col("_claim").alias("id"), F.coalesce("existing_rows", F.lit(0)).cast("long").alias("existing_rows"),
                        F.coalesce("blocked", F.lit(False)).alias("blocked"), F.lit(None).cast(CLAIM_PROGRESS["first_order"].dataType)
                        .alias("first_order"), F.lit(None).cast(CLAIM_PROGRESS["first_order"].dataType).alias("first_unfinished")))
    before = known.unionByName(existing).select("id", "existing_rows", "blocked", F.col("first_order").alias("old_first_order"),
                                                F.col("first_unfinished").alias("old_first_unfinished"), F.col("blocked").alias("old_blocked"))
    touched = (before.join(new, before["id"] == new["_claim"])
               .withColumn("first_order", F.least("first_order", "old_first_order"))
               .withColumn("first_unfinished", F.least("first_unfinished", "old_first_unfinished"))
               .withColumn("was", F.col("old_first_order").isNotNull() & _approves("old_"))
               .withColumn("now", _approves()).checkpoint(eager=True))
    current = touched.select(*CLAIM_PROGRESS.names)
    others = (progress.join(later.select(F.col("claim_id").alias("id")).distinct(), "id", "left_semi")
              .join(current.select("id"), "id", "left_anti"))
    approved = current.unionByName(others.select(*CLAIM_PROGRESS.names)).where(_approves()).select(
        F.col("id").alias("_approved"), "first_unfinished")
    tagged = numbered.join(approved, numbered["claim_id"] == approved["_approved"], "left")
    gone = F.col("_approved").isNotNull() & (F.col("first_unfinished").isNull() | (order < F.col("first_unfinished")))
    kept = tagged.where(~gone).select(F.col("status_id").alias("id"), "medical_service_id", "status", "reason")

    approvals = touched.where("now AND NOT was").select(F.col("id").alias("claim_id"))
    withdrawn = touched.where("was AND NOT now").select(F.col("id").alias("claim_id"))
    approval = approval_of(start, approvals)
    back = start.claims.join(withdrawn, start.claims["id"] == withdrawn["claim_id"], "left_semi")
    return {
        "service_status": Change(kept.unionByName(_statuses_of_claims(start, withdrawn).select(*STATUS_COLUMNS)),
                                 later.select(F.col("status_id").alias("id"))
                                 .unionByName(_statuses_of_claims(start, approvals).select("id"))),
        "claims": Change(approval.added.unionByName(back), approval.removed.unionByName(withdrawn.select(F.col("claim_id").alias("id")))),
        "landed_statuses": Change(numbered.select(*LANDED_STATUSES.names), later.select("id")),
        "claim_progress": Change(current, current.select("id"))}


def approvals_so_far(landed: DataFrame, progress: DataFrame) -> DataFrame:
    """The approved claims by the records of ``status_event_changes``: claim_id and removed_rows."""
    approved = progress.where(_approves())
    order = F.struct("received_at", landed["id"].alias("feed_id"))
    leading = F.col("first_unfinished").isNull() | (order < F.col("first_unfinished"))
    removed = (landed.join(approved.select(F.col("id").alias("_claim"), "first_unfinished"), landed["claim_id"] == F.col("_claim"))
               .where(leading).groupBy("_claim").agg(F.count(F.lit(1)).alias("n")))
    return approved.join(removed, approved["id"] == removed["_claim"]).select(
        approved["id"].alias("claim_id"), (F.col("existing_rows") + F.col("n")).alias("removed_rows"))
