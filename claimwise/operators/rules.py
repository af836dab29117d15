"""Inserts and updates of any table that fire the lifecycle rules.

* A service that is inserted gets a 'pending' status row.
* A status row that leaves all status rows of its claim 'finished' approves the claim.
* An update that leaves a claim 'approved', also that of the rule before,
  deletes the status rows of the claim's services.

A change is refused whole if it would write a value that the schema forbids.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwise.operators import lifecycle
from claimwise.operators.changes import BatchRefused, check_update, numbered_rows, replacement, with_values
from claimwise.schema import APPROVED
from claimwise.sources.changes import Change, start_changes, write_change
from claimwise.sources.tables import Tables, load_tables


@dataclass(frozen=True)
class Insert:
    """New rows of ``table``, without ids, made from the tables as they are at that point, in ``order_by`` order."""

    table: str
    rows: Callable[[Tables], DataFrame]
    order_by: list[str | Column]

    def effects(self, t: Tables) -> tuple[dict[str, Change], int]:
        """All changes that the insert makes, and its number of rows."""
        rows = numbered_rows(t, self.table, self.rows(t), self.order_by).checkpoint()
        changes = {self.table: Change(rows)}
        if self.table == "medical_services":
            ids = rows.select(F.col("id").alias("medical_service_id"))
            changes["service_status"] = Change(lifecycle.seed_pending_status(t, ids, ["medical_service_id"]))
        elif self.table == "service_status":
            changes, _ = lifecycle.insert_statuses(t, rows)
        return changes, rows.count()


@dataclass(frozen=True)
class Update:
    """New ``values`` for the rows of ``table`` where ``condition`` is true.  Rows without an id are not changed."""

    table: str
    condition: Column
    values: dict[str, Column | object]

    def effects(self, t: Tables) -> tuple[dict[str, Change], int]:
        """All changes that the update makes, and the number of rows that it is about."""
        check_update(t, self.table, self.condition, self.values)
        df = t.table(self.table)
        changed = df.where(self.condition & F.col("id").isNotNull())
        changes = {self.table: replacement(df, self.condition, self.values)}
        if self.table == "claims":
            approved = (with_values(changed.withColumn("claim_id", F.col("id")), self.condition, self.values)
                        .where(F.col("overall_status") == F.lit(APPROVED)).select("claim_id").distinct())
            changes["service_status"] = lifecycle.purge_of(t, approved)
        return changes, changed.count()


def apply_changes(spark: SparkSession, path: str, root: str, changes: list[Insert | Update]) -> list[tuple]:
    """Apply the changes in order to the tables in ``path`` and store them in ``root``, a folder of changes.

    Each change sees the tables as the one before left them.  Returns for each its
    position from 1, whether it was accepted, the rows it changed itself, then
    the rows in service_status and the approved claims, and why it was refused.
    """
    start_changes(spark, root, path)
    report, counts = [], None
    for position, change in enumerate(changes, 1):
        t = load_tables(spark, root)
        try:
            effects, changed_rows = change.effects(t)
            write_change(spark, root, effects)
            reason, counts = None, None
        except BatchRefused as refusal:
            changed_rows, reason = 0, str(refusal)
        if counts is None:
            t = load_tables(spark, root)
            counts = t.service_status.count(), t.claims.where(F.col("overall_status") == F.lit(APPROVED)).count()
        report.append((position, reason is None, changed_rows, *counts, reason))
    return report
