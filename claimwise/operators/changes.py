"""Bulk inserts, updates and deletes over the claims tables.

Each change returns a new ``Tables`` bundle; nothing is modified in place.
Writing the bundle (see ``claimwise.sources.snapshot``) makes it durable in a
new location, so a change never overwrites a table that is being read.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimwise.functions import ascii_lower
from claimwise.operators.ids import assign_ids
from claimwise.schema import DOMAINS, FINISHED, REQUIRED, SCHEMAS, UNIQUE
from claimwise.sources.changes import Change, after
from claimwise.sources.tables import Tables


class BatchRefused(ValueError):
    """New or changed rows break a NOT NULL column, an allowed-value list or a unique name."""


def batch_problems(table: str, rows: DataFrame) -> DataFrame:
    """Rows of a batch that break a required column or an allowed-value list."""
    # A required column the batch leaves out is NULL in every row.
    checks: list[Column] = [F.col(c).isNull() if c in rows.columns else F.lit(True)
                            for c in REQUIRED[table]]
    for (tab, column), allowed in DOMAINS.items():
        if tab == table and column in rows.columns:
            checks.append(F.col(column).isNotNull() & ~F.col(column).isin(*allowed))
    return rows.where(reduce(lambda a, b: a | b, checks))


def taken_names(t: Tables, table: str, rows: DataFrame) -> DataFrame:
    """(name) of a batch's unique names that occur twice in it or that the table already has."""
    found = []
    for column in [c for tab, c in UNIQUE if tab == table and c in rows.columns]:
        names = rows.groupBy(F.col(column).alias("name")).agg(F.count(F.lit(1)).alias("n")).where("name IS NOT NULL")
        present = t.table(table).select(F.col(column).alias("name"))
        found += [names.where("n > 1").select("name"), names.select("name").join(present, "name", "left_semi")]
    return reduce(DataFrame.unionAll, found) if found else rows.sparkSession.createDataFrame([], "name string")


def insert_rows(t: Tables, table: str, rows: DataFrame, order_by: list[str | Column]) -> Tables:
    """Append a batch of rows with fresh ids, refusing it whole if any row is bad.

    ``rows`` carries the table's columns without ``id`` (omitted columns become
    NULL) plus whatever ``order_by`` needs; ids follow the table's current
    maximum in that order.  Raises ``BatchRefused`` when any row has a NULL in
    a required column, a value outside its allowed list, or a name that must be
    unique and is taken.
    """
    return after(t, {table: Change(numbered_rows(t, table, rows, order_by))})


def numbered_rows(t: Tables, table: str, rows: DataFrame, order_by: list[str | Column]) -> DataFrame:
    """The batch of ``insert_rows`` with the table's columns and fresh ids; raises ``BatchRefused`` like it."""
    schema = SCHEMAS[table]
    columns = [f.name for f in schema.fields if f.name != "id"]
    filled = rows.select(*[(F.col(c) if c in rows.columns else F.lit(None)).cast(schema[c].dataType).alias(c)
                           for c in columns],
                         *[c for c in rows.columns if c not in columns])
    if batch_problems(table, filled).limit(1).count() > 0:
        raise BatchRefused(f"batch for {table} breaks a NOT NULL column or allowed value")
    if any(tab == table for tab, _ in UNIQUE) and taken_names(t, table, filled).limit(1).count() > 0:
        raise BatchRefused(f"batch for {table} repeats a name that must be unique")
    return assign_ids(t.table(table), filled, order_by).select(*schema.names)


def _refused(table: str, column: str, value: Column | object) -> list[Column]:
    """Conditions under which ``column`` may not take ``value``; a constant that fits has none."""
    allowed, required = DOMAINS.get((table, column)), column in REQUIRED.get(table, ())
    if not isinstance(value, Column):
        bad = required if value is None else allowed is not None and value not in allowed
        return [F.lit(True)] if bad else []
    return ([value.isNull()] if required else []) + ([F.coalesce(~value.isin(*allowed), F.lit(False))] if allowed else [])


def update_where(t: Tables, table: str, condition: Column, values: dict[str, Column | object]) -> Tables:
    """Set ``values`` on the rows of ``table`` where ``condition`` is true.

    Rows where the condition is false or NULL are unchanged.  An update fires
    no lifecycle rule by itself.  Raises ``BatchRefused`` when a changed row
    would get a NULL in a required column or a value outside its allowed list.
    """
    check_update(t, table, condition, values)
    return t.with_table(table, with_values(t.table(table), condition, values))


def check_update(t: Tables, table: str, condition: Column, values: dict[str, Column | object]) -> None:
    """Raise ``BatchRefused`` if the update of ``update_where`` would write a value that the schema forbids."""
    df, hit = t.table(table), F.coalesce(condition, F.lit(False))
    refused = [check for column, value in values.items() for check in _refused(table, column, value)]
    if refused and df.where(hit & reduce(lambda a, b: a | b, refused)).limit(1).count() > 0:
        raise BatchRefused(f"update of {table} breaks a NOT NULL column or allowed value")
    for column in [c for tab, c in UNIQUE if tab == table and c in values]:
        names = with_values(df.withColumn("_hit", hit), condition, values).groupBy(column).agg(
            F.count(F.lit(1)).alias("n"), F.bool_or("_hit").alias("written"))
        if names.where(F.col(column).isNotNull() & F.col("written") & (F.col("n") > 1)).limit(1).count() > 0:
            raise BatchRefused(f"update of {table} repeats a name that must be unique")


def with_values(df: DataFrame, condition: Column, values: dict[str, Column | object]) -> DataFrame:
    """``df`` with ``values`` set where the condition is true."""
    def new_value(column: str) -> Column:
        value = values[column]
        value = value if isinstance(value, Column) else F.lit(value)
        return (F.when(F.coalesce(condition, F.lit(False)), value).otherwise(F.col(column))
                .cast(df.schema[column].dataType).alias(column))

    return df.select(*[new_value(c) if c in values else F.col(c) for c in df.columns])


def replacement(df: DataFrame, condition: Column, values: dict[str, Column | object]) -> Change:
    """The change that sets ``values`` where the condition is true.  Rows without an id are not changed."""
    ids = df.where(condition & F.col("id").isNotNull()).select("id").distinct()
    return Change(with_values(df.join(ids, "id", "left_semi"), condition, values), ids)


def delete_where(t: Tables, table: str, condition: Column) -> Tables:
    """Remove the rows of ``table`` where ``condition`` is true; no cascade.

    Rows where the condition is NULL stay, as in SQL.
    """
    return t.with_table(table, t.table(table).where(~F.coalesce(condition, F.lit(False))))


def starts_with_ignoring_ascii_case(column: str, prefix: str) -> Column:
    """``column`` begins with ``prefix``, ASCII letters compared without case.

    Only A-Z and a-z fold; every other character (accented letters, spaces)
    must match exactly, as a LIKE prefix does.  NULL for a NULL value.
    """
    head = F.substring(F.col(column), 1, len(prefix))
    folded = prefix.translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))
    return ascii_lower(head) == F.lit(folded)


def mark_service_finished(t: Tables, service_id: int) -> Tables:
    """Set every status record of one service to 'finished' (id and reason kept)."""
    return update_where(t, "service_status", F.col("medical_service_id") == F.lit(service_id),
                        {"status": FINISHED})


def finish_claim_services(t: Tables, claim_id: int) -> Tables:
    """Set every status record of every service of one claim to 'finished'.

    ``mark_service_finished`` does the same for a single service id.  Claims
    are not touched: an update fires no approval.
    """
    services = (t.medical_services.where(F.col("claim_id") == F.lit(claim_id))
                .select(F.col("id").alias("_sid")).distinct().withColumn("_hit", F.lit(True)))
    status = t.service_status
    joined = status.join(services, status["medical_service_id"] == services["_sid"], "left")
    updated = joined.select(
        "id", "medical_service_id",
        F.when(F.col("_hit"), F.lit(FINISHED)).otherwise(F.col("status")).alias("status"),
        "reason")
    return t.with_table("service_status", updated)


def delete_patients_by_prefix(t: Tables, prefix: str = "Ey") -> Tables:
    """Delete patients whose first name starts with ``prefix`` (ASCII case-blind)."""
    return delete_where(t, "patients", starts_with_ignoring_ascii_case("first_name", prefix))
