"""Data-quality audits: the schema's constraints, checked over whole tables.

Parquet stores the claims tables without enforcing NOT NULL, CHECK, PRIMARY
KEY, UNIQUE or FOREIGN KEY constraints, so each audit reports the rows that
break one.  Every audit returns one row per violation with the columns
``table_name, column_name, row_id, value``.  Key checks count rows per key,
so a key repeated millions of times takes the memory of one row and is never
gathered into one window partition.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimwise.functions import dealt, part_count
from claimwise.schema import DOMAINS, FOREIGN_KEYS, REQUIRED, TABLE_NAMES, UNIQUE
from claimwise.sources.tables import Tables

VIOLATION_COLUMNS = ("table_name", "column_name", "row_id", "value")
#: Copies of a shared id that are made at a time.
REPEATS = 10_000


def _violations(df: DataFrame, table: str, column: str | Column, value: Column) -> DataFrame:
    column_name = F.lit(column) if isinstance(column, str) else column
    return df.select(F.lit(table).alias("table_name"), column_name.alias("column_name"),
                     F.col("id").cast("long").alias("row_id"), value.cast("string").alias("value"))


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def audit_not_null(t: Tables) -> DataFrame:
    """Every NULL in the fourteen columns the schema declares NOT NULL.

    One scan per table: rows with any NULL in a required column are kept
    (the test reaches the Parquet reader) and expanded to one row per NULL
    column.  Empty strings are not NULL.
    """
    parts = []
    for table, columns in REQUIRED.items():
        df = t.table(table)
        any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in columns])
        flags = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns])
        nulls = (df.where(any_null)
                 .select("id", F.explode(F.filter(flags, lambda x: x.isNotNull())).alias("col")))
        parts.append(_violations(nulls, table, F.col("col"), F.lit(None)))
    return _union(parts)


def audit_domains(t: Tables) -> DataFrame:
    """Every value outside the four allowed-value lists; NULL passes.

    Comparison is exact, so 'f', 'Approved' and 'pending ' are violations.
    """
    parts = []
    for (table, column), allowed in DOMAINS.items():
        df = t.table(table)
        bad = df.where(F.col(column).isNotNull() & ~F.col(column).isin(*allowed))
        parts.append(_violations(bad, table, column, F.col(column)))
    return _union(parts)


def _shared(df: DataFrame, column: str) -> DataFrame:
    """Rows whose non-NULL ``column`` value occurs in more than one row."""
    repeated = (df.where(F.col(column).isNotNull()).groupBy(column)
                .agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1))
    return df.join(repeated, column, "left_semi")


def audit_primary_keys(t: Tables) -> DataFrame:
    """Rows whose id is NULL or shared with another row of the same table.

    Rows with the same id give the same violation, so an id is counted and then
    repeated as often as it occurs.
    """
    parts = []
    for table in TABLE_NAMES:
        rows = t.table(table)
        ids = dealt(rows.where("id IS NOT NULL").select("id"), "id", part_count(rows))
        shared = ids.groupBy("id").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
        # In two steps, so that no array gets long.
        blocks = shared.select("id", "n", F.explode(F.expr(f"sequence(0L, n - 1, {REPEATS}L)")).alias("done"))
        repeated = blocks.select("id", F.explode(F.expr(f"array_repeat(1, int(least(n - done, {REPEATS})))"))).select("id")
        parts.append(_violations(rows.where("id IS NULL").select("id").unionAll(repeated), table, "id", F.col("id")))
    return _union(parts)


def audit_unique_names(t: Tables) -> DataFrame:
    """Hospitals whose name (exact text) is shared with another hospital row."""
    parts = []
    for table, column in UNIQUE:
        df = t.table(table).select("id", column)
        parts.append(_violations(_shared(df, column), table, column, F.col(column)))
    return _union(parts)


def audit_foreign_keys(t: Tables) -> DataFrame:
    """Non-NULL foreign key values that point to no existing parent row.

    Parents that are too many to send to every task are dealt by id, like the rows
    that name them, into parts whose number grows with the tables.
    """
    parts = []
    for child, column, parent in FOREIGN_KEYS:
        keys = t.table(parent).select(F.col("id").alias("_parent_id"))
        rows = t.table(child).select("id", column).where(F.col(column).isNotNull())
        if part_count(t.table(parent)) > rows.sparkSession.sparkContext.defaultParallelism:
            n = max(part_count(t.table(parent)), part_count(t.table(child)))
            keys, rows = dealt(keys, "_parent_id", n), dealt(rows, column, n)
        dangling = rows.join(keys, rows[column] == keys["_parent_id"], "left_anti")
        parts.append(_violations(dangling, child, column, F.col(column)))
    return _union(parts)


AUDITS = {
    "not_null": audit_not_null,
    "domain": audit_domains,
    "primary_key": audit_primary_keys,
    "unique": audit_unique_names,
    "foreign_key": audit_foreign_keys,
}


def all_violations(t: Tables) -> DataFrame:
    """The rows of all five audits, labelled with the audit that found them."""
    return _union([fn(t).select(F.lit(audit).alias("audit"), *VIOLATION_COLUMNS)
                   for audit, fn in AUDITS.items()])


def audit_summary(t: Tables, violations: DataFrame | None = None) -> DataFrame:
    """Violations counted per (audit, table_name, column_name).

    ``violations`` may be the already written output of ``all_violations``,
    so the summary reads it instead of running the audits again.
    """
    rows = violations if violations is not None else all_violations(t)
    return (rows.groupBy("audit", "table_name", "column_name")
            .agg(F.count(F.lit(1)).alias("num_violations")))
