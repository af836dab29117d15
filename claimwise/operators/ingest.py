"""Cleaning raw exports: exact-repeat removal and schema-rule quarantine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimwise.functions import dealt, part_count
from claimwise.schema import DOMAINS, REQUIRED, UNIQUE
from claimwise.sources.tables import Tables


def dedupe(t: Tables) -> Tables:
    """Each table with one copy of every distinct row (NULL equals NULL).

    Rows that share an id but differ anywhere are all kept.  ``distinct`` is a
    hash aggregate on every column, so heavy copies collapse map-side.
    """
    result = t
    for name, df in t.items():
        result = result.with_table(name, df.distinct())
    return result


def rule_violations(name: str, df: DataFrame, dealt_by: str = "id") -> DataFrame:
    """``df`` with ``rules``: the names of the schema rules each row breaks.

    Rules: ``not_null:<col>``, ``domain:<col>``, ``primary_key:null``,
    ``primary_key:shared`` and ``unique:<col>``.  Sharing is judged among the
    rows of ``df`` (deduplicate first).  If rows with the same id also share
    ``dealt_by``, by which ``df`` is dealt, they are counted where they are.
    """
    checks: list[Column] = []
    for column in REQUIRED[name]:
        checks.append(F.when(F.col(column).isNull(), F.lit(f"not_null:{column}")))
    for (table, column), allowed in DOMAINS.items():
        if table == name:
            bad = F.col(column).isNotNull() & ~F.col(column).isin(*allowed)
            checks.append(F.when(bad, F.lit(f"domain:{column}")))
    checks.append(F.when(F.col("id").isNull(), F.lit("primary_key:null")))
    same_id = Window.partitionBy(*dict.fromkeys([dealt_by, "id"]))
    flagged = df.withColumn("_shared_id", F.col("id").isNotNull() & (F.count(F.lit(1)).over(same_id) > 1))
    checks.append(F.when(F.col("_shared_id"), F.lit("primary_key:shared")))
    shared_columns = [c for (table, c) in UNIQUE if table == name]
    for column in shared_columns:
        repeated = (df.where(F.col(column).isNotNull()).groupBy(column)
                    .agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
                    .select(F.col(column).alias(f"_key_{column}"), F.lit(True).alias(f"_shared_{column}")))
        flagged = flagged.join(repeated, flagged[column] == repeated[f"_key_{column}"], "left").drop(
            f"_key_{column}")
        checks.append(F.when(F.coalesce(F.col(f"_shared_{column}"), F.lit(False)), F.lit(f"unique:{column}")))
    rules = F.filter(F.array(*checks), lambda x: x.isNotNull())
    return (flagged.withColumn("rules", rules)
            .drop("_shared_id", *[f"_shared_{c}" for c in shared_columns]))


def flag_tables(t: Tables) -> dict[str, DataFrame]:
    """Per table: its distinct rows, each with ``rules`` (empty when kept).

    Rows are dealt by id once, both to find copies and to count the rows of an
    id.  Those without an id are spread.
    """
    flagged = {}
    for name, df in t.items():
        keyed = df.withColumn("_part", F.coalesce(F.col("id"), F.xxhash64(*df.columns)))
        distinct = dealt(keyed, "_part", part_count(df)).distinct()
        flagged[name] = rule_violations(name, distinct, "_part").drop("_part")
    return flagged


def split_by_rules(t: Tables) -> dict[str, tuple[DataFrame, DataFrame]]:
    """Per table: (kept rows, quarantined rows with their ``rules``), deduplicated."""
    out = {}
    for name, df in dedupe(t).items():
        flagged = rule_violations(name, df)
        kept = flagged.where(F.size("rules") == 0).drop("rules")
        quarantined = flagged.where(F.size("rules") > 0)
        out[name] = (kept, quarantined)
    return out


__all__ = ["dedupe", "flag_tables", "rule_violations", "split_by_rules"]
