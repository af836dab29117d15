"""Mending misspelt codes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimwise.functions import ascii_lower
from claimwise.operators.changes import replacement
from claimwise.schema import DOMAINS
from claimwise.sources.changes import Change
from claimwise.sources.tables import Tables


def mended(table: str, column: str) -> Column:
    """The listed value that a misspelt one stands for; NULL if it is listed already or stands for none.

    White space around the value and ASCII case are ignored, and underscores read as spaces.
    """
    plain = ascii_lower(F.translate(F.regexp_replace(column, r"^[ \t\r\n]+|[ \t\r\n]+$", ""), "_", " "))
    values = DOMAINS[table, column]
    found = F.coalesce(*[F.when(plain == value.lower(), F.lit(value)) for value in values])
    return F.when(~F.col(column).isin(*values), found)


def standardize_codes(t: Tables) -> tuple[dict[str, Change], DataFrame]:
    """The changes that mend the four columns with listed values, and what is outside the lists.

    The report has table_name, column_name, old_value, new_value (NULL if it stays)
    and num_rows.  Nothing else changes, and mending the result again mends nothing.
    """
    changes, reports = {}, []
    for (table, column), values in DOMAINS.items():
        df, new = t.table(table), mended(table, column)
        changes[table] = replacement(df, new.isNotNull(), {column: new})
        reports.append(df.where(~F.col(column).isin(*values)).groupBy(F.col(column).alias("old_value"))
                       .agg(F.count(F.lit(1)).alias("num_rows"), F.first(new).alias("new_value"))
                       .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "old_value", "new_value", "num_rows"))
    return changes, reduce(DataFrame.unionByName, reports)
