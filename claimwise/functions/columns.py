"""Column expressions built only from Spark's own functions.

They stay inside whole-stage code generation: no Python runs per row.
"""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimwise.schema import SUM_MONEY


def days_between(end: str | Column, start: str | Column) -> Column:
    """Whole days from ``start`` to ``end``; NULL if either date is NULL."""
    return F.datediff(F.col(end) if isinstance(end, str) else end,
                      F.col(start) if isinstance(start, str) else start)


def money(col: str | Column) -> Column:
    """A money value widened to DECIMAL(38,2), the type of every money sum."""
    return (F.col(col) if isinstance(col, str) else col).cast(SUM_MONEY)


def money_sum(col: str | Column) -> Column:
    """Exact decimal sum, NULLs skipped, NULL when no value is present."""
    return F.sum(col).cast(SUM_MONEY)


def rounded_ratio(num: Column, den: Column, places: int = 2) -> Column:
    """``num / den`` rounded half away from zero, as a double.

    Both sides are exact decimals (or whole numbers) and the quotient is taken
    in decimal arithmetic with 18 fractional digits before the final
    rounding, so no binary floating point error can move a value across a
    rounding boundary.  NULL when ``den`` is 0 or either side is NULL.
    """
    quotient = F.try_divide(num.cast("decimal(20,2)"), den.cast("decimal(20,2)"))
    return F.round(quotient, places).cast("double")


def truncated_mean(total: Column, count: Column) -> Column:
    """Whole-number mean ``total / count`` truncated toward zero, as BIGINT.

    Integer arithmetic keeps the truncation exact; NULL when ``count`` is 0.
    """
    whole = F.floor(F.try_divide(F.abs(total).cast("decimal(20,0)"),
                                 count.cast("decimal(20,0)"))).cast("long")
    return F.when(total < 0, -whole).otherwise(whole)


def is_exactly(col: str | Column, value: str) -> Column:
    """True when the text equals ``value`` exactly; NULL counts as false."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c == F.lit(value), F.lit(False))


def not_exactly(col: str | Column, value: str) -> Column:
    """True when the text is NULL or differs from ``value`` in any way."""
    return ~is_exactly(col, value)


def ascii_lower(col: str | Column) -> Column:
    """Lower-case ASCII letters only; every other character is kept as is."""
    c = F.col(col) if isinstance(col, str) else col
    return F.translate(c, string.ascii_uppercase, string.ascii_lowercase)


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int"))
