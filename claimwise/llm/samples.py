"""Bounded samples of documents for fitting a model on Spark's driver."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PARTS = 1_000_000


def held_out(column: str, folds: int) -> Column:
    """Whether a row belongs to the fold that models never learn from."""
    return F.coalesce(F.crc32(F.col(column).cast("string")) % folds == 1, F.lit(False))


def sampled(rows: DataFrame, most: int, column: str = "doc_id") -> DataFrame:
    """About ``most`` of the rows, chosen by a hash of ``column``; all if there are no more."""
    total = rows.count()
    if total <= most:
        return rows
    # Two digits of a million values each: fine enough for any number of rows.
    digits = [F.pmod(F.xxhash64(column, F.lit("sample"), *more), F.lit(_PARTS)) for more in ((), (F.lit(2),))]
    return rows.where(digits[0] * _PARTS + digits[1] < _PARTS**2 * most // total)


def fetched(rows: DataFrame) -> pa.Table:
    """The sample on the driver, in an order that does not depend on its partitions."""
    table = rows.toArrow()
    return table.sort_by([("doc_id", "ascending")]).combine_chunks()
