"""Dealing rows by a key into parts that grow in number, not in size."""

from __future__ import annotations

from pyspark.sql import DataFrame

#: Stored bytes of the rows in one part.  Ids pack so well that 64 MB of them fill gigabytes in a hash table.
PART_BYTES = 2 << 20
#: What Spark estimates for rows that do not come from files.
UNKNOWN_SIZE = (1 << 63) - 1


def part_count(df: DataFrame) -> int:
    """How many parts the rows of ``df`` need, by Spark's estimate of their size; no job is run."""
    size = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    if size == UNKNOWN_SIZE:
        return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Joins without statistics are estimated at the product of their sides.
    return min(max(size // PART_BYTES, df.sparkSession.sparkContext.defaultParallelism), 5_000)


def dealt(df: DataFrame, key: str, parts: int | None = None) -> DataFrame:
    """``df`` with equal values of ``key`` in one of ``parts`` parts.

    Grouping and joining by the key needs no other shuffle.  Spark merges small
    parts of its own shuffles, but not those whose number is given.
    """
    return df.repartition(parts or part_count(df), key)
