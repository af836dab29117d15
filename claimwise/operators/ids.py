"""Consecutive ids in a given order, without funnelling rows through one task.

A global ``row_number()`` runs in a single partition.  Instead the rows are
range-sorted across the cluster, each row takes its position inside its
partition from ``monotonically_increasing_id`` (partition index in the high
bits, position in the low 33 bits), and each partition's offset is the running
count of the partitions before it.  The sorted, numbered rows are
checkpointed to reliable storage first, so a lost executor recomputes nothing
that could renumber them.  The offsets table has one row per partition, which
bounds the broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimwise.sources.workspace import checkpoint_root

_LOW_BITS = (1 << 33) - 1


def current_max_id(df: DataFrame, column: str = "id") -> int:
    """Largest value of ``column``, or 0 for an empty table (ids start at 1)."""
    value = df.agg(F.max(column)).first()[0]
    return int(value) if value is not None else 0


def number_rows(rows: DataFrame, order_by: list[str | Column], name: str = "seq") -> DataFrame:
    """Add ``name``: 1, 2, 3, ... following ``order_by`` (which must be total)."""
    spark: SparkSession = rows.sparkSession
    checkpoint_root(spark)
    ordered = (rows.orderBy(*order_by)
               .withColumn("_mid", F.monotonically_increasing_id())
               .checkpoint(eager=True))
    part = F.shiftright(F.col("_mid"), 33)
    counts = ordered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    numbered = ordered.join(F.broadcast(offsets), part == offsets["_part"])
    seq = F.col("_offset") + F.col("_mid").bitwiseAND(F.lit(_LOW_BITS)) + F.lit(1)
    return numbered.withColumn(name, seq.cast("long")).drop("_mid", "_part", "_offset")


def assign_ids(existing: DataFrame, rows: DataFrame, order_by: list[str | Column],
               id_column: str = "id") -> DataFrame:
    """Give ``rows`` ids max(existing id)+1, +2, ... in ``order_by`` order.

    The numbering starts from 1 when ``existing`` is empty; ids never collide
    with an existing id and have no gaps.
    """
    start = current_max_id(existing, "id")
    numbered = number_rows(rows, order_by, "_seq")
    return numbered.withColumn(id_column, F.col("_seq") + F.lit(start)).drop("_seq")
