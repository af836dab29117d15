"""Mixing sources to target weights by systematic sampling.

Every document of a source is expected the same number of times: the source's
target over its size.  Along the documents of a source, ordered by size, these
expectations are summed up; with one random offset for the source, a document
is taken once for every integer that the sum passes within it.  Ordering by
size spreads the choice over short and long documents, which keeps the taken
words near the target.

The running sum of a source is never computed by one task.  Documents are
dealt into cells (source, size class, slice by hash), only the cells' counts
are summed up per source, and rows are numbered within their cell.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimwise.llm.corpus import read_table, without
from claimwise.sources.workspace import checkpoint_root

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3, 1, 2)
RESULTS = ("size", "source_size", "target", "copies", "taken")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """``sizes`` (source, source_size) with each source's target.

    The sources in order of code point, NULL last, have the weights, repeating.
    They share ``share`` times the total; a target ends at ``most`` times the
    source's size, and what is left over goes to the others by weight.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array([F.lit(float(w)) for w in weights]),
                          ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int"))
    # Full sources come first in order of cap per weight.  Of the others, the
    # first one's level (what is left per weight) is the largest.
    fill = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier, onwards = fill.rowsBetween(Window.unboundedPreceding, -1), fill.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = ((F.lit(share) * F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(earlier), F.lit(0.0)))
             / F.sum("weight").over(onwards))
    return (sizes.withColumn("weight", weight).withColumn("cap", F.lit(float(most)) * F.col("source_size"))
            .withColumn("level", level).withColumn("full", F.col("level") * F.col("weight") >= F.col("cap"))
            .withColumn("common", F.max(F.when(~F.col("full"), F.col("level"))).over(everything))
            .select("source", F.when(F.col("full"), F.col("cap"))
                    .otherwise(F.least("cap", F.col("common") * F.col("weight"))).alias("target")))


def mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.5, most: float = 2.0,
        seed: int = 17) -> DataFrame:
    """``docs`` with how often the mix takes each of them.

    Adds size (number of words), source_size, target (both of the row's
    source), copies and taken (copies times size).  ``share`` must not exceed
    ``most``.  The same rows and seed give the same mix.

    A NULL text has size 0.  NULL is a source like any other.  A source of only
    empty texts has target 0 and is not taken.  Repeated rows count as rows of
    their own.  An empty table gives an empty result.  Columns of ``docs`` named
    like the added ones are replaced.
    """
    if not 0 < share <= most:
        raise ValueError("share must be above 0 and at most `most`")
    checkpoint_root(docs.sparkSession)
    # As many slices as keep both a cell's rows and a source's cells near the root of the rows.
    slices = 1 + int(math.sqrt(docs.count()) / 16)
    sized = (without(docs, *RESULTS)
             .withColumn("size", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"))
             .withColumn("__class", F.floor(F.log2(F.col("size") + 1) * 8).cast("int"))
             .withColumn("__slice", F.pmod(F.xxhash64("doc_id"), F.lit(slices)).cast("int")))
    cell = ["source", "__class", "__slice"]
    cells = sized.groupBy(cell).agg(F.count("*").alias("n"), F.sum("size").alias("words")).checkpoint()

    sizes = cells.groupBy("source").agg(F.sum("words").alias("source_size"))
    targets = source_targets(sizes, weights, share, most).withColumnRenamed("source", "__source")
    in_source = Window.partitionBy("source").orderBy("__class", "__slice")
    starts = (cells.withColumn("__before", F.sum("n").over(in_source) - F.col("n"))
              .withColumn("source_size", F.sum("words").over(Window.partitionBy("source")))
              .join(targets, F.col("source").eqNullSafe(F.col("__source")))
              .select(F.col("source").alias("__source"), F.col("__class").alias("__c"), F.col("__slice").alias("__s"),
                      "__before", "source_size", "target"))

    numbered = sized.withColumn("__place", F.row_number().over(
        Window.partitionBy(cell).orderBy("size", F.col("doc_id").asc_nulls_last())))
    place = F.col("__before") + F.col("__place")
    each = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(1_000_003)) / F.lit(1_000_003.0)
    copies = F.floor(each * place + offset) - F.floor(each * (place - 1) + offset)
    return (numbered.join(starts, F.col("source").eqNullSafe(F.col("__source"))
                          & (F.col("__class") == F.col("__c")) & (F.col("__slice") == F.col("__s")))
            .withColumn("copies", copies.cast("long"))
            .withColumn("taken", F.col("copies") * F.col("size"))
            .drop("__source", "__c", "__s", "__class", "__slice", "__place", "__before"))


def emitted(mixed: DataFrame) -> DataFrame:
    """The mixed corpus itself: every taken document once per copy, numbered from 1."""
    return (mixed.where("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))))


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document a mix of 1.5 times the corpus takes."""
    return mix(read_table(spark, sf_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source")
