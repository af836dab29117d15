"""Exact deduplication that treats very frequent texts apart.

A Misra-Gries sketch (Spark's ``freqItems``) over the digests finds every
digest that may hold more than ``support`` of all rows.  Their exact counts
and the rows that stay are found by a map-side combined aggregate and
broadcast: at most 1 / ``support`` rows.  Copies of these texts are settled
where they are read.  All other digests have short groups, which an ordinary
shuffle brings together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimwise.llm.corpus import SPACES, read_table, without
from claimwise.sources.workspace import checkpoint_root

RESULTS = ("keep_id", "group_size", "kept", "text_sha256")


def _digested(docs: DataFrame) -> DataFrame:
    """``docs`` with each text's digest, and its rank among equal texts."""
    text = F.coalesce("text", F.lit(""))
    return (without(docs, *RESULTS)
            .withColumn("text_sha256", F.sha2(F.regexp_replace(text, f"[{SPACES}]+", "").cast("binary"), 256))
            .withColumn("__rank", F.struct((-F.length(text)).alias("length"), F.col("doc_id").isNull().alias("no_id"),
                                           F.col("doc_id").alias("id"))))


def _settled(rows: DataFrame, digests: DataFrame, support: float) -> DataFrame:
    """``rows`` with their group's results; ``digests`` has the digest and rank of every row, stored."""
    frequent = (digests.select("text_sha256").stat.freqItems(["text_sha256"], support)
                .select(F.explode("text_sha256_freqItems").alias("text_sha256")))
    winners = (digests.join(F.broadcast(frequent), "text_sha256")
               .groupBy("text_sha256").agg(F.count("*").alias("__size"), F.min("__rank").alias("__best"))
               .where("__size > 1").checkpoint())

    tagged = rows.join(F.broadcast(winners), "text_sha256", "left")
    settled = F.col("__best").isNotNull() & (F.col("__rank") != F.col("__best"))
    copies = (tagged.where(settled).withColumn("keep_id", F.col("__best.id"))
              .withColumn("group_size", F.col("__size")).withColumn("kept", F.lit(False)))
    group = Window.partitionBy("text_sha256")
    ranked = group.orderBy("__rank")
    others = (tagged.where(~settled)
              .withColumn("keep_id", F.first("__rank").over(ranked)["id"])
              .withColumn("group_size", F.coalesce("__size", F.count("*").over(group)))
              .withColumn("kept", F.row_number().over(ranked) == 1))
    return copies.unionByName(others).select(*[F.col(f"`{c}`") for c in without(rows, *RESULTS, "__rank").columns], *RESULTS)


def deduplicate(docs: DataFrame, support: float = 1e-4) -> DataFrame:
    """``docs`` with keep_id, group_size, kept and text_sha256.

    Texts are equal when they are so after deleting the space, tab, line feed,
    vertical tab, form feed and carriage return.  Of equal texts, the one with
    the most characters stays, then the one with the smallest doc_id (a NULL
    id last).  NULL counts as an empty text, and all empty texts are equal.  Of
    repeated rows one stays.  Columns of ``docs`` named like the added ones are
    replaced.
    """
    checkpoint_root(docs.sparkSession)
    digested = _digested(docs)
    return _settled(digested, digested.select("text_sha256", "__rank").checkpoint(), support)


def deduplicated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each document, which of its exact copies stays."""
    checkpoint_root(spark)
    # Without the texts in the result, each is read and hashed only once.
    digests = _digested(read_table(spark, sf_dir, "documents")).select("doc_id", "text_sha256", "__rank").checkpoint()
    return _settled(digests, digests, support=1e-4)
