"""The corpus pipeline: from raw documents to a mixed training corpus.

Each stage takes (spark, docs, sf_dir) and returns the documents that it keeps.
``run`` writes every stage's result as Parquet in the shared checkpoint folder
and hands it to the next stage from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimwise.llm.corpus import read_table
from claimwise.llm.decontamination import decontaminate
from claimwise.llm.exact_dedup import deduplicate
from claimwise.llm.mixing import emitted, mix
from claimwise.llm.near_duplicates import near_duplicates
from claimwise.llm.toxicity import learning_rows, score_toxicity
from claimwise.sources.workspace import new_run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity classifier does not reject."""
    scored = score_toxicity(docs, learning_rows(docs, read_table(spark, sf_dir, "labels")))
    return docs.join(scored.where("predicted = 1").select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return deduplicate(docs).where("kept").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near-duplicates."""
    grouped = near_duplicates(docs, width=5, percent=80)
    return docs.join(grouped.where("doc_id != component_id").select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without long passages of the benchmark."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as often as the mix of sources takes them."""
    return emitted(mix(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("near_duplicates", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs, folder = read_table(spark, sf_dir, "documents"), new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
