"""Samples of huge tables, and extra columns named like the operators' own."""

from __future__ import annotations

from pyspark.sql import functions as F

from claimwise.llm import mixing, toxicity
from claimwise.llm.samples import sampled


class Pretended:
    """Rows that claim to be many more than they are."""

    def __init__(self, rows, total: int):
        self.rows, self.total = rows, total

    def count(self) -> int:
        return self.total

    def where(self, condition):
        return self.rows.where(condition)


def test_a_sample_of_ten_billion_rows_is_not_empty(spark):
    rows = spark.range(20_000_000).withColumnRenamed("id", "doc_id")
    # One row in 500,000 or in 5 million is to be taken.
    assert 15 <= sampled(Pretended(rows, 10_000_000_000), 20_000).count() <= 75
    assert 1 <= sampled(Pretended(rows, 10_000_000_000), 2_000).count() <= 15
    assert sampled(rows.limit(10), 20).count() == 10


def test_extra_columns_may_have_any_name(spark):
    # Made-up texts, some of them insulting.
    texts = [("you awful fool " if i % 2 else "a calm and sunny day ") * 9 for i in range(60)]
    docs = spark.createDataFrame([(i, t, "en", f"s{i % 3}", i) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, before int")
    mixed = mixing.mix(docs)
    assert mixed.count() == 60 and mixed.where("before = doc_id").count() == 60
    docs = docs.withColumn("toxic", F.lit("x"))
    labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("toxic"))
    scored = toxicity.score_toxicity(docs, toxicity.learning_rows(docs, labels)).collect()
    assert sorted(r.doc_id for r in scored) == list(range(60)) and all(0 <= r.score <= 1 for r in scored)
