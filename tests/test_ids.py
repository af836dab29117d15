"""Consecutive ids follow the requested order across many partitions."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from claimwise.operators.ids import assign_ids, number_rows


def test_numbering_is_consecutive_and_ordered(spark):
    rng = random.Random(3)
    keys = [(rng.randint(0, 50), i) for i in range(5000)]  # many ties on the first key
    rng.shuffle(keys)
    df = spark.createDataFrame(keys, "a int, b int").repartition(37)
    rows = number_rows(df, [F.col("a"), F.col("b")], "seq").collect()
    got = sorted((r.seq, r.a, r.b) for r in rows)
    want = sorted(keys)
    assert [g[0] for g in got] == list(range(1, len(keys) + 1))
    assert [(g[1], g[2]) for g in got] == want


def test_ids_start_after_existing_maximum_or_at_one(spark):
    rows = spark.createDataFrame([(3,), (1,), (2,)], "k int")
    existing = spark.createDataFrame([(7,), (40,)], "id bigint")
    got = sorted((r.k, r.id) for r in assign_ids(existing, rows, ["k"]).collect())
    assert got == [(1, 41), (2, 42), (3, 43)]
    empty = existing.limit(0)
    assert sorted(r.id for r in assign_ids(empty, rows, ["k"]).collect()) == [1, 2, 3]
