"""Rows that are dealt by a key come in parts of bounded size."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from claimwise.functions import dealt, part_count, parts
from claimwise.operators import audits, ingest, reports
from claimwise.schema import SCHEMAS
from claimwise.sources.snapshot import write_tables
from claimwise.sources.tables import Tables, load_tables


def tables(spark, **rows) -> Tables:
    return Tables(**{name: spark.createDataFrame(rows.get(name, []), schema) for name, schema in SCHEMAS.items()})


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_parts_grow_in_number(spark, scratch, monkeypatch):
    spark.range(50_000).select((F.col("id") % 20_000).alias("id")).write.parquet(f"{scratch}/ids")
    ids = spark.read.parquet(f"{scratch}/ids")
    monkeypatch.setattr(parts, "PART_BYTES", 5_000)
    assert part_count(ids) > 20
    counted = dealt(ids, "id").groupBy("id").count()
    assert counted.count() == 20_000 and counted.rdd.getNumPartitions() == part_count(ids)


def test_shared_ids_are_repeated_without_a_join(spark, monkeypatch):
    monkeypatch.setattr(audits, "REPEATS", 2)
    t = tables(spark, insurers=[(i, "a") for i in (1, 2, 2, 3, 3, 3, 4, 4, 4, 4, None, None)])
    got = audits.audit_primary_keys(t)
    assert Counter(r.row_id for r in got.collect()) == {2: 2, 3: 3, 4: 4, None: 2}
    assert "Join" not in plan(got)


def test_rows_are_dealt_by_foreign_key_to_many_parents(spark, scratch, monkeypatch):
    write_tables(tables(spark, patients=[(i, *[None] * 5) for i in range(9)],
                        premiums=[(i, i % 12 or None, None, None) for i in range(24)]), f"{scratch}/tables")
    t = load_tables(spark, f"{scratch}/tables")
    small = audits.audit_foreign_keys(t)
    monkeypatch.setattr(parts, "PART_BYTES", 100)
    many = audits.audit_foreign_keys(t)
    for got in (small, many):
        assert sorted((r.table_name, r.column_name, r.row_id, r.value) for r in got.collect()) == [
            ("premiums", "patient_id", i, str(i % 12)) for i in (9, 10, 11, 21, 22, 23)]
    assert "REPARTITION_BY_NUM" in plan(many) and "REPARTITION_BY_NUM" not in plan(small)


@pytest.mark.parametrize("report, expected", [
    (reports.finished_claims, [(3, 7)]),
    (reports.current_service_status, [(1, 2, "finished", None, 2), (2, 3, "finished", None, 1), (3, 4, "pending", "x", 1)])])
def test_status_rows_are_dealt_by_key(spark, report, expected):
    t = tables(spark, medical_services=[(1, 7, "a", None), (2, 7, "a", None), (3, 8, "a", None)],
               service_status=[(1, 1, "finished", None), (2, 1, "finished", None), (3, 2, "finished", None), (4, 3, "pending", "x")])
    got = report(t)
    assert sorted(map(tuple, got.collect())) == expected
    assert "REPARTITION_BY_NUM" in plan(got)


def test_rows_of_an_id_are_counted_where_copies_are_found(spark):
    t = tables(spark, payments=[(1, 1, None), (1, 1, None), (2, 1, None), (2, 2, None), (None, 1, None), (None, 1, None), (None, 2, None)])
    flagged = ingest.flag_tables(t)["payments"]
    assert plan(flagged).count("Exchange") == 1
    missing = "not_null:covered_amount"
    assert sorted((r.id or 0, r.claim_id, *r.rules) for r in flagged.collect()) == [
        (0, 1, missing, "primary_key:null"), (0, 2, missing, "primary_key:null"), (1, 1, missing),
        (2, 1, missing, "primary_key:shared"), (2, 2, missing, "primary_key:shared")]
