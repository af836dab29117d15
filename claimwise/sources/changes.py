"""Tables that take changes without being written again.

A changed folder names a base folder of tables and holds a series of changes,
each with rows to add and ids whose earlier rows are gone.  ``load_tables`` on the
folder merges them as it reads, so a small change to a large table costs a
small write.  Changes get their number in one step, when all their files are
there, so a stop leaves a whole change or none.  One job at a time may write
to a folder; readers may read meanwhile.  ``write_snapshot`` turns the merged
tables into plain ones when reading many changes becomes slow.

Layout: ``base`` (text: the base folder) and
``changes/change=N/table=T/kind=added|removed`` (Parquet).
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimwise.plans.parallel import run_all
from claimwise.schema import TABLE_NAMES
from claimwise.sources.snapshot import SnapshotExists, _exists, _located
from claimwise.sources.tables import Tables


@dataclass(frozen=True)
class Change:
    """A change of one table: every row with an id in ``removed`` (``id``) goes, then ``added`` rows come.

    Rows without an id always stay.
    """

    added: DataFrame | None = None
    removed: DataFrame | None = None


def is_changed(spark: SparkSession, root: str) -> bool:
    """Whether ``root`` holds changes to the tables of another folder."""
    return _exists(spark, f"{root.rstrip('/')}/base/_SUCCESS")


def start_changes(spark: SparkSession, root: str, base: str) -> str:
    """Make ``root`` a folder of changes to the tables in ``base``; nothing happens if it is one already."""
    root = root.rstrip("/")
    if not is_changed(spark, root):
        spark.createDataFrame([(base.rstrip("/"),)], "value string").coalesce(1).write.text(f"{root}/base")
    return root


def base_of(spark: SparkSession, root: str) -> str:
    return spark.read.text(f"{root.rstrip('/')}/base").first()[0]


def _parts(spark: SparkSession, root: str, table: str) -> list[tuple[int, str, str]]:
    """(number, kind, path) of the stored changes to ``table``."""
    pattern, fs = _located(spark, f"{root}/changes/change=*/table={table}/kind=*")
    paths = [status.getPath().toString() for status in fs.globStatus(pattern) or []]
    return [(int(path.split("/change=")[-1].split("/")[0]), path.rpartition("=")[2], path) for path in paths]


def last_change(spark: SparkSession, root: str) -> int:
    """The number of the newest change, or 0."""
    pattern, fs = _located(spark, f"{root.rstrip('/')}/changes/change=*")
    return max([int(status.getPath().getName().removeprefix("change=")) for status in fs.globStatus(pattern) or []], default=0)


def write_change(spark: SparkSession, root: str, tables: dict[str, Change], number: int | None = None) -> int:
    """Store a change of several tables, all of them at once, and return its number.

    With a ``number`` that is stored already, nothing is written: a job that
    runs again after a stop may repeat its last change.
    """
    root = root.rstrip("/")
    number = last_change(spark, root) + 1 if number is None else number
    final = f"{root}/changes/change={number}"
    if _exists(spark, final):
        return number
    attempt = f"{root}/_attempt-{uuid.uuid4().hex}"
    run_all([lambda name=name, kind=kind, rows=rows: rows.write.parquet(f"{attempt}/table={name}/kind={kind}")
             for name, change in tables.items()
             for kind, rows in (("added", change.added), ("removed", change.removed)) if rows is not None])
    target, fs = _located(spark, final)
    source = _located(spark, attempt)[0]
    fs.mkdirs(source)
    fs.mkdirs(target.getParent())
    if not fs.rename(source, target):
        raise SnapshotExists(f"could not store {final}")
    return number


def merged(spark: SparkSession, root: str, table: str, schema: T.StructType, base: DataFrame | None,
           upto: int | None = None) -> DataFrame:
    """``table`` with the changes stored in ``root``, or only those numbered up to ``upto``.

    Rows are only joined with removed ids if there are any; the ids are
    aggregated first, and the join keeps the scan's files apart.
    """
    root = root.rstrip("/")
    parts = [part for part in _parts(spark, root, table) if upto is None or part[0] <= upto]
    columns = schema.fieldNames()

    def read(kind: str, of: T.StructType) -> DataFrame | None:
        paths = [path for _, own, path in parts if own == kind]
        if not paths:
            return None
        rows = spark.read.schema(of).option("basePath", f"{root}/changes").parquet(*paths)
        return rows.select(*of.fieldNames(), F.col("change").cast("long").alias("_change"))

    added, removed = read("added", schema), read("removed", T.StructType([schema["id"]]))
    rows = base if base is not None else spark.createDataFrame([], schema)
    if removed is None:
        return rows.select(*columns) if added is None else rows.select(*columns).unionByName(added.drop("_change"))
    rows = rows.select(*columns, F.lit(0).cast("long").alias("_change"))
    rows = rows if added is None else rows.unionByName(added)
    gone = removed.groupBy(F.col("id").alias("_gone")).agg(F.max("_change").alias("_last"))
    return rows.join(gone, (rows["id"] == gone["_gone"]) & (rows["_change"] < gone["_last"]), "left_anti").select(*columns)


def added_rows(spark: SparkSession, root: str, number: int, table: str, schema: T.StructType) -> DataFrame:
    """The rows that one stored change added to ``table``."""
    return spark.read.schema(schema).parquet(f"{root.rstrip('/')}/changes/change={number}/table={table}/kind=added")


def after(t: Tables, tables: dict[str, Change]) -> Tables:
    """``t`` with a change applied, without storing it."""
    for name, change in tables.items():
        if name not in TABLE_NAMES:
            continue
        rows = t.table(name)
        if change.removed is not None:
            gone = change.removed.select(F.col("id").alias("_gone"))
            rows = rows.join(gone, rows["id"] == gone["_gone"], "left_anti")
        t = t.with_table(name, rows if change.added is None else rows.unionByName(change.added))
    return t


def record(spark: SparkSession, root: str, name: str, schema: T.StructType, upto: int | None = None) -> DataFrame:
    """A table that jobs keep beside the claims tables: what this folder and those below it hold of it."""
    if not is_changed(spark, root):
        return spark.createDataFrame([], schema)
    return merged(spark, root, name, schema, record(spark, base_of(spark, root), name, schema), upto)
