"""Persisting the claims tables as a snapshot laid out for the reports.

A snapshot is a folder with one Parquet folder per table, readable again with
``load_tables``.  Each table is range-partitioned and sorted on the columns
the reports join and filter on, so Parquet min/max statistics let scans skip
row groups: claims by submission date, services by claim, status
rows by service, payments by claim, premiums by patient.  Rows are
written unchanged, repeats and bad values included.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwise.schema import SCHEMAS, TABLE_NAMES
from claimwise.sources.tables import Tables, load_tables, table_path

# Columns that each table is range-partitioned and sorted on.  The last one
# tells rows of a very frequent claim or day apart, so that they are split too.
LAYOUT: dict[str, tuple[str, ...]] = {
    "patients": ("id",),
    "insurers": ("id",),
    "hospitals": ("id",),
    "claims": ("submitted", "id"),
    "medical_services": ("claim_id", "id"),
    "service_status": ("medical_service_id", "id"),
    "payments": ("claim_id", "id"),
    "premiums": ("patient_id", "id"),
}


class SnapshotExists(FileExistsError):
    """The snapshot location is already in use."""


def _located(spark: SparkSession, path: str):
    """The path and its file system."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _exists(spark: SparkSession, path: str) -> bool:
    hadoop_path, fs = _located(spark, path)
    return bool(fs.exists(hadoop_path))


def committed(spark: SparkSession, path: str) -> bool:
    """True when a completed Spark write (its ``_SUCCESS`` marker) is at ``path``."""
    return _exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def write_once(df: DataFrame, path: str, name: str | None = None,
               partition_by: tuple[str, ...] = ()) -> bool:
    """Write ``df`` to ``path`` unless a completed write is already there.

    Re-running a step after a stop therefore resumes instead of repeating
    it.  Every attempt writes to a folder of its own beside ``path``, whose
    name readers ignore, and gets its final name once it is complete.  So a
    stop at any moment leaves either no result or the whole one, and nothing
    is ever deleted.  The file system must rename folders in one step, as HDFS
    and local disks do.  Returns whether it wrote.
    """
    spark, path = df.sparkSession, path.rstrip("/")
    if committed(spark, path):
        return False
    if _exists(spark, path):
        raise SnapshotExists(f"{path} holds files of an unfinished write")
    out = df
    if name in LAYOUT:
        out = df.repartitionByRange(*LAYOUT[name]).sortWithinPartitions(*LAYOUT[name])
    attempt = f"{path.rpartition('/')[0]}/_attempt-{uuid.uuid4().hex}"
    out.write.parquet(attempt, partitionBy=list(partition_by) or None)
    source, fs = _located(spark, attempt)
    if not fs.rename(source, _located(spark, path)[0]):
        raise OSError(f"could not rename {attempt} to {path}")
    return True


def write_table(df: DataFrame, path: str, name: str | None = None, mode: str = "errorifexists") -> None:
    """Write one table as Parquet, laid out for its joins when ``name`` is known."""
    out = df
    if name in LAYOUT:
        out = df.repartitionByRange(*LAYOUT[name]).sortWithinPartitions(*LAYOUT[name])
    out.write.mode(mode).parquet(path)


def write_tables(t: Tables, root: str, names: tuple[str, ...] = TABLE_NAMES) -> None:
    """Write the named tables of ``t`` under ``root``, which must not exist."""
    from claimwise.plans.parallel import run_all

    spark = t.claims.sparkSession
    if _exists(spark, root):
        raise SnapshotExists(root)
    run_all([lambda name=name: write_table(t.table(name), table_path(root, name), name) for name in names])


def write_snapshot(t: Tables, root: str) -> Tables:
    """Persist all eight tables under a new ``root`` and return them read back."""
    write_tables(t, root)
    return load_tables(t.claims.sparkSession, root)


def read_back(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one written table with its declared column order."""
    return spark.read.parquet(table_path(root, name)).select(*[f.name for f in SCHEMAS[name].fields])


def row_counts(spark: SparkSession, root: str, names: tuple[str, ...] = TABLE_NAMES) -> DataFrame:
    """One row per table under ``root``: table_name, num_rows (read back)."""
    parts = [spark.read.parquet(table_path(root, n)).groupBy().count()
             .select(F.lit(n).alias("table_name"), F.col("count").alias("num_rows")) for n in names]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result

