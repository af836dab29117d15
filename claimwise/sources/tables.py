"""Typed scans of the claims tables and change feeds.

Each table is stored as Parquet under ``<root>/<name>.parquet`` (a file or a
folder of part files).  Scans use the declared schema and refuse a table whose
stored columns are missing or typed differently, so nothing is silently
coerced.  The returned DataFrames are lazy: Catalyst prunes columns and pushes
filters into the Parquet reader for every query built on them.
"""

from __future__ import annotations

from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from claimwise.plans.parallel import run_all
from claimwise.schema import FEED_SCHEMAS, SCHEMAS, TABLE_NAMES


#: Footers read at a time.
FOOTER_READERS = 32


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def _check_columns(name: str, stored: T.StructType, declared: T.StructType) -> None:
    found = {f.name: f.dataType for f in stored.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif found[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {found[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def read_table(spark: SparkSession, path: str, name: str,
               schema: T.StructType) -> DataFrame:
    """Scan one table with its declared schema, failing on a mismatch.

    Every part file is checked on every call, since files may be added or
    replaced in between, but only one of the files with the same footer schema
    is read by a Spark job.  So the number of jobs does not grow with the files.
    """
    stored = spark.read.parquet(path)
    _check_columns(name, stored.schema, schema)
    files = [unquote(file) for file in stored.inputFiles()]
    if len(files) > 1:
        for file in _with_different_schemas(spark, files):
            _check_columns(f"{name} ({file})", spark.read.option("basePath", path).parquet(file).schema, schema)
    return spark.read.schema(schema).parquet(path)


def _with_different_schemas(spark: SparkSession, files: list[str]) -> list[str]:
    """One file for each schema that the footers of the Parquet files hold."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()

    def footer_schema(file: str) -> str:
        source = jvm.org.apache.parquet.hadoop.util.HadoopInputFile.fromPath(jvm.org.apache.hadoop.fs.Path(file), conf)
        reader = jvm.org.apache.parquet.hadoop.ParquetFileReader.open(source)
        try:
            return reader.getFileMetaData().getSchema().toString()
        finally:
            reader.close()

    schemas = run_all([lambda file=file: footer_schema(file) for file in files], workers=FOOTER_READERS)
    return list(dict(zip(schemas, files)).values())


class Tables:
    """The eight claims tables as lazy DataFrames.

    Tables are scanned on first use, so a report that reads two tables never
    touches the other six.  A change operator returns a new bundle with
    ``with_table`` instead of mutating anything, so a chain of changes stays
    one logical plan until it is written.
    """

    def __init__(self, loader: Callable[[str], DataFrame] | None = None, **tables: DataFrame):
        unknown = set(tables) - set(TABLE_NAMES)
        if unknown:
            raise TypeError(f"unknown tables: {sorted(unknown)}")
        if loader is None and set(tables) != set(TABLE_NAMES):
            raise TypeError("all eight tables are needed without a loader")
        self._loader = loader
        self._tables: dict[str, DataFrame] = dict(tables)

    def table(self, name: str) -> DataFrame:
        if name not in TABLE_NAMES:
            raise KeyError(name)
        if name not in self._tables:
            self._tables[name] = self._loader(name)
        return self._tables[name]

    def items(self) -> list[tuple[str, DataFrame]]:
        return [(name, self.table(name)) for name in TABLE_NAMES]

    def with_table(self, name: str, df: DataFrame) -> "Tables":
        if name not in TABLE_NAMES:
            raise KeyError(name)
        copy = Tables(self._loader, **self._tables)
        copy._tables[name] = df
        return copy

    patients = property(lambda self: self.table("patients"))
    insurers = property(lambda self: self.table("insurers"))
    hospitals = property(lambda self: self.table("hospitals"))
    claims = property(lambda self: self.table("claims"))
    medical_services = property(lambda self: self.table("medical_services"))
    service_status = property(lambda self: self.table("service_status"))
    payments = property(lambda self: self.table("payments"))
    premiums = property(lambda self: self.table("premiums"))


def load_tables(spark: SparkSession, root: str, upto: int | None = None) -> Tables:
    """The eight claims tables under ``root``, each scanned with its declared types.

    A folder of changes gives its base tables with the changes merged in, or
    only with those numbered up to ``upto``.
    """
    from claimwise.sources import changes

    if changes.is_changed(spark, root):
        base = load_tables(spark, changes.base_of(spark, root))
        return Tables(lambda name: changes.merged(spark, root, name, SCHEMAS[name], base.table(name), upto))
    return Tables(lambda name: read_table(spark, table_path(root, name), name, SCHEMAS[name]))


def load_feed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one of the tables that others deliver (change feeds, payment dates); changed folders use that of their base."""
    from claimwise.sources import changes

    while changes.is_changed(spark, root):
        root = changes.base_of(spark, root)
    return read_table(spark, table_path(root, name), name, FEED_SCHEMAS[name])
