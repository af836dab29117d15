"""Streaming sources and sinks shared by the feed jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from claimwise.schema import FEED_SCHEMAS
from claimwise.sources.tables import table_path


def is_dir(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists and is a folder (any Hadoop file system)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory())


def feed_source(spark: SparkSession, root: str, name: str) -> str:
    """The path a stream of feed ``name`` under ``root`` reads from.

    A feed folder is watched for new files; a single feed file is matched with
    a glob, since a file stream source needs a folder or a pattern.
    """
    path = table_path(root, name)
    return path if is_dir(spark, path) else f"{path}*"


def read_feed_stream(spark: SparkSession, source: str, name: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame over the Parquet files of one feed."""
    reader = spark.readStream.schema(FEED_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def run_to_end(query: StreamingQuery) -> None:
    """Block until a trigger-available-now query has processed its input."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
