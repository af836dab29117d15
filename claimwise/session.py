"""Spark session defaults for running claimwise jobs.

The settings that matter at scale are adaptive query execution (runtime
re-planning, partition coalescing and skew-join splitting), a UTC session
time zone (feed timestamps are UTC), a RocksDB state store for the feed
streams (their deduplication and per-claim state grow with the feeds and
spill to local disk instead of executor memory) and no web UI.  On a cluster, set
``spark.checkpoint.dir`` to shared storage: jobs write their outputs and cut
lineage there.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFAULTS: dict[str, str] = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "claimwise",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults.

    ``conf`` entries override the defaults.  ``master`` is only needed for a
    local run; under ``spark-submit`` it comes from the launcher.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULTS, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
