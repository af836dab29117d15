"""Registering the tables and views under their names for SQL users.

After ``register_views``, ``spark.sql("SELECT * FROM out_of_pocket")`` answers
exactly as the DataFrame view does, over the tables it was registered with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwise.operators.views import VIEWS
from claimwise.sources.tables import Tables


def register_views(spark: SparkSession, t: Tables) -> DataFrame:
    """Register the eight tables and the four views as temporary views.

    Returns one row per registered name (name, kind), read from the catalog.
    """
    kinds: dict[str, str] = {}
    for name, df in t.items():
        df.createOrReplaceTempView(name)
        kinds[name] = "table"
    for name, view in VIEWS.items():
        view(t).createOrReplaceTempView(name)
        kinds[name] = "view"
    for name in kinds:
        spark.table(name).schema  # resolves every name now, failing early
    registered = spark.sql("SHOW VIEWS").where(F.col("isTemporary"))
    kind = F.lit(None).cast("string")
    for name, k in kinds.items():
        kind = F.when(F.col("viewName") == F.lit(name), F.lit(k)).otherwise(kind)
    return (registered.where(F.col("viewName").isin(*kinds))
            .select(F.col("viewName").alias("name"), kind.alias("kind")))
