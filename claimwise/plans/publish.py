"""Publishing every view and report, and ingesting raw exports.

``publish`` computes the four views and the nineteen reports over one set of
tables with default parameters and writes each result to its own folder.
``ingest`` splits each deduplicated table into rows that satisfy the schema's
rules and quarantined rows with the rules they break.  Both return counts read
back from what they wrote.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwise.operators.ingest import flag_tables
from claimwise.plans.parallel import run_all
from claimwise.sources.snapshot import write_once
from claimwise.operators.reports import REPORTS
from claimwise.operators.views import VIEWS
from claimwise.sources.tables import Tables, table_path

PUBLISHED = {**VIEWS, **REPORTS}


def publish(t: Tables, root: str) -> DataFrame:
    """Write each view and report under ``root/<name>``; count rows written."""
    spark = t.claims.sparkSession
    run_all([lambda name=name, fn=fn: fn(t).write.parquet(f"{root}/{name}")
             for name, fn in PUBLISHED.items()])
    counts = [spark.read.parquet(f"{root}/{name}").groupBy().count()
              .select(F.lit(name).alias("report_name"), F.col("count").alias("num_rows"))
              for name in PUBLISHED]
    return reduce(DataFrame.unionByName, counts)


QUARANTINE = "quarantine"


def ingest(t: Tables, root: str) -> DataFrame:
    """Write the rows that satisfy the rules as a snapshot at ``root``, the others beside it.

    ``load_tables`` on ``root`` returns the kept rows.  Quarantined rows are
    under ``root/quarantine`` with ``rules``, the rules they break.  A table
    whose write completed is not written again, so rerunning with the same
    ``root`` after a stop finishes the same snapshot without deleting anything.
    Returns (table_name, outcome, num_rows) for every non-empty outcome.
    """
    spark = t.claims.sparkSession
    flagged = flag_tables(t)
    places = {"kept": root, "quarantined": f"{root}/{QUARANTINE}"}

    def write(name: str) -> None:
        rows, good = flagged[name].persist(), F.size("rules") == 0
        try:
            write_once(rows.where(good).drop("rules"), table_path(places["kept"], name), name)
            write_once(rows.where(~good), table_path(places["quarantined"], name))
        finally:
            rows.unpersist()

    run_all([lambda name=name: write(name) for name in flagged])
    counts = [spark.read.parquet(table_path(place, name)).groupBy().count()
              .select(F.lit(name).alias("table_name"), F.lit(outcome).alias("outcome"), F.col("count").alias("num_rows"))
              for name in flagged for outcome, place in places.items()]
    return reduce(DataFrame.unionByName, counts).where(F.col("num_rows") > 0)
