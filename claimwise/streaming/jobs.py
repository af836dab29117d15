"""The five feed streams: two landing jobs, a counter and two claim updaters.

Each ``start_*`` function starts a query over a feed folder with a checkpoint
folder and returns it; calling it again with the same folders resumes where
the last run stopped.  Each ``*_job(spark, path)`` runs its stream over the
feeds of one table folder until all available input is processed, and returns
the final result read back from the sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from claimwise.functions import utc_date
from claimwise.operators import lifecycle
from claimwise.schema import CLAIM_PROGRESS, FEED_SCHEMAS, LANDED_STATUSES, MERGED_UPDATES, REJECTED
from claimwise.sources.changes import record, start_changes, write_change
from claimwise.sources.snapshot import write_once
from claimwise.sources.tables import Tables, load_tables
from claimwise.sources.workspace import new_run_dir
from claimwise.streaming.feeds import feed_source, read_feed_stream, run_to_end


def _trigger(writer, once: bool):
    return writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")


# ---------------------------------------------------------------- landing

def start_landing(spark: SparkSession, source: str, name: str, landing: str, checkpoint: str,
                  max_files_per_trigger: int | None = None, once: bool = True) -> StreamingQuery:
    """Land each distinct feed_id of feed ``name`` once, late rows included.

    Deduplication state is keyed by feed_id and has no watermark, so a
    redelivery is recognised however late it comes; the file sink commits
    each batch exactly once through its metadata log.
    """
    stream = read_feed_stream(spark, source, name, max_files_per_trigger).dropDuplicates(["feed_id"])
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .option("path", landing).option("checkpointLocation", checkpoint))
    return _trigger(writer, once).start()


def _landing_job(spark: SparkSession, path: str, name: str) -> DataFrame:
    run = new_run_dir(spark, f"stream_{name}")
    source = feed_source(spark, path, name)
    run_to_end(start_landing(spark, source, name, f"{run}/landing", f"{run}/checkpoint"))
    return spark.read.parquet(f"{run}/landing").select(*[f.name for f in FEED_SCHEMAS[name].fields])


def stream_service_ingest(spark: SparkSession, path: str) -> DataFrame:
    """Land every delivered service of service_feed once, across restarts."""
    return _landing_job(spark, path, "service_feed")


def stream_status_ingest(spark: SparkSession, path: str) -> DataFrame:
    """Land every delivered status event of status_feed once, across restarts."""
    return _landing_job(spark, path, "status_feed")


# ---------------------------------------------------------------- counting

def start_rejections_by_day(spark: SparkSession, t: Tables, source: str, result: str,
                            checkpoint: str, max_files_per_trigger: int | None = None,
                            once: bool = True) -> StreamingQuery:
    """Count distinct rejected status events per UTC event day and service type.

    The service type comes from a static lookup of medical_services.  The
    aggregate state holds one row per (day, type); after every batch the whole
    result is written to ``result/batch=N`` (a replayed batch finds its folder
    committed and skips it), and ``latest_counts`` reads the newest one.
    """
    events = (read_feed_stream(spark, source, "status_feed", max_files_per_trigger)
              .dropDuplicates(["feed_id"])
              .where(F.col("status") == F.lit(REJECTED)))
    services = t.medical_services.select(F.col("id").alias("_sid"), "service_type").distinct()
    joined = events.join(services, events["medical_service_id"] == services["_sid"], "left")
    counts = (joined.groupBy(utc_date("event_time").alias("event_date"), "service_type")
              .agg(F.count(F.lit(1)).alias("num_rejected")))

    def write_counts(batch: DataFrame, batch_id: int) -> None:
        write_once(batch, f"{result}/batch={batch_id}")

    writer = (counts.writeStream.outputMode("complete").foreachBatch(write_counts)
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, once).start()


def stream_rejections_by_day(spark: SparkSession, path: str) -> DataFrame:
    """Rejected status events per event day and service type, from the stream."""
    run = new_run_dir(spark, "stream_rejections_by_day")
    source = feed_source(spark, path, "status_feed")
    run_to_end(start_rejections_by_day(spark, load_tables(spark, path), source, f"{run}/result",
                                       f"{run}/checkpoint"))
    return latest_counts(spark, f"{run}/result")


def latest_counts(spark: SparkSession, result: str) -> DataFrame:
    """The counts written by the newest batch of ``start_rejections_by_day``."""
    written = spark.read.parquet(result)
    newest = written.agg(F.max("batch")).scalar()
    return (written.where(F.col("batch") == newest)
            .select("event_date", "service_type", "num_rejected"))


# ---------------------------------------------------------------- claim upserts

def start_claim_upserts(spark: SparkSession, path: str, source: str, root: str, checkpoint: str,
                        max_files_per_trigger: int | None = None, once: bool = True) -> StreamingQuery:
    """Merge claim_updates into claims as they stream in.

    ``root`` becomes a folder of changes to the tables in ``path``, to which every batch
    adds one.  ``load_tables(spark, root)`` then gives the tables as if all
    updates so far had been merged at once.  The record of the newest change per claim
    keeps an older one that arrives later, or again, from doing anything.  Only the
    stream may write to ``root``.
    """
    start_changes(spark, root, path)

    def merge(batch: DataFrame, batch_id: int) -> None:
        merged = record(spark, root, "merged_updates", MERGED_UPDATES, upto=batch_id)
        t = load_tables(spark, root, upto=batch_id)
        write_change(spark, root, lifecycle.claim_update_changes(t, batch, merged, load_tables(spark, path)), batch_id + 1)

    writer = (read_feed_stream(spark, source, "claim_updates", max_files_per_trigger)
              .writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint))
    return _trigger(writer, once).start()


def stream_claim_upserts(spark: SparkSession, path: str) -> DataFrame:
    """Apply claim_updates as a stream of upserts and deletes to claims."""
    run = new_run_dir(spark, "stream_claim_upserts")
    source = feed_source(spark, path, "claim_updates")
    run_to_end(start_claim_upserts(spark, path, source, f"{run}/tables", f"{run}/checkpoint"))
    return load_tables(spark, f"{run}/tables").claims


# ---------------------------------------------------------------- claim approvals

def start_claim_approvals(spark: SparkSession, path: str, source: str, root: str, checkpoint: str,
                          max_files_per_trigger: int | None = None, once: bool = True) -> StreamingQuery:
    """Apply status_feed to the claims lifecycle as events arrive.

    ``root`` becomes a folder of changes to the tables in ``path``, to which every batch
    adds one: kept status rows, approvals and purged rows.  ``load_tables(spark, root)``
    then gives the tables as if all events so far had come at once in order of
    arrival.  Redelivered events are known by feed_id in the stream's state.
    Only the stream may write to ``root``.
    """
    start_changes(spark, root, path)

    def apply(batch: DataFrame, batch_id: int) -> None:
        accepted, refused = lifecycle.accept_status_feed(batch)
        write_once(refused, f"{root}/quarantine/batch={batch_id}")
        changes = lifecycle.status_event_changes(
            load_tables(spark, path), accepted, record(spark, root, "landed_statuses", LANDED_STATUSES, upto=batch_id),
            record(spark, root, "claim_progress", CLAIM_PROGRESS, upto=batch_id))
        write_change(spark, root, changes, batch_id + 1)

    writer = (read_feed_stream(spark, source, "status_feed", max_files_per_trigger).dropDuplicates(["feed_id"])
              .writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint))
    return _trigger(writer, once).start()


def current_approvals(spark: SparkSession, root: str) -> DataFrame:
    """Claims approved by the stream so far: claim_id, removed_rows."""
    return lifecycle.approvals_so_far(record(spark, root, "landed_statuses", LANDED_STATUSES),
                                      record(spark, root, "claim_progress", CLAIM_PROGRESS))


def stream_claim_approvals(spark: SparkSession, path: str) -> DataFrame:
    """Approve claims and purge their status rows as status events stream in."""
    run = new_run_dir(spark, "stream_claim_approvals")
    source = feed_source(spark, path, "status_feed")
    run_to_end(start_claim_approvals(spark, path, source, f"{run}/tables", f"{run}/checkpoint"))
    return current_approvals(spark, f"{run}/tables")
