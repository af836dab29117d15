"""Feed streams split into batches, stopped and restarted, end at the batch result."""

from __future__ import annotations

import os

import pyarrow.parquet as pq

from claimwise import load_tables
from claimwise.operators import lifecycle
from claimwise.sources.tables import load_feed, table_path
from claimwise.streaming import jobs as streams
from claimwise.streaming.feeds import run_to_end
from tests.compare import assert_same_rows
from tests.conftest import data_root

PARTS = 4


def split_feed(source_dir: str, name: str, target: str, by: str = "received_at") -> list[str]:
    """Write the feed as PARTS files, newest rows first, so later files hold older rows."""
    table = pq.read_table(table_path(source_dir, name))
    order = table.column(by).to_pylist()
    idx = sorted(range(len(order)), key=lambda i: order[i], reverse=True)
    table = table.take(idx)
    step = (len(idx) + PARTS - 1) // PARTS
    os.makedirs(target, exist_ok=True)
    files = []
    for k in range(PARTS):
        path = os.path.join(target, f"part-{k}.parquet")
        pq.write_table(table.slice(k * step, step), path)
        files.append(path)
    return files


def deliver(files: list[str], upto: int, inbox: str) -> None:
    """Move the first ``upto`` files into the folder the stream watches."""
    os.makedirs(inbox, exist_ok=True)
    for path in files[:upto]:
        target = os.path.join(inbox, os.path.basename(path))
        if not os.path.exists(target):
            os.link(path, target)


def test_landing_survives_a_restart(spark, scratch):
    data = os.path.join(data_root(), "odd")
    files = split_feed(data, "status_feed", os.path.join(scratch, "parts"))
    inbox = os.path.join(scratch, "inbox")
    landing, checkpoint = os.path.join(scratch, "landing"), os.path.join(scratch, "ckpt")
    deliver(files, 2, inbox)
    run_to_end(streams.start_landing(spark, inbox, "status_feed", landing, checkpoint, 1))
    deliver(files, PARTS, inbox)
    run_to_end(streams.start_landing(spark, inbox, "status_feed", landing, checkpoint, 1))
    got = spark.read.parquet(landing)
    want = load_feed(spark, data, "status_feed").distinct()
    assert got.count() == want.count() == got.select("feed_id").distinct().count()
    assert got.exceptAll(want.select(*got.columns)).count() == 0


def assert_tables_equal(spark, root, want):
    got = load_tables(spark, root)
    assert_same_rows(got.claims.collect(), want.claims.collect())
    assert_same_rows(got.service_status.collect(), want.service_status.collect())


def test_approvals_stream_equals_the_batch_job_after_every_stop(spark, scratch):
    data = os.path.join(data_root(), "odd")
    files = split_feed(data, "status_feed", os.path.join(scratch, "parts"))
    inbox, root = os.path.join(scratch, "inbox"), os.path.join(scratch, "tables")
    for upto in (1, PARTS):
        deliver(files, upto, inbox)
        run_to_end(streams.start_claim_approvals(spark, data, inbox, root, os.path.join(scratch, "ckpt"), 1))
        want = lifecycle.apply_status_feed(load_tables(spark, data), spark.read.parquet(inbox))
        assert_same_rows(streams.current_approvals(spark, root).collect(), want.approved.select("claim_id", "removed_rows").collect())
        assert_tables_equal(spark, root, want.tables)


def test_upserts_stream_equals_the_batch_merge_after_every_stop(spark, scratch):
    data = os.path.join(data_root(), "odd")
    files = split_feed(data, "claim_updates", os.path.join(scratch, "parts"), by="updated_at")
    inbox, root = os.path.join(scratch, "inbox"), os.path.join(scratch, "tables")
    for upto in (1, PARTS):
        deliver(files, upto, inbox)
        run_to_end(streams.start_claim_upserts(spark, data, inbox, root, os.path.join(scratch, "ckpt"), 1))
        assert_tables_equal(spark, root, lifecycle.merge_claim_updates(load_tables(spark, data), spark.read.parquet(inbox)))


def test_rejection_counts_survive_a_restart(spark, scratch):
    from claimwise.operators.sqlfiles import reference_sql
    from tests.compare import duckdb_over

    data = os.path.join(data_root(), "odd")
    t = load_tables(spark, data)
    files = split_feed(data, "status_feed", os.path.join(scratch, "parts"))
    inbox, result = os.path.join(scratch, "inbox"), os.path.join(scratch, "result")
    checkpoint = os.path.join(scratch, "ckpt")
    deliver(files, 1, inbox)
    run_to_end(streams.start_rejections_by_day(spark, t, inbox, result, checkpoint, 1))
    deliver(files, PARTS, inbox)
    run_to_end(streams.start_rejections_by_day(spark, t, inbox, result, checkpoint, 1))
    got = streams.latest_counts(spark, result).collect()
    want = duckdb_over(data).execute(reference_sql("stream_rejections_by_day")).fetchall()
    assert_same_rows(got, want)


def test_ingest_rerun_resumes_without_rewriting(spark, scratch):
    from claimwise.plans.publish import ingest

    t = load_tables(spark, os.path.join(data_root(), "odd"))
    root = os.path.join(scratch, "ingest")
    first = sorted(tuple(r) for r in ingest(t, root).collect())
    marker = os.path.join(root, "claims.parquet", "_SUCCESS")
    stamp = os.path.getmtime(marker)
    second = sorted(tuple(r) for r in ingest(t, root).collect())
    assert first == second
    assert os.path.getmtime(marker) == stamp
