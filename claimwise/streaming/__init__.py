"""Structured Streaming jobs over the three change feeds.

Feeds arrive as Parquet files in a folder.  Each job reads its feed with
``readStream``, keeps its progress in a checkpoint folder (so a stop and
restart neither loses nor repeats rows) and never drops a row for arriving
late: no watermark bounds the state.  Landing jobs deduplicate by feed_id in
the stream's state and write through the exactly-once file sink.  Jobs whose
answer depends on arrival order across the whole feed land each micro-batch
idempotently (a replayed batch rewrites its own folder) and recompute only
the keys that batch touched, so any split into batches gives the batch answer.
"""
