"""Structured Streaming jobs over landed poll envelopes and the message log.

Sources are file streams: poll envelopes land as JSON under
``feed=<feed>/batch_id=<n>/`` (see :func:`pumpwatch.plans.ingest.build_envelopes`)
and messages land in a Parquet log partitioned by topic and cycle.  Every job
keeps a checkpoint, so a stopped job resumes where it left off, and writes its
outputs idempotently (partition overwrite keyed by poll or cycle), so a
micro-batch replayed after a failure rewrites the same rows instead of adding
copies.
"""
