"""Incremental jobs with Structured Streaming.

Landed files are read as a stream with an explicit schema. No job uses a watermark: crawls walk
backwards in time, so late rows are the normal case and must never be dropped. Every query keeps
its progress in a checkpoint folder; a stop and restart continues from it without losing or
repeating output (file sinks commit per micro-batch; foreachBatch writes are keyed by batch id
and replace that batch's partition when a batch is replayed).
"""
