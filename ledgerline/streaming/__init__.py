"""Incremental, checkpointed versions of the ingest, table and aggregate jobs (Structured Streaming).

Each job reads a landed topic folder as a file stream (or Kafka, with the same
columns), keeps its state in the state store under a checkpoint, and lands its
output idempotently: per-batch folders overwritten by batch ID, or Spark's
exactly-once file sink.  Runs use the ``availableNow`` trigger, so a job can be
scheduled like a batch job and resumed from its checkpoint after any stop.
"""
