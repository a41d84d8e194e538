"""Structured Streaming versions of the catalog and inventory jobs.

Every stream keeps its progress (and any state) in a checkpoint folder, so
a stopped query restarts where it left off.  Outputs are written so that a
micro-batch replayed after a failure cannot duplicate rows: append-only
results go to Spark's file sink, which commits each batch once; per-batch
writes from ``foreachBatch`` overwrite the partition of their own batch id.
"""
