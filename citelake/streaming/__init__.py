"""Structured Streaming jobs over arriving ticket data.

Every query keeps its progress and state in a checkpoint folder, so a query
stopped at any point and started again from its checkpoint neither loses nor
double-counts input. Aggregates are written through ``foreachBatch`` with an
idempotent per-batch write; appends go to Spark's exactly-once file sink.
"""
