"""Structured Streaming jobs from a landing zone into a warehouse. All resume from their checkpoints.

Most of these jobs must accept arbitrarily late data, so no watermark could ever evict their state.
State is therefore kept in tables partitioned by event time rather than in the executors' state store.
Each micro-batch is reduced by key and appended to the affected partitions, and rows with the same key
are combined by an order-independent, idempotent merge rule.
"""
