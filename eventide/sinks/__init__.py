"""Sinks: text reports, banner-framed records, JDBC batches, shard routing, upserts."""
from eventide.sinks.upsert import RollupUpsertTable

__all__ = [
    "RollupUpsertTable",
]
