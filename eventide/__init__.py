"""eventide: event-time analytics on chat, login and business-event topics with PySpark.

The package turns raw topic records (Kafka-shaped rows: key, value, topic, partition,
offset, timestamp) into typed rows, windows them by event time and writes reports,
changelogs and database tables.  Every transform is a DataFrame -> DataFrame function
built from Spark's own expressions, so the same code serves batch tables and Structured
Streaming queries.

Layout:
  sources/    topic tables and streams, typed record tables, synthetic generators
  functions/  Column helpers: lenient JSON fields, number coercion, time formats, labels
  operators/  decoding with an error policy, tumbling-window aggregates, record-at-a-time
              watermark replay, caller-supplied window functions
  plans/      the jobs (chat counts, event ingest and rollup, login totals and counts,
              quarantine, quality reports), their batch runs with outputs, and DuckDB
              statements of the expected rows of some of them (plans/sql)
  sinks/      text reports, banner framing, JDBC batches, shard routing, day-level upsert
  streaming/  the Structured Streaming jobs and their on-time stage
  jobs.py     one function per job over a folder of tables; ``python -m eventide`` runs them
"""

from eventide.session import checkpoint_root, ensure_checkpoint_dir, new_work_dir

__all__ = ["checkpoint_root", "ensure_checkpoint_dir", "new_work_dir"]
