"""End-to-end jobs: chat counts, business-event ingest and rollup, login totals and counts."""
