-- Expected rows of stream_topic_scan, in DuckDB SQL over the tables named as views.
SELECT DISTINCT topic, "partition", "offset", "timestamp", decode(key) AS key, decode(value) AS value
FROM event_feed
