-- Expected rows of generated_chat_counts, in DuckDB SQL over the tables named as views.
WITH g AS (SELECT 1772438400000 + 1000 * range AS send_time FROM range((SELECT count(*) FROM chat_feed))),
w AS (SELECT (send_time - ((send_time % 10000) + 10000) % 10000) AS ws FROM g),
c AS (SELECT ws, count(*) AS msg_count FROM w GROUP BY ws)
SELECT 'user' AS report, 1 AS key_value, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 10000) * 1000) AS window_end, msg_count FROM c
UNION ALL
SELECT 'type', 2, make_timestamp(ws * 1000), make_timestamp((ws + 10000) * 1000), msg_count FROM c
