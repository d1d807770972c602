-- Expected rows of custom_reduce, in DuckDB SQL over the tables named as views.
WITH c_recs AS (
  SELECT DISTINCT "partition", "offset", "timestamp", decode(value) AS v FROM chat_feed
),
c_parsed AS (
  SELECT "partition", "offset", "timestamp", v,
         (v IS NOT NULL AND json_valid(c) AND json_type(c) = 'OBJECT') AS is_obj,
         CASE WHEN json_valid(c) THEN json_extract_string(c, '$.userId') END AS f_userId,
         CASE WHEN json_valid(c) THEN json_extract_string(c, '$.msgType') END AS f_msgType,
         CASE WHEN json_valid(c) THEN json_extract_string(c, '$.to') END AS f_to,
         CASE WHEN json_valid(c) THEN json_extract_string(c, '$.sendTime') END AS f_sendTime
  FROM (SELECT *, regexp_replace(v, ',\s*\}\s*$', '}') AS c FROM c_recs)
),
c_chat AS (
  SELECT "partition", "offset", "timestamp",
         CASE WHEN f_userId IS NULL THEN 0 WHEN f_userId IN ('', 'false') THEN 0 WHEN f_userId = 'true' THEN 1 ELSE TRY_CAST(trunc(TRY_CAST(f_userId AS DECIMAL(38,18))) AS INTEGER) END AS user_id,
         CASE WHEN f_msgType IS NULL THEN 0 WHEN f_msgType IN ('', 'false') THEN 0 WHEN f_msgType = 'true' THEN 1 ELSE TRY_CAST(trunc(TRY_CAST(f_msgType AS DECIMAL(38,18))) AS INTEGER) END AS msg_type,
         CASE WHEN f_to IS NULL THEN 0 WHEN f_to IN ('', 'false') THEN 0 WHEN f_to = 'true' THEN 1 ELSE TRY_CAST(trunc(TRY_CAST(f_to AS DECIMAL(38,18))) AS INTEGER) END AS to_id,
         CASE WHEN f_sendTime IS NULL THEN 0 WHEN f_sendTime IN ('', 'false') THEN 0 WHEN f_sendTime = 'true' THEN 1 ELSE TRY_CAST(trunc(TRY_CAST(f_sendTime AS DECIMAL(38,18))) AS BIGINT) END AS send_time
  FROM c_parsed
  WHERE is_obj
    AND (f_userId IS NULL OR f_userId IN ('', 'false', 'true') OR TRY_CAST(trunc(TRY_CAST(f_userId AS DECIMAL(38,18))) AS INTEGER) IS NOT NULL)
    AND (f_msgType IS NULL OR f_msgType IN ('', 'false', 'true') OR TRY_CAST(trunc(TRY_CAST(f_msgType AS DECIMAL(38,18))) AS INTEGER) IS NOT NULL)
    AND (f_to IS NULL OR f_to IN ('', 'false', 'true') OR TRY_CAST(trunc(TRY_CAST(f_to AS DECIMAL(38,18))) AS INTEGER) IS NOT NULL)
    AND (f_sendTime IS NULL OR f_sendTime IN ('', 'false', 'true') OR TRY_CAST(trunc(TRY_CAST(f_sendTime AS DECIMAL(38,18))) AS BIGINT) IS NOT NULL)
),
l_recs AS (
  SELECT DISTINCT "partition", "offset", "timestamp", decode(value) AS v FROM login_feed
),
l_parts AS (
  SELECT *, string_split(v, ':') AS p FROM l_recs WHERE v IS NOT NULL
),
l_lines AS (
  SELECT "partition", "offset", "timestamp", p[1] AS name,
         TRY_CAST(p[2] AS BIGINT) AS epoch_s, TRY_CAST(p[3] AS INTEGER) AS n
  FROM l_parts
  WHERE len(p) >= 3
    AND regexp_full_match(p[2], '[+-]?[0-9]+') AND regexp_full_match(p[3], '[+-]?[0-9]+')
    AND TRY_CAST(p[2] AS BIGINT) IS NOT NULL AND TRY_CAST(p[3] AS INTEGER) IS NOT NULL
),
lw AS (SELECT *, (epoch_s - ((epoch_s % 10) + 10) % 10) * 1000 AS ws FROM l_lines),
cw AS (SELECT *, (send_time - ((send_time % 10000) + 10000) % 10000) AS ws FROM c_chat)
SELECT 'user_login' AS topic, name AS key, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 10000) * 1000) AS window_end,
       CAST(sum(n) AS BIGINT) AS value, first("partition" ORDER BY "timestamp", "partition", "offset") AS "partition", first("offset" ORDER BY "timestamp", "partition", "offset") AS "offset"
FROM lw GROUP BY name, ws
UNION ALL
SELECT 'chat_msg', CAST(msg_type AS VARCHAR), make_timestamp(ws * 1000), make_timestamp((ws + 10000) * 1000),
       count(*), first("partition" ORDER BY "timestamp", "partition", "offset"), first("offset" ORDER BY "timestamp", "partition", "offset")
FROM cw GROUP BY msg_type, ws
