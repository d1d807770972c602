-- Expected rows of chat_floods, in DuckDB SQL over the tables named as views.
WITH recs AS (
  SELECT DISTINCT "partition", "offset", "timestamp", decode(value) AS v FROM chat_feed
),
parsed AS (
  SELECT "partition", "offset", "timestamp", v,
         (v IS NOT NULL AND json_valid(c) AND json_type(c) = 'OBJECT') AS is_obj,
         CASE WHEN json_valid(c) THEN json_extract_string(c, '$.userId') END AS f_userId,
         CASE WHEN json_valid(c) THEN json_extract_string(c, '$.msgType') END AS f_msgType,
         CASE WHEN json_valid(c) THEN json_extract_string(c, '$.to') END AS f_to,
         CASE WHEN json_valid(c) THEN json_extract_string(c, '$.sendTime') END AS f_sendTime
  FROM (SELECT *, regexp_replace(v, ',\s*\}\s*$', '}') AS c FROM recs)
),
chat AS (
  SELECT "partition", "offset", "timestamp",
         CASE WHEN f_userId IS NULL THEN 0 WHEN f_userId IN ('', 'false') THEN 0 WHEN f_userId = 'true' THEN 1 ELSE TRY_CAST(trunc(TRY_CAST(f_userId AS DECIMAL(38,18))) AS INTEGER) END AS user_id,
         CASE WHEN f_msgType IS NULL THEN 0 WHEN f_msgType IN ('', 'false') THEN 0 WHEN f_msgType = 'true' THEN 1 ELSE TRY_CAST(trunc(TRY_CAST(f_msgType AS DECIMAL(38,18))) AS INTEGER) END AS msg_type,
         CASE WHEN f_to IS NULL THEN 0 WHEN f_to IN ('', 'false') THEN 0 WHEN f_to = 'true' THEN 1 ELSE TRY_CAST(trunc(TRY_CAST(f_to AS DECIMAL(38,18))) AS INTEGER) END AS to_id,
         CASE WHEN f_sendTime IS NULL THEN 0 WHEN f_sendTime IN ('', 'false') THEN 0 WHEN f_sendTime = 'true' THEN 1 ELSE TRY_CAST(trunc(TRY_CAST(f_sendTime AS DECIMAL(38,18))) AS BIGINT) END AS send_time
  FROM parsed
  WHERE is_obj
    AND (f_userId IS NULL OR f_userId IN ('', 'false', 'true') OR TRY_CAST(trunc(TRY_CAST(f_userId AS DECIMAL(38,18))) AS INTEGER) IS NOT NULL)
    AND (f_msgType IS NULL OR f_msgType IN ('', 'false', 'true') OR TRY_CAST(trunc(TRY_CAST(f_msgType AS DECIMAL(38,18))) AS INTEGER) IS NOT NULL)
    AND (f_to IS NULL OR f_to IN ('', 'false', 'true') OR TRY_CAST(trunc(TRY_CAST(f_to AS DECIMAL(38,18))) AS INTEGER) IS NOT NULL)
    AND (f_sendTime IS NULL OR f_sendTime IN ('', 'false', 'true') OR TRY_CAST(trunc(TRY_CAST(f_sendTime AS DECIMAL(38,18))) AS BIGINT) IS NOT NULL)
),
sent AS (SELECT user_id, send_time AS t FROM chat WHERE user_id <> 0 AND send_time <> 0),
times AS (SELECT DISTINCT user_id, t FROM sent),
bursts AS (
  SELECT times.user_id, times.t, count(*) AS n
  FROM times JOIN sent ON sent.user_id = times.user_id AND sent.t >= times.t AND sent.t < times.t + 10000
  GROUP BY times.user_id, times.t HAVING count(*) >= 5
),
marked AS (
  SELECT *, CASE WHEN t - lag(t) OVER (PARTITION BY user_id ORDER BY t) < 10000 THEN 0 ELSE 1 END AS fresh FROM bursts
),
numbered AS (SELECT *, sum(fresh) OVER (PARTITION BY user_id ORDER BY t) AS flood FROM marked),
spans AS (SELECT user_id, flood, min(t) AS a, max(t) AS z, max(n) AS peak FROM numbered GROUP BY user_id, flood)
SELECT spans.user_id, min(sent.t) AS first_time, max(sent.t) AS last_time, count(*) AS messages, max(peak) AS peak
FROM spans JOIN sent ON sent.user_id = spans.user_id AND sent.t >= spans.a AND sent.t < spans.z + 10000
GROUP BY spans.user_id, spans.flood
