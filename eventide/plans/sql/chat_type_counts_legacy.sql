-- Expected rows of chat_type_counts_legacy, in DuckDB SQL over the tables named as views.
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
counts AS (
  SELECT msg_type, make_timestamp((send_time - ((send_time % 10000) + 10000) % 10000) * 1000) AS window_start,
         make_timestamp(((send_time - ((send_time % 10000) + 10000) % 10000) + 10000) * 1000) AS window_end, count(*) AS msg_count
  FROM chat GROUP BY ALL
),
labelled AS (SELECT *, CASE WHEN msg_type BETWEEN 1 AND 5 THEN 'SINGLE_CHAT' END AS label FROM counts)
SELECT msg_type, label, window_start, window_end, msg_count,
       CASE WHEN label IS NULL THEN '' ELSE label || ' :' || msg_type || ' 发言数 :' || msg_count
         || '   windowStart :' || strftime(window_start, '%Y年%m月%d日 %H时%M分%S秒') || '   windowSEnd :' || strftime(window_end, '%Y年%m月%d日 %H时%M分%S秒') END AS line
FROM labelled
