-- Expected rows of chat_sender_tags, in DuckDB SQL over the tables named as views.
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
event_recs AS (
  SELECT DISTINCT "partition", "offset", "timestamp", decode(value) AS v FROM event_feed
),
event_parsed AS (
  SELECT "partition", "offset", "timestamp", v,
         (v IS NOT NULL AND json_valid(c) AND json_type(c) = 'OBJECT') AS is_obj,
         CASE WHEN json_valid(c) THEN json_extract_string(c, '$.biz_tag') END AS f_biz_tag,
         CASE WHEN json_valid(c) THEN json_extract_string(c, '$.uid') END AS f_uid,
         CASE WHEN json_valid(c) THEN json_extract_string(c, '$.event') END AS f_event,
         CASE WHEN json_valid(c) THEN json_extract_string(c, '$.tag') END AS f_tag,
         CASE WHEN json_valid(c) THEN json_extract_string(c, '$.create_time') END AS f_create_time
  FROM (SELECT *, regexp_replace(v, ',\s*\}\s*$', '}') AS c FROM event_recs)
),
ev AS (
  SELECT "partition", "offset", "timestamp",
         f_biz_tag AS biz_tag, CASE WHEN f_uid IS NULL THEN NULL WHEN f_uid IN ('', 'false') THEN 0 WHEN f_uid = 'true' THEN 1 ELSE TRY_CAST(trunc(TRY_CAST(f_uid AS DECIMAL(38,18))) AS INTEGER) END AS uid, f_event AS event, f_tag AS tag, CASE WHEN f_create_time IS NULL THEN NULL WHEN f_create_time IN ('', 'false') THEN 0 WHEN f_create_time = 'true' THEN 1 ELSE TRY_CAST(trunc(TRY_CAST(f_create_time AS DECIMAL(38,18))) AS BIGINT) END AS create_time
  FROM event_parsed
  WHERE is_obj AND (f_uid IS NULL OR f_uid IN ('', 'false', 'true') OR TRY_CAST(trunc(TRY_CAST(f_uid AS DECIMAL(38,18))) AS INTEGER) IS NOT NULL) AND (f_create_time IS NULL OR f_create_time IN ('', 'false', 'true') OR TRY_CAST(trunc(TRY_CAST(f_create_time AS DECIMAL(38,18))) AS BIGINT) IS NOT NULL)
),
both_kinds AS (
  SELECT uid AS user_id, create_time AS moment, 0 AS kind, "timestamp", "partition", "offset", tag, create_time AS tag_time, NULL AS msg_type
  FROM ev WHERE tag IS NOT NULL AND create_time IS NOT NULL
  UNION ALL
  SELECT user_id, send_time, 1, "timestamp", "partition", "offset", NULL, NULL, msg_type FROM chat
),
carried AS (
  SELECT *, last_value(tag IGNORE NULLS) OVER w AS last_tag, last_value(tag_time IGNORE NULLS) OVER w AS last_time
  FROM both_kinds
  WINDOW w AS (PARTITION BY user_id ORDER BY moment, kind, "timestamp", "partition", "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT "partition", "offset", user_id, CAST(msg_type AS INTEGER) AS msg_type, moment AS send_time,
       CASE WHEN user_id <> 0 THEN last_tag END AS tag, CASE WHEN user_id <> 0 THEN last_time END AS tag_time
FROM carried WHERE kind = 1
