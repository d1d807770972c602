-- Expected rows of custom_flat_map, in DuckDB SQL over the tables named as views.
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
e_recs AS (
  SELECT DISTINCT "partition", "offset", "timestamp", decode(value) AS v FROM event_feed
),
e_parsed AS (
  SELECT "partition", "offset", "timestamp", v,
         (v IS NOT NULL AND json_valid(c) AND json_type(c) = 'OBJECT') AS is_obj,
         CASE WHEN json_valid(c) THEN json_extract_string(c, '$.biz_tag') END AS f_biz_tag,
         CASE WHEN json_valid(c) THEN json_extract_string(c, '$.uid') END AS f_uid,
         CASE WHEN json_valid(c) THEN json_extract_string(c, '$.event') END AS f_event,
         CASE WHEN json_valid(c) THEN json_extract_string(c, '$.tag') END AS f_tag,
         CASE WHEN json_valid(c) THEN json_extract_string(c, '$.create_time') END AS f_create_time
  FROM (SELECT *, regexp_replace(v, ',\s*\}\s*$', '}') AS c FROM e_recs)
),
e_ev AS (
  SELECT "partition", "offset", "timestamp",
         f_biz_tag AS biz_tag, CASE WHEN f_uid IS NULL THEN NULL WHEN f_uid IN ('', 'false') THEN 0 WHEN f_uid = 'true' THEN 1 ELSE TRY_CAST(trunc(TRY_CAST(f_uid AS DECIMAL(38,18))) AS INTEGER) END AS uid, f_event AS event, f_tag AS tag, CASE WHEN f_create_time IS NULL THEN NULL WHEN f_create_time IN ('', 'false') THEN 0 WHEN f_create_time = 'true' THEN 1 ELSE TRY_CAST(trunc(TRY_CAST(f_create_time AS DECIMAL(38,18))) AS BIGINT) END AS create_time
  FROM e_parsed
  WHERE is_obj AND (f_uid IS NULL OR f_uid IN ('', 'false', 'true') OR TRY_CAST(trunc(TRY_CAST(f_uid AS DECIMAL(38,18))) AS INTEGER) IS NOT NULL) AND (f_create_time IS NULL OR f_create_time IN ('', 'false', 'true') OR TRY_CAST(trunc(TRY_CAST(f_create_time AS DECIMAL(38,18))) AS BIGINT) IS NOT NULL)
    AND (CASE WHEN f_create_time IS NULL THEN NULL WHEN f_create_time IN ('', 'false') THEN 0 WHEN f_create_time = 'true' THEN 1 ELSE TRY_CAST(trunc(TRY_CAST(f_create_time AS DECIMAL(38,18))) AS BIGINT) END) IS NOT NULL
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
rows AS (
  SELECT 'chat_msg' AS topic, 'sender' AS role, CAST(user_id AS VARCHAR) AS key, send_time AS ms FROM c_chat
  UNION ALL SELECT 'chat_msg', 'recipient', CAST(to_id AS VARCHAR), send_time FROM c_chat
  UNION ALL SELECT 'msg_event', 'user', CAST(uid AS VARCHAR), create_time FROM e_ev WHERE uid IS NOT NULL
  UNION ALL SELECT 'user_login', 'name', name, epoch_s * 1000 FROM l_lines
),
w AS (SELECT topic, role, key, (ms - ((ms % 10000) + 10000) % 10000) AS ws FROM rows)
SELECT topic, role, key, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 10000) * 1000) AS window_end,
       count(*) AS records
FROM w GROUP BY topic, role, key, ws
