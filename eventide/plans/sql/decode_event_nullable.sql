-- Expected rows of decode_event_nullable, in DuckDB SQL over the tables named as views.
WITH recs AS (
  SELECT DISTINCT "partition", "offset", "timestamp", decode(value) AS v FROM event_feed
),
parsed AS (
  SELECT "partition", "offset", "timestamp", v,
         (v IS NOT NULL AND json_valid(c) AND json_type(c) = 'OBJECT') AS is_obj,
         CASE WHEN json_valid(c) THEN json_extract_string(c, '$.biz_tag') END AS f_biz_tag,
         CASE WHEN json_valid(c) THEN json_extract_string(c, '$.uid') END AS f_uid,
         CASE WHEN json_valid(c) THEN json_extract_string(c, '$.event') END AS f_event,
         CASE WHEN json_valid(c) THEN json_extract_string(c, '$.tag') END AS f_tag,
         CASE WHEN json_valid(c) THEN json_extract_string(c, '$.create_time') END AS f_create_time
  FROM (SELECT *, regexp_replace(v, ',\s*\}\s*$', '}') AS c FROM recs)
),
ev AS (
  SELECT "partition", "offset", "timestamp",
         f_biz_tag AS biz_tag, CASE WHEN f_uid IS NULL THEN NULL WHEN f_uid IN ('', 'false') THEN 0 WHEN f_uid = 'true' THEN 1 ELSE TRY_CAST(trunc(TRY_CAST(f_uid AS DECIMAL(38,18))) AS INTEGER) END AS uid, f_event AS event, f_tag AS tag, CASE WHEN f_create_time IS NULL THEN NULL WHEN f_create_time IN ('', 'false') THEN 0 WHEN f_create_time = 'true' THEN 1 ELSE TRY_CAST(trunc(TRY_CAST(f_create_time AS DECIMAL(38,18))) AS BIGINT) END AS create_time
  FROM parsed
  WHERE is_obj AND (f_uid IS NULL OR f_uid IN ('', 'false', 'true') OR TRY_CAST(trunc(TRY_CAST(f_uid AS DECIMAL(38,18))) AS INTEGER) IS NOT NULL) AND (f_create_time IS NULL OR f_create_time IN ('', 'false', 'true') OR TRY_CAST(trunc(TRY_CAST(f_create_time AS DECIMAL(38,18))) AS BIGINT) IS NOT NULL)
)
SELECT "partition", "offset", biz_tag, uid, event, tag, create_time FROM ev
