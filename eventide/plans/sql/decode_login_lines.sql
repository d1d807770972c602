-- Expected rows of decode_login_lines, in DuckDB SQL over the tables named as views.
WITH recs AS (
  SELECT DISTINCT "partition", "offset", "timestamp", decode(value) AS v FROM login_feed
),
parts AS (
  SELECT *, string_split(v, ':') AS p FROM recs WHERE v IS NOT NULL
),
lines AS (
  SELECT "partition", "offset", "timestamp", p[1] AS name,
         TRY_CAST(p[2] AS BIGINT) AS epoch_s, TRY_CAST(p[3] AS INTEGER) AS n
  FROM parts
  WHERE len(p) >= 3
    AND regexp_full_match(p[2], '[+-]?[0-9]+') AND regexp_full_match(p[3], '[+-]?[0-9]+')
    AND TRY_CAST(p[2] AS BIGINT) IS NOT NULL AND TRY_CAST(p[3] AS INTEGER) IS NOT NULL
)
SELECT "partition", "offset", name, epoch_s, n FROM lines
