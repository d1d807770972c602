-- Expected rows of stream_login_counts, in DuckDB SQL over the tables named as views.
WITH recs AS (SELECT * FROM login_records WHERE login_time IS NOT NULL),
marked AS (
  SELECT *, (login_time - ((login_time % 10000) + 10000) % 10000) AS ws,
         max(login_time) OVER (ORDER BY seq, login_time, name, num ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 3000 AS wm
  FROM recs
),
counts AS (
  SELECT name, ws, count(num) AS cnt FROM marked
  WHERE (wm IS NULL OR ws + 10000 > wm) AND ws + 10000 <= (SELECT max(login_time) - 3000 FROM recs)
  GROUP BY name, ws
),
rows AS (
  SELECT true AS is_add, name, cnt, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 10000) * 1000) AS window_end,
         make_timestamp((ws + 10000) * 1000) - INTERVAL 1 MILLISECOND AS row_time
  FROM counts
)
SELECT is_add, name, cnt, window_start, window_end, row_time,
       '(true,Result{name=''' || coalesce(name, 'null') || ''', cnt=' || cnt
       || ', start=' || regexp_replace(strftime(window_start, '%Y-%m-%d %H:%M:%S.%g'), '0{1,2}$', '')
       || ', end=' || regexp_replace(strftime(window_end, '%Y-%m-%d %H:%M:%S.%g'), '0{1,2}$', '')
       || ', rowTime=' || regexp_replace(strftime(row_time, '%Y-%m-%d %H:%M:%S.%g'), '0{1,2}$', '') || '})' AS record
FROM rows
