-- Expected rows of generated_login_counts, in DuckDB SQL over the tables named as views.
WITH counts AS (
  SELECT name, make_timestamp((login_time - ((login_time % 10000) + 10000) % 10000) * 1000) AS window_start, make_timestamp(((login_time - ((login_time % 10000) + 10000) % 10000) + 10000) * 1000) AS window_end,
         count(num) AS cnt
  FROM (SELECT CASE WHEN range % 2 = 0 THEN 'hw' ELSE 'hr' END AS name, 1772438400000 + 100 * range AS login_time, 1 AS num FROM range((SELECT count(*) FROM login_records))) WHERE login_time IS NOT NULL GROUP BY name, (login_time - ((login_time % 10000) + 10000) % 10000)
),
rows AS (SELECT true AS is_add, name, cnt, window_start, window_end, window_end - INTERVAL 1 MILLISECOND AS row_time FROM counts)
SELECT is_add, name, cnt, window_start, window_end, row_time,
       '(true,Result{name=''' || coalesce(name, 'null') || ''', cnt=' || cnt
       || ', start=' || regexp_replace(strftime(window_start, '%Y-%m-%d %H:%M:%S.%g'), '0{1,2}$', '')
       || ', end=' || regexp_replace(strftime(window_end, '%Y-%m-%d %H:%M:%S.%g'), '0{1,2}$', '')
       || ', rowTime=' || regexp_replace(strftime(row_time, '%Y-%m-%d %H:%M:%S.%g'), '0{1,2}$', '') || '})' AS record
FROM rows
