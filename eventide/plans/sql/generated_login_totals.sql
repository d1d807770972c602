-- Expected rows of generated_login_totals, in DuckDB SQL over the tables named as views.
WITH g AS (SELECT 1772438400 + range AS epoch_s FROM range((SELECT count(*) FROM login_feed))),
c AS (SELECT (epoch_s - ((epoch_s % 10) + 10) % 10) AS ws, count(*) AS total, min(epoch_s) AS first_epoch_s FROM g GROUP BY ALL)
SELECT 'hw' AS name, make_timestamp(ws * 1000000) AS window_start, make_timestamp((ws + 10) * 1000000) AS window_end,
       total, first_epoch_s, '用户 : hw login num : ' || total AS line
FROM c
