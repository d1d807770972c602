-- Expected rows of generate_login_records, in DuckDB SQL over the tables named as views.
SELECT range AS seq, CASE WHEN range % 2 = 0 THEN 'hw' ELSE 'hr' END AS name,
       1772438400000 + 100 * range AS login_time, CAST(1 AS INTEGER) AS num
FROM range((SELECT count(*) FROM login_records))
