-- Expected rows of generate_login_lines, in DuckDB SQL over the tables named as views.
SELECT range AS seq, 'hw:' || CAST(1772438400 + range AS VARCHAR) || ':1' AS value
FROM range((SELECT count(*) FROM login_feed))
