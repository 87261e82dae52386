"""DuckDB SQL over the export tables (registered as views under their
names) that states what some queries return, for comparison in tests.

Date from a file name: the third ``_`` token of the name without its
extension.
"""

_DATE = "TRY_CAST(split_part(regexp_replace(file_name, '\\.[^.]*$', ''), '_', 3) AS DATE)"

DEDUP_PAYMENTS_SQL = f"""
SELECT insert_id, user_id, ts, price_usd, date, file_name, line_no FROM (
  SELECT *, row_number() OVER (PARTITION BY insert_id
           ORDER BY ts ASC NULLS LAST, date ASC NULLS LAST, file_name, line_no) AS rn
  FROM (SELECT *, {_DATE} AS date FROM user_payments))
WHERE rn = 1
"""

DEBOUNCE_PAYMENTS_SQL = f"""
WITH d AS ({DEDUP_PAYMENTS_SQL}),
o AS (SELECT *, lag(ts) OVER (ORDER BY ts ASC NULLS LAST, insert_id ASC NULLS LAST) AS prev FROM d)
SELECT insert_id, user_id, ts, price_usd, date, file_name, line_no FROM o
WHERE ts IS NULL OR prev IS NULL OR ts - prev >= INTERVAL 300 MILLISECONDS
"""

DEBOUNCE_PAYMENTS_PER_USER_SQL = f"""
WITH d AS ({DEDUP_PAYMENTS_SQL}),
o AS (SELECT *, lag(ts) OVER (PARTITION BY user_id ORDER BY ts ASC NULLS LAST, insert_id ASC NULLS LAST) AS prev FROM d)
SELECT insert_id, user_id, ts, price_usd, date, file_name, line_no FROM o
WHERE ts IS NULL OR prev IS NULL OR ts - prev >= INTERVAL 300 MILLISECONDS
"""

FILE_DATE_SQL = f"""
SELECT 'users' AS dataset, file_name, {_DATE} AS date, count(*) AS n_rows FROM user_snapshots GROUP BY file_name
UNION ALL
SELECT 'messages', file_name, {_DATE}, count(*) FROM user_messages GROUP BY file_name
UNION ALL
SELECT 'payments', file_name, {_DATE}, count(*) FROM user_payments GROUP BY file_name
"""

DAILY_FILE_CATALOG_SQL = """
WITH e AS (
  SELECT path, substr(path, length('/landing/abtest/') + 1) AS name FROM landing_files
  WHERE NOT is_dir AND starts_with(path, '/landing/abtest/')
), n AS (
  SELECT path, name, regexp_extract(name, '(\\.[^.]*)$', 1) AS ext,
         split_part(regexp_replace(name, '\\.[^.]*$', ''), '_', 3) AS tok
  FROM e WHERE strpos(name, '/') = 0 AND length(name) > 0
)
SELECT CASE WHEN starts_with(name, 'users_all_') THEN 'users'
            WHEN starts_with(name, 'messages_all_') THEN 'messages' ELSE 'payments' END AS dataset,
       TRY_CAST(tok AS DATE) AS file_date, name AS file_name, path
FROM n
WHERE ext = '.csv'
  AND (starts_with(name, 'users_all_') OR starts_with(name, 'messages_all_') OR starts_with(name, 'payments_all_'))
  AND regexp_matches(tok, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AND TRY_CAST(tok AS DATE) IS NOT NULL
ORDER BY dataset, file_date, file_name
"""

ORACLES = {
    "dedup_payments": DEDUP_PAYMENTS_SQL,
    "debounce_payments": DEBOUNCE_PAYMENTS_SQL,
    "debounce_payments_per_user": DEBOUNCE_PAYMENTS_PER_USER_SQL,
    "file_date": FILE_DATE_SQL,
    "daily_file_catalog": DAILY_FILE_CATALOG_SQL,
}
