-- Days that no downloaded file covers as of 2026-07-28, day by day, in DuckDB SQL.
WITH periods AS (
  SELECT batch, try_strptime(regexp_extract(batch, '^([^-]+)-', 1), '%Y%b%-d')::DATE AS low, try_strptime(regexp_extract(batch, '-(.+)CustomTransaction', 1), '%Y%b%-d')::DATE AS high
  FROM (SELECT DISTINCT batch FROM settlement_rows) WHERE regexp_full_match(batch, '\d{4}[A-Z][a-z]{2}[1-9]\d?-\d{4}[A-Z][a-z]{2}[1-9]\d?CustomTransaction\.csv')
),
months AS (SELECT CAST(min(month_of_charge) || '-01' AS DATE) AS month FROM storage_fees GROUP BY file_name HAVING count(DISTINCT month_of_charge) = 1),
spans AS (
  SELECT 'search_terms' AS kind, max(last_day) AS low, max(last_day) AS high FROM term_snapshots GROUP BY file_name
  UNION ALL SELECT 'transactions', low, high FROM periods
  UNION ALL SELECT 'storage', month, last_day(month) FROM months
  UNION ALL SELECT 'advertising', start_date, end_date FROM sku_ad_spend
),
firsts AS (SELECT kind, min(low) AS first_day, CASE WHEN kind = 'storage' THEN DATE '2026-06-30' ELSE DATE '2026-07-27' END AS due FROM spans WHERE low <= high GROUP BY kind),
days AS (SELECT kind, CAST(unnest(generate_series(first_day, due, INTERVAL 1 DAY)) AS DATE) AS day FROM firsts),
missing AS (SELECT kind, day, day - CAST(row_number() OVER (PARTITION BY kind ORDER BY day) AS INTEGER) AS run FROM days WHERE NOT EXISTS (SELECT 1 FROM spans WHERE spans.kind = days.kind AND day BETWEEN low AND high))
SELECT kind, min(day) AS from_day, max(day) AS to_day, count(*) AS days FROM missing GROUP BY kind, run
