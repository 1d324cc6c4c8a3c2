-- Storage and transaction catch-up from the default marks as of 2026-07-28, in DuckDB SQL.
WITH RECURSIVE
periods AS (SELECT batch, TRY_CAST(regexp_extract(batch, '^(\d{4})([A-Z][a-z]{2})([1-9]\d?)-(\d{4})([A-Z][a-z]{2})([1-9]\d?)CustomTransaction\.csv$', 1) || '-' || lpad(CAST(list_position(['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'], regexp_extract(batch, '^(\d{4})([A-Z][a-z]{2})([1-9]\d?)-(\d{4})([A-Z][a-z]{2})([1-9]\d?)CustomTransaction\.csv$', 2)) AS VARCHAR), 2, '0') || '-' || lpad(regexp_extract(batch, '^(\d{4})([A-Z][a-z]{2})([1-9]\d?)-(\d{4})([A-Z][a-z]{2})([1-9]\d?)CustomTransaction\.csv$', 3), 2, '0') AS DATE) AS period_start, TRY_CAST(regexp_extract(batch, '^(\d{4})([A-Z][a-z]{2})([1-9]\d?)-(\d{4})([A-Z][a-z]{2})([1-9]\d?)CustomTransaction\.csv$', 4) || '-' || lpad(CAST(list_position(['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'], regexp_extract(batch, '^(\d{4})([A-Z][a-z]{2})([1-9]\d?)-(\d{4})([A-Z][a-z]{2})([1-9]\d?)CustomTransaction\.csv$', 5)) AS VARCHAR), 2, '0') || '-' || lpad(regexp_extract(batch, '^(\d{4})([A-Z][a-z]{2})([1-9]\d?)-(\d{4})([A-Z][a-z]{2})([1-9]\d?)CustomTransaction\.csv$', 6), 2, '0') AS DATE) AS period_end FROM (SELECT DISTINCT batch FROM settlement_rows)),
txn_choice AS (
  SELECT period_start, max({'e': period_end, 'b': batch}) AS c FROM periods
  WHERE period_start IS NOT NULL AND period_end IS NOT NULL AND period_end >= period_start GROUP BY period_start
),
file_months AS (
  SELECT file_name, min(CASE WHEN regexp_full_match(month_of_charge, '\d{4}-\d{2}') THEN TRY_CAST(month_of_charge || '-01' AS DATE) END) AS first_month, max(CASE WHEN regexp_full_match(month_of_charge, '\d{4}-\d{2}') THEN TRY_CAST(month_of_charge || '-01' AS DATE) END) AS last_month,
    count(*) FILTER (WHERE CASE WHEN regexp_full_match(month_of_charge, '\d{4}-\d{2}') THEN TRY_CAST(month_of_charge || '-01' AS DATE) END IS NULL) AS bad_rows FROM storage_fees GROUP BY file_name
),
sto_choice AS (
  SELECT first_month AS month, max(file_name) AS file_name FROM file_months
  WHERE first_month = last_month AND bad_rows = 0 GROUP BY first_month
),
txn_steps(step, file, loaded_through) AS (
  SELECT 0, CAST(NULL AS VARCHAR), DATE '2026-05-31'
  UNION ALL
  SELECT s.step + 1, c.c.b, c.c.e FROM txn_steps s JOIN txn_choice c ON c.period_start = s.loaded_through + 1
  WHERE s.loaded_through < DATE '2026-07-28' - 1
),
sto_steps(step, file, loaded_through) AS (
  SELECT 0, CAST(NULL AS VARCHAR), DATE '2026-01-01'
  UNION ALL
  SELECT s.step + 1, c.file_name, c.month FROM sto_steps s JOIN sto_choice c ON c.month = CAST(s.loaded_through + INTERVAL 1 MONTH AS DATE)
  WHERE s.loaded_through <> DATE '2026-06-01'
)
SELECT 'storage' AS feed, CAST(step AS BIGINT) AS step, file, loaded_through FROM sto_steps WHERE step > 0
UNION ALL SELECT 'transaction', CAST(step AS BIGINT), file, loaded_through FROM txn_steps WHERE step > 0
