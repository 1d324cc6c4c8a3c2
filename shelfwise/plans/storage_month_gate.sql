-- Storage file admitted after the mark 2026-01-01 as of 2026-07-28, in DuckDB SQL.
WITH file_months AS (
  SELECT file_name, min(CASE WHEN regexp_full_match(month_of_charge, '\d{4}-\d{2}') THEN TRY_CAST(month_of_charge || '-01' AS DATE) END) AS first_month, max(CASE WHEN regexp_full_match(month_of_charge, '\d{4}-\d{2}') THEN TRY_CAST(month_of_charge || '-01' AS DATE) END) AS last_month,
    count(*) FILTER (WHERE CASE WHEN regexp_full_match(month_of_charge, '\d{4}-\d{2}') THEN TRY_CAST(month_of_charge || '-01' AS DATE) END IS NULL) AS bad_rows FROM storage_fees GROUP BY file_name
),
sto_choice AS (
  SELECT first_month AS month, max(file_name) AS file_name FROM file_months
  WHERE first_month = last_month AND bad_rows = 0 GROUP BY first_month
)
SELECT file_name, month FROM sto_choice WHERE month = DATE '2026-02-01' AND DATE '2026-01-01' <> DATE '2026-06-01'
