-- Charge month per storage file, in DuckDB SQL.
WITH months AS (
  SELECT file_name, min(CASE WHEN regexp_full_match(month_of_charge, '\d{4}-\d{2}') THEN TRY_CAST(month_of_charge || '-01' AS DATE) END) AS first_month, max(CASE WHEN regexp_full_match(month_of_charge, '\d{4}-\d{2}') THEN TRY_CAST(month_of_charge || '-01' AS DATE) END) AS last_month, CAST(count(*) AS BIGINT) AS rows,
    CAST(count(*) FILTER (WHERE CASE WHEN regexp_full_match(month_of_charge, '\d{4}-\d{2}') THEN TRY_CAST(month_of_charge || '-01' AS DATE) END IS NULL) AS BIGINT) AS bad_rows
  FROM storage_fees GROUP BY file_name
)
SELECT file_name, first_month, last_month, coalesce(first_month <> last_month, false) AS mixed, rows, bad_rows FROM months
