-- Storage fee per catalog row over all accepted files, in DuckDB SQL.
WITH months AS (
  SELECT file_name, min(CASE WHEN regexp_full_match(month_of_charge, '\d{4}-\d{2}') THEN TRY_CAST(month_of_charge || '-01' AS DATE) END) AS first_month, max(CASE WHEN regexp_full_match(month_of_charge, '\d{4}-\d{2}') THEN TRY_CAST(month_of_charge || '-01' AS DATE) END) AS last_month, CAST(count(*) AS BIGINT) AS rows,
    CAST(count(*) FILTER (WHERE CASE WHEN regexp_full_match(month_of_charge, '\d{4}-\d{2}') THEN TRY_CAST(month_of_charge || '-01' AS DATE) END IS NULL) AS BIGINT) AS bad_rows
  FROM storage_fees GROUP BY file_name
),
totals AS (
  SELECT asin, sum(estimated_monthly_storage_fee) AS fee FROM storage_fees
  WHERE file_name IN (SELECT file_name FROM months WHERE NOT coalesce(first_month <> last_month, false) AND bad_rows = 0)
  GROUP BY asin
)
SELECT c.row_no, c.sid, c.asin, CAST(coalesce(t.fee, 0) AS DECIMAL(18,4)) AS storage_fee
FROM inventory_sheet c LEFT JOIN totals t ON t.asin = c.asin
