-- Storage rows of files with one parsable month, in DuckDB SQL.
WITH m AS (
  SELECT file_name FROM storage_fees GROUP BY file_name
  HAVING count(*) FILTER (WHERE CASE WHEN regexp_full_match(month_of_charge, '\d{4}-\d{2}') THEN TRY_CAST(month_of_charge || '-01' AS DATE) END IS NULL) = 0 AND min(CASE WHEN regexp_full_match(month_of_charge, '\d{4}-\d{2}') THEN TRY_CAST(month_of_charge || '-01' AS DATE) END) = max(CASE WHEN regexp_full_match(month_of_charge, '\d{4}-\d{2}') THEN TRY_CAST(month_of_charge || '-01' AS DATE) END)
)
SELECT file_name, asin, fulfillment_center, CASE WHEN regexp_full_match(month_of_charge, '\d{4}-\d{2}') THEN TRY_CAST(month_of_charge || '-01' AS DATE) END AS month, CAST(estimated_monthly_storage_fee AS DECIMAL(18,4)) AS storage_fee
FROM storage_fees WHERE file_name IN (SELECT file_name FROM m)
