-- Storage fee per month from the greatest file holding it, in DuckDB SQL.
WITH dated AS (SELECT *, CASE WHEN regexp_full_match(month_of_charge, '\d{4}-\d{2}') THEN TRY_CAST(month_of_charge || '-01' AS DATE) END AS month FROM storage_fees),
src AS (SELECT month, max(file_name) AS file_name FROM dated WHERE month IS NOT NULL GROUP BY month)
SELECT d.month, CAST(coalesce(sum(d.estimated_monthly_storage_fee), 0) AS DECIMAL(18,4)) AS storage_fee, CAST(count(DISTINCT d.asin) AS BIGINT) AS asins
FROM dated d JOIN src s ON s.month = d.month AND s.file_name = d.file_name GROUP BY d.month
