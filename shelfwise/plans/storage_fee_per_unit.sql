-- Storage fee per unit on hand per ASIN and charge month, in DuckDB SQL.
WITH dated AS (
  SELECT *, CASE WHEN regexp_full_match(month_of_charge, '\d{4}-\d{2}') THEN TRY_CAST(month_of_charge || '-01' AS DATE) END AS month
  FROM storage_fees
),
files AS (SELECT file_name, count(DISTINCT month) = 1 AS single FROM dated WHERE month IS NOT NULL AND asin IS NOT NULL GROUP BY file_name),
src AS (
  SELECT month, coalesce(max(file_name) FILTER (WHERE single), max(file_name)) AS file_name
  FROM dated JOIN files USING (file_name) WHERE month IS NOT NULL AND asin IS NOT NULL GROUP BY month
),
per AS (
  SELECT d.asin, d.month, CAST(coalesce(sum(d.estimated_monthly_storage_fee), 0) AS DECIMAL(18,4)) AS storage_fee,
    sum(d.average_quantity_on_hand) AS units_on_hand
  FROM dated d JOIN src s ON s.month = d.month AND s.file_name = d.file_name
  WHERE d.asin IS NOT NULL GROUP BY d.asin, d.month
)
SELECT *, CASE WHEN units_on_hand > 0 THEN CAST(storage_fee AS DOUBLE) / units_on_hand END AS fee_per_unit FROM per
