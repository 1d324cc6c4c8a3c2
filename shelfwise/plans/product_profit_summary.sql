-- Revenue after storage and ad spend per catalog row, in DuckDB SQL.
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
),
counted AS (
  SELECT batch, sku, type, coalesce(TRY_CAST(replace(trim(quantity), ',', '') AS BIGINT), 0) AS quantity, coalesce(TRY_CAST(replace(trim(product_sales), ',', '') AS DECIMAL(18,2)), 0) AS product_sales, coalesce(TRY_CAST(replace(trim(total), ',', '') AS DECIMAL(18,2)), 0) AS total
  FROM settlement_rows WHERE type IN ('Order', 'Refund') AND sku IS NOT NULL
    AND batch IN (SELECT file FROM txn_steps WHERE step > 0)
),
net AS (
  SELECT batch, sku, sum(product_sales) AS total_sales, sum(total) AS total_revenue,
    coalesce(sum(quantity) FILTER (WHERE type = 'Order'), 0) AS sold, coalesce(sum(quantity) FILTER (WHERE type = 'Refund'), 0) AS returned
  FROM counted GROUP BY batch, sku HAVING count(*) FILTER (WHERE type = 'Order') > 0
),
txn_totals AS (SELECT sku, sum(total_sales) AS total_sales, sum(total_revenue) AS total_revenue, sum(sold) AS sold, sum(returned) AS returned FROM net GROUP BY sku),
sto_totals AS (
  SELECT asin, sum(estimated_monthly_storage_fee) AS fee FROM storage_fees
  WHERE file_name IN (SELECT file FROM sto_steps WHERE step > 0) GROUP BY asin
),
spend AS (SELECT advertised_sku AS sku, sum(total_spend) AS s FROM sku_ad_spend GROUP BY advertised_sku),
j AS (
  SELECT c.row_no, c.sid, c.asin, c.sku, CAST(coalesce(t.total_revenue, 0) AS DECIMAL(18,2)) AS total_revenue,
    CAST(coalesce(st.fee, 0) AS DECIMAL(18,4)) AS storage_fee, CAST(coalesce(sp.s, 0) AS DECIMAL(18,2)) AS ad_spend
  FROM inventory_sheet c LEFT JOIN txn_totals t ON t.sku = c.sku LEFT JOIN sto_totals st ON st.asin = c.asin LEFT JOIN spend sp ON sp.sku = c.sku
)
SELECT *, CAST(total_revenue - storage_fee - ad_spend AS DECIMAL(18,4)) AS contribution FROM j
