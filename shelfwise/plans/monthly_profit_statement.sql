-- Profit per calendar month, advertising spread day by day, in DuckDB SQL.
WITH periods AS (
  SELECT batch, try_strptime(regexp_extract(batch, '^([^-]+)-', 1), '%Y%b%-d')::DATE AS low, try_strptime(regexp_extract(batch, '-(.+)CustomTransaction', 1), '%Y%b%-d')::DATE AS high
  FROM (SELECT DISTINCT batch FROM settlement_rows) WHERE regexp_full_match(batch, '\d{4}[A-Z][a-z]{2}[1-9]\d?-\d{4}[A-Z][a-z]{2}[1-9]\d?CustomTransaction\.csv')
),
days AS (SELECT batch, high - low AS length, CAST(unnest(generate_series(low, high, INTERVAL 1 DAY)) AS DATE) AS day FROM periods),
source AS (SELECT DISTINCT ON (day) day, batch FROM days ORDER BY day, length DESC, batch DESC),
once AS (
  SELECT r.batch, d.day, try_strptime(trim(r.date_time), '%Y-%m-%d %H:%M:%S UTC') AS date_time, r.type, r.order_id, r.sku, r.fulfillment, TRY_CAST(replace(nullif(trim(quantity), ''), ',', '') AS BIGINT) AS quantity,
    TRY_CAST(replace(nullif(trim(product_sales), ''), ',', '') AS DECIMAL(18,2)) AS product_sales, TRY_CAST(replace(nullif(trim(selling_fees), ''), ',', '') AS DECIMAL(18,2)) AS selling_fees, TRY_CAST(replace(nullif(trim(fba_fees), ''), ',', '') AS DECIMAL(18,2)) AS fba_fees, TRY_CAST(replace(nullif(trim(other), ''), ',', '') AS DECIMAL(18,2)) AS other, TRY_CAST(replace(nullif(trim(total), ''), ',', '') AS DECIMAL(18,2)) AS total
  FROM settlement_rows r JOIN source d ON d.batch = r.batch AND d.day = CAST(try_strptime(trim(r.date_time), '%Y-%m-%d %H:%M:%S UTC') AS DATE)
  WHERE r.type <> 'type' AND NOT coalesce((trim(quantity) <> '' AND TRY_CAST(replace(nullif(trim(quantity), ''), ',', '') AS BIGINT) IS NULL) OR (trim(product_sales) <> '' AND TRY_CAST(replace(nullif(trim(product_sales), ''), ',', '') AS DECIMAL(18,2)) IS NULL) OR (trim(selling_fees) <> '' AND TRY_CAST(replace(nullif(trim(selling_fees), ''), ',', '') AS DECIMAL(18,2)) IS NULL) OR (trim(fba_fees) <> '' AND TRY_CAST(replace(nullif(trim(fba_fees), ''), ',', '') AS DECIMAL(18,2)) IS NULL) OR (trim(other) <> '' AND TRY_CAST(replace(nullif(trim(other), ''), ',', '') AS DECIMAL(18,2)) IS NULL) OR (trim(total) <> '' AND TRY_CAST(replace(nullif(trim(total), ''), ',', '') AS DECIMAL(18,2)) IS NULL), false)
),
settled AS (
  SELECT date_trunc('month', day)::DATE AS month, sum(product_sales) FILTER (WHERE type = 'Order') AS sales, sum(product_sales) FILTER (WHERE type = 'Refund') AS refunds,
    sum(total) FILTER (WHERE type <> 'Transfer') AS revenue
  FROM once GROUP BY 1
),
latest AS (SELECT file_name, max(month_of_charge) AS month_of_charge FROM storage_fees GROUP BY file_name),
charged AS (SELECT month_of_charge, max(file_name) AS file_name FROM latest GROUP BY month_of_charge),
stored AS (
  SELECT CAST(month_of_charge || '-01' AS DATE) AS month, coalesce(sum(estimated_monthly_storage_fee), 0) AS storage_fee
  FROM storage_fees JOIN charged USING (file_name, month_of_charge) GROUP BY 1
),
daily AS (
  SELECT CAST(unnest(generate_series(start_date, greatest(start_date, end_date), INTERVAL 1 DAY)) AS DATE) AS day,
    CAST(coalesce(total_spend, 0) AS DOUBLE) / (greatest(start_date, end_date) - start_date + 1) AS amount
  FROM sku_ad_spend
),
advertised AS (SELECT date_trunc('month', day)::DATE AS month, sum(amount) AS ad_spend FROM daily GROUP BY 1)
SELECT month, CAST(coalesce(sales, 0) AS DECIMAL(18,2)) AS sales, CAST(coalesce(refunds, 0) AS DECIMAL(18,2)) AS refunds, CAST(coalesce(revenue, 0) AS DECIMAL(18,2)) AS revenue,
  CAST(coalesce(storage_fee, 0) AS DECIMAL(18,4)) AS storage_fee, coalesce(ad_spend, 0) AS ad_spend,
  CAST(coalesce(revenue, 0) AS DOUBLE) - CAST(coalesce(storage_fee, 0) AS DOUBLE) - coalesce(ad_spend, 0) AS net,
  s.month IS NOT NULL AND t.month IS NOT NULL AND a.month IS NOT NULL AS complete
FROM settled s FULL JOIN stored t USING (month) FULL JOIN advertised a USING (month)
