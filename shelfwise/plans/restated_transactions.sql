-- Transactions that two overlapping files hold a different number of times, in DuckDB SQL.
WITH periods AS (
  SELECT batch, try_strptime(regexp_extract(batch, '^([^-]+)-', 1), '%Y%b%-d')::DATE AS low, try_strptime(regexp_extract(batch, '-(.+)CustomTransaction', 1), '%Y%b%-d')::DATE AS high
  FROM (SELECT DISTINCT batch FROM settlement_rows) WHERE regexp_full_match(batch, '\d{4}[A-Z][a-z]{2}[1-9]\d?-\d{4}[A-Z][a-z]{2}[1-9]\d?CustomTransaction\.csv')
),
typed AS (
  SELECT r.batch, CAST(try_strptime(trim(r.date_time), '%Y-%m-%d %H:%M:%S UTC') AS DATE) AS day, try_strptime(trim(r.date_time), '%Y-%m-%d %H:%M:%S UTC') AS date_time, r.type, r.order_id, r.sku, r.fulfillment, TRY_CAST(replace(nullif(trim(quantity), ''), ',', '') AS BIGINT) AS quantity,
    TRY_CAST(replace(nullif(trim(product_sales), ''), ',', '') AS DECIMAL(18,2)) AS product_sales, TRY_CAST(replace(nullif(trim(selling_fees), ''), ',', '') AS DECIMAL(18,2)) AS selling_fees, TRY_CAST(replace(nullif(trim(fba_fees), ''), ',', '') AS DECIMAL(18,2)) AS fba_fees, TRY_CAST(replace(nullif(trim(other), ''), ',', '') AS DECIMAL(18,2)) AS other, TRY_CAST(replace(nullif(trim(total), ''), ',', '') AS DECIMAL(18,2)) AS total
  FROM settlement_rows r
  WHERE r.type <> 'type' AND NOT coalesce((trim(quantity) <> '' AND TRY_CAST(replace(nullif(trim(quantity), ''), ',', '') AS BIGINT) IS NULL) OR (trim(product_sales) <> '' AND TRY_CAST(replace(nullif(trim(product_sales), ''), ',', '') AS DECIMAL(18,2)) IS NULL) OR (trim(selling_fees) <> '' AND TRY_CAST(replace(nullif(trim(selling_fees), ''), ',', '') AS DECIMAL(18,2)) IS NULL) OR (trim(fba_fees) <> '' AND TRY_CAST(replace(nullif(trim(fba_fees), ''), ',', '') AS DECIMAL(18,2)) IS NULL) OR (trim(other) <> '' AND TRY_CAST(replace(nullif(trim(other), ''), ',', '') AS DECIMAL(18,2)) IS NULL) OR (trim(total) <> '' AND TRY_CAST(replace(nullif(trim(total), ''), ',', '') AS DECIMAL(18,2)) IS NULL), false)
),
pairs AS (SELECT a.batch AS batch_a, b.batch AS batch_b, greatest(a.low, b.low) AS low, least(a.high, b.high) AS high FROM periods a JOIN periods b ON a.batch < b.batch AND a.low <= b.high AND b.low <= a.high)
SELECT batch_a, batch_b, date_time, type, order_id, sku, quantity, product_sales, selling_fees, fba_fees, other, total, count(*) FILTER (WHERE batch = batch_a) AS copies_a, count(*) FILTER (WHERE batch = batch_b) AS copies_b
FROM pairs JOIN typed ON batch IN (batch_a, batch_b) AND day BETWEEN low AND high
GROUP BY batch_a, batch_b, date_time, type, order_id, sku, quantity, product_sales, selling_fees, fba_fees, other, total HAVING count(*) FILTER (WHERE batch = batch_a) <> count(*) FILTER (WHERE batch = batch_b)
