-- Fulfilment fees charged on orders against the newest fee preview, in DuckDB SQL.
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
charged AS (
  SELECT sku, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units, CAST(-coalesce(sum(fba_fees), 0) AS DECIMAL(18,2)) AS charged_fees
  FROM once WHERE type = 'Order' AND fulfillment = 'Amazon' AND sku IS NOT NULL GROUP BY sku
),
expected AS (
  SELECT DISTINCT ON (sku) sku, CAST(expected_fulfillment_fee_per_unit AS DECIMAL(18,2)) AS expected_per_unit FROM fee_previews
  WHERE expected_fulfillment_fee_per_unit IS NOT NULL ORDER BY sku, file_name DESC, expected_fulfillment_fee_per_unit DESC
)
SELECT sku, units, charged_fees, expected_per_unit, CAST(units * expected_per_unit AS DECIMAL(18,2)) AS expected_fees,
  CAST(charged_fees - units * expected_per_unit AS DECIMAL(18,2)) AS overcharge
FROM charged LEFT JOIN expected USING (sku)
