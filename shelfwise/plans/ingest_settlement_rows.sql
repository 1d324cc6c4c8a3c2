-- Typed transaction lines without preambles, header repeats or bad fields, in DuckDB SQL.
SELECT batch, TRY_STRPTIME(nullif(trim(date_time), ''), '%Y-%m-%d %H:%M:%S UTC') AS date_time, settlement_id, type, order_id, sku, TRY_CAST(replace(nullif(trim(quantity), ''), ',', '') AS BIGINT) AS quantity,
  TRY_CAST(replace(nullif(trim(product_sales), ''), ',', '') AS DECIMAL(18,2)) AS product_sales, TRY_CAST(replace(nullif(trim(selling_fees), ''), ',', '') AS DECIMAL(18,2)) AS selling_fees, TRY_CAST(replace(nullif(trim(fba_fees), ''), ',', '') AS DECIMAL(18,2)) AS fba_fees, TRY_CAST(replace(nullif(trim(other), ''), ',', '') AS DECIMAL(18,2)) AS other, TRY_CAST(replace(nullif(trim(total), ''), ',', '') AS DECIMAL(18,2)) AS total
FROM settlement_rows
WHERE type IS NOT NULL AND type <> 'type'
  AND NOT ((nullif(trim(date_time), '') IS NOT NULL AND TRY_STRPTIME(nullif(trim(date_time), ''), '%Y-%m-%d %H:%M:%S UTC') IS NULL) OR (nullif(trim(quantity), '') IS NOT NULL AND TRY_CAST(replace(nullif(trim(quantity), ''), ',', '') AS BIGINT) IS NULL) OR (nullif(trim(product_sales), '') IS NOT NULL AND TRY_CAST(replace(nullif(trim(product_sales), ''), ',', '') AS DECIMAL(18,2)) IS NULL) OR (nullif(trim(selling_fees), '') IS NOT NULL AND TRY_CAST(replace(nullif(trim(selling_fees), ''), ',', '') AS DECIMAL(18,2)) IS NULL) OR (nullif(trim(fba_fees), '') IS NOT NULL AND TRY_CAST(replace(nullif(trim(fba_fees), ''), ',', '') AS DECIMAL(18,2)) IS NULL) OR (nullif(trim(other), '') IS NOT NULL AND TRY_CAST(replace(nullif(trim(other), ''), ',', '') AS DECIMAL(18,2)) IS NULL) OR (nullif(trim(total), '') IS NOT NULL AND TRY_CAST(replace(nullif(trim(total), ''), ',', '') AS DECIMAL(18,2)) IS NULL))
