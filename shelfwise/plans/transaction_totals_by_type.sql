-- Totals per batch, sku and type, in DuckDB SQL.
WITH counted AS (
  SELECT batch, sku, type, coalesce(TRY_CAST(replace(trim(quantity), ',', '') AS BIGINT), 0) AS quantity, coalesce(TRY_CAST(replace(trim(product_sales), ',', '') AS DECIMAL(18,2)), 0) AS product_sales, coalesce(TRY_CAST(replace(trim(total), ',', '') AS DECIMAL(18,2)), 0) AS total
  FROM settlement_rows WHERE type IN ('Order', 'Refund') AND sku IS NOT NULL
)
SELECT batch, sku, type, CAST(sum(quantity) AS BIGINT) AS quantity, CAST(sum(product_sales) AS DECIMAL(18,2)) AS product_sales,
  CAST(sum(total) AS DECIMAL(18,2)) AS total
FROM counted GROUP BY batch, sku, type
