-- Per batch and sku, refunds netted against orders, in DuckDB SQL.
WITH counted AS (
  SELECT batch, sku, type, coalesce(TRY_CAST(replace(trim(quantity), ',', '') AS BIGINT), 0) AS quantity, coalesce(TRY_CAST(replace(trim(product_sales), ',', '') AS DECIMAL(18,2)), 0) AS product_sales, coalesce(TRY_CAST(replace(trim(total), ',', '') AS DECIMAL(18,2)), 0) AS total
  FROM settlement_rows WHERE type IN ('Order', 'Refund') AND sku IS NOT NULL
),
net AS (
  SELECT batch, sku, CAST(sum(product_sales) AS DECIMAL(18,2)) AS total_sales, CAST(sum(total) AS DECIMAL(18,2)) AS total_revenue,
    CAST(coalesce(sum(quantity) FILTER (WHERE type = 'Order'), 0) AS BIGINT) AS sold,
    CAST(coalesce(sum(quantity) FILTER (WHERE type = 'Refund'), 0) AS BIGINT) AS returned
  FROM counted GROUP BY batch, sku HAVING count(*) FILTER (WHERE type = 'Order') > 0
)
SELECT * FROM net
