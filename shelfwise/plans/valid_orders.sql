-- Valid order lines, in DuckDB SQL.
WITH valid AS (
  SELECT *, TRY_CAST(substr(purchase_date, 1, 10) AS DATE) AS purchase_day FROM order_report
  WHERE sales_channel = 'Amazon.com' AND order_status IS DISTINCT FROM 'Cancelled'
)
SELECT order_id, purchase_day, order_status, asin, sku, quantity, item_price FROM valid
