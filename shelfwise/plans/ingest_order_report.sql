-- Order lines with purchase instant and day, in DuckDB SQL.
WITH t AS (
  SELECT *, timezone('UTC', TRY_STRPTIME(purchase_date, '%Y-%m-%dT%H:%M:%S%z')) AS purchase_ts,
    TRY_CAST(substr(purchase_date, 1, 10) AS DATE) AS purchase_day FROM order_report
)
SELECT order_id, purchase_ts, purchase_day, order_status, sales_channel, asin, sku, quantity, item_price
FROM t WHERE purchase_ts IS NOT NULL AND purchase_day IS NOT NULL
