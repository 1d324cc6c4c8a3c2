-- Promotion rows matched to valid order lines, in DuckDB SQL.
WITH valid AS (
  SELECT *, TRY_CAST(substr(purchase_date, 1, 10) AS DATE) AS purchase_day FROM order_report
  WHERE sales_channel = 'Amazon.com' AND order_status IS DISTINCT FROM 'Cancelled'
),
promo AS (SELECT row_no, regexp_replace(order_id, '^[\s\x0B\x{85}\pZ]+|[\s\x0B\x{85}\pZ]+$', '', 'g') AS order_id, regexp_replace(asin, '^[\s\x0B\x{85}\pZ]+|[\s\x0B\x{85}\pZ]+$', '', 'g') AS asin FROM promo_orders)
SELECT p.row_no, p.order_id, p.asin, v.purchase_day, v.order_status, v.quantity, v.item_price
FROM promo p LEFT JOIN valid v ON v.order_id = p.order_id AND v.asin = p.asin
