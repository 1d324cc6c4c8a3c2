-- Promotion discounts against sales per order, in DuckDB SQL.
WITH counted AS (SELECT DISTINCT * FROM promotion_discounts SEMI JOIN (SELECT shipment_item_id, max(file_name) AS file_name FROM promotion_discounts GROUP BY 1) USING (shipment_item_id, file_name)),
costs AS (SELECT order_id, count(DISTINCT promotion_id) AS promotions, CAST(coalesce(sum(item_discount), 0) + coalesce(sum(ship_discount), 0) AS DECIMAL(18,2)) AS discount FROM counted GROUP BY order_id),
sold AS (SELECT order_id, sum(item_price) AS sales FROM (SELECT DISTINCT * FROM order_report) WHERE order_status IS DISTINCT FROM 'Cancelled' GROUP BY order_id)
SELECT order_id, promotions, discount, CAST(coalesce(sales, 0) AS DECIMAL(18,2)) AS sales, CAST(discount AS DOUBLE) / nullif(CAST(sales AS DOUBLE), 0) AS discount_share,
  order_id IN (SELECT trim(order_id, e' \t\n') FROM promo_orders WHERE order_id IS NOT NULL) AS hand_kept
FROM costs LEFT JOIN sold USING (order_id)
