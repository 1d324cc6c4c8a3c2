-- Products that share orders more often than by chance, in DuckDB SQL.
WITH held AS (SELECT DISTINCT order_id, asin FROM order_report WHERE sales_channel = 'Amazon.com' AND order_status IS DISTINCT FROM 'Cancelled' AND quantity > 0 AND order_id IS NOT NULL AND asin IS NOT NULL),
single AS (SELECT asin, count(*) AS orders FROM held GROUP BY asin),
pairs AS (SELECT a.asin AS asin_a, b.asin AS asin_b, count(*) AS orders_both FROM held a JOIN held b ON a.order_id = b.order_id AND a.asin < b.asin GROUP BY ALL HAVING count(*) >= 2)
SELECT asin_a, asin_b, orders_both, a.orders AS orders_a, b.orders AS orders_b, CAST(orders_both * (SELECT count(DISTINCT order_id) FROM held) AS DOUBLE) / (a.orders * b.orders) AS lift
FROM pairs JOIN single a ON a.asin = asin_a JOIN single b ON b.asin = asin_b WHERE orders_both * (SELECT count(DISTINCT order_id) FROM held) > a.orders * b.orders
