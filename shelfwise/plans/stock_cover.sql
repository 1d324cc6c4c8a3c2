-- Days of stock cover per catalog row as of 2026-07-26, in DuckDB SQL.
WITH pending AS (SELECT row_no, shipment_id FROM shipment_queue WHERE type = 'Shipping' AND status IS NULL),
plines AS (
  SELECT p.row_no, p.shipment_id, l.sku, CAST(l.cases AS DECIMAL(18,4)) AS cases
  FROM pending p LEFT JOIN shipment_lines l ON l.shipment_id = p.shipment_id
),
shipped AS (SELECT sku, CAST(coalesce(sum(cases), 0) AS DECIMAL(18,4)) AS cases, CAST(count(*) AS BIGINT) AS lines FROM plines WHERE sku IS NOT NULL GROUP BY sku),
after AS (
  SELECT c.row_no, c.sku, CAST(coalesce(c.on_hand, 0) - coalesce(s.cases, 0) AS DECIMAL(18,4)) AS on_hand
  FROM inventory_sheet c LEFT JOIN shipped s ON s.sku = c.sku
),
valid AS (
  SELECT *, TRY_CAST(substr(purchase_date, 1, 10) AS DATE) AS purchase_day FROM order_report
  WHERE sales_channel = 'Amazon.com' AND order_status IS DISTINCT FROM 'Cancelled'
),
units AS (SELECT sku, sum(quantity) AS u FROM valid WHERE purchase_day BETWEEN DATE '2026-06-29' AND DATE '2026-07-26' AND sku IS NOT NULL GROUP BY sku),
j AS (SELECT a.row_no, a.sku, a.on_hand, CAST(coalesce(u.u, 0) AS BIGINT) AS units_28d FROM after a LEFT JOIN units u ON u.sku = a.sku)
SELECT *, CASE WHEN units_28d <> 0 THEN CAST(on_hand AS DOUBLE) / (CAST(units_28d AS DOUBLE) / 28.0) END AS days_of_cover FROM j
