-- Cases per sku over pending shipments, in DuckDB SQL.
WITH pending AS (SELECT row_no, shipment_id FROM shipment_queue WHERE type = 'Shipping' AND status IS NULL),
plines AS (
  SELECT p.row_no, p.shipment_id, l.sku, CAST(l.cases AS DECIMAL(18,4)) AS cases
  FROM pending p LEFT JOIN shipment_lines l ON l.shipment_id = p.shipment_id
),
shipped AS (SELECT sku, CAST(coalesce(sum(cases), 0) AS DECIMAL(18,4)) AS cases, CAST(count(*) AS BIGINT) AS lines FROM plines WHERE sku IS NOT NULL GROUP BY sku)
SELECT * FROM shipped
