-- Pending shipments with their lines, in DuckDB SQL.
WITH pending AS (SELECT row_no, shipment_id FROM shipment_queue WHERE type = 'Shipping' AND status IS NULL),
plines AS (
  SELECT p.row_no, p.shipment_id, l.sku, CAST(l.cases AS DECIMAL(18,4)) AS cases
  FROM pending p LEFT JOIN shipment_lines l ON l.shipment_id = p.shipment_id
)
SELECT * FROM plines
