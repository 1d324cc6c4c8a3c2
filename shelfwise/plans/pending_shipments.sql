-- Pending outbound shipments, in DuckDB SQL.
WITH pending AS (SELECT row_no, shipment_id FROM shipment_queue WHERE type = 'Shipping' AND status IS NULL)
SELECT * FROM pending
