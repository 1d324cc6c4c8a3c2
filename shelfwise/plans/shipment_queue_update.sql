-- The queue with every row processed, in DuckDB SQL.
SELECT row_no, shipment_id, type, 'Update' AS status FROM shipment_queue
