-- Ad spend per catalog row, in DuckDB SQL.
WITH spend AS (SELECT advertised_sku AS sku, sum(total_spend) AS s FROM sku_ad_spend GROUP BY advertised_sku)
SELECT c.row_no, c.sid, c.asin, c.sku, CAST(coalesce(s.s, 0) AS DECIMAL(18,2)) AS ad_spend FROM inventory_sheet c LEFT JOIN spend s ON s.sku = c.sku
