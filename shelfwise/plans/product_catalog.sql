-- Catalog with blanks as empty text, in DuckDB SQL.
SELECT row_no, coalesce(sid, '') AS sid, coalesce(asin, '') AS asin, coalesce(sku, '') AS sku, coalesce(fid, '') AS fid, coalesce(length, '') AS length, coalesce(width, '') AS width, coalesce(height, '') AS height, coalesce(case_weight, '') AS case_weight FROM inventory_sheet
