-- Greatest file name per numbered report kind, in DuckDB SQL.
SELECT 'fee_preview' AS kind, max(file_name) AS file_name FROM fee_previews HAVING count(*) > 0
UNION ALL SELECT 'storage', max(file_name) FROM storage_fees HAVING count(*) > 0
