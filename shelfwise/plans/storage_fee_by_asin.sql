-- Storage fee per file and asin, in DuckDB SQL.
SELECT file_name, asin, CAST(coalesce(sum(estimated_monthly_storage_fee), 0) AS DECIMAL(18,4)) AS storage_fee, CAST(count(*) AS BIGINT) AS centres
FROM storage_fees WHERE asin IS NOT NULL GROUP BY file_name, asin
