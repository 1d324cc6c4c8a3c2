-- Seven newest search-term files, in DuckDB SQL.
SELECT file_name, CAST(row_number() OVER (ORDER BY file_name DESC) AS BIGINT) AS seq
FROM (SELECT DISTINCT file_name FROM term_snapshots ORDER BY file_name DESC LIMIT 7)
