-- Fee file admitted with no mark as of 2026-07-28, in DuckDB SQL.
SELECT max(file_name) AS file_name FROM fee_previews HAVING count(*) > 0
