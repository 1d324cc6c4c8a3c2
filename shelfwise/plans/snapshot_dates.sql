-- Snapshot date and row counts per file, in DuckDB SQL.
WITH files AS (SELECT file_name, max(last_day) AS snapshot_date FROM term_snapshots GROUP BY file_name)
SELECT f.file_name, f.snapshot_date, CAST(count(*) AS BIGINT) AS file_rows,
  CAST(count(*) FILTER (WHERE t.last_day = f.snapshot_date) AS BIGINT) AS slice_rows
FROM term_snapshots t JOIN files f USING (file_name) GROUP BY f.file_name, f.snapshot_date
