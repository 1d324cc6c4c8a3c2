-- Files newest first, each paired with the next older one, in DuckDB SQL.
WITH files AS (
  SELECT file_name, max(last_day) AS snapshot_date, row_number() OVER (ORDER BY file_name DESC) AS seq
  FROM term_snapshots GROUP BY file_name
)
SELECT n.file_name, CAST(n.seq AS BIGINT) AS seq, n.snapshot_date, o.file_name AS older_file, o.snapshot_date AS older_snapshot_date
FROM files n LEFT JOIN files o ON o.seq = n.seq + 1
