-- Keys on more than one line per file, in DuckDB SQL.
WITH per_line AS (
  SELECT *, count(*) AS n
  FROM term_snapshots GROUP BY ALL
)
SELECT file_name, campaign, ad_group, keyword, match_type, search_term, first_day, CAST(sum(n) AS BIGINT) AS lines, CAST(count(*) AS BIGINT) AS distinct_lines, count(*) > 1 AS conflicting
FROM per_line GROUP BY file_name, campaign, ad_group, keyword, match_type, search_term, first_day HAVING sum(n) > 1
