-- Every landed report file with the dates its name carries, in DuckDB SQL.
WITH f AS (
  SELECT file_name, 'search_term' AS kind, count(*) AS rows FROM term_snapshots GROUP BY file_name
  UNION ALL SELECT batch, 'transaction', count(*) FROM settlement_rows GROUP BY batch
  UNION ALL SELECT file_name, 'storage', count(*) FROM storage_fees GROUP BY file_name
  UNION ALL SELECT file_name, 'fee_preview', count(*) FROM fee_previews GROUP BY file_name
  UNION ALL SELECT file_name, 'sku_ad_spend', count(*) FROM sku_ad_spend GROUP BY file_name
)
SELECT file_name, kind,
  CASE WHEN kind IN ('search_term', 'sku_ad_spend') THEN TRY_CAST(regexp_extract(file_name, '(\d{4}-\d{2}-\d{2})', 1) AS DATE) END AS name_date,
  CASE WHEN kind = 'transaction' THEN TRY_CAST(regexp_extract(file_name, '^(\d{4})([A-Z][a-z]{2})([1-9]\d?)-(\d{4})([A-Z][a-z]{2})([1-9]\d?)CustomTransaction\.csv$', 1) || '-' || lpad(CAST(list_position(['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'], regexp_extract(file_name, '^(\d{4})([A-Z][a-z]{2})([1-9]\d?)-(\d{4})([A-Z][a-z]{2})([1-9]\d?)CustomTransaction\.csv$', 2)) AS VARCHAR), 2, '0') || '-' || lpad(regexp_extract(file_name, '^(\d{4})([A-Z][a-z]{2})([1-9]\d?)-(\d{4})([A-Z][a-z]{2})([1-9]\d?)CustomTransaction\.csv$', 3), 2, '0') AS DATE) END AS period_start,
  CASE WHEN kind = 'transaction' THEN TRY_CAST(regexp_extract(file_name, '^(\d{4})([A-Z][a-z]{2})([1-9]\d?)-(\d{4})([A-Z][a-z]{2})([1-9]\d?)CustomTransaction\.csv$', 4) || '-' || lpad(CAST(list_position(['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'], regexp_extract(file_name, '^(\d{4})([A-Z][a-z]{2})([1-9]\d?)-(\d{4})([A-Z][a-z]{2})([1-9]\d?)CustomTransaction\.csv$', 5)) AS VARCHAR), 2, '0') || '-' || lpad(regexp_extract(file_name, '^(\d{4})([A-Z][a-z]{2})([1-9]\d?)-(\d{4})([A-Z][a-z]{2})([1-9]\d?)CustomTransaction\.csv$', 6), 2, '0') AS DATE) END AS period_end,
  CAST(rows AS BIGINT) AS rows
FROM f
