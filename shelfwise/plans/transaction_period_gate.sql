-- Batch admitted after the mark 2026-05-31 as of 2026-07-28, in DuckDB SQL.
WITH periods AS (SELECT batch, TRY_CAST(regexp_extract(batch, '^(\d{4})([A-Z][a-z]{2})([1-9]\d?)-(\d{4})([A-Z][a-z]{2})([1-9]\d?)CustomTransaction\.csv$', 1) || '-' || lpad(CAST(list_position(['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'], regexp_extract(batch, '^(\d{4})([A-Z][a-z]{2})([1-9]\d?)-(\d{4})([A-Z][a-z]{2})([1-9]\d?)CustomTransaction\.csv$', 2)) AS VARCHAR), 2, '0') || '-' || lpad(regexp_extract(batch, '^(\d{4})([A-Z][a-z]{2})([1-9]\d?)-(\d{4})([A-Z][a-z]{2})([1-9]\d?)CustomTransaction\.csv$', 3), 2, '0') AS DATE) AS period_start, TRY_CAST(regexp_extract(batch, '^(\d{4})([A-Z][a-z]{2})([1-9]\d?)-(\d{4})([A-Z][a-z]{2})([1-9]\d?)CustomTransaction\.csv$', 4) || '-' || lpad(CAST(list_position(['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'], regexp_extract(batch, '^(\d{4})([A-Z][a-z]{2})([1-9]\d?)-(\d{4})([A-Z][a-z]{2})([1-9]\d?)CustomTransaction\.csv$', 5)) AS VARCHAR), 2, '0') || '-' || lpad(regexp_extract(batch, '^(\d{4})([A-Z][a-z]{2})([1-9]\d?)-(\d{4})([A-Z][a-z]{2})([1-9]\d?)CustomTransaction\.csv$', 6), 2, '0') AS DATE) AS period_end FROM (SELECT DISTINCT batch FROM settlement_rows)),
txn_choice AS (
  SELECT period_start, max({'e': period_end, 'b': batch}) AS c FROM periods
  WHERE period_start IS NOT NULL AND period_end IS NOT NULL AND period_end >= period_start GROUP BY period_start
)
SELECT c.c.b AS batch, period_start, c.c.e AS period_end FROM txn_choice c
WHERE period_start = DATE '2026-05-31' + 1 AND DATE '2026-05-31' < DATE '2026-07-28' - 1
