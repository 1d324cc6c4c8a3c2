-- Period each transaction file name carries, in DuckDB SQL.
WITH b AS (SELECT batch, CAST(count(*) AS BIGINT) AS rows FROM settlement_rows GROUP BY batch),
p AS (SELECT batch, rows, TRY_CAST(regexp_extract(batch, '^(\d{4})([A-Z][a-z]{2})([1-9]\d?)-(\d{4})([A-Z][a-z]{2})([1-9]\d?)CustomTransaction\.csv$', 1) || '-' || lpad(CAST(list_position(['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'], regexp_extract(batch, '^(\d{4})([A-Z][a-z]{2})([1-9]\d?)-(\d{4})([A-Z][a-z]{2})([1-9]\d?)CustomTransaction\.csv$', 2)) AS VARCHAR), 2, '0') || '-' || lpad(regexp_extract(batch, '^(\d{4})([A-Z][a-z]{2})([1-9]\d?)-(\d{4})([A-Z][a-z]{2})([1-9]\d?)CustomTransaction\.csv$', 3), 2, '0') AS DATE) AS period_start, TRY_CAST(regexp_extract(batch, '^(\d{4})([A-Z][a-z]{2})([1-9]\d?)-(\d{4})([A-Z][a-z]{2})([1-9]\d?)CustomTransaction\.csv$', 4) || '-' || lpad(CAST(list_position(['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'], regexp_extract(batch, '^(\d{4})([A-Z][a-z]{2})([1-9]\d?)-(\d{4})([A-Z][a-z]{2})([1-9]\d?)CustomTransaction\.csv$', 5)) AS VARCHAR), 2, '0') || '-' || lpad(regexp_extract(batch, '^(\d{4})([A-Z][a-z]{2})([1-9]\d?)-(\d{4})([A-Z][a-z]{2})([1-9]\d?)CustomTransaction\.csv$', 6), 2, '0') AS DATE) AS period_end FROM b)
SELECT batch, period_start, period_end, CAST(period_end - period_start + 1 AS BIGINT) AS days, rows FROM p
