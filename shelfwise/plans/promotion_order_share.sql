-- Share of valid units from promotion orders per asin, in DuckDB SQL.
WITH valid AS (
  SELECT *, TRY_CAST(substr(purchase_date, 1, 10) AS DATE) AS purchase_day FROM order_report
  WHERE sales_channel = 'Amazon.com' AND order_status IS DISTINCT FROM 'Cancelled'
),
promo AS (SELECT row_no, regexp_replace(order_id, '^[\s\x0B\x{85}\pZ]+|[\s\x0B\x{85}\pZ]+$', '', 'g') AS order_id, regexp_replace(asin, '^[\s\x0B\x{85}\pZ]+|[\s\x0B\x{85}\pZ]+$', '', 'g') AS asin FROM promo_orders),
pairs AS (SELECT DISTINCT order_id, asin FROM promo),
agg AS (
  SELECT v.asin, CAST(coalesce(sum(v.quantity), 0) AS BIGINT) AS units,
    CAST(coalesce(sum(v.quantity) FILTER (WHERE p.order_id IS NOT NULL), 0) AS BIGINT) AS promo_units
  FROM valid v LEFT JOIN pairs p ON p.order_id = v.order_id AND p.asin = v.asin WHERE v.asin IS NOT NULL GROUP BY v.asin
)
SELECT asin, units, promo_units, CASE WHEN units <> 0 THEN CAST(promo_units AS DOUBLE) / CAST(units AS DOUBLE) END AS promo_share FROM agg
