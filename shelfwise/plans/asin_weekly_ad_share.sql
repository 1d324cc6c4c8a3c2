-- Weekly ad spend over valid order sales per ASIN, in DuckDB SQL.
WITH spend AS (
  SELECT advertised_asin AS asin, CAST(date_trunc('week', start_date) AS DATE) AS week_start, sum(total_spend) AS ad_spend
  FROM sku_ad_spend GROUP BY ALL
),
valid AS (
  SELECT asin, TRY_CAST(substr(purchase_date, 1, 10) AS DATE) AS purchase_day, item_price FROM order_report
  WHERE sales_channel = 'Amazon.com' AND order_status IS DISTINCT FROM 'Cancelled'
),
sales AS (
  SELECT asin, CAST(date_trunc('week', purchase_day) AS DATE) AS week_start, sum(item_price) AS sales
  FROM valid WHERE asin IS NOT NULL AND purchase_day IS NOT NULL GROUP BY ALL
),
j AS (
  SELECT coalesce(s.asin, o.asin) AS asin, coalesce(s.week_start, o.week_start) AS week_start,
    CAST(coalesce(s.ad_spend, 0) AS DECIMAL(18,2)) AS ad_spend, CAST(coalesce(o.sales, 0) AS DECIMAL(18,2)) AS sales
  FROM spend s FULL JOIN sales o ON o.asin = s.asin AND o.week_start = s.week_start
)
SELECT *, CASE WHEN sales > 0 THEN round_even(CAST(ad_spend AS DOUBLE) / CAST(sales AS DOUBLE) * 100, 0) / 100 END AS ad_share FROM j
