-- Units per asin and purchase day, in DuckDB SQL.
WITH valid AS (
  SELECT *, TRY_CAST(substr(purchase_date, 1, 10) AS DATE) AS purchase_day FROM order_report
  WHERE sales_channel = 'Amazon.com' AND order_status IS DISTINCT FROM 'Cancelled'
)
SELECT asin, purchase_day AS day, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units FROM valid WHERE asin IS NOT NULL GROUP BY asin, purchase_day
