-- Lines and units per day, channel and status, in DuckDB SQL.
SELECT TRY_CAST(substr(purchase_date, 1, 10) AS DATE) AS day, sales_channel, order_status, CAST(count(*) AS BIGINT) AS lines,
  CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units
FROM order_report GROUP BY ALL
