-- Spend, clicks, impressions and files per advertised sku, in DuckDB SQL.
SELECT advertised_sku, CAST(coalesce(sum(total_spend), 0) AS DECIMAL(18,2)) AS ad_spend, CAST(coalesce(sum(clicks), 0) AS BIGINT) AS clicks,
  CAST(coalesce(sum(impressions), 0) AS BIGINT) AS impressions, CAST(count(DISTINCT file_name) AS BIGINT) AS files
FROM sku_ad_spend GROUP BY advertised_sku
