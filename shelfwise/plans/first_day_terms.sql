-- Newest file's first-day rows, in DuckDB SQL.
WITH
files AS (
  SELECT file_name, max(last_day) AS snapshot_date, row_number() OVER (ORDER BY file_name) AS file_rank
  FROM term_snapshots GROUP BY file_name
),
lines AS (
  SELECT DISTINCT t.*, f.file_rank, f.snapshot_date
  FROM term_snapshots t JOIN files f USING (file_name)
  WHERE t.last_day = f.snapshot_date
),
slices AS (
  SELECT file_name, file_rank, snapshot_date, campaign, ad_group, keyword, match_type, search_term, first_day,
    CASE WHEN count(*) = count(impressions) THEN CAST(sum(impressions) AS BIGINT) END AS impressions,
    CASE WHEN count(*) = count(clicks) THEN CAST(sum(clicks) AS BIGINT) END AS clicks,
    CASE WHEN count(*) = count(ads_cost) THEN CAST(sum(ads_cost) AS DECIMAL(18,2)) END AS ads_cost,
    CASE WHEN count(*) = count(same_transactions) THEN CAST(sum(same_transactions) AS BIGINT) END AS same_transactions,
    CASE WHEN count(*) = count(same_sales) THEN CAST(sum(same_sales) AS DECIMAL(18,2)) END AS same_sales,
    CASE WHEN count(*) = count(other_transactions) THEN CAST(sum(other_transactions) AS BIGINT) END AS other_transactions,
    CASE WHEN count(*) = count(other_sales) THEN CAST(sum(other_sales) AS DECIMAL(18,2)) END AS other_sales
  FROM lines GROUP BY file_name, file_rank, snapshot_date, campaign, ad_group, keyword, match_type, search_term, first_day
)
SELECT campaign, ad_group, keyword, match_type, search_term, first_day, snapshot_date, impressions, clicks, ads_cost, same_transactions, same_sales, other_transactions, other_sales
FROM slices WHERE file_rank = (SELECT max(file_rank) FROM files) AND first_day = snapshot_date
