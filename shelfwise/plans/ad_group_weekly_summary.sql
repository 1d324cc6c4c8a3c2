-- Weekly totals per campaign and ad group, in DuckDB SQL.
WITH
week_files AS (SELECT DISTINCT file_name FROM term_snapshots ORDER BY file_name DESC LIMIT 7),
files AS (
  SELECT file_name, max(last_day) AS snapshot_date, row_number() OVER (ORDER BY file_name) AS file_rank
  FROM term_snapshots WHERE file_name IN (SELECT file_name FROM week_files) GROUP BY file_name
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
),
deltas AS (
  SELECT n.file_name AS newer_file, n.campaign, n.ad_group, n.keyword, n.match_type, n.search_term, n.first_day,
    o.snapshot_date AS from_date, n.snapshot_date AS to_date,
    CAST(n.impressions - o.impressions AS BIGINT) AS impressions,
    CAST(n.clicks - o.clicks AS BIGINT) AS clicks,
    CAST(n.ads_cost - o.ads_cost AS DECIMAL(18,2)) AS ads_cost,
    CAST(n.same_transactions - o.same_transactions AS BIGINT) AS same_transactions,
    CAST(n.same_sales - o.same_sales AS DECIMAL(18,2)) AS same_sales,
    CAST(n.other_transactions - o.other_transactions AS BIGINT) AS other_transactions,
    CAST(n.other_sales - o.other_sales AS DECIMAL(18,2)) AS other_sales
  FROM slices n JOIN slices o ON o.file_rank = n.file_rank - 1 AND o.campaign = n.campaign AND o.ad_group = n.ad_group AND o.keyword = n.keyword AND o.match_type = n.match_type AND o.search_term = n.search_term AND o.first_day = n.first_day
  WHERE n.impressions IS NOT NULL AND o.impressions IS NOT NULL AND n.clicks IS NOT NULL AND o.clicks IS NOT NULL AND n.ads_cost IS NOT NULL AND o.ads_cost IS NOT NULL AND n.same_transactions IS NOT NULL AND o.same_transactions IS NOT NULL AND n.same_sales IS NOT NULL AND o.same_sales IS NOT NULL AND n.other_transactions IS NOT NULL AND o.other_transactions IS NOT NULL AND n.other_sales IS NOT NULL AND o.other_sales IS NOT NULL
    AND n.impressions - o.impressions > 0
),
first_rows AS (
  SELECT campaign, ad_group, keyword, match_type, search_term, first_day, snapshot_date AS from_date, snapshot_date AS to_date, impressions, clicks, ads_cost, same_transactions, same_sales, other_transactions, other_sales
  FROM slices WHERE file_rank = (SELECT max(file_rank) FROM files) AND first_day = snapshot_date
),
daily AS (
  SELECT campaign, ad_group, keyword, match_type, search_term, first_day, from_date, to_date, impressions, clicks, ads_cost, CASE WHEN clicks > 0 THEN round_even(CAST(ads_cost AS DOUBLE) / CAST(clicks AS DOUBLE) * 100, 0) / 100 WHEN clicks <= 0 THEN 0.0 END AS cpc, CASE WHEN (same_sales + other_sales) > 0 THEN round_even(CAST(ads_cost AS DOUBLE) / CAST((same_sales + other_sales) AS DOUBLE) * 100, 0) / 100 WHEN (same_sales + other_sales) <= 0 THEN 0.0 END AS acos, same_transactions, same_sales, other_transactions, other_sales
  FROM (
    SELECT campaign, ad_group, keyword, match_type, search_term, first_day, from_date, to_date, impressions, clicks, ads_cost, same_transactions, same_sales, other_transactions, other_sales FROM deltas
    UNION ALL
    SELECT * FROM first_rows
  )
),
sums AS (
  SELECT campaign, ad_group, keyword, match_type, search_term,
    CAST(coalesce(sum(impressions), 0) AS BIGINT) AS impressions,
    CAST(coalesce(sum(clicks), 0) AS BIGINT) AS clicks,
    CAST(coalesce(sum(ads_cost), 0) AS DECIMAL(18,2)) AS ads_cost,
    CAST(coalesce(sum(same_transactions), 0) AS BIGINT) AS same_transactions,
    CAST(coalesce(sum(same_sales), 0) AS DECIMAL(18,2)) AS same_sales,
    CAST(coalesce(sum(other_transactions), 0) AS BIGINT) AS other_transactions,
    CAST(coalesce(sum(other_sales), 0) AS DECIMAL(18,2)) AS other_sales
  FROM daily GROUP BY campaign, ad_group, keyword, match_type, search_term
),
weekly AS (
  SELECT campaign, ad_group, keyword, match_type, search_term,
    (SELECT snapshot_date FROM files WHERE file_rank = 1) AS from_date,
    (SELECT snapshot_date FROM files ORDER BY file_rank DESC LIMIT 1) AS to_date,
    impressions, clicks, ads_cost, CASE WHEN clicks > 0 THEN round_even(CAST(ads_cost AS DOUBLE) / CAST(clicks AS DOUBLE) * 100, 0) / 100 WHEN clicks <= 0 THEN 0.0 END AS cpc, CASE WHEN (same_sales + other_sales) > 0 THEN round_even(CAST(ads_cost AS DOUBLE) / CAST((same_sales + other_sales) AS DOUBLE) * 100, 0) / 100 WHEN (same_sales + other_sales) <= 0 THEN 0.0 END AS acos,
    same_transactions, same_sales, other_transactions, other_sales
  FROM sums
),
s2 AS (
  SELECT campaign, ad_group, CAST(count(*) AS BIGINT) AS terms,
    CAST(coalesce(sum(impressions), 0) AS BIGINT) AS impressions,
    CAST(coalesce(sum(clicks), 0) AS BIGINT) AS clicks,
    CAST(coalesce(sum(ads_cost), 0) AS DECIMAL(18,2)) AS ads_cost,
    CAST(coalesce(sum(same_transactions), 0) AS BIGINT) AS same_transactions,
    CAST(coalesce(sum(same_sales), 0) AS DECIMAL(18,2)) AS same_sales,
    CAST(coalesce(sum(other_transactions), 0) AS BIGINT) AS other_transactions,
    CAST(coalesce(sum(other_sales), 0) AS DECIMAL(18,2)) AS other_sales
  FROM weekly GROUP BY campaign, ad_group
)
SELECT campaign, ad_group, terms, impressions, clicks, ads_cost, same_transactions, same_sales, other_transactions, other_sales, CASE WHEN clicks > 0 THEN round_even(CAST(ads_cost AS DOUBLE) / CAST(clicks AS DOUBLE) * 100, 0) / 100 WHEN clicks <= 0 THEN 0.0 END AS cpc, CASE WHEN (same_sales + other_sales) > 0 THEN round_even(CAST(ads_cost AS DOUBLE) / CAST((same_sales + other_sales) AS DOUBLE) * 100, 0) / 100 WHEN (same_sales + other_sales) <= 0 THEN 0.0 END AS acos
FROM s2
