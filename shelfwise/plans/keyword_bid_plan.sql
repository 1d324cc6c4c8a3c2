-- Bids at which clicks cost 30 percent of sales, in DuckDB SQL.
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
sums AS (
  SELECT CAST(date_trunc('week', to_date) AS DATE) AS week_start, campaign, ad_group, keyword, match_type, search_term,
    CAST(sum(impressions) AS BIGINT) AS impressions,
    CAST(sum(clicks) AS BIGINT) AS clicks,
    CAST(sum(ads_cost) AS DECIMAL(18,2)) AS ads_cost,
    CAST(sum(same_transactions) AS BIGINT) AS same_transactions,
    CAST(sum(same_sales) AS DECIMAL(18,2)) AS same_sales,
    CAST(sum(other_transactions) AS BIGINT) AS other_transactions,
    CAST(sum(other_sales) AS DECIMAL(18,2)) AS other_sales
  FROM deltas GROUP BY ALL
),
keywords AS (
  SELECT campaign, ad_group, keyword, match_type, CAST(sum(clicks) AS BIGINT) AS clicks, CAST(sum(ads_cost) AS DECIMAL(18,2)) AS ads_cost,
    CAST(sum(same_sales + other_sales) AS DECIMAL(18,2)) AS sales
  FROM sums GROUP BY campaign, ad_group, keyword, match_type
),
wide AS (
  SELECT *, sum(clicks) OVER (PARTITION BY campaign, ad_group) AS g_clicks, sum(sales) OVER (PARTITION BY campaign, ad_group) AS g_sales,
    sum(clicks) OVER (PARTITION BY campaign) AS c_clicks, sum(sales) OVER (PARTITION BY campaign) AS c_sales, sum(clicks) OVER () AS a_clicks, sum(sales) OVER () AS a_sales
  FROM keywords
),
chosen AS (
  SELECT *, CASE WHEN clicks >= 20 THEN 'keyword' WHEN g_clicks >= 20 THEN 'ad_group' WHEN c_clicks >= 20 THEN 'campaign' ELSE 'account' END AS level FROM wide
),
spoken AS (
  SELECT *, CASE level WHEN 'keyword' THEN clicks WHEN 'ad_group' THEN g_clicks WHEN 'campaign' THEN c_clicks ELSE a_clicks END AS by_clicks,
    CASE level WHEN 'keyword' THEN sales WHEN 'ad_group' THEN g_sales WHEN 'campaign' THEN c_sales ELSE a_sales END AS by_sales
  FROM chosen
)
SELECT campaign, ad_group, keyword, match_type, clicks, ads_cost, sales, level, CASE WHEN by_clicks > 0 THEN 0.3 * greatest(CAST(by_sales AS DOUBLE), 0) / CAST(by_clicks AS DOUBLE) END AS bid
FROM spoken
