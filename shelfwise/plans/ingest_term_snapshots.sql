-- Distinct good search-term lines, in DuckDB SQL.
SELECT DISTINCT file_name, campaign, ad_group, keyword, match_type, search_term, first_day, last_day, impressions, clicks, ads_cost, same_transactions, same_sales, other_transactions, other_sales
FROM term_snapshots
WHERE campaign IS NOT NULL AND ad_group IS NOT NULL AND keyword IS NOT NULL AND match_type IS NOT NULL AND search_term IS NOT NULL AND first_day IS NOT NULL AND last_day IS NOT NULL AND last_day >= first_day
  AND coalesce(impressions >= 0, true) AND coalesce(clicks >= 0, true) AND coalesce(ads_cost >= 0, true) AND coalesce(same_transactions >= 0, true) AND coalesce(same_sales >= 0, true) AND coalesce(other_transactions >= 0, true) AND coalesce(other_sales >= 0, true)
