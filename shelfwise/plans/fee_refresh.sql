-- Fees per catalog row from the greatest fee file as of 2026-07-28, in DuckDB SQL.
WITH f AS (SELECT * FROM fee_previews WHERE file_name = (SELECT max(file_name) FROM fee_previews)),
best AS (
  SELECT asin, max({'hp': sales_price IS NOT NULL, 'p': sales_price, 'hr': estimated_referral_fee_per_unit IS NOT NULL, 'r': estimated_referral_fee_per_unit, 'hf': expected_fulfillment_fee_per_unit IS NOT NULL, 'f': expected_fulfillment_fee_per_unit}) AS b FROM f GROUP BY asin
)
SELECT c.row_no, c.sid, c.asin, CAST(b.b.p AS DECIMAL(18,2)) AS current_price, CAST(b.b.f AS DECIMAL(18,2)) AS fulfillment,
  CASE WHEN b.b.p IS NOT NULL AND b.b.r IS NOT NULL AND b.b.p <> 0 THEN round_even(CAST(b.b.r AS DOUBLE) / CAST(b.b.p AS DOUBLE) * 100, 0) / 100 END AS referral_rate,
  CASE WHEN b.b.p IS NOT NULL THEN DATE '2026-07-28' END AS update_date
FROM inventory_sheet c LEFT JOIN best b ON b.asin = c.asin
