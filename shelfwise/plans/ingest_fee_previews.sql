-- Fee preview lines with the columns the refresh needs, in DuckDB SQL.
SELECT file_name, sku, asin, sales_price, estimated_referral_fee_per_unit AS referral, expected_fulfillment_fee_per_unit AS fulfillment FROM fee_previews
