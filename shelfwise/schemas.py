"""Declared columns of each seller report: raw header names, our column names and types.

Raw files carry more columns than the jobs read, in any order, so readers
match headers by name and never by position. The header texts below are
those of the marketplace's report downloads.
"""

from __future__ import annotations

# Search-term report (Latin-1 TSV): header -> (column, type).
SEARCH_TERM_HEADERS = {
    "Campaign Name": ("campaign", "string"),
    "Ad Group Name": ("ad_group", "string"),
    "Keyword": ("keyword", "string"),
    "Match Type": ("match_type", "string"),
    "Customer Search Term": ("search_term", "string"),
    "First Day of Impression": ("first_day", "date"),
    "Last Day of Impression": ("last_day", "date"),
    "Impressions": ("impressions", "bigint"),
    "Clicks": ("clicks", "bigint"),
    "Total Spend": ("ads_cost", "decimal(18,2)"),
    "Same SKU units Ordered within 1-week of click": ("same_transactions", "bigint"),
    "Other SKU units Ordered within 1-week of click": ("other_transactions", "bigint"),
    "Same SKU units Product Sales within 1-week of click": ("same_sales", "decimal(18,2)"),
    "Other SKU units Product Sales within 1-week of click": ("other_sales", "decimal(18,2)"),
}

# Order report (UTF-8 TSV).
ORDER_HEADERS = {
    "amazon-order-id": ("order_id", "string"),
    "purchase-date": ("purchase_date", "string"),
    "order-status": ("order_status", "string"),
    "sales-channel": ("sales_channel", "string"),
    "sku": ("sku", "string"),
    "asin": ("asin", "string"),
    "quantity": ("quantity", "bigint"),
    "item-price": ("item_price", "decimal(18,2)"),
}

# Fee preview (Latin-1 TSV).
FEE_HEADERS = {
    "sku": ("sku", "string"),
    "asin": ("asin", "string"),
    "sales-price": ("sales_price", "decimal(18,2)"),
    "estimated-referral-fee-per-unit": ("estimated_referral_fee_per_unit", "decimal(18,2)"),
    "expected-fulfillment-fee-per-unit": ("expected_fulfillment_fee_per_unit", "decimal(18,2)"),
}

# Monthly storage fees (Latin-1 TSV).
STORAGE_HEADERS = {
    "asin": ("asin", "string"),
    "fulfillment-center": ("fulfillment_center", "string"),
    "month-of-charge": ("month_of_charge", "string"),
    "estimated-monthly-storage-fee": ("estimated_monthly_storage_fee", "decimal(18,4)"),
}

# Custom transaction report (UTF-8 CSV behind a preamble); all kept as text.
SETTLEMENT_HEADERS = {
    "date/time": ("date_time", "string"),
    "settlement id": ("settlement_id", "string"),
    "type": ("type", "string"),
    "order id": ("order_id", "string"),
    "sku": ("sku", "string"),
    "description": ("description", "string"),
    "quantity": ("quantity", "string"),
    "marketplace": ("marketplace", "string"),
    "fulfillment": ("fulfillment", "string"),
    "product sales": ("product_sales", "string"),
    "selling fees": ("selling_fees", "string"),
    "fba fees": ("fba_fees", "string"),
    "other": ("other", "string"),
    "total": ("total", "string"),
}

# Advertised-product report (Latin-1 TSV).
SKU_SPEND_HEADERS = {
    "SKU": ("advertised_sku", "string"),
    "Total Spend": ("total_spend", "decimal(18,2)"),
}

# Header columns that identify a numbered report's kind.
FEE_MARKER = "estimated-referral-fee-per-unit"
STORAGE_MARKER = "estimated-monthly-storage-fee"

LATIN_1 = "ISO-8859-1"
UTF_8 = "UTF-8"

# Columns that a search-term file may carry besides; they only tell whole repeated lines apart.
SEARCH_TERM_EXTRAS = {"Currency": ("currency", "string"), "Portfolio name": ("portfolio", "string")}

# Report kinds: table, the column that only this kind's header has, needed and optional columns, field separator, file-name column.
REPORT_KINDS = [
    ("term_snapshots", "Customer Search Term", SEARCH_TERM_HEADERS, SEARCH_TERM_EXTRAS, "\t", "file_name"),
    ("order_report", "amazon-order-id", ORDER_HEADERS, {}, "\t", "file_name"),
    ("fee_previews", FEE_MARKER, FEE_HEADERS, {}, "\t", "file_name"),
    ("storage_fees", STORAGE_MARKER, STORAGE_HEADERS, {}, "\t", "file_name"),
    ("settlement_rows", "date/time", SETTLEMENT_HEADERS, {}, ",", "batch"),
    ("sku_ad_spend", "SKU", SKU_SPEND_HEADERS, {}, "\t", "file_name"),
]
