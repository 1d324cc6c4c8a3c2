"""The command line finds every report and writes one."""

from __future__ import annotations

from shelfwise.__main__ import jobs, main


def test_every_report_job_is_found():
    found = jobs()
    for name in ["search_term_weekly", "rule_log", "ledger_catchup", "stock_cover", "ingest_order_report", "daily_units_stream"]:
        assert name in found
    assert "weekly_table" in found and "reference_sql" not in found


def test_writes_a_report(spark, sf0001, tmp_dir):
    assert main(["product_catalog", sf0001, f"{tmp_dir}/catalog"]) == 0
    assert spark.read.parquet(f"{tmp_dir}/catalog").count() == spark.read.parquet(f"{sf0001}/inventory_sheet.parquet").count()
