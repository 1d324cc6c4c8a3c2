"""shelfwise: marketplace seller reporting on Spark.

Turns raw seller reports (search-term snapshots, order lines, settlement
transactions, storage and fee files, advertised-product reports) and the
hand-kept sheets (catalog, shipment queue, rep assignments, sheet edits,
promotion orders) into search-term activity, negative-keyword notes,
running ledgers, fee tables, stock balances and per-recipient extracts.

Layout:
    functions  scalar column expressions (rounding, parsing, dates)
    operators  DataFrame -> DataFrame building blocks
    sources    table and raw report-file readers
    sinks      versioned tables, per-recipient outputs, CSV export
    plans      one job per report, taking (spark, tables_root)
    streaming  incremental loads on Structured Streaming
"""

__version__ = "0.1.0"
