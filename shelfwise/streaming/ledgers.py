"""Transaction and storage ledgers loaded as files land, behind their load gates.

Landed rows are first staged, partitioned by micro-batch and file: a replayed
batch rewrites its own partitions, and a file whose rows arrive in several
batches keeps them all. So a file that arrives ahead of its ledger's mark
waits in staging until the gap closes. After each run the gate is repeated
over everything staged: each admitted file is folded into the ledger as a new
version holding totals and mark together, so within a run the order in which
files arrived plays no part, and a file for a period already loaded is never
admitted.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.operators import gates
from shelfwise.operators import ledgers as lg
from shelfwise.operators.incremental import StorageLedger, TransactionLedger, catch_up
from shelfwise.plans.ledgers import (
    CATALOG,
    DEFAULT_AS_OF,
    DEFAULT_STORAGE_MARK,
    DEFAULT_TRANSACTION_MARK,
    SETTLEMENTS,
    STORAGE,
)
from shelfwise.session import work_path
from shelfwise.sources import read_table, stream_table
from shelfwise.streaming.runner import path_exists, run_available, write_partitions

# Staging column: the micro-batch that delivered a row.
LOAD = "_load"


def _stage(spark: SparkSession, root: str, table: str, key: str, staging: str, checkpoint: str,
           max_files_per_trigger: int | None, fold=None) -> DataFrame | None:
    stream = stream_table(spark, root, table, max_files_per_trigger)
    schema = stream.schema

    def staged() -> DataFrame:
        return spark.read.schema(T.StructType([*schema.fields, T.StructField(LOAD, T.LongType())])).parquet(staging).drop(LOAD)

    def step(batch: DataFrame, batch_id: int) -> None:
        write_partitions(batch.withColumn(LOAD, F.lit(batch_id).cast("long")), staging, [LOAD, key])
        if fold is not None:
            fold(staged())

    run_available(stream, step, checkpoint)
    if not path_exists(spark, staging):
        return None
    return staged()


def transaction_ledger_stream(spark: SparkSession, root: str, target: str | None = None,
                              as_of: dt.date = DEFAULT_AS_OF, mark: dt.date = DEFAULT_TRANSACTION_MARK,
                              max_files_per_trigger: int | None = None, fold_each_batch: bool = False) -> DataFrame:
    """Stages landed transaction rows, folds every batch the gate admits, returns the ledger view.

    With `fold_each_batch`, the gate also runs after every micro-batch, for
    long-running triggers; a shorter period is then admitted if it lands
    before a longer one with the same start.
    """
    base = target or work_path(spark, "transaction_ledger_stream")
    ledger = TransactionLedger(spark, f"{base}/ledger")
    ledger.seed(mark)

    def fold(staged: DataFrame) -> None:
        catch_up(ledger, staged, gates.transaction_batches(staged), as_of)

    staged = _stage(spark, root, SETTLEMENTS, "batch", f"{base}/staging", f"{base}/_checkpoint", max_files_per_trigger,
                    fold if fold_each_batch else None)
    if staged is not None:
        fold(staged)
    return lg.transaction_view(read_table(spark, root, CATALOG, lg.CATALOG_KEYS), ledger.totals())


def storage_ledger_stream(spark: SparkSession, root: str, target: str | None = None,
                          as_of: dt.date = DEFAULT_AS_OF, mark: dt.date = DEFAULT_STORAGE_MARK,
                          max_files_per_trigger: int | None = None, fold_each_batch: bool = False) -> DataFrame:
    """Stages landed storage rows, folds each month the gate admits in turn, returns the ledger view.

    With `fold_each_batch`, the gate also runs after every micro-batch.
    """
    base = target or work_path(spark, "storage_ledger_stream")
    ledger = StorageLedger(spark, f"{base}/ledger")
    ledger.seed(mark)

    def fold(staged: DataFrame) -> None:
        catch_up(ledger, staged, gates.storage_files(staged), as_of)

    staged = _stage(spark, root, STORAGE, "file_name", f"{base}/staging", f"{base}/_checkpoint", max_files_per_trigger,
                    fold if fold_each_batch else None)
    if staged is not None:
        fold(staged)
    return lg.storage_view(read_table(spark, root, CATALOG, ["row_no", "sid", "asin"]), ledger.totals())
