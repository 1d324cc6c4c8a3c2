"""Search-term deltas computed as snapshot files land, without rereading earlier files.

Each landed file is reduced once to its slice (rows on its snapshot date,
summed per key), which is kept in a slice table partitioned by file. A new
file is paired with its neighbours by name: the older one gives its own
deltas, and the newer one, if any, is re-paired with it, replacing the pair
the new file splits. Deltas are published under (newer_file, older_file)
partitions; readers keep the partitions of the current pairs, so a replaced
pair is never shown and a replayed batch rewrites the same partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import advertising as ad
from shelfwise.operators.frames import deal_out, metadata_frame
from shelfwise.session import work_path
from shelfwise.sinks.versions import VersionedTable
from shelfwise.sources import stream_table
from shelfwise.streaming.runner import path_exists, previous_version, run_available, write_partitions

SLICE_SCHEMA = ", ".join(
    ["file_name string", "snapshot_date date"] + [f"{k} string" for k in ad.TERM_KEYS] + ["first_day date"]
    + [f"{c} {ad.counter_type(c)}" for c in ad.COUNTERS]
)


def current_pairs(files: list[tuple]) -> list[tuple]:
    """(newer_file, older_file) for every adjacent pair of files by name."""
    names = sorted(name for name, _ in files)
    return [(names[i], names[i - 1]) for i in range(1, len(names))]


def search_term_delta_stream(spark: SparkSession, root: str, target: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Streams search-term files and returns the deltas of all current adjacent pairs."""
    base = target or work_path(spark, "term_delta_stream")
    state = VersionedTable(spark, f"{base}/files")
    slices_path, deltas_path = f"{base}/slices", f"{base}/deltas"

    def step(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        prev = previous_version(state, batch_id)
        known = {}
        if prev is not None:
            known = {r.file_name: r.snapshot_date for r in state.read("files", prev).collect()}
        landed = ad.snapshot_dates(batch).collect()
        new = {r.file_name: r.snapshot_date for r in landed}
        slices = ad.term_slices(spark, batch, [(r.file_name, i, r.snapshot_date, r.file_rows) for i, r in enumerate(landed, 1)])
        write_partitions(slices.drop("file_rank").hint("rebalance", F.col("file_name")), slices_path, ["file_name"])

        files = {**known, **new}
        names = sorted(files)
        position = {n: i for i, n in enumerate(names)}
        affected = set(new)
        affected |= {names[position[n] + 1] for n in new if position[n] + 1 < len(names)}
        pairs = [(n, names[position[n] - 1]) for n in sorted(affected) if position[n] > 0]
        if pairs:
            needed = sorted({n for pair in pairs for n in pair})
            order = [(n, position[n] + 1, files[n]) for n in needed]
            stored = spark.read.schema(SLICE_SCHEMA).parquet(slices_path).where(F.col("file_name").isin(needed))
            # Landed files are counted already, so only neighbours from earlier batches are left.
            earlier = [n for n in needed if n not in new]
            rows = sum(r.slice_rows or 0 for r in landed) + (stored.where(F.col("file_name").isin(earlier)).count() if earlier else 0)
            ranked = deal_out(stored.drop("snapshot_date").join(ad.files_frame(spark, order), "file_name"), rows, *ad.SLICE_KEYS)
            pair_frame = metadata_frame(spark, pairs, "newer_file string, older_file string")
            deltas = ad.adjacent_deltas(ranked).join(pair_frame, "newer_file")
            write_partitions(deltas.select(*ad.DELTA_COLUMNS, "older_file").hint("rebalance", F.col("newer_file")), deltas_path, ["newer_file", "older_file"])
        listing = spark.createDataFrame(sorted(files.items()), "file_name string, snapshot_date date")
        state.commit({"files": listing}, {"batch_id": batch_id}, version=batch_id + 1)
        batch.unpersist()

    run_available(stream_table(spark, root, "term_snapshots", max_files_per_trigger), step, f"{base}/_checkpoint")
    return published_deltas(spark, state, deltas_path)


def published_deltas(spark: SparkSession, state: VersionedTable, deltas_path: str) -> DataFrame:
    """Deltas of the current adjacent pairs only."""
    schema = ", ".join(
        [f"{k} string" for k in ad.TERM_KEYS] + ["first_day date", "from_date date", "to_date date"]
        + [f"{c} {ad.counter_type(c)}" for c in ad.COUNTERS] + ["newer_file string", "older_file string"]
    )
    latest = state.read("files")
    if latest is None or not path_exists(spark, deltas_path):
        return spark.createDataFrame([], schema).select(*ad.DELTA_COLUMNS)
    pairs = current_pairs([(r.file_name, r.snapshot_date) for r in latest.collect()])
    pair_frame = metadata_frame(spark, pairs, "newer_file string, older_file string")
    deltas = spark.read.schema(schema).parquet(deltas_path)
    return deltas.join(pair_frame, ["newer_file", "older_file"], "left_semi").select(*ad.DELTA_COLUMNS)
