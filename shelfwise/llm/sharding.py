"""Dealing documents into shards of near-equal bytes by sampled splitters.

Records are ordered by a hash of their text, so equal texts lie together. A
sample drawn in proportion to size gives the splitters of many ranges; ranges
that turn out overfull are sampled again and subdivided. Each range is then
summed on its own, and its place in the order gives every record's place among
all bytes, which decides the shard. All steps are DataFrame operations; only
splitters and range totals reach the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.llm.storage import Workspace
from shelfwise.sources.tables import read_table

SHARDS = 40
RECORD_OVERHEAD = 16
RANGES_PER_SHARD = 8
RANGE_RECORDS = 1_000_000
SAMPLES_PER_RANGE = 64
# What the driver holds at most: one row per range, and this many sampled records.
MOST_RANGES = 20_000
MOST_SAMPLES = 200_000
_LOWEST = -(1 << 63)

Splitters = list[tuple[int, int]]


def draw_splitters(records: DataFrame, ranges: int, total: int) -> Splitters:
    """Quantile boundaries (key, tie) that cut `records` of `total` bytes into about `ranges` parts of equal bytes."""
    chance = F.col("size") * F.lit(min(ranges * SAMPLES_PER_RANGE, MOST_SAMPLES) / max(total, 1))
    uniform = F.pmod(F.xxhash64("tie", F.lit("sample")), F.lit(1 << 40)) / F.lit(float(1 << 40))
    sample = sorted((r.key, r.tie) for r in records.where(uniform < chance).select("key", "tie").collect())
    picked = sorted({sample[i * len(sample) // ranges] for i in range(1, ranges)}) if sample else []
    # The first boundary inside a group of equal texts moves to its start; only groups with several are cut.
    return [(key, tie if i and picked[i - 1][0] == key else _LOWEST) for i, (key, tie) in enumerate(picked)]


def range_of(splitters: Splitters) -> Column:
    """Number of splitters at or below the record, by binary search."""
    if not splitters:
        return F.lit(0)
    keys, ties = F.lit([k for k, _ in splitters]), F.lit([t for _, t in splitters])
    steps = F.lit([1 << i for i in reversed(range(len(splitters).bit_length()))])

    def advance(low: Column, step: Column) -> Column:
        key, tie = F.get(keys, low + step - 1), F.get(ties, low + step - 1)
        return F.when((key < F.col("key")) | ((key == F.col("key")) & (tie <= F.col("tie"))), low + step).otherwise(low)

    return F.aggregate(steps, F.lit(0), advance)


def _ranged(records: DataFrame, ranges: int, total: int) -> tuple[DataFrame, list]:
    """Records with their range, and (range, bytes, records) of each, overfull ranges subdivided."""
    splitters = draw_splitters(records, ranges, total)
    while True:
        ranged = records.withColumn("range", range_of(splitters))
        loads = ranged.groupBy("range").agg(F.sum("size").alias("bytes"), F.count("*").alias("n")).orderBy("range").collect()
        overfull = [r for r in loads if r.bytes > 2 * total / ranges and r.n > 1]
        if not overfull:
            return ranged, loads
        crowded = ranged.where(F.col("range").isin([r.range for r in overfull]))
        over = sum(r.bytes for r in overfull)
        more = sorted({*splitters, *draw_splitters(crowded, 1 + 2 * over * ranges // total, over)})
        if len(more) == len(splitters):  # what is left is single large records
            return ranged, loads
        splitters = more


def assign_shards(docs: DataFrame, shards: int = SHARDS, row_column: str | None = None) -> DataFrame:
    """One row per row of `docs` (doc_id, text): row, doc_id, size, text_crc32, shard, slot.

    `size` is the text in UTF-8 bytes plus RECORD_OVERHEAD (null counts as empty).
    Records stand in one order, equal texts next to each other, and a shard ends
    where its share of all bytes does: shards differ by no more than a record at
    either end, and equal texts are parted only there. `slot` counts each shard's
    records from 0 without gaps. `row` numbers the rows; the numbers are those of
    `row_column`, if given. Repeated rows and rows without a doc_id are dealt
    like any other; other columns are ignored.
    """
    work = Workspace(docs.sparkSession, "shards")
    row = F.col(row_column) if row_column else F.monotonically_increasing_id()
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    records = work.store(docs.select(
        row.alias("row"), F.col("doc_id").cast("long"), (F.octet_length(text) + RECORD_OVERHEAD).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("key")).withColumn("tie", F.xxhash64("row")), "records")
    total, count = records.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    ranged, loads = _ranged(records, min(MOST_RANGES, max(shards * RANGES_PER_SHARD, count // RANGE_RECORDS)), total)
    starts, at = [], 0
    for r in loads:
        starts.append((r.range, at))
        at += r.bytes
    before = docs.sparkSession.createDataFrame(starts, "range int, before long")

    order = Window.partitionBy("range").orderBy("key", "tie", "row")
    placed = ranged.withColumn("start", F.sum("size").over(order) - F.col("size")).join(before, "range")
    middle = F.col("before") + F.col("start") + F.col("size") / 2
    shard = F.least(F.lit(shards - 1), F.floor(middle * shards / max(total, 1))).cast("int")
    inside = Window.partitionBy("range", "shard").orderBy("key", "tie", "row")
    assigned = work.store(placed.withColumn("shard", shard).withColumn("place", F.row_number().over(inside) - 1)
                          .select("row", "doc_id", "size", "text_crc32", "range", "shard", "place"), "assigned")
    counts = assigned.groupBy("shard", "range").agg(F.count("*").alias("n"))
    earlier = work.store(counts.select("shard", "range", (F.sum("n").over(Window.partitionBy("shard").orderBy("range")) - F.col("n")).alias("earlier")), "offsets")
    return assigned.join(earlier, ["shard", "range"]).select("row", "doc_id", "size", "text_crc32", "shard", (F.col("earlier") + F.col("place")).alias("slot"))


def write_shards(docs: DataFrame, path: str, shards: int = SHARDS) -> None:
    """Writes `docs` with all columns to `path`/shard=<n>/, each shard's rows in slot order over one or more files.

    Where `docs` has a column `shard` itself, the folders are named shard_number=<n>.
    """
    whole = docs.select(F.struct("*").alias("document"), F.col("doc_id"), F.col("text"), F.monotonically_increasing_id().alias("number"))
    numbered = Workspace(docs.sparkSession, "numbered").store(whole, "documents")
    places = assign_shards(numbered, shards, "number").select(F.col("row").alias("number"), F.col("shard").alias("_shard"), F.col("slot").alias("_slot"))
    folder = "shard_number" if "shard" in map(str.lower, docs.columns) else "shard"
    sorted_rows = numbered.join(places, "number").repartitionByRange("_shard", "_slot").sortWithinPartitions("_shard", "_slot")
    sorted_rows.select("document.*", F.col("_shard").alias(folder)).write.partitionBy(folder).parquet(path)


def shards_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """The whole document table in shards of near-equal bytes."""
    return assign_shards(read_table(spark, root, "documents", ["doc_id", "text"])).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
