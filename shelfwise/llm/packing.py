"""Packing documents into training sequences, certified by lower bounds.

Tokenised documents are spread over partitions and packed in each by best-fit
decreasing. Dual feasible functions give the fewest sequences that a partition
could need; where the packing meets that bound it is final. Partitions with a
gap keep their full sequences, exchange the documents of the others and pack
them again.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.storage import Workspace
from shelfwise.llm.tokens import encoded_texts
from shelfwise.sources.tables import read_table

SEQUENCE_TOKENS = 2048
END_ID = 0
# Pieces packed together by one task.
PARTITION_PIECES = 20_000
ROUNDS = 3

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def fewest_bins(counts: np.ndarray) -> int:
    """Lower bound on the bins for `counts[s]` items of each size s up to the capacity `len(counts) - 1`.

    The best of three families of dual feasible functions: sizes with the small
    ones left out and the large ones counted as full; items above half a bin; and
    sizes rounded down to multiples of a unit, with large ones measured by the
    units they leave free.
    """
    capacity = len(counts) - 1
    sizes = np.arange(capacity + 1)
    used = np.flatnonzero(counts)
    counts, sizes = counts[used].astype(np.int64), sizes[used]
    best = 0
    for unit in range(1, capacity // 2 + 1):
        trimmed = np.where(sizes > capacity - unit, capacity, np.where(sizes < unit, 0, sizes))
        units = capacity // unit
        rounded = np.where(2 * sizes > capacity, 2 * (units - (capacity - sizes) // unit), np.where(2 * sizes == capacity, units, 2 * (sizes // unit)))
        best = max(best, -(-int(trimmed @ counts) // capacity), -(-int(rounded @ counts) // (2 * units)))
    return best


def best_fit_decreasing(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Bin and offset of each item, and the number of bins; every item goes to the fullest bin that takes it."""
    bins, offsets = np.zeros(len(sizes), dtype=np.int64), np.zeros(len(sizes), dtype=np.int64)
    free: list[list[int]] = [[] for _ in range(capacity + 1)]
    spaces = 0  # bit s is set while a bin with s free places exists
    count = 0
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        fitting = spaces >> size
        if fitting:
            space = size + (fitting & -fitting).bit_length() - 1
            target = free[space].pop()
            if not free[space]:
                spaces ^= 1 << space
        else:
            space, target, count = capacity, count, count + 1
        bins[item], offsets[item] = target, capacity - space
        free[space - size].append(target)
        spaces |= 1 << (space - size)
    return bins, offsets, count


def _pack(batches: Iterator[pa.RecordBatch], capacity: int, last: bool) -> Iterator[pa.RecordBatch]:
    batches = [b for b in batches if b.num_rows]
    if not batches:
        return
    table = pa.Table.from_batches(batches).combine_chunks()
    sizes = table.column("length").to_numpy()
    bins, offsets, count = best_fit_decreasing(sizes, capacity)
    filled = np.bincount(bins, sizes, count)
    certified = last or count == fewest_bins(np.bincount(sizes, minlength=capacity + 1))
    final = np.ones(len(sizes), dtype=bool) if certified else filled[bins] == capacity
    # A sequence is named by one of its pieces, which is unique over all partitions and rounds.
    name = np.zeros(count, dtype=np.int64)
    opening = offsets == 0
    name[bins[opening]] = table.column("row").to_numpy()[opening]
    packed = table.append_column("sequence_id", pa.array(name[bins])).append_column("offset", pa.array(offsets)).append_column("final", pa.array(final))
    yield from packed.to_batches()


def _cut(batches: Iterator[pa.RecordBatch], tokenizer: str, capacity: int, end_id: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoded_texts(tokenizer, batch.column("text"))):
            ids = np.append(ids, np.uint32(end_id)).astype("<u4")
            low, high = 0, (len(ids) - 1) % capacity + 1
            piece = 0
            while low < len(ids):
                rows.append((doc_id, piece, low, high - low, zlib.crc32(ids[low:high])))
                low, high, piece = high, high + capacity, piece + 1
        columns = zip(*rows) if rows else ((),) * 5
        kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["doc_id", "piece", "start", "length", "ids_crc32"])


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID, rounds: int = ROUNDS) -> DataFrame:
    """Places the tokens of every row of `docs` (doc_id, text) in sequences of at most `capacity` tokens.

    A document is its ids and `end_id`. Only one that exceeds a sequence is cut,
    into pieces of exactly `capacity` tokens after a first piece with the rest.
    Returns doc_id, piece, start (ids of the document before it), length,
    ids_crc32 (over little-endian 32-bit ids), sequence_id and offset. Null and
    empty texts are a lone end id. Repeated rows and rows without a doc_id are
    packed like any other; other columns are ignored.
    """
    spark = docs.sparkSession
    work = Workspace(spark, "packing")
    narrow = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    cut = narrow.mapInArrow(partial(_cut, tokenizer=tokenizer, capacity=capacity, end_id=end_id), PIECES)
    pieces = work.store(cut.withColumn("row", F.monotonically_increasing_id()), "pieces")
    whole = pieces.where(F.col("length") == capacity).withColumn("sequence_id", F.col("row")).withColumn("offset", F.lit(0).cast("long"))
    done, rest = [whole], pieces.where(F.col("length") < capacity)
    for turn in range(1, rounds + 1):
        count = rest.count()
        if count == 0:
            break
        partitions = -(-count // PARTITION_PIECES)
        # One partition holds everything that is left: a further exchange could not change it.
        last = turn == rounds or partitions == 1
        dealt = rest.repartition(partitions, F.xxhash64("row", F.lit(turn)))
        packed = work.store(dealt.mapInArrow(partial(_pack, capacity=capacity, last=last), f"{PIECES}, row long, sequence_id long, offset long, final boolean"), "packed")
        done.append(packed.where("final").drop("final"))
        if last:
            break
        rest = packed.where("NOT final").drop("sequence_id", "offset", "final")
    result = done[0]
    for part in done[1:]:
        result = result.unionByName(part)
    return result.drop("row")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The whole document table packed into training sequences."""
    return pack_documents(read_table(spark, root, "documents", ["doc_id", "text"]), default_tokenizer())
