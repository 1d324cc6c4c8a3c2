"""Token ids in patched frame-of-reference blocks.

A page holds the ids of a run of documents, end to end, in blocks of
`BLOCK_IDS` ids. Each block stores its smallest id once and the rest as
differences packed at a fixed bit width, which `WIDE` percent of them fit.
The others are exceptions: their places and upper bits follow in lists.

Page payload, all numbers little-endian:

    per block: minimum uint32, ids uint32, width uint8, exceptions uint32,
               packed lower bits (most significant bit first, padded to a byte),
               exception places uint32, exception upper bits uint32

`block_starts` has the byte position of each block, so a reader can open any
block of a page by itself. Pages are rows of a Parquet table, written and
committed by Spark like any other, on any storage that Spark reaches.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.llm.packing import default_tokenizer
from shelfwise.llm.storage import Workspace
from shelfwise.llm.tokens import encoded_texts
from shelfwise.sources.tables import read_table

BLOCK_IDS = 8192
PAGE_IDS = 1 << 18
WIDE = 90
END_ID = 2
_HEADER = struct.Struct("<IIBI")

PAGES = "part int, page int, ids long, doc_ids array<long>, lengths array<long>, block_starts array<long>, payload binary"


def encode_block(ids: np.ndarray) -> bytes:
    """One block: header, packed differences to the minimum, exception lists."""
    minimum = int(ids.min())
    rest = ids.astype(np.uint32) - np.uint32(minimum)
    width = int(np.partition(rest, (len(rest) - 1) * WIDE // 100)[(len(rest) - 1) * WIDE // 100]).bit_length()
    outliers = np.flatnonzero(rest >> np.uint32(width)) if width < 32 else np.zeros(0, dtype=np.int64)
    bits = np.unpackbits(rest.astype(">u4").view(np.uint8).reshape(-1, 4), axis=1)[:, 32 - width :]
    header = _HEADER.pack(minimum, len(ids), width, len(outliers))
    return b"".join([header, np.packbits(bits).tobytes(), outliers.astype("<u4").tobytes(), (rest[outliers] >> np.uint32(min(width, 31))).astype("<u4").tobytes()])


def decode_block(payload: bytes, start: int) -> np.ndarray:
    """The ids of the block at byte `start`."""
    minimum, count, width, n_outliers = _HEADER.unpack_from(payload, start)
    at = start + _HEADER.size
    n_bytes = -(-count * width // 8)
    low = np.unpackbits(np.frombuffer(payload, np.uint8, n_bytes, at), count=count * width).reshape(count, width)
    wide = np.zeros((count, 32), dtype=np.uint8)
    wide[:, 32 - width :] = low
    rest = np.packbits(wide, axis=1).view(">u4").ravel().astype(np.uint32)
    at += n_bytes
    places = np.frombuffer(payload, "<u4", n_outliers, at)
    rest[places] |= np.frombuffer(payload, "<u4", n_outliers, at + 4 * n_outliers) << np.uint32(min(width, 31))
    return rest + np.uint32(minimum)


def encode_page(ids: np.ndarray) -> tuple[list[int], bytes]:
    """Block starts and payload of a run of ids."""
    starts, blocks, size = [], [], 0
    for at in range(0, len(ids), BLOCK_IDS):
        blocks.append(encode_block(ids[at : at + BLOCK_IDS]))
        starts.append(size)
        size += len(blocks[-1])
    return starts, b"".join(blocks)


def decode_page(block_starts: list[int], payload: bytes) -> np.ndarray:
    return np.concatenate([np.zeros(0, dtype=np.uint32), *(decode_block(payload, s) for s in block_starts)])


def _page(part: int, number: int, doc_ids: list, documents: list[np.ndarray]) -> pa.RecordBatch:
    ids = np.concatenate(documents)
    starts, payload = encode_page(ids)
    row = {"part": part, "page": number, "ids": len(ids), "doc_ids": doc_ids, "lengths": [len(d) for d in documents], "block_starts": starts, "payload": payload}
    kinds = [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row.values(), kinds)], names=list(row))


def _write(batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int) -> Iterator[pa.RecordBatch]:
    part, number = TaskContext.get().partitionId(), 0
    doc_ids: list = []
    documents: list[np.ndarray] = []
    held = 0
    for batch in batches:
        for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoded_texts(tokenizer, batch.column("text"))):
            doc_ids.append(doc_id)
            documents.append(np.append(ids, np.uint32(end_id)))
            held += len(ids) + 1
            if held >= PAGE_IDS:
                yield _page(part, number, doc_ids, documents)
                number, held, doc_ids, documents = number + 1, 0, [], []
    if documents:
        yield _page(part, number, doc_ids, documents)


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID) -> None:
    """Encodes every row of `docs` (doc_id, text) and writes its ids, each text followed by `end_id`, to `path`.

    Pages follow one another in ascending doc_id (part, then page); rows that
    repeat a doc_id are ordered by a hash of their text, and rows without one come
    first. Null and empty texts are a lone end id. Other columns are ignored.
    """
    order = ["doc_id", F.xxhash64("text")]
    narrow = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    ranged = narrow.repartitionByRange(*order).sortWithinPartitions(*order)
    ranged.mapInArrow(partial(_write, tokenizer=tokenizer, end_id=end_id), PAGES).write.parquet(path)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(batch.num_rows):
            first, lengths, doc_ids = (batch.column(n)[at].as_py() for n in ("first", "lengths", "doc_ids"))
            ids = decode_page(batch.column("block_starts")[at].as_py(), batch.column("payload")[at].as_py()).astype("<u4")
            edges = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
            crcs = [zlib.crc32(ids[low:high]) for low, high in zip(edges[:-1], edges[1:])]
            yield pa.RecordBatch.from_arrays([pa.array(doc_ids, pa.int64()), pa.array(first + edges[:-1]), pa.array(lengths, pa.int64()), pa.array(crcs, pa.int64())],
                                             names=["doc_id", "start", "n_tokens", "ids_crc32"])


def read_token_index(spark: SparkSession, path: str) -> DataFrame:
    """One row per document, from the decoded ids: doc_id, start (ids of all documents before it), n_tokens, ids_crc32."""
    pages = spark.read.parquet(path)
    # Two sums over counts only: pages within a part, and parts, of which there are as many as write tasks.
    parts = pages.groupBy("part").agg(F.sum("ids").alias("part_ids"))
    before = parts.select("part", (F.sum("part_ids").over(Window.orderBy("part")) - F.col("part_ids")).alias("before"))
    counts = pages.select("part", "page", "ids")
    firsts = counts.select("part", "page", (F.sum("ids").over(Window.partitionBy("part").orderBy("page")) - F.col("ids")).alias("inside")).join(before, "part")
    firsts = Workspace(spark, "token-pages").store(firsts, "firsts")  # narrow rows of known size, so that payloads need no shuffle
    placed = pages.join(firsts, ["part", "page"]).withColumn("first", F.col("inside") + F.col("before"))
    return placed.select("first", "doc_ids", "lengths", "block_starts", "payload").mapInArrow(_read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_files_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """Writes the whole document table as token files and reads them back."""
    path = f"{Workspace(spark, 'token-files').path}/pages"
    write_token_files(read_table(spark, root, "documents", ["doc_id", "text"]), path, default_tokenizer())
    return read_token_index(spark, path)
