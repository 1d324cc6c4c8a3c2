"""Shards hold every record once, in near-equal bytes, with equal texts together."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

from shelfwise.llm.sharding import assign_shards, shards_of_documents, write_shards
from shelfwise.sources.tables import read_table


def check(rows, docs, shards, largest):
    want = sorted((d.doc_id or 0, len((d.text or "").encode()) + 16, zlib.crc32((d.text or "").encode())) for d in docs)
    assert sorted((r.doc_id or 0, r.size, r.text_crc32) for r in rows) == want
    slots, loads = defaultdict(list), Counter()
    for r in rows:
        slots[r.shard].append(r.slot)
        loads[r.shard] += r.size
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    fair = sum(loads.values()) / shards
    assert all(abs(loads[i] - fair) <= 0.1 * fair + 2 * largest for i in range(shards))


def test_documents(spark, sf001):
    docs = read_table(spark, sf001, "documents").collect()
    check(shards_of_documents(spark, sf001).collect(), docs, 40, max(len((d.text or "").encode()) for d in docs))


def test_equal_texts_are_parted_only_where_a_shard_ends(spark):
    rng = random.Random(4)
    rows = [(i, "hot text " * 3) for i in range(2000)] + [(2000 + i, f"text {i // 3} " * rng.randint(1, 1) * 8) for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = assign_shards(docs, 5).collect()
    check(got, docs.collect(), 5, 200)
    homes = defaultdict(set)
    for r in got:
        homes[r.text_crc32].add(r.shard)
    assert len(homes[zlib.crc32(rows[0][1].encode())]) > 1  # a third of all rows
    assert sum(len(h) - 1 for h in homes.values()) <= 4  # no more partings than borders between five shards


def test_odd_rows_and_files(spark, tmp_path):
    docs = spark.createDataFrame([(None, None, 1), (1, "", 2), (1, "", 2), (2, "é" * 50_000, 3)], "doc_id long, text string, slot_name int")
    check(assign_shards(docs, 2).collect(), docs.collect(), 2, 100_016)
    write_shards(docs, str(tmp_path / "out"), 2)
    assert spark.read.parquet(str(tmp_path / "out")).select("doc_id", "text", "slot_name").exceptAll(docs).count() == 0
    assert assign_shards(docs.limit(0), 2).collect() == []


def test_columns_named_like_the_result(spark, tmp_path):
    docs = spark.createDataFrame([(i, f"text {i}", 7, i % 3, i) for i in range(20)], "doc_id long, text string, row int, shard int, slot int")
    check(assign_shards(docs, 3).collect(), docs.collect(), 3, 30)
    write_shards(docs, str(tmp_path / "out"), 3)
    written = spark.read.parquet(str(tmp_path / "out"))
    assert written.drop("shard_number").exceptAll(docs).count() == 0 and written.count() == 20 and {r.shard_number for r in written.collect()} == {0, 1, 2}
