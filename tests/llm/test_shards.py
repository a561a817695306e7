"""Sharding: gapless slots, even sizes, and few moves when a shard is added."""

from collections import defaultdict

from pyspark.sql import functions as F

from odd_rows import empty_documents, odd_documents
from tabflow.llm import shards


def test_slots_are_gapless_and_rows_are_complete(spark):
    documents = odd_documents(spark)
    rows = shards.assign_shards(documents, 7).collect()
    assert len(rows) == documents.count()
    slots = defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
        assert r["grown_shard"] in (r["shard"], 7)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    texts = {r["doc_id"]: r["text"] for r in documents.collect()}
    assert all(r["size"] == len((texts[r["id"]] or "").encode()) + 16 for r in rows)


def test_new_shard_takes_its_share_and_nothing_else_moves(spark):
    keys = spark.range(20_000)
    for n in (1, 2, 9, 150):
        now, grown = shards.jump_hash(F.col("id"), n), shards.jump_hash(F.col("id"), n + 1)
        moved, wrong, low, high = keys.select(now.alias("a"), grown.alias("b")).agg(
            F.avg((F.col("a") != F.col("b")).cast("int")), F.count_if((F.col("a") != F.col("b")) & (F.col("b") != n)),
            F.min("a"), F.max("a")).first()
        assert wrong == 0 and low == 0 and high == n - 1
        assert abs(moved - 1 / (n + 1)) < 0.015


def test_shards_are_even(spark):
    sizes = [r["count"] for r in spark.range(40_000).groupBy(shards.jump_hash(F.col("id"), 40)).count().collect()]
    assert len(sizes) == 40 and 800 < min(sizes) and max(sizes) < 1200


def test_empty_table(spark):
    assert shards.assign_shards(empty_documents(spark), 4).count() == 0
