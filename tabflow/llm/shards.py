"""Sharding by jump consistent hashing (Lamping and Veach 2014), in Spark expressions only.

A row's shard follows from its key and the number of shards; there is no ring or table to keep.
Going from n to n + 1 shards moves a row only if it goes to the new shard, which takes its fair
1 / (n + 1) of the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabflow.llm.rows import pick, ranked

#: Jumps of a key.  A key makes at most n jumps and about ln(n) on average; the chance that one of
#: 10^12 keys needs more than 100 among a million shards is below 10^-20.
MAX_JUMPS = 100
#: Parts in which the rows of a shard are ranked.
SLOT_BUCKETS = 256


def jump_hash(key: Column, shards: int) -> Column:
    """The shard of a key, 0 to ``shards`` - 1.  Null keys share one shard."""
    if shards < 1:
        raise ValueError("shards must be at least 1")

    def jump(state: Column, step: Column) -> Column:
        # a random number in (0, 1] that only the key and the step decide
        draw = (F.shiftrightunsigned(F.xxhash64(key, step), 33) + 1) / F.lit(float(1 << 31))
        further = F.floor((state["next"] + 1) / draw)
        return F.when(state["next"] < shards, F.struct(state["next"].alias("at"), further.alias("next"))).otherwise(state)

    start = F.struct(F.lit(-1).cast("long").alias("at"), F.lit(0).cast("long").alias("next"))
    steps = F.sequence(F.lit(1), F.lit(min(shards, MAX_JUMPS)))
    return F.aggregate(steps, start, jump, lambda state: state["at"].cast("int"))


def assign_shards(documents: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text",
                  overhead: int = 16) -> DataFrame:
    """Place every row in a shard and number the rows of each shard.

    Returns ``id``, ``size`` (bytes of the text plus ``overhead``), ``text_crc32``, ``law``
    (``key``: the id and the number of shards decide), ``shard``, ``slot`` (0, 1, 2, ... in each
    shard) and ``grown_shard`` (the shard if there were one more).  A null text has no bytes; rows
    with equal or null ids share a shard and still get slots of their own.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    placed = pick(documents, id=id_col, text=text_col).select(
        "id", (F.octet_length(text) + overhead).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"), jump_hash(F.col("id"), shards).alias("shard"),
        jump_hash(F.col("id"), shards + 1).alias("grown_shard"),
        F.pmod(F.xxhash64("id", F.lit("slot")), F.lit(SLOT_BUCKETS)).cast("int").alias("_bucket"))
    slots = ranked(placed, "slot", ["shard"], "_bucket", [F.col("id"), F.col("text_crc32"), F.col("size")])
    return slots.select("id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
