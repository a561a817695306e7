"""Near duplicates by SimHash fingerprints and covering locality-sensitive hashing.

Each text gets a 64-bit fingerprint (Charikar 2002).  To find all pairs within ``radius`` bits
without comparing all, every fingerprint is entered in 2^(radius + 1) - 1 tables under the bits that
the table's mask selects.  The masks follow Pagh (2016): bit i carries a nonzero vector of
radius + 1 binary digits, and the table of vector v selects the bits whose vector has an odd
product with v.  Whatever bits two fingerprints within the radius differ in, some v has an even
product with all of them, so the pair agrees on that table's bits and meets there.  No pair is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabflow.llm.components import components
from tabflow.llm.rows import ROW, ROW_TYPE, numbered, pick, stored, without_rows, word_blocks
from tabflow.session import materialize

BITS = 64
#: Seed of the shingle hash (XXH64).
SEED = 42
#: Different fingerprints under one key that are compared with each other; larger groups are first
#: split by keys of all but ``radius`` bits.
GROUP = 1000


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of a UTF-8 text: a bit is set if it is set in over half of its shingles' hashes.

    A-Z count as a-z.  A text of fewer than ``shingle`` words is one shingle; one without words has
    fingerprint 0.
    """
    ones, n = np.zeros(BITS, np.int64), 0
    for words in word_blocks(text.lower(), keep=shingle - 1):
        if not words:
            continue
        shingles = [b" ".join(words)] if len(words) < shingle else list(
            map(b" ".join, zip(*[words[i:] for i in range(shingle)])))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64, len(shingles))
        for at in range(0, len(hashes), 1 << 14):
            bits = np.unpackbits(hashes[at:at + (1 << 14)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            ones += bits.sum(axis=0, dtype=np.int64)
        n += len(hashes)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.uint64)[0])


def fingerprints(documents: DataFrame, id_col: str, text_col: str, shingle: int) -> DataFrame:
    """``_row``, ``id`` and ``fp`` (the fingerprint as a signed long) of every row."""
    rows = numbered(pick(documents, id=id_col, text=text_col)).select(
        ROW, "id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(t.as_py(), shingle) for t in batch.column("text")), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(ROW), batch.column("id"), pa.array(found.view(np.int64))],
                                             [ROW, "id", "fp"])

    kind = dict(rows.dtypes)["id"]
    return rows.mapInArrow(hashed, f"{ROW} {ROW_TYPE}, id {kind}, fp long")


def covering_masks(radius: int) -> list[int]:
    """One mask per table, such that any ``radius`` bits lie outside at least one of them."""
    vectors = 2 ** (radius + 1) - 1
    carried = [i % vectors + 1 for i in range(BITS)]
    return [sum(1 << i for i in range(BITS) if (carried[i] & v).bit_count() % 2) for v in range(1, vectors + 1)]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _forest(a: np.ndarray, b: np.ndarray) -> tuple[list[int], list[int]]:
    """The links that join two parts not yet joined by earlier ones."""
    root: dict[int, int] = {}

    def top(x: int) -> int:
        while (up := root.get(x, x)) != x:
            root[x] = root.get(up, up)
            x = up
        return x

    kept: tuple[list[int], list[int]] = ([], [])
    for x, y in zip(a.tolist(), b.tolist()):
        if (p := top(x)) != (q := top(y)):
            root[max(p, q)] = min(p, q)
            kept[0].append(x)
            kept[1].append(y)
    return kept


def _links_within(keyed: DataFrame, radius: int) -> DataFrame:
    """Links among fingerprints under equal keys (``key``, ``fp``; groups of ``GROUP`` at most).

    Of the pairs within the radius, each task returns those that its parts need to hang together.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, fp = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            key = np.concatenate([key, batch.column(0).to_numpy()])
            fp = np.concatenate([fp, batch.column(1).to_numpy()])
            whole = int(np.searchsorted(key, key[-1])) if len(key) else 0
            yield linked(key[:whole], fp[:whole])  # the last key may go on in the next batch
            key, fp = key[whole:], fp[whole:]
        yield linked(key, fp)

    def linked(key: np.ndarray, fp: np.ndarray) -> pa.RecordBatch:
        a, b, apart, left = [], [], 1, np.arange(len(key))
        while len(left):
            left = left[left + apart < len(key)]
            left = left[key[left] == key[left + apart]]
            near = left[np.bitwise_count((fp[left] ^ fp[left + apart]).view(np.uint64)) <= radius]
            a.append(fp[near])
            b.append(fp[near + apart])
            apart += 1
        found = _forest(np.concatenate(a), np.concatenate(b)) if a else ([], [])
        return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in found], ["a", "b"])

    return keyed.repartition("key").sortWithinPartitions("key").select("key", "fp").mapInArrow(compare, "a long, b long")


def near_links(distinct: DataFrame, radius: int, group: int = GROUP) -> DataFrame:
    """Links that connect all fingerprints within ``radius`` bits of each other, through any chain.

    ``distinct`` holds each fingerprint once (``fp``).  Groups of more than ``group`` fingerprints
    under one key are not compared pair by pair: their members are entered again under every choice
    of all but ``radius`` of the bits outside the mask.  Such a key fits at most 2^radius
    fingerprints, so the work stays in proportion to the rows, and still no pair is lost.
    """
    masks = covering_masks(radius)
    tables = F.explode(F.array(*[F.struct(F.lit(t).alias("table"), F.lit(_signed(m)).alias("mask"))
                                 for t, m in enumerate(masks)]))
    entered = distinct.select("fp", tables.alias("t")).select(
        "fp", "t.table", F.col("fp").bitwiseAND(F.col("t.mask")).alias("bits"))
    sizes = entered.groupBy("table", "bits").agg(F.count("*").alias("n")).where("n > 1")
    met = materialize(entered.join(sizes, ["table", "bits"]), "met")
    small = met.where(F.col("n") <= group).select(F.xxhash64("table", "bits").alias("key"), "fp")

    finer = [(t, _signed(((1 << BITS) - 1) ^ sum(1 << i for i in free))) for t, m in enumerate(masks)
             for free in combinations([i for i in range(BITS) if not m >> i & 1], radius)]
    finer = F.broadcast(distinct.sparkSession.createDataFrame(finer, "table int, mask long"))
    large = met.where(F.col("n") > group).join(finer, "table")
    large = large.select(F.xxhash64("mask", F.col("fp").bitwiseAND(F.col("mask"))).alias("key"), "fp")
    return _links_within(small, radius).unionByName(_links_within(large, radius))


def near_groups(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                radius: int = 2) -> DataFrame:
    """Group the texts whose fingerprints are linked, directly or through others.

    Returns one row per input row: ``_row``, ``id``, ``fingerprint`` (16 hex digits),
    ``component_id`` (smallest id in its group) and ``kept`` (true for one row of each group: that
    with the smallest id, and of several such rows the first).  A null or blank text has fingerprint
    0, which is linked like any other.  Rows without an id never lend theirs unless the whole group
    has none.
    """
    marked = materialize(fingerprints(documents, id_col, text_col, shingle), "fingerprints")
    found = components(near_links(marked.select("fp").distinct(), radius))
    placed = marked.join(found, marked["fp"] == found["node"], "left").withColumn("component", F.coalesce("component", "fp"))
    placed = materialize(placed.select(ROW, "id", "fp", "component"), "placed")
    first = F.min(F.struct(F.col("id").isNull().alias("none"), "id", F.col(ROW).alias("row"))).alias("first")
    heads = materialize(placed.groupBy("component").agg(first), "heads")
    return placed.join(heads, "component").select(
        ROW, "id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), F.col("first.id").alias("component_id"),
        (F.col(ROW) == F.col("first.row")).alias("kept"))


def drop_near_copies(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                     radius: int = 2) -> DataFrame:
    """One document of each group of ``near_groups``, all columns as they were."""
    documents = stored(documents)
    return without_rows(documents, near_groups(documents, id_col, text_col, shingle, radius).where(~F.col("kept")))
