"""Exact duplicates: frequent digests are settled by a broadcast, all others by a shuffle.

A text that fills a large share of the corpus would send that share of rows to one task.  A
Misra-Gries summary (Misra and Gries 1982; merged as in Agarwal et al. 2012) finds every digest
that holds more than a 2/``counters`` part of the rows.  Those are counted exactly, and the few
winners are broadcast, so that their copies go where they are read.  The remaining digests are
grouped by an ordinary shuffle, in which no group is large.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabflow.llm.rows import ROW, SPACE, numbered, pick, stored, without_rows
from tabflow.session import materialize

#: Counters of the summary; also bounds the rows that are broadcast.
COUNTERS = 1000


def text_digest(text):
    """SHA-256 (lowercase hex) of a text with each run of white space made one space; null is empty."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), SPACE + "+", " "), 256)


def shrink(counts: Counter, counters: int) -> Counter:
    """Keep at most ``counters`` counts: subtract the next largest from all, drop what is not above it."""
    if len(counts) <= counters:
        return counts
    floor = sorted(counts.values(), reverse=True)[counters]
    return Counter({k: n - floor for k, n in counts.items() if n > floor})


def frequent(digests: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """At most ``counters`` digests, with all that fill more than a 2/``counters`` part of the rows."""

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for item in batch.column(0).value_counts():
                counts[item["values"].as_py()] += item["counts"].as_py()
            counts = shrink(counts, counters)
        yield pa.RecordBatch.from_pydict({"digest": list(counts), "n": list(counts.values())},
                                         schema=pa.schema([("digest", pa.string()), ("n", pa.int64())]))

    parts = digests.select("digest").mapInArrow(summarise, "digest string, n long")
    # The summaries subtract at most rows / counters from a digest.  One above twice that keeps more
    # than rows / counters, and fewer than ``counters`` digests can have such a sum.
    return parts.groupBy("digest").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "digest").limit(counters)


def find_copies(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                counters: int = COUNTERS) -> DataFrame:
    """Say for each row which row of its group of equal texts stays.

    Returns one row per input row: ``_row`` (see ``rows.numbered``), ``id``, ``keep_row``,
    ``keep_id``, ``group_size``, ``kept`` and ``digest``.  The row with the smallest id stays; rows
    without an id come last, and rows that share the smallest id are told apart by their position,
    so exactly one row of each group stays.  A null text counts as an empty one.  An empty table
    gives an empty result; other columns are ignored.
    """
    rows = numbered(pick(documents, id=id_col, text=text_col))
    digests = materialize(rows.select(ROW, "id", text_digest(F.col("text")).alias("digest")), "digests")
    first = F.min(F.struct(F.col("id").isNull().alias("none"), "id", F.col(ROW).alias("row")))

    def winners(part: DataFrame) -> DataFrame:
        best = part.groupBy("digest").agg(first.alias("best"), F.count("*").alias("group_size"))
        return best.select("digest", F.col("best.row").alias("keep_row"), F.col("best.id").alias("keep_id"),
                           "group_size")

    def judged(part: DataFrame) -> DataFrame:
        return part.select(ROW, "id", "keep_row", "keep_id", "group_size",
                           (F.col(ROW) == F.col("keep_row")).alias("kept"), "digest")

    # Both tables have at most ``counters`` rows.
    candidates = materialize(frequent(digests, counters).select("digest"), "frequent")
    heavy = materialize(winners(digests.join(F.broadcast(candidates), "digest")), "winners")
    rest = digests.join(F.broadcast(heavy.select("digest")), "digest", "left_anti")
    return judged(digests.join(F.broadcast(heavy), "digest")).unionByName(judged(rest.join(winners(rest), "digest")))


def drop_copies(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                counters: int = COUNTERS) -> DataFrame:
    """The documents without their exact copies, all columns as they were (see ``find_copies``)."""
    documents = stored(documents)
    return without_rows(documents, find_copies(documents, id_col, text_col, counters).where(~F.col("kept")))
