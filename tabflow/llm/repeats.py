"""Remove passages that occur more than once, found with a run-length index.

A byte goes if it lies in a string of ``length`` bytes that also starts anywhere else.  Every such
string (a window) is named by its rarest-looking part: the n-gram with the smallest hash, as in
winnowing (Schleimer et al. 2003).  Equal windows have the same part, so they can be brought
together by it, and consecutive windows with the same one travel as one fragment of text:

1. Fragments whose part occurs once in the corpus hold nothing repeated and stop here.
2. Equal fragments are counted; if there are two or more, all their windows repeat.
3. The others are compared through an index of the fragments they share a part with: the
   Burrows-Wheeler transform, compressed to its runs, with a sample at both ends of each run
   (Gagie et al. 2020).  The samples give, in one pass over the text, the longest string at every
   position that also starts elsewhere.

No fragment is longer than two windows, and no task sees more than a fixed amount of text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabflow.llm.rows import ROW, ROW_TYPE, numbered, pick
from tabflow.session import discard, materialize

LENGTH = 200
#: Bytes of the n-grams that name a window.
GRAM = 32
#: Text that one index holds.
INDEX_BYTES = 2 << 20
#: Different fragments with one part that go into one index; more are compared window by window.
TOGETHER = 2000

_A, _B = np.uint64(0xD6E8FEB86659FD93), np.uint64(0x9E3779B97F4A7C15)
_POSITION = np.uint64((1 << 22) - 1)
#: Windows handled at a time.
_SLICE = 1 << 19


def gram_hashes(data: np.ndarray, gram: int) -> np.ndarray:
    """A 64-bit hash of the ``gram`` bytes at each position."""
    hashes, have, factor = (data.astype(np.uint64) + np.uint64(1)) * _A, 1, int(_B)
    whole, done = None, 0
    while True:
        if gram & have:  # the part of 2^i bytes that follows what is done
            part = hashes[done:]
            whole = part if whole is None else whole[:len(part)] * np.uint64(factor) + part
            done += have
        if 2 * have > gram:
            break
        hashes = hashes[:-have] * np.uint64(factor) + hashes[have:]
        factor, have = factor * factor & (1 << 64) - 1, 2 * have
    whole = (whole ^ whole >> np.uint64(32)) * _A
    return whole ^ whole >> np.uint64(29)


def fragments(data: np.ndarray, ends: np.ndarray, length: int, gram: int):
    """Fragments of several texts strung together (``ends`` starts with 0).

    Yields arrays of equal size: text number, first window, number of windows, part, digest.
    """
    valid = np.zeros(len(data) + 1, np.int8)
    long = np.flatnonzero(np.diff(ends) >= length)
    valid[ends[long]] += 1
    valid[ends[long + 1] - length + 1] -= 1
    valid = np.cumsum(valid[:-1], dtype=np.int8).astype(bool)
    powers = np.cumprod(np.full(min(len(data), _SLICE + length), _B))
    inverse = np.cumprod(np.full(len(powers), np.uint64(pow(int(_B), -1, 1 << 64))))
    for at in range(0, len(data) - length + 1, _SLICE):
        here = valid[at:at + _SLICE]
        if not here.any():
            continue
        hashes = gram_hashes(data[at:at + _SLICE + length - 1], gram)
        least = hashes & ~_POSITION | np.arange(len(hashes), dtype=np.uint64)
        width, have = length - gram + 1, 1
        while 2 * have <= width:
            least, have = np.minimum(least[:-have], least[have:]), 2 * have
        least = np.minimum(least[:len(least) - (width - have)], least[width - have:])
        where = (least & _POSITION).astype(np.int64)
        here = here[:len(where)]
        cuts = np.flatnonzero(np.r_[True, (where[1:] != where[:-1]) | (here[1:] != here[:-1])])
        count = np.diff(np.r_[cuts, len(where)])
        cuts, count = cuts[here[cuts]], count[here[cuts]]
        sums = np.r_[np.uint64(0), np.cumsum(hashes * powers[:len(hashes)])]
        digest = (sums[cuts + count + length - gram] - sums[cuts]) * inverse[cuts] + count.astype(np.uint64)
        text = np.searchsorted(ends, cuts + at, side="right") - 1
        yield text, cuts + at - ends[text], count, hashes[where[cuts]].view(np.int64), digest.view(np.int64)


class RunIndex:
    """Run-compressed Burrows-Wheeler transform of some texts, reduced to the samples at its run ends.

    Where two neighbours in suffix order are preceded by the same letter, the strings they share
    follow from the position before.  So the lengths need to be known at run ends only.
    """

    def __init__(self, texts: list[bytes]):
        self.letters = np.frombuffer(b"\0".join(texts) + b"\0", np.uint8).astype(np.uint64) + np.uint64(1)
        self.starts = np.cumsum([0] + [len(t) + 1 for t in texts])
        self.letters[self.starts[1:] - 1] = 0  # an end sign, different for each text
        n = len(self.letters)
        self.left = np.repeat(self.starts[1:], np.diff(self.starts)) - 1 - np.arange(n)  # letters up to the end sign
        padded = np.r_[self.letters, np.zeros(7, np.uint64)]
        self.seven = np.zeros(n, np.uint64)
        for i in range(7):
            self.seven = self.seven << np.uint64(9) | np.where(self.left >= i, padded[i:i + n], np.uint64(0))
        order = self._suffix_order()
        before = np.r_[np.uint64(0), self.letters[:-1]][order]
        change = np.r_[True, (before[1:] != before[:-1]) | (before[1:] == 0), True]  # between runs, and at both ends
        heads, tails = np.flatnonzero(change[:-1]), np.flatnonzero(change[1:])
        self.samples = [(order[heads], self._shared(order[heads], np.where(heads > 0, order[heads - 1], -1))),
                        (order[tails], self._shared(order[tails], np.where(tails < n - 1, order[(tails + 1) % n], -1)))]

    def _suffix_order(self) -> np.ndarray:
        """All positions by the text from there on; sorts by 7 letters, then by twice as many each round."""
        n = len(self.letters)
        order = np.argsort(self.seven, kind="stable")
        packed, ended = self.seven[order], self.left[order] < 7
        fresh = np.r_[True, (packed[1:] != packed[:-1]) | ended[1:]]
        rank = np.empty(n, np.int64)
        rank[order] = np.maximum.accumulate(np.where(fresh, np.arange(n), 0))
        have = 7
        while True:
            alone = fresh & np.r_[fresh[1:], True]
            open_ = np.flatnonzero(~alone)
            if not len(open_):
                return order
            at = order[open_]
            key = rank[at] << 32 | rank[at + have]
            by = np.argsort(key, kind="stable")
            order[open_], key = at[by], key[by]
            fresh[open_] = np.r_[True, key[1:] != key[:-1]]
            rank[order[open_]] = np.maximum.accumulate(np.where(fresh[open_], open_, 0))
            have *= 2

    def _shared(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Length of the string that starts at both positions; 0 where ``b`` is -1."""
        most = np.where(b >= 0, np.minimum(self.left[a], self.left[b]), 0)
        shared, going = np.zeros(len(a), np.int64), np.flatnonzero(most > 0)
        while len(going):
            differ = self.seven[a[going] + shared[going]] ^ self.seven[b[going] + shared[going]]
            same = np.zeros(len(going), np.int64)
            for i in range(7):
                same += (differ >> np.uint64(9 * i)) == 0
            shared[going] += same
            going = going[(same == 7) & (shared[going] < most[going])]
        return np.minimum(shared, most)

    def statistics(self) -> np.ndarray:
        """For every position, the length of the longest string there that also starts elsewhere."""
        best = np.zeros(len(self.letters), np.int64)
        for position, shared in self.samples:
            by = np.argsort(position)
            position, shared = position[by], shared[by]
            reach = np.repeat(position + shared, np.diff(np.r_[position, len(best)]))
            best[position[0]:] = np.maximum(best[position[0]:], reach - np.arange(position[0], len(best)))
        return best


def _runs(flags: np.ndarray) -> np.ndarray:
    """First and last + 1 of each run of true values."""
    return np.flatnonzero(np.diff(np.r_[False, flags, False].astype(np.int8))).reshape(-1, 2)


def repeated_runs(rows: DataFrame, length: int = LENGTH, gram: int = GRAM, index_bytes: int = INDEX_BYTES,
                  together: int = TOGETHER) -> DataFrame:
    """Runs of repeated bytes, ``_row, first, last`` (exclusive), from ``_row`` and binary ``text``."""
    if not 0 < gram <= length:
        raise ValueError("a window must hold at least one n-gram")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            ends = np.r_[0, np.cumsum([len(t.as_buffer() or b"") for t in texts], dtype=np.int64)]
            data = np.frombuffer(b"".join(t.as_py() for t in texts), np.uint8)
            for text, first, count, part, digest in fragments(data, ends, length, gram):
                yield pa.RecordBatch.from_arrays([batch.column(ROW).take(pa.array(text)), pa.array(first), pa.array(count), pa.array(part), pa.array(digest)],
                                                 [ROW, "first", "n", "part", "digest"])

    every = materialize(rows.mapInArrow(cut, f"{ROW} {ROW_TYPE}, first long, n long, part long, digest long"), "fragments")
    # Stored, so that the join below has a plain shuffle on both sides, and Spark can split a part
    # that fills a large share of the corpus.
    often = materialize(every.groupBy("part").agg(F.count("*").alias("_n")).where("_n > 1").select("part"), "often")
    shared = materialize(every.join(often, "part"), "shared")
    discard(every)

    # Equal fragments: all their windows repeat.
    kinds = materialize(shared.groupBy("part", "digest").agg(
        F.count("*").alias("copies"), F.min(F.struct(ROW, "first", "n")).alias("at")), "kinds")
    whole = shared.join(kinds.where("copies > 1").select("part", "digest"), ["part", "digest"]).select(
        ROW, "first", (F.col("first") + F.col("n") + length - 1).alias("last"))

    # The rest: text of all kinds of fragments under a part that has a single one.
    parts = kinds.groupBy("part").agg(F.count("*").alias("kinds"), F.min("copies").alias("fewest")).where("fewest = 1")
    wanted = materialize(kinds.join(parts, "part").select("at.*", "part", "copies", "kinds"), "wanted")
    size = wanted.agg(F.sum(F.col("n") + length)).first()[0] or 0
    lists = wanted.groupBy(ROW).agg(F.collect_list(F.struct("first", "n", "part", "copies", "kinds")).alias("wanted"))
    found = rows.join(lists, ROW).select(ROW, "text", F.explode("wanted").alias("w")).select(
        ROW, "w.*", F.substring("text", F.col("w.first").cast("int") + 1, F.col("w.n").cast("int") + length - 1).alias("text"))
    found = materialize(found, "texts")

    def compare(texts: pa.Table) -> pa.Table:
        index = RunIndex(texts["text"].to_pylist())
        repeats = index.statistics() >= length
        out: list[tuple[int, int, int]] = []
        for i, (start, end, first, copies) in enumerate(zip(index.starts, index.starts[1:], *(texts[c].to_pylist() for c in ("first", "copies")))):
            if copies == 1:
                out += [(i, first + a, first + b + length - 1) for a, b in _runs(repeats[start:end]).tolist()]
        text, first, last = (pa.array(c, pa.int64()) for c in zip(*out)) if out else [pa.array([], pa.int64())] * 3
        return pa.table([texts[ROW].take(text), first, last], [ROW, "first", "last"])

    shards = F.pmod(F.xxhash64("part"), F.lit(size // index_bytes + 1))
    places = f"{ROW} {ROW_TYPE}, first long, last long"
    indexed = found.where(F.col("kinds") <= together).withColumn("shard", shards).groupBy("shard").applyInArrow(compare, places)

    # Too many kinds for one index: their windows meet one by one.
    windows = found.where(F.col("kinds") > together).select(
        ROW, "copies", "text", F.posexplode(F.sequence(F.lit(0), F.col("n") - 1)).alias("_", "step"), "first")
    windows = windows.select(ROW, "copies", (F.col("first") + F.col("step")).alias("first"),
                             F.md5(F.substring("text", F.col("step").cast("int") + 1, F.lit(length))).alias("window"))
    twice = windows.groupBy("window").agg(F.count("*").alias("_n")).where("_n > 1").select("window")
    single = windows.where("copies = 1").join(twice, "window").select(ROW, "first", (F.col("first") + length).alias("last"))
    return whole.unionByName(indexed).unionByName(single)


def remove_repeats(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH,
                   **settings) -> DataFrame:
    """Every text without the bytes that lie in a repeated string of ``length`` bytes.

    Returns one row per input row: ``id``, ``n_bytes``, ``n_removed``, ``spans`` (``first`` and
    ``last``, exclusive, of each removed run) and ``kept``, the remaining bytes; a cut may fall
    inside a character, so they are binary.  Repeats within one text count, matches never cross
    from one text into the next, and the strings are judged on the input, not on what is left.  A
    null text is empty.  Rows may repeat and ids may be missing.
    """
    rows = numbered(pick(documents, id=id_col, text=text_col)).select(ROW, "id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    runs = repeated_runs(rows.select(ROW, "text"), length, **settings)
    lists = runs.groupBy(ROW).agg(F.collect_list(F.struct("first", "last")).alias("runs"))
    spans = "array<struct<first: long, last: long>>"

    def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, removed = [], []
            for text, found in zip(batch.column("text"), batch.column("runs")):
                text, merged = text.as_py(), []
                if found.is_valid:
                    first, last = (found.values.field(i).to_numpy() for i in (0, 1))
                    gone = np.zeros(len(text) + 1, np.int32)
                    np.add.at(gone, first, 1)
                    np.add.at(gone, last, -1)
                    gone = np.cumsum(gone[:-1]) > 0
                    merged = [{"first": a, "last": b} for a, b in _runs(gone).tolist()]
                    text = np.frombuffer(text, np.uint8)[~gone].tobytes()
                kept.append(text)
                removed.append(merged)
            kind = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))
            size = pa.array([len(t.as_py()) for t in batch.column("text")], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("id"), size, pa.array(removed, kind), pa.array(kept, pa.binary())],
                                             ["id", "n_bytes", "spans", "kept"])

    cleaned = rows.join(lists, ROW, "left").select("id", "text", "runs").mapInArrow(
        cut_out, f"id {dict(rows.dtypes)['id']}, n_bytes long, spans {spans}, kept binary")
    return cleaned.select("id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"), "spans", "kept")
