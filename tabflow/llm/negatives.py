"""Hard negatives: for an anchor and a similar row of its label, the nearest rows of other labels below it.

Anchors meet all rows in blocks of both, one matrix product for each pair of blocks.  The windows of an
anchor's positives overlap: each reaches from a share of the positive's score up to the score itself.
So the upper limits cut the scores into disjoint slots.  Every task keeps the best few rows of each
slot, and Spark those of all tasks.  The best rows up to a limit are then those of its slot, followed
by the best up to the next lower limit; one pass over the slots answers all windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabflow.llm.rows import pick
from tabflow.session import materialize

#: Components of the anchors, and of the other rows, that meet in one task.
BLOCK = 1 << 24
#: Blocks of rows on small tables, so that several tasks share the work.
LEAST_BLOCKS = 32
#: Scores that a task holds at a time.
TILE = 1 << 20
#: Components are scaled by this and rounded down, which makes scores whole numbers, equal on every machine.
SCALE = 256
#: Scores beyond this count as this; 100 times as much still is a long.
LARGEST = 1 << 56


def matrix(vectors: pa.Array | pa.ChunkedArray, scale: float) -> np.ndarray:
    """Scaled vectors as rows; shorter ones end in zeros."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    sizes = np.diff(vectors.offsets.to_numpy()) if len(vectors) else np.zeros(0, np.int64)
    out = np.zeros((len(sizes), int(sizes.max(initial=0))))
    out[np.arange(out.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
    return np.floor(out * scale)


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of vectors of whole numbers, in the fastest type that holds every sum."""
    width = max(a.shape[1], b.shape[1])
    a, b = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (a, b))
    most = np.sqrt((a ** 2).sum(1).max(initial=0)) * np.sqrt((b ** 2).sum(1).max(initial=0)) * (1 + 1e-9)
    if most < 1 << 24:
        return (a.astype(np.float32) @ b.T.astype(np.float32)).astype(np.int64)
    if most < 1 << 53:
        return (a @ b.T).astype(np.int64)
    whole = np.vectorize(int, otypes=[object])
    exact = (whole(a) @ whole(b).T) if a.size and b.size else np.zeros((len(a), len(b)), object)
    return np.clip(exact, -LARGEST, LARGEST).astype(np.int64)


def best(anchor: np.ndarray, slot: np.ndarray, score: np.ndarray, row: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` best entries of each anchor and slot: higher scores first, then smaller ids."""
    order = np.lexsort((row, -score, slot, anchor))
    fresh = np.r_[True, (np.diff(anchor[order]) != 0) | (np.diff(slot[order]) != 0)][:len(order)]
    start = np.maximum.accumulate(np.where(fresh, np.arange(len(order)), 0))
    return order[np.arange(len(order)) - start < k]


def nearest(anchors: DataFrame, rows: DataFrame, k: int, same_label: bool, scale: float = SCALE) -> DataFrame:
    """The ``k`` best rows of each slot of each anchor: ``anchor_id``, ``slot``, ``score``, ``id``.

    ``anchors`` and ``rows`` have ``id``, ``label`` and ``vector``; anchors also have ``limits``, the
    upper limits of their slots in rising order, and ``least``, the lowest score that matters.  A slot is
    named by its limit and holds the scores up to it that are above the one before.
    """
    def blocks(table: DataFrame) -> int:
        rows, width = table.agg(F.count("*"), F.max(F.size("vector"))).first()
        return -(-rows * (width or 0) // BLOCK)

    counts = {"anchor_block": max(1, blocks(anchors)), "row_block": max(LEAST_BLOCKS, blocks(rows))}

    def dealt(table: DataFrame, own: str, other: str) -> DataFrame:
        """Each row in one block of its own table, once for every block of the other."""
        others = F.sequence(F.lit(0).cast("long"), F.lit(counts[other] - 1).cast("long"))
        return table.withColumn(own, F.monotonically_increasing_id() % counts[own]).withColumn(other, F.explode(others))

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        a, b = matrix(left["vector"], scale), matrix(right["vector"], scale)
        a_id, b_id = left["id"].to_numpy(), right["id"].to_numpy()
        labels = pa.chunked_array(left["label"].chunks + right["label"].chunks).combine_chunks().dictionary_encode()
        a_label, b_label = np.split(labels.indices.to_numpy(), [len(a)])
        limits, least = [np.array(x) for x in left["limits"].to_pylist()], left["least"].to_numpy()
        highest = np.array([x[-1] for x in limits])
        found = [[np.zeros(0, np.int64)] * 4]
        wide = max(1, min(len(b), 1 << 14))
        high = TILE // wide
        for i in range(0, len(a), high):
            for j in range(0, len(b), wide):
                some, other = slice(i, i + high), slice(j, j + wide)
                score = products(a[some], b[other])
                fits = (score <= highest[some, None]) & (score >= least[some, None]) & (a_id[some, None] != b_id[other])
                fits &= (a_label[some, None] == b_label[other]) == same_label
                if score.shape[1] > k and max(map(len, limits[some])) == 1:  # one slot: nothing below its k-th score
                    fits &= score >= np.partition(np.where(fits, score, -LARGEST), -k, axis=1)[:, -k, None]
                at, of = np.nonzero(fits)
                score = score[at, of]
                slot = [x[np.searchsorted(x, part)] for x, part in zip(limits[some], np.split(score, np.cumsum(fits.sum(1))))]
                columns = [a_id[i + at], np.concatenate(slot), score, b_id[j + of]]
                first = best(*columns, k)
                found.append([c[first] for c in columns])
        columns = [np.concatenate(c) for c in zip(*found)]
        first = best(*columns, k)
        return pa.table([c[first] for c in columns], ["anchor_id", "slot", "score", "id"])

    pairs = dealt(anchors, "anchor_block", "row_block").groupBy("anchor_block", "row_block").cogroup(
        dealt(rows.select("id", "label", "vector"), "row_block", "anchor_block").groupBy("anchor_block", "row_block"))
    found = pairs.applyInArrow(compare, "anchor_id long, slot long, score long, id long")
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "id")
    return found.withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= k).drop("_n")


def up_to_each_limit(slots: DataFrame, k: int) -> DataFrame:
    """``anchor_id``, ``slot`` and ``top``, the ``k`` best rows up to the slot's limit.

    ``slots`` has ``anchor_id``, ``slot`` and ``own``, the best rows within the slot in order, for
    every limit of the anchor.  From the lowest slot up, each takes over what the one below leaves.
    """
    def take(done: Column, slot: Column) -> Column:
        below = F.when(F.size(done) > 0, F.element_at(done, -1)["top"]).otherwise(F.array().cast(kind))
        return F.concat(done, F.array(F.struct(slot["slot"].alias("slot"), F.slice(F.concat(slot["own"], below), 1, k).alias("top"))))

    kind = slots.schema["own"].dataType
    start = F.array().cast(f"array<struct<slot: long, top: {kind.simpleString()}>>")
    merged = slots.groupBy("anchor_id").agg(F.aggregate(F.sort_array(F.collect_list(F.struct("slot", "own"))), start, take).alias("s"))
    return merged.select("anchor_id", F.inline("s"))


def hard_negatives(vectors: DataFrame, anchor: Column, id_col: str = "vec_id", label_col: str = "label",
                   vector_col: str = "embedding", positives: int = 5, negatives: int = 5, least_percent: int = 80,
                   scale: float = SCALE) -> DataFrame:
    """Hard negatives of every anchor and positive.

    ``anchor`` selects the anchors among the rows.  Scores are inner products of the vectors, each
    component taken as floor(``scale`` x).  An anchor's positives are the best ``positives`` other rows of its label.  For each, the
    best ``negatives`` rows of other labels are returned whose score is at most the positive's and at
    least ``least_percent`` of it (so none where the positive's score is below 0).

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and
    ``negative_score``.  Higher scores come first, of equal ones the smaller id.  Rows without an id,
    label or vector, or with a component that is null or not finite, take no part.  Vectors of other
    lengths count as ending in zeros.  Repeated rows are returned as often as they stand in the table;
    of anchors with one id, the smallest by label and vector counts, and no row with the anchor's id is
    its positive or negative.  An empty table gives an empty result, other columns are left behind.
    """
    rows = pick(vectors, id=id_col, label=label_col, vector=vector_col, anchor=anchor)
    rows = rows.select(F.col("id").cast("long").alias("id"), "label", F.col("vector").cast("array<double>").alias("vector"), "anchor")
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x * float(scale)) < float("inf")))
    rows = materialize(rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False))), "vectors")
    anchors = rows.where("anchor").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("a")).select("id", "a.*")

    every = anchors.withColumns({"limits": F.array(F.lit(LARGEST)), "least": F.lit(-LARGEST)})
    near = nearest(every, rows, positives, same_label=True, scale=scale)
    near = materialize(near.select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    limits = near.where("positive_score >= 0").select("anchor_id", F.col("positive_score").alias("slot")).distinct()
    cut = limits.groupBy(F.col("anchor_id").alias("id")).agg(F.sort_array(F.collect_list("slot")).alias("limits"))
    cut = anchors.join(cut, "id").withColumn("least", F.floor(F.col("limits")[0] * least_percent / 100))
    within = nearest(materialize(cut, "anchors"), rows, negatives, same_label=False, scale=scale)
    listed = F.transform(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("down"), "id"))),
                         lambda x: F.struct((-x["down"]).alias("score"), x["id"].alias("id")))
    own = within.groupBy("anchor_id", "slot").agg(listed.alias("own"))
    empty = F.array().cast("array<struct<score: long, id: long>>")
    slots = limits.join(own, ["anchor_id", "slot"], "left").withColumn("own", F.coalesce("own", empty))
    answers = near.join(up_to_each_limit(slots, negatives).withColumnRenamed("slot", "positive_score"), ["anchor_id", "positive_score"])
    hard = F.filter("top", lambda x: 100 * x["score"] >= least_percent * F.col("positive_score"))
    return answers.select("anchor_id", "positive_id", "positive_score", F.posexplode(hard).alias("rank", "negative")).select(
        "anchor_id", "positive_id", (F.col("rank") + 1).alias("rank"), F.col("negative.id").alias("negative_id"),
        "positive_score", F.col("negative.score").alias("negative_score"))
