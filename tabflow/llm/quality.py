"""Quality rules whose cutoffs are certified on labelled documents.

A rule set rejects a document if any of its measures (share of symbols, of capitals, of repeated
words, mean word length) is above a cutoff.  A quarter of the labelled documents proposes rule sets
of growing strictness; the other three certify them, per stratum (language).  A rule set may be
used in a stratum only if an exact binomial test shows that it rejects at most a ``risk`` share of
the stratum's good documents that pass the base rules.  Strictness levels are tested in a fixed order, up to the first that
fails, which needs no correction among levels; between strata the error rate is divided
(Bonferroni).  With probability 1 - ``error``, the cutoffs cost no stratum more than the stated share
of these documents.  The base rules are fixed; what they cost comes on top, see ``base_losses``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabflow.llm.rows import ROW, ROW_TYPE, numbered, pick, stored, without_rows, word_blocks
from tabflow.session import materialize

SYMBOLS = b"#*$%&|<>"
WHITE = b" \t\n\r\x0b\x0c"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Words in a window that counts as repeated when the text has it twice.
WINDOW = 5
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: Share of the proposing quarter's good documents that each level cuts off by each measure.
LEVELS = (0.0, 0.0005, 0.001, 0.002, 0.005, 0.01)
#: Largest share of good documents a stratum may lose to the cutoffs, and the probability that this fails.
RISK, ERROR = 0.02, 0.05


def repeated_words(words: np.ndarray, window: int = WINDOW) -> int:
    """Words that lie in a window found at least twice; ``words`` holds a 64-bit hash of each word."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    mixed = np.zeros(n, np.uint64)
    factor = 0x9E3779B97F4A7C15
    for i in range(window):
        mixed += words[i:i + n] * np.uint64(factor)
        factor = factor * 0xD1342543DE82EF95 + 2 & (1 << 64) - 1 | 1
    order = np.argsort(mixed, kind="stable")
    same = mixed[order[1:]] == mixed[order[:-1]]
    if not same.any():
        return 0
    edges = np.zeros(len(words) + 1, np.int64)
    twice = np.unique(np.r_[order[1:][same], order[:-1][same]])
    edges[twice] += 1
    edges[twice + window] -= 1
    return int((np.cumsum(edges[:-1]) > 0).sum())


def measure(text: bytes) -> tuple[int, ...]:
    """The counts of one UTF-8 text, in the order of ``COUNTS``, and its capitals A-Z."""
    parts = [np.fromiter(map(hash, words), np.int64, len(words)) for words in word_blocks(text)]
    words = np.concatenate(parts).view(np.uint64) if parts else np.zeros(0, np.uint64)
    solid = text.translate(None, WHITE)
    later = np.frombuffer(solid, np.uint8)
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (len(words), len(solid) - int(((later & 0xC0) == 0x80).sum()), len(solid) - len(solid.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words), len(solid) - len(solid.translate(None, CAPITALS)))


def measured(documents: DataFrame, id_col: str, text_col: str, stratum_col: str) -> DataFrame:
    """``_row``, ``id``, ``stratum``, the counts and ``n_capitals`` of every row; a null text has none."""
    rows = numbered(pick(documents, id=id_col, text=text_col, stratum=stratum_col)).select(
        ROW, "id", "stratum", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    names = [*COUNTS, "n_capitals"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([measure(t.as_py()) for t in batch.column("text")], np.int64).reshape(-1, len(names))
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], *[pa.array(found[:, i]) for i in range(len(names))]],
                                             [ROW, "id", "stratum", *names])

    kinds = dict(rows.dtypes)
    return rows.mapInArrow(count, f"{ROW} {ROW_TYPE}, id {kinds['id']}, stratum {kinds['stratum']}, "
                           + ", ".join(f"{n} long" for n in names))


def measures() -> dict[str, Column]:
    """What the cutoffs apply to."""
    chars, words = F.greatest("word_chars", F.lit(1)), F.greatest("n_words", F.lit(1))
    return {"symbols": F.col("n_symbols") / chars, "capitals": F.col("n_capitals") / chars,
            "repeats": F.col("n_repeat_words") / words, "length": F.col("word_chars") / words}


def base_failed() -> Column:
    """Too short, or over a fifth of the words in repeated windows."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def chance_of_at_most(k: int, n: int, p: float) -> float:
    """Probability of ``k`` or fewer successes in ``n`` tries of chance ``p``, summed exactly."""
    if k >= n:
        return 1.0
    logs = [math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1) + i * math.log(p) + (n - i) * math.log1p(-p)
            for i in range(k + 1)]
    top = max(logs)
    return min(1.0, math.exp(top) * math.fsum(math.exp(x - top) for x in logs))


def certify(labelled: DataFrame, risk: float = RISK, error: float = ERROR, levels=LEVELS) -> DataFrame:
    """Strictest certified cutoffs per stratum, from the good documents' ``id``, ``stratum`` and counts.

    Returns ``stratum`` and one ``max_`` column per measure.  A stratum with too few good documents
    to certify anything is left out, and so loses none.
    """
    names = list(measures())
    good = materialize(labelled.select("stratum", F.pmod(F.xxhash64("id", F.lit("part")), F.lit(4)).alias("part"),
                                       *[c.alias(n) for n, c in measures().items()]), "labelled")
    tails = F.array(*[F.lit(1 - t) for t in levels])
    proposed = good.where("part = 0").agg(*[F.percentile_approx(n, tails, 100_000).alias(n) for n in names])
    proposed = F.broadcast(proposed.select(F.posexplode(F.arrays_zip(*names)).alias("level", "cut")))
    rejected = F.lit(False)
    for n in names:
        rejected |= F.col(n) > F.col(f"cut.{n}")
    # one row of cutoffs per level
    tried = (good.where("part > 0").crossJoin(proposed).groupBy("stratum", "level", "cut")
             .agg(F.count("*").alias("n"), F.count_if(rejected).alias("lost")))
    tried = materialize(tried, "tried")
    strata = max(1, tried.select("stratum").distinct().count())
    chance = F.udf(lambda lost, n: chance_of_at_most(lost, n, risk), "double")
    tested = tried.withColumn("fails", chance("lost", "n") > error / strata)
    stop = tested.groupBy("stratum").agg(F.coalesce(F.min(F.when(F.col("fails"), F.col("level"))), F.lit(len(levels))).alias("stop"))
    passed = tested.alias("t").join(stop.alias("s"), F.col("t.stratum").eqNullSafe(F.col("s.stratum"))).where("level = stop - 1")
    return materialize(passed.select("t.stratum", *[F.col(f"cut.{n}").alias(f"max_{n}") for n in names]), "cutoffs")


def base_losses(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                stratum_col: str = "lang", good_col: str = "quality") -> DataFrame:
    """Good labelled documents per ``stratum``, and how many the base rules reject: ``good``, ``lost``."""
    good = pick(labels, id=id_col, good=good_col).where("good = 1").select("id").distinct()
    return measured(documents, id_col, text_col, stratum_col).join(good, "id", "left_semi").groupBy("stratum").agg(
        F.count("*").alias("good"), F.count_if(base_failed()).alias("lost"))


def judge(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          stratum_col: str = "lang", good_col: str = "quality", risk: float = RISK, error: float = ERROR) -> DataFrame:
    """Counts and verdict for every row: ``_row``, ``id``, ``COUNTS``, ``base_failed``, ``kept``.

    ``labels`` names documents by ``id_col`` and marks good ones with 1 in ``good_col``; unlabelled
    documents are judged by the same cutoffs.  A null stratum is a stratum of its own.  Without any
    labels only the base rules reject.
    """
    counted = materialize(measured(documents, id_col, text_col, stratum_col), "counted")
    good = pick(labels, id=id_col, good=good_col).where("good = 1").select("id").distinct()
    cutoffs = certify(counted.join(good, "id", "left_semi").where(~base_failed()), risk, error)
    above = F.lit(False)
    for n, c in measures().items():
        above |= c > F.col(f"max_{n}")
    judged = counted.join(cutoffs.withColumnRenamed("stratum", "_stratum"), F.col("stratum").eqNullSafe(F.col("_stratum")), "left")
    return judged.select(ROW, "id", *COUNTS, base_failed().alias("base_failed"),
                         (~base_failed() & ~F.coalesce(above, F.lit(False))).alias("kept"))


def drop_poor(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
              stratum_col: str = "lang", good_col: str = "quality", risk: float = RISK, error: float = ERROR) -> DataFrame:
    """The documents that ``judge`` keeps, all columns as they were."""
    documents = stored(documents)
    return without_rows(documents, judge(documents, labels, id_col, text_col, stratum_col, good_col, risk, error).where(~F.col("kept")))
