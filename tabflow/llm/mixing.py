"""Mix sources to target weights by repeating or thinning their documents.

The words of each source are counted; targets follow from the weights, and a source's rate is its
target over its size.  A document is emitted floor(rate) times, plus once more with probability
equal to the fraction, drawn from a hash of its id, so that a rerun gives the same mix.  A few very
long documents can pull a source off its target, so several seeds are tried and each source takes
the one that comes nearest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabflow.llm.rows import ROW, WORD, fresh, numbered, pick, ranked, stored
from tabflow.session import materialize

#: How often a source may be repeated at most.
MAX_REPEATS = 3
#: Weights of the sources in code-point order, starting over after the last.
WEIGHTS = (1, 2, 3)
#: Seeds tried for each source.
TRIES = 16


def word_count(text):
    """Number of words; none for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights=WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Targets and rates per source, from ``source, source_size``.

    The sources share the sum of all sizes by weight.  No target exceeds ``max_repeats`` times its
    source's size: what is above is shared out again among the others until none is above.  Only
    sums come to the driver.  A source of size 0 has target and rate 0.
    """
    by_name = F.col("source").asc_nulls_last()
    parts = materialize(sizes.repartitionByRange(by_name).withColumn("_part", F.spark_partition_id()), "sources")
    placed = ranked(parts.withColumn("_all", F.lit(0)), "_place", ["_all"], "_part", [by_name])
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("_place") % len(weights) + 1).cast("int"))
    sources = materialize(placed.select("source", "source_size", weight.alias("weight"),
                                        (F.col("source_size") * float(max_repeats)).alias("most")), "weights")
    total, weighed = sources.agg(F.sum("source_size"), F.sum("weight")).first()
    share, full = (total or 0) / (weighed or 1), -1
    while True:
        above = F.col("weight") * share >= F.col("most")
        n, held, left = sources.agg(F.count_if(above), F.sum(F.when(above, F.col("most"))),
                                    F.sum(F.when(~above, F.col("weight")))).first()
        if n == full or not left:
            break
        full, share = n, (total - (held or 0)) / left
    target = F.least(F.col("weight") * share, F.col("most"))
    rate = F.when(F.col("source_size") > 0, target / F.col("source_size")).otherwise(0.0)
    return sources.select("source", "source_size", target.alias("target"), rate.alias("rate"))


def drawn(id_col: str, seed: int, attempt) -> Column:
    """A number in [0, 1) that the id, the seed and the attempt decide."""
    return F.shiftrightunsigned(F.xxhash64(id_col, F.lit(seed), attempt), 11) / F.lit(float(1 << 53))


def nearest_attempts(rated: DataFrame, seed: int) -> DataFrame:
    """Per source, the attempt whose draws bring its words nearest to the target."""
    extra = [F.sum(F.when(drawn("id", seed, F.lit(i)) < F.col("part"), F.col("size")).otherwise(0)) for i in range(TRIES)]
    wanted = F.first("target") - F.first("whole") * F.first("source_size")
    off = F.array_min(F.array(*[F.struct(F.abs(e - wanted).alias("off"), F.lit(i).alias("attempt")) for i, e in enumerate(extra)]))
    return materialize(rated.groupBy("source").agg(off["attempt"].alias("attempt")), "attempts")


def plan_copies(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                seed: int = 42, weights=WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """How often each document goes into the mix.

    Returns one row per input row: ``_row``, ``id``, ``size`` (words), ``source_size``, ``target``
    (both of its source) and ``copies``.  Rows with a null source form a source of their own, the
    last; a null text has size 0; rows with equal ids draw the same number.
    """
    rows = numbered(pick(documents, id=id_col, text=text_col, source=source_col))
    sized = materialize(rows.select("_row", "id", "source", word_count(F.col("text")).alias("size")), "sizes")
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_repeats)
    whole = F.floor("rate")
    rated = (sized.alias("d").join(targets.alias("t"), F.col("d.source").eqNullSafe(F.col("t.source")))
             .select("_row", "id", "d.source", "size", "source_size", "target", whole.alias("whole"), (F.col("rate") - whole).alias("part")))
    chosen = nearest_attempts(rated, seed)
    copies = F.col("whole") + (drawn("id", seed, F.col("attempt")) < F.col("part")).cast("int")
    return (rated.alias("r").join(chosen.alias("c"), F.col("r.source").eqNullSafe(F.col("c.source")))
            .select("_row", "id", "size", "source_size", "target", copies.cast("int").alias("copies")))


def mix(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
        seed: int = 42, weights=WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """The mixed documents: each row as often as ``plan_copies`` says, columns as they were."""
    documents = stored(documents)
    plan = plan_copies(documents, id_col, text_col, source_col, seed, weights, max_repeats)
    row, copies = fresh(documents, ROW), fresh(documents, "_copies")
    repeated = numbered(documents, row).join(plan.where("copies > 0").select(F.col(ROW).alias(row), F.col("copies").alias(copies)), row)
    return repeated.withColumn(copies, F.explode(F.sequence(F.lit(1), F.col(copies)))).drop(row, copies)
