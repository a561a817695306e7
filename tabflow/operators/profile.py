"""Distribution statistics from weighted value tables.

Most statistics here take a table of ``(group..., x, w)``: each distinct number ``x`` with the
number of rows ``w`` holding it.  Reducing rows to that table is one partial aggregate; means,
deviations, exact interpolated quantiles, histograms and kernel densities then run over the
table of distinct values instead of over all rows.  It may be as long as the rows are many, so
no task sorts or holds a whole column.

Quantiles interpolate linearly at position ``p (n - 1)`` of the sorted values.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabflow.functions.parsing import parse_number


def weighted_numbers(values: DataFrame, group_cols: list[str]) -> DataFrame:
    """``(group..., x, w)`` from ``(group..., value, weight)`` of raw texts: parsed, NULLs dropped."""
    parsed = values.select(*group_cols, parse_number("value").alias("x"), F.col("weight").alias("w"))
    return parsed.where(F.col("x").isNotNull()).groupBy(*group_cols, "x").agg(F.sum("w").cast("long").alias("w"))


#: Ranges into which a column is cut to find its quantiles.
RANGES = 64


def weighted_quantiles(wv: DataFrame, group_cols: list[str], probs: dict[str, float], ranges: int = RANGES) -> DataFrame:
    """Exact linearly interpolated quantiles of each group of a weighted value table.

    Distributed selection: a sketch cuts each group's distinct values into ranges of about equal
    length, the weight of every range is counted, and only ranges that hold a wanted rank are
    sorted, each on its own.
    """
    shares = [i / ranges for i in range(1, ranges)]
    cuts = wv.groupBy(*group_cols).agg(
        F.sum("w").alias("_n"), F.array_distinct(F.percentile_approx("x", shares, 10 * ranges)).alias("_cuts"))
    cut = wv.join(cuts, group_cols).select(*group_cols, "x", "w", "_n", F.size(
        F.filter("_cuts", lambda c: c <= F.col("x"))).alias("_range"))
    before = Window.partitionBy(*group_cols).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    held = cut.groupBy(*group_cols, "_range").agg(F.sum("w").alias("_held"), F.first("_n").alias("_total"))
    held = held.withColumn("_first", F.coalesce(F.sum("_held").over(before), F.lit(0)))

    def rank(p: float, n: str) -> Column:
        return F.lit(p) * (F.col(n) - 1)

    def holds(p: Column, first: str, end: Column) -> Column:
        return (F.col(first) <= p) & (p < end)

    ranks = [side(rank(p, "_total")) for p in probs.values() for side in (F.floor, F.ceil)]
    wanted = held.where(reduce(lambda a, b: a | b, [holds(r, "_first", F.col("_first") + F.col("_held")) for r in ranks]))
    inside = Window.partitionBy(*group_cols, "_range").orderBy("x").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = cut.join(wanted.select(*group_cols, "_range", "_first"), [*group_cols, "_range"]) \
        .withColumn("_end", F.col("_first") + F.sum("w").over(inside)).withColumn("_start", F.col("_end") - F.col("w"))
    aggs = []
    for name, p in probs.items():
        at = rank(p, "_n")
        aggs += [F.min(F.when(holds(side(at), "_start", F.col("_end")), F.col("x"))).alias(f"_{name}_{end}")
                 for side, end in ((F.floor, "lo"), (F.ceil, "hi"))]
        aggs.append(F.max(at - F.floor(at)).alias(f"_{name}_f"))
    q = ranked.groupBy(*group_cols).agg(*aggs)
    return q.select(*group_cols, *[
        (F.col(f"_{n}_lo") + F.col(f"_{n}_f") * (F.col(f"_{n}_hi") - F.col(f"_{n}_lo"))).alias(n) for n in probs])


def weighted_moments(wv: DataFrame, group_cols: list[str]) -> DataFrame:
    """Per group: count, mean, sample std (NULL under 2 rows), min and max."""
    first = wv.groupBy(*group_cols).agg(
        F.sum("w").cast("long").alias("count"), (F.sum(F.col("x") * F.col("w")) / F.sum("w")).alias("mean"),
        F.min("x").alias("min"), F.max("x").alias("max"))
    centred = wv.join(first.select(*group_cols, "mean", "count"), group_cols) \
        .groupBy(*group_cols).agg(F.sum(F.col("w") * (F.col("x") - F.col("mean")) ** 2).alias("_ss"))
    return first.join(centred, group_cols).select(
        *group_cols, "count", "mean",
        F.when(F.col("count") >= 2, F.sqrt(F.col("_ss") / (F.col("count") - 1))).alias("std"), "min", "max")


def describe_numeric(wv: DataFrame, columns: list[str], group: str = "column_name") -> DataFrame:
    """count, mean, std, min, quartiles and max per column; columns without numbers get count 0."""
    stats = weighted_moments(wv, [group]).join(
        weighted_quantiles(wv, [group], {"q25": 0.25, "q50": 0.5, "q75": 0.75}), [group])
    spark = wv.sparkSession
    names = spark.createDataFrame([(c,) for c in columns], f"{group} string")
    out = names.join(stats, group, "left")
    return out.select(group, F.coalesce("count", F.lit(0)).cast("long").alias("count"), "mean", "std", "min",
                      "q25", "q50", "q75", "max")


def describe_categorical(values: DataFrame, columns: list[str]) -> DataFrame:
    """count, distinct count, most frequent text (ties: smallest) and its frequency per column."""
    present = values.where(F.col("value").isNotNull() & (F.col("weight") > 0))
    per_value = present.groupBy("column_name", "value").agg(F.sum("weight").alias("n"))
    stats = per_value.groupBy("column_name").agg(
        F.sum("n").cast("long").alias("count"), F.count(F.lit(1)).cast("long").alias("distinct_count"),
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("value"))).alias("top"))
    names = values.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return names.join(stats, "column_name", "left").select(
        "column_name", F.coalesce("count", F.lit(0)).cast("long").alias("count"),
        F.coalesce("distinct_count", F.lit(0)).cast("long").alias("distinct_count"),
        F.col("top.value").alias("top"), F.coalesce(-F.col("top.neg"), F.lit(0)).cast("long").alias("freq"))


def histogram_bins(wv: DataFrame, group: str = "column_name") -> DataFrame:
    """Automatic equal-width bins per column: ``(group, n, lo, hi, bins, width)``.

    width = min(max(fd, sq / 2), st) with fd = 2 IQR n^(-1/3), sq = R / sqrt(n) and
    st = R / (log2(n) + 1); bins = ceil(R / width).  A constant column gets one bin, value +- 0.5.
    """
    q = weighted_quantiles(wv, [group], {"q25": 0.25, "q75": 0.75})
    m = wv.groupBy(group).agg(F.sum("w").alias("n"), F.min("x").alias("mn"), F.max("x").alias("mx"))
    s = m.join(q, group)
    rng = F.col("mx") - F.col("mn")
    fd = 2 * (F.col("q75") - F.col("q25")) * F.pow(F.col("n"), F.lit(-1.0 / 3))
    sq = rng / F.sqrt(F.col("n"))
    st = rng / (F.log2(F.col("n")) + 1)
    width = F.least(F.greatest(fd, sq / 2), st)
    bins = F.when(rng > 0, F.ceil(rng / width)).otherwise(F.lit(1)).cast("int")
    return s.select(
        group, "n",
        F.when(rng > 0, F.col("mn")).otherwise(F.col("mn") - 0.5).alias("lo"),
        F.when(rng > 0, F.col("mx")).otherwise(F.col("mx") + 0.5).alias("hi"),
        bins.alias("bins")).withColumn("width", (F.col("hi") - F.col("lo")) / F.col("bins"))


def _edge(i: Column, lo: Column, hi: Column, bins: Column) -> Column:
    return lo + i * (hi - lo) / bins


def bin_of(x: Column, lo: Column, hi: Column, bins: Column) -> Column:
    """Number of the equal-width bin that holds ``x``, by its edges, also where rounding would miss it."""
    at = F.least(F.greatest(F.floor((x - lo) * bins / (hi - lo)).cast("int"), F.lit(0)), bins - 1)
    at = F.when(x < _edge(at, lo, hi, bins), at - 1).otherwise(at)
    at = F.when((x >= _edge(at + 1, lo, hi, bins)) & (at < bins - 1), at + 1).otherwise(at)
    return F.when(x.isNotNull(), at)


def histogram(wv: DataFrame, group: str = "column_name") -> DataFrame:
    """Counts per bin (half-open, the last holds the maximum), empty bins included."""
    b = histogram_bins(wv, group)
    edges = [F.col(c) for c in ("lo", "hi", "bins")]
    j = wv.join(b, group)
    counts = j.select(group, bin_of(F.col("x"), *edges).alias("bin"), "w").groupBy(group, "bin").agg(F.sum("w").cast("long").alias("count"))
    grid = b.select(group, "lo", "hi", "bins", F.explode(F.sequence(F.lit(0), F.col("bins") - 1)).alias("bin"))
    return grid.join(counts, [group, "bin"], "left").select(
        group, F.col("bin").cast("int"), _edge(F.col("bin"), *edges).alias("lower"),
        F.when(F.col("bin") == F.col("bins") - 1, F.col("hi")).otherwise(_edge(F.col("bin") + 1, *edges)).alias("upper"),
        F.coalesce("count", F.lit(0)).cast("long").alias("count"))


SQRT_2PI = math.sqrt(2 * math.pi)


#: Terms of the series that stands for the kernels of a box, each half a bandwidth wide.
TERMS = 14
#: Bandwidths beyond which a kernel counts as 0.
REACH = 8


def kde_curves(wv: DataFrame, group_cols: list[str], points: int = 200, pad_bandwidths: float = 0.0) -> DataFrame:
    """Gaussian kernel density on ``points`` evenly spaced points per group with n >= 2 and std > 0.

    Bandwidth b = std * n^(-1/5); the grid spans min - pad*b .. max + pad*b.  A fast Gauss transform
    (Greengard and Strain 1991): the values are read once and summed into boxes half a bandwidth wide,
    ``TERMS`` numbers each, and a point adds up the boxes within ``REACH`` bandwidths.  Its error is
    below 10^-11 of 1 / b.  Returns ``(group..., point, x, density, n)``.
    """
    mom = weighted_moments(wv, group_cols).where((F.col("count") >= 2) & (F.col("std") > 0))
    bw = mom.select(*group_cols, F.col("count").alias("n"), (F.col("std") * F.pow(F.col("count"), F.lit(-0.2))).alias("b"),
                    "min", "max")

    def box(x: Column) -> Column:
        return F.floor((x - F.col("min")) / (F.col("b") / 2))

    def off(x: Column) -> Column:
        """Distance from the middle of the box, in bandwidths."""
        return (x - F.col("min")) / F.col("b") - (F.col("_box") + 0.5) / 2

    placed = wv.join(bw, group_cols).withColumn("_box", box(F.col("x"))).withColumn("_s", off(F.col("x")))
    placed = placed.withColumn("_k", F.col("w") * F.exp(-0.5 * F.col("_s") ** 2))
    boxes = placed.groupBy(*group_cols, "_box").agg(*[
        F.sum(reduce(lambda a, b: a * b, [F.col("_s")] * k, F.col("_k"))).alias(f"_m{k}") for k in range(TERMS)])

    start = F.col("min") - F.lit(pad_bandwidths) * F.col("b")
    stop = F.col("max") + F.lit(pad_bandwidths) * F.col("b")
    grid = bw.withColumn("point", F.explode(F.sequence(F.lit(0), F.lit(points - 1)))) \
        .withColumn("g", start + F.col("point") * (stop - start) / F.lit(points - 1))
    near = grid.withColumn("_box", F.explode(F.sequence(box(F.col("g")) - 2 * REACH, box(F.col("g")) + 2 * REACH)))
    t = off(F.col("g"))
    series = reduce(lambda total, k: total * t / (k + 1) + F.col(f"_m{k}"), reversed(range(TERMS - 1)), F.col(f"_m{TERMS - 1}"))
    dens = near.join(boxes, [*group_cols, "_box"], "left").groupBy(*group_cols, "point", "g", "n", "b").agg(
        F.coalesce(F.sum(F.exp(-0.5 * t ** 2) * series), F.lit(0.0)).alias("_s"))
    return dens.select(*group_cols, F.col("point").cast("int"), F.col("g").alias("x"),
                       (F.col("_s") / (F.col("n") * F.col("b") * F.lit(SQRT_2PI))).alias("density"), "n")


def box_stats(wv: DataFrame, group_cols: list[str]) -> DataFrame:
    """Quartiles, whiskers (most extreme values within 1.5 IQR) and outlier counts per group."""
    q = weighted_quantiles(wv, group_cols, {"q1": 0.25, "median": 0.5, "q3": 0.75})
    j = wv.join(q, group_cols)
    iqr = F.col("q3") - F.col("q1")
    low_fence, high_fence = F.col("q1") - 1.5 * iqr, F.col("q3") + 1.5 * iqr
    w = j.groupBy(*group_cols, "q1", "median", "q3").agg(
        F.sum("w").cast("long").alias("n"),
        F.min(F.when(F.col("x") >= low_fence, F.col("x"))).alias("lower_whisker"),
        F.max(F.when(F.col("x") <= high_fence, F.col("x"))).alias("upper_whisker"))
    out = j.join(w.select(*group_cols, "lower_whisker", "upper_whisker"), group_cols) \
        .groupBy(*group_cols).agg(F.coalesce(F.sum(F.when(
            (F.col("x") < F.col("lower_whisker")) | (F.col("x") > F.col("upper_whisker")), F.col("w"))), F.lit(0))
            .cast("long").alias("n_outliers"))
    return w.join(out, group_cols).select(*group_cols, "n", "q1", "median", "q3", "lower_whisker",
                                          "upper_whisker", "n_outliers")


def column_pairs(rows: DataFrame, values: str) -> DataFrame:
    """Each row once for every pair of entries of an array: their places ``i <= j`` and the entries ``a, b``."""
    kept = [c for c in rows.columns if c != values]
    first = rows.select(*kept, values, F.posexplode(values).alias("i", "a"))
    second = first.select(*kept, "i", "a", F.posexplode(F.slice(values, F.col("i") + 1, F.size(values))).alias("_next", "b"))
    return second.withColumn("j", F.col("i") + F.col("_next")).drop("_next")


def pair_terms(rows: DataFrame, columns: dict[str, int], weight: Column) -> DataFrame:
    """What every row adds to the correlation of each pair of its columns, itself included.

    ``columns`` numbers the columns in rising order.  Returns ``i, j`` (numbers of the pair), ``n``
    (weight) and for ``a`` and ``b``, the two columns, the mean, the sum of squares around it (``_ss``) and
    the extremes (``_lo``, ``_hi``).
    """
    pairs = column_pairs(rows.select(weight.cast("long").alias("n"), F.array(*columns).alias("_values")), "_values")
    pairs = pairs.where(F.col("a").isNotNull() & F.col("b").isNotNull())
    numbers = F.array(*[F.lit(i) for i in columns.values()])
    return pairs.select(*[F.element_at(numbers, F.col(c) + 1).alias(c) for c in "ij"], "n", *[
        c for s in "ab" for c in (F.col(s), F.lit(0.0).alias(f"{s}_ss"), F.col(s).alias(f"{s}_lo"), F.col(s).alias(f"{s}_hi"))])


def correlations(terms: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson r for every ordered pair of columns, from terms as :func:`pair_terms` gives them.

    A term may stand for many rows in which the two columns vary independently.  The first pass finds
    each pair's means and the second sums around them, so large values with a small spread keep their
    digits.  r is NULL when n < 2 or either column is constant over the pair's rows.
    """
    n = F.sum("n")
    centre = terms.groupBy("i", "j").agg(
        n.alias("count"), *[(F.sum(F.col("n") * F.col(s)) / n).alias(f"{s}_mean") for s in "ab"],
        *[(F.min(f"{s}_lo") < F.max(f"{s}_hi")).alias(f"{s}_varies") for s in "ab"])
    off = {s: F.col(s) - F.col(f"{s}_mean") for s in "ab"}
    # one row per pair of columns
    sums = terms.join(F.broadcast(centre), ["i", "j"]).groupBy("i", "j", "count", "a_varies", "b_varies").agg(
        *[F.sum(F.col(f"{s}_ss") + F.col("n") * off[s] * off[s]).alias(f"{s}{s}") for s in "ab"],
        F.sum(F.col("n") * off["a"] * off["b"]).alias("ab"))
    r = F.when(F.col("i") == F.col("j"), 1.0).otherwise(F.greatest(F.lit(-1.0), F.least(
        F.lit(1.0), F.try_divide(F.col("ab"), F.sqrt("aa") * F.sqrt("bb")))))
    r = F.when((F.col("count") >= 2) & F.col("a_varies") & F.col("b_varies"), r)
    found = sums.select("i", "j", F.col("count").alias("n"), r.alias("r"))
    both = found.unionByName(found.where("i <> j").select(F.col("j").alias("i"), F.col("i").alias("j"), "n", "r"))
    names = [(i, j, a, b) for i, a in enumerate(columns) for j, b in enumerate(columns)]
    names = terms.sparkSession.createDataFrame(names, "i int, j int, col_a string, col_b string")
    return names.join(both, ["i", "j"], "left").select("col_a", "col_b", F.coalesce("n", F.lit(0)).cast("long").alias("n"), "r")


def correlation_matrix(numbers: DataFrame, columns: list[str]) -> DataFrame:
    """:func:`correlations` of the columns of a table, each pair over the rows where both are present."""
    return correlations(pair_terms(numbers, {c: i for i, c in enumerate(columns)}, F.lit(1)), columns)


#: Values that a part of a column keeps, and parts of a column.
KEPT, PARTS = 500, 256


def summary(wv: DataFrame, group_cols: list[str], kept: int = KEPT) -> DataFrame:
    """At most ``kept`` values of each group of ``(group..., x, w)`` that share its weight evenly.

    The rank of any value among them differs by at most 1 / ``kept`` of the group's weight.  Summaries
    of parts can be put together and summarised again; the errors add up.
    """
    upto = Window.partitionBy(*group_cols).orderBy("x").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = wv.groupBy(*group_cols).agg(F.sum("w").cast("double").alias("_n"))
    steps = wv.withColumn("_end", F.sum("w").over(upto)).join(totals, group_cols)
    passed = [F.floor(end / F.col("_n") * kept + 1e-9) for end in (F.col("_end"), F.col("_end") - F.col("w"))]
    steps = steps.withColumn("_steps", passed[0] - passed[1]).where("_steps > 0")
    return steps.select(*group_cols, "x", (F.col("_steps") * F.col("_n") / kept).alias("w"))


def approx_describe(wv: DataFrame, columns: list[str], probs: tuple[float, ...] = (0.25, 0.5, 0.75)) -> DataFrame:
    """As :func:`describe_numeric`, but quartiles are values of the column whose rank is off by 1% at most.

    Every column is summarised in parts and the parts' summaries once more, so the values are read once
    and what comes together in one task has a fixed size.
    """
    dealt = wv.select("column_name", "x", "w", F.pmod(F.xxhash64("x"), F.lit(PARTS)).alias("_part"))
    merged = summary(dealt, ["column_name", "_part"]).groupBy("column_name", "x").agg(F.sum("w").alias("w"))
    upto = Window.partitionBy("column_name").orderBy("x").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = merged.groupBy("column_name").agg(F.sum("w").alias("_n"))
    ranked = merged.withColumn("_end", F.sum("w").over(upto)).join(totals, "column_name")
    quartiles = ranked.groupBy("column_name").agg(*[
        F.min(F.when(F.col("_end") >= (p - 1e-9) * F.col("_n"), F.col("x"))).alias(q) for q, p in zip(("q25", "q50", "q75"), probs)])
    stats = weighted_moments(wv, ["column_name"]).join(quartiles, "column_name")
    names = wv.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return names.join(stats, "column_name", "left").select(
        "column_name", F.coalesce("count", F.lit(0)).cast("long").alias("count"), "mean", "std", "min", "q25", "q50", "q75", "max")
