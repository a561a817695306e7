"""Counts over the wide patient table without building its fan-out.

The wide table joins each patient to three independent chains (biopsy links + grades, lab links
+ panels, treatment links + records), so a patient with ``a``, ``b`` and ``c`` chain rows owns
``max(a,1) * max(b,1) * max(c,1)`` wide rows.  Counting per chain and per patient, then
multiplying, gives exact wide-table counts while every shuffle stays linear in the source
tables, even for a patient who owns a large share of all links.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabflow.operators import profile
from tabflow.session import materialize

CHAIN_COLUMNS = {
    "biopsy": ["fibros", "activity"],
    "lab": ["got", "gpt", "alb", "tbil", "dbil", "che", "ttt", "ztt", "tcho", "tp"],
    "treatment": ["dur"],
}
PATIENT_COLUMNS = ["m_id", "Type", "sex", "age"]


def chains(rel11: DataFrame, bio: DataFrame, rel12: DataFrame, indis: DataFrame,
           rel13: DataFrame, inf: DataFrame) -> dict[str, DataFrame]:
    """Each chain as ``(m_id, <its columns>)``: a bridge left-joined to its detail table."""
    return {
        "biopsy": rel11.select("m_id", "b_id").join(bio.select("b_id", *CHAIN_COLUMNS["biopsy"]), "b_id", "left"),
        "lab": rel12.select("m_id", "in_id").join(indis.select("in_id", *CHAIN_COLUMNS["lab"]), "in_id", "left"),
        "treatment": rel13.select("m_id", "a_id").join(inf.select("a_id", *CHAIN_COLUMNS["treatment"]), "a_id", "left"),
    }


def patient_multiplicities(dispat: DataFrame, chain_frames: dict[str, DataFrame]) -> DataFrame:
    """Patient rows with each chain's row count (``n_<chain>``, at least 1), whether the patient
    has rows in it (``has_<chain>``), and ``wide_rows``."""
    out = dispat.select(*PATIENT_COLUMNS)
    for name, frame in chain_frames.items():
        counts = frame.groupBy("m_id").agg(F.count(F.lit(1)).alias(f"n_{name}"))
        out = out.join(counts, "m_id", "left")
    for name in chain_frames:
        out = out.withColumn(f"has_{name}", F.col(f"n_{name}").isNotNull()) \
            .withColumn(f"n_{name}", F.coalesce(F.col(f"n_{name}"), F.lit(1)).cast("long"))
    product = reduce(lambda a, b: a * b, [F.col(f"n_{n}") for n in chain_frames])
    return out.withColumn("wide_rows", product)


def stored_multiplicities(dispat: DataFrame, chain_frames: dict[str, DataFrame]) -> DataFrame:
    """:func:`patient_multiplicities`, stored once: several branches of a statistic read it."""
    return materialize(patient_multiplicities(dispat, chain_frames), "patient-multiplicities")


def _others(chain: str, names) -> list:
    return [F.col(f"n_{n}") for n in names if n != chain]


def weighted_values(dispat: DataFrame, chain_frames: dict[str, DataFrame], columns: list[str],
                    mult: DataFrame | None = None) -> DataFrame:
    """``(column_name, Type, value, weight)``: how many wide rows hold each raw text value.

    Includes NULL values (also those a patient without chain rows gets), so the weights of one
    column and Type sum to the wide rows of that Type.  The result (one row per distinct value)
    is stored, since every statistic reads it several times.  ``mult`` passes stored multiplicities in.
    """
    mult = mult if mult is not None else stored_multiplicities(dispat, chain_frames)
    names = list(chain_frames)
    parts = []
    for c in [c for c in columns if c in PATIENT_COLUMNS]:
        parts.append(mult.select(F.lit(c).alias("column_name"), "Type", F.col(c).cast("string").alias("value"),
                                 F.col("wide_rows").alias("weight")))
    for chain, cols in CHAIN_COLUMNS.items():
        wanted = [c for c in cols if c in columns]
        if not wanted:
            continue
        other = reduce(lambda a, b: a * b, _others(chain, names))
        # Each chain row weighs as many wide rows as the patient's other chains multiply to;
        # the explode feeds a partial aggregate straight to (column, Type, value).
        weighted_rows = chain_frames[chain].join(mult.select("m_id", "Type", other.alias("w")), "m_id")
        linked = weighted_rows.select("Type", "w", F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in wanted])).alias("e")) \
            .groupBy(F.col("e.column_name").alias("column_name"), "Type", F.col("e.value").alias("value")) \
            .agg(F.sum("w").alias("weight"))
        # Patients without rows in this chain hold NULL in its columns on all their wide rows.
        missing = mult.where(~F.col(f"has_{chain}")).select(
            F.explode(F.array(*[F.lit(c) for c in wanted])).alias("column_name"), "Type",
            F.lit(None).cast("string").alias("value"), F.col("wide_rows").alias("weight"))
        parts.extend([linked, missing])
    union = reduce(lambda a, b: a.unionByName(b), parts)
    weighted = union.groupBy("column_name", "Type", "value").agg(F.sum("weight").cast("long").alias("weight"))
    return materialize(weighted, "weighted-values")


def missing_counts(dispat: DataFrame, chain_frames: dict[str, DataFrame], columns: list[str],
                   mult: DataFrame | None = None, values: DataFrame | None = None) -> DataFrame:
    """``(column_name, missing_count)``: wide rows where each column is NULL.

    ``mult`` and ``values`` pass in stored multiplicities and weighted values of these columns.
    """
    mult = mult if mult is not None else stored_multiplicities(dispat, chain_frames)
    w = values if values is not None else weighted_values(dispat, chain_frames, [c for c in columns if c != "m_id"], mult)
    nulls = w.groupBy("column_name").agg(
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("weight"))), F.lit(0)).cast("long").alias("missing_count"))
    if "m_id" in columns:
        nulls = nulls.unionByName(mult.agg(
            F.coalesce(F.sum(F.when(F.col("m_id").isNull(), F.col("wide_rows"))), F.lit(0)).cast("long")
            .alias("missing_count")).select(F.lit("m_id").alias("column_name"), "missing_count"))
    return nulls


def pair_counts(dispat: DataFrame, chain_frames: dict[str, DataFrame], a: str, b: str) -> DataFrame:
    """``(a, b, count)``: wide rows per pair of raw values of two patient columns."""
    mult = patient_multiplicities(dispat, chain_frames)
    return mult.groupBy(a, b).agg(F.sum("wide_rows").cast("long").alias("count"))


def _chain_of(column: str) -> str | None:
    for chain, cols in CHAIN_COLUMNS.items():
        if column in cols:
            return chain
    return None


def pair_value_counts(dispat: DataFrame, chain_frames: dict[str, DataFrame], columns: list[str],
                      parse, bins: DataFrame | None = None) -> DataFrame:
    """Wide rows per ``(x_col, y_col, x, y, Type)`` for ordered pairs of distinct columns, both numbers.

    Each chain is reduced to per-patient counts of its value combinations; a pair within one
    chain reads its joint counts, a pair across chains multiplies the two per-patient tables, and
    the remaining chains contribute their row counts.  No wide row is built, and a heavy patient
    contributes a few distinct value combinations instead of the product of its rows.
    ``parse`` turns a raw text column into a number (NULL when it is not one).  Patients are
    unique by ``m_id``, the patient table's key.

    With ``bins`` (``column_name, lo, hi, bins`` as ``profile.histogram_bins`` gives them), ``x`` and
    ``y`` are numbers of bins.  Values are binned first, so that columns with very many distinct values
    give each patient, and the result, a bounded number of combinations.
    """
    if bins is not None:
        edges = {r["column_name"]: r for r in bins.where(F.col("column_name").isin(columns)).collect()}  # one row per column
        number = parse

        def parse(c: str) -> Column:
            return profile.bin_of(number(c), *[F.lit(edges[c][e]) for e in ("lo", "hi", "bins")]) if c in edges else F.lit(None).cast("int")

    mult = stored_multiplicities(dispat, chain_frames)
    names = list(chain_frames)
    by_chain: dict[str | None, list[str]] = {}
    for c in columns:
        by_chain.setdefault(_chain_of(c), []).append(c)
    combos = {}
    for chain, cols in by_chain.items():
        if chain is None:
            combos[None] = mult.select("m_id", *[parse(c).alias(c) for c in cols]) \
                .withColumn("k", F.lit(1).cast("long"))
        else:
            parsed = chain_frames[chain].select("m_id", *[parse(c).alias(c) for c in cols])
            combos[chain] = parsed.groupBy("m_id", *cols).agg(F.count(F.lit(1)).alias("k"))
    out = []
    for a in columns:
        for b in columns:
            if a == b:
                continue
            ca, cb = _chain_of(a), _chain_of(b)
            left = combos[ca].where(F.col(a).isNotNull() & (F.col(b).isNotNull() if b in combos[ca].columns
                                                            else F.lit(True)))
            if ca == cb:
                joint = left.select("m_id", F.col(a).alias("x"), F.col(b).alias("y"), F.col("k").alias("k"))
            else:
                right = combos[cb].where(F.col(b).isNotNull())
                joint = left.groupBy("m_id", a).agg(F.sum("k").alias("ka")).join(
                    right.groupBy("m_id", b).agg(F.sum("k").alias("kb")), "m_id") \
                    .select("m_id", F.col(a).alias("x"), F.col(b).alias("y"), (F.col("ka") * F.col("kb")).alias("k"))
            used = {c for c in (ca, cb) if c is not None}
            rest = [F.col(f"n_{n}") for n in names if n not in used]
            weight = reduce(lambda u, v: u * v, rest, F.lit(1).cast("long"))
            per_patient = joint.join(mult.where(F.col("Type").isNotNull()).select("m_id", "Type", weight.alias("w")),
                                     "m_id")
            out.append(per_patient.groupBy("x", "y", "Type").agg(F.sum(F.col("k") * F.col("w")).cast("long").alias("count"))
                       .select(F.lit(a).alias("x_col"), F.lit(b).alias("y_col"), "x", "y", "Type", "count"))
    return reduce(lambda u, v: u.unionByName(v), out)


def correlation_terms(dispat: DataFrame, chain_frames: dict[str, DataFrame], columns: list[str], parse) -> DataFrame:
    """Terms for ``profile.correlations`` over the wide rows, without building them.

    Columns of one chain vary together, so each of its rows is a term, as often as the patient's other
    chains multiply to.  Columns of different chains are independent within a patient: there a patient is
    one term, made of each column's count, mean, sum of squares and extremes.
    """
    mult = stored_multiplicities(dispat, chain_frames)
    number = {c: i for i, c in enumerate(columns)}
    chain_of = {c: _chain_of(c) for c in columns}
    per_patient = mult.select("m_id", "wide_rows", *[f"n_{n}" for n in chain_frames], *[parse(c).alias(c) for c in columns if chain_of[c] is None])
    moments, terms = {}, []
    for c in columns:
        if chain_of[c] is None:
            moments[c] = [F.col(c).isNotNull().cast("long"), F.col(c), F.lit(0.0), F.col(c), F.col(c)]
    for chain, frame in chain_frames.items():
        own = [c for c in columns if chain_of[c] == chain]
        if not own:
            continue
        numbers = materialize(frame.select("m_id", *[parse(c).alias(c) for c in own]), "numbers")
        if len(own) > 1:
            others = (F.col("wide_rows") / F.col(f"n_{chain}")).alias("_weight")
            weighted = numbers.join(mult.select("m_id", others), "m_id")
            terms.append(profile.pair_terms(weighted, {c: number[c] for c in own}, F.col("_weight")).where("i < j"))
        per_patient = per_patient.join(numbers.groupBy("m_id").agg(*[F.array(
            F.count(c).cast("double"), F.avg(c), F.var_pop(c) * F.count(c), F.min(c), F.max(c)).alias(c) for c in own]), "m_id", "left")
        moments |= {c: [F.col(c)[i] for i in range(5)] for c in own}
    # One entry per column: its chain (patient columns have none), the rows of that chain, and the moments.
    chains_in_order = list(chain_frames)
    entries = F.array(*[F.struct(
        F.lit(chains_in_order.index(chain_of[c]) if chain_of[c] else -1 - number[c]).alias("chain"),
        (F.col(f"n_{chain_of[c]}") if chain_of[c] else F.lit(1).cast("long")).alias("rows"),
        *[m.cast("double").alias(name) for m, name in zip(moments[c], ("n", "mean", "ss", "lo", "hi"))]) for c in columns])
    stored = materialize(per_patient.select("wide_rows", entries.alias("entries")), "patient-moments")
    pairs = profile.column_pairs(stored, "entries")
    same = F.col("i") == F.col("j")
    pairs = pairs.where((same | (F.col("a.chain") != F.col("b.chain"))) & (F.col("a.n") > 0) & (F.col("b.n") > 0))
    # Wide rows for one row of the chains of both columns.
    rest = F.when(same, F.col("wide_rows") / F.col("a.rows")).otherwise(F.col("wide_rows") / F.col("a.rows") / F.col("b.rows"))
    times = {"a": F.when(same, rest).otherwise(rest * F.col("b.n")), "b": F.when(same, rest).otherwise(rest * F.col("a.n"))}
    across = pairs.select("i", "j", F.round(F.col("a.n") * times["a"]).cast("long").alias("n"), *[
        c for s in "ab" for c in (F.col(s)["mean"].alias(s), (F.col(s)["ss"] * times[s]).alias(f"{s}_ss"),
                                  F.col(s)["lo"].alias(f"{s}_lo"), F.col(s)["hi"].alias(f"{s}_hi"))])
    return reduce(lambda a, b: a.unionByName(b), terms, across)
