"""Joins between patients and their linked details.

Patients reach their lab panels, biopsy grades and treatments through bridge tables.  Links are
heavily skewed (one patient may own a large share of all lab links), and AQE cannot split such a
patient here, because the other side of the join is already partitioned by an earlier join.  So
the links of each patient who has very many are spread over a fixed number of salts, and only such
a patient's own rows are repeated once per salt.  Spark estimates a table's size from compressed
files, which can be far too low, so these joins ask for a merge join and never broadcast the
patient's side through the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


#: Parts over which the rows of one heavy key are spread.
SALTS = 16
#: Rows from which a key is heavy.  A table has few such keys, so they are broadcast.
HEAVY_ROWS = 100_000


def salted_join(big: DataFrame, small: DataFrame, key: str, spread_by: str, salts: int = SALTS, how: str = "inner",
                counted: DataFrame | None = None, heavy_rows: int | None = None) -> DataFrame:
    """Inner or left join on ``key`` in which a heavy key's rows of ``big`` are dealt to ``salts`` tasks by ``spread_by``.

    ``counted`` gives the key values of ``big`` from a cheaper source, to find the heavy ones.
    """
    sizes = (big if counted is None else counted).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    heavy = F.broadcast(sizes.where(F.col("_n") >= (heavy_rows or HEAVY_ROWS)))
    parts = F.when(F.col("_n").isNull(), 1).otherwise(salts)
    dealt = big.join(heavy, key, "left").withColumn("_salt", F.pmod(F.xxhash64(spread_by), parts).cast("int")).drop("_n")
    repeated = small.join(heavy, key, "left").withColumn("_salt", F.explode(F.sequence(F.lit(0), parts - 1))).drop("_n")
    return dealt.join(repeated.hint("merge"), [key, "_salt"], how).drop("_salt")


def salted_left_join(left: DataFrame, right: DataFrame, key: str, spread_by: str, right_keys: DataFrame,
                     salts: int = SALTS) -> DataFrame:
    """``left LEFT JOIN right USING (key)`` as :func:`salted_join` plus the unmatched left rows.

    ``right_keys`` gives the key values of ``right`` from a cheaper source (for a bridge left-joined
    to its details, the bridge alone).
    """
    values = [c for c in right.columns if c != key]
    matched = salted_join(right, left, key, spread_by, salts, counted=right_keys).select(*left.columns, *values)
    unmatched = left.join(right_keys.select(key).where(F.col(key).isNotNull()), key, "left_anti")
    return matched.unionByName(unmatched, allowMissingColumns=True)


def feature_rows(dispat: DataFrame, rel12: DataFrame, indis: DataFrame, rel11: DataFrame,
                 bio: DataFrame, label: str = "Type", salts: int = SALTS, also: tuple[str, ...] = ()) -> DataFrame:
    """Inner join patient - lab links - lab panels - biopsy links - biopsy grades.

    One row per combination of matching rows (repeats and panel versions multiply); patients with
    a NULL label are left out.  The thin link table meets the patient side first, so the skewed
    patient key is joined on narrow rows; the wide panel rows are then joined on the panel key.
    ``also`` names further columns of ``dispat`` to keep.
    """
    patients = dispat.where(F.col(label).isNotNull()).select("m_id", "sex", "age", label, *also)
    biopsies = rel11.select("b_id", "m_id").join(bio.select("b_id", "fibros", "activity"), "b_id")
    patient_side = patients.join(biopsies.hint("merge"), "m_id")
    linked = salted_join(rel12.select("in_id", "m_id"), patient_side, "m_id", "in_id", salts)
    panel_cols = ["in_id", "got", "gpt", "alb", "tbil", "dbil", "che", "ttt", "ztt", "tcho", "tp"]
    rows = linked.join(indis.select(*panel_cols), "in_id")
    out = [
        "m_id", "in_id", "b_id", "sex", "age", "fibros", "activity", "got", "gpt",
        F.col("alb").alias("albumin_level"), "tbil", "dbil", "che", "ttt", "ztt", "tcho", "tp",
        F.col(label).alias("target"), *also,
    ]
    return rows.select(*out)


WIDE_COLUMNS = ["m_id", "Type", "sex", "age", "fibros", "activity", "got", "gpt", "alb", "tbil",
                "dbil", "che", "ttt", "ztt", "tcho", "tp", "dur"]


def wide_rows(dispat: DataFrame, rel11: DataFrame, bio: DataFrame, rel12: DataFrame,
              indis: DataFrame, rel13: DataFrame, inf: DataFrame, salts: int = SALTS) -> DataFrame:
    """Every patient left-joined to biopsy grades, lab panels and treatments, all values raw.

    Each chain (bridge left-joined to its detail) is built on its own and then attached to the
    patient rows on ``m_id``; chained left joins with these keys give the same rows.  The lab
    chain, which carries the skew, is attached with :func:`salted_left_join`.
    """
    biopsy_chain = rel11.select("m_id", "b_id").join(bio.select("b_id", "fibros", "activity"), "b_id", "left") \
        .drop("b_id")
    lab_chain = rel12.select("m_id", "in_id").join(
        indis.select("in_id", "got", "gpt", "alb", "tbil", "dbil", "che", "ttt", "ztt", "tcho", "tp"),
        "in_id", "left")
    treatment_chain = rel13.select("m_id", "a_id").join(inf.select("a_id", "dur"), "a_id", "left") \
        .drop("a_id")
    patients = dispat.select("m_id", "Type", "sex", "age")
    per_patient = patients.join(biopsy_chain, "m_id", "left").join(treatment_chain, "m_id", "left")
    wide = salted_left_join(per_patient, lab_chain, "m_id", "in_id", rel12, salts)
    return wide.select(*WIDE_COLUMNS)


def orphan_count(df: DataFrame, other: DataFrame, on: str) -> DataFrame:
    """One-row count of ``df`` rows whose key matches no row of ``other``."""
    return df.join(other.select(on).where(F.col(on).isNotNull()), on, "left_anti").agg(F.count(F.lit(1)).alias("n"))


def orphan_count_all(df: DataFrame, others: list[DataFrame], on: str) -> DataFrame:
    """One-row count of ``df`` rows whose key matches no row of any of ``others``."""
    remaining = reduce(lambda acc, o: acc.join(o.select(on).where(F.col(on).isNotNull()), on, "left_anti"),
                       others, df)
    return remaining.agg(F.count(F.lit(1)).alias("n"))


def scalar_row(stats: DataFrame) -> dict:
    """The single row of a global aggregate as a dict; fails unless there is exactly one row."""
    rows = stats.limit(2).collect()
    if len(rows) != 1:
        raise ValueError(f"expected one statistics row, got {len(rows)}")
    return rows[0].asDict()

