"""Exploration jobs over the wide patient table: summaries, distributions, box plots,
correlations and pair plots, each as the table of numbers behind the chart.

Single-column statistics are computed from weighted value counts (each raw value with the
number of wide rows holding it), counted per chain without building the wide table.  Pairwise
statistics come from each patient's chains, multiplied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.functions.parsing import parse_number
from tabflow.operators import profile, relate, wide
from tabflow.plans.audit import WIDE_TABLE_SQL
from tabflow.plans.common import sources, table_folder, write_table
from tabflow.session import materialize

NUMERIC_COLUMNS = ["age", "fibros", "activity", "got", "gpt", "alb", "tbil", "dbil", "che", "ttt",
                   "ztt", "tcho", "tp", "dur"]
PAIR_COLUMNS = ["age", "fibros", "got", "gpt"]
TEXT_COLUMNS = ["sex", "Type"]
WIDE_SOURCES = ("dispat", "rel11", "bio", "rel12", "indis", "rel13", "inf")


def _wide_parts(spark: SparkSession, root: str):
    dispat, rel11, bio, rel12, indis, rel13, inf = sources(spark, root, *WIDE_SOURCES)
    return dispat, wide.chains(rel11, bio, rel12, indis, rel13, inf)


def _weighted(spark: SparkSession, root: str, columns: list[str], values: DataFrame | None = None) -> DataFrame:
    """Weighted values of some columns, taken from ``values`` where all columns are already counted."""
    if values is not None:
        return values.where(F.col("column_name").isin(columns))
    dispat, chain_frames = _wide_parts(spark, root)
    return wide.weighted_values(dispat, chain_frames, columns)


def wide_rows_of(spark: SparkSession, root: str) -> DataFrame:
    """The wide table, not yet stored."""
    return relate.wide_rows(*sources(spark, root, *WIDE_SOURCES))


def wide_patient_table(spark: SparkSession, root: str) -> DataFrame:
    """Every patient left-joined to biopsies, lab panels and treatments, stored for reuse."""
    return write_table(wide_rows_of(spark, root), spark, "wide_patient_table")


def describe_numeric(spark: SparkSession, root: str, values: DataFrame | None = None) -> DataFrame:
    """Count, mean, sample std, min, exact quartiles and max of the fourteen numeric columns."""
    wv = profile.weighted_numbers(_weighted(spark, root, NUMERIC_COLUMNS, values), ["column_name"])
    return profile.describe_numeric(wv, NUMERIC_COLUMNS)


def describe_categorical(spark: SparkSession, root: str, values: DataFrame | None = None) -> DataFrame:
    """Count, distinct count, top value and its frequency for sex and Type."""
    values = _weighted(spark, root, TEXT_COLUMNS, values)
    return profile.describe_categorical(values, TEXT_COLUMNS)


def feature_histograms(spark: SparkSession, root: str, values: DataFrame | None = None) -> DataFrame:
    """Equal-width histograms with the automatic bin rule, empty bins included."""
    wv = profile.weighted_numbers(_weighted(spark, root, NUMERIC_COLUMNS, values), ["column_name"])
    return profile.histogram(wv)


def density_curves(spark: SparkSession, root: str, values: DataFrame | None = None) -> DataFrame:
    """Kernel density of each numeric column, also scaled to overlay its histogram."""
    wv = profile.weighted_numbers(_weighted(spark, root, NUMERIC_COLUMNS, values), ["column_name"])
    curves = profile.kde_curves(wv, ["column_name"])
    widths = profile.histogram_bins(wv).select("column_name", "width")
    return curves.join(widths, "column_name").select(
        "column_name", "point", "x", "density", (F.col("density") * F.col("n") * F.col("width")).alias("count_density"))


def box_stats_by_type(spark: SparkSession, root: str, values: DataFrame | None = None) -> DataFrame:
    """Quartiles, whiskers and outliers of each numeric column per raw diagnosis label."""
    values = _weighted(spark, root, NUMERIC_COLUMNS, values).where(F.col("Type").isNotNull())
    wv = profile.weighted_numbers(values, ["column_name", "Type"])
    return profile.box_stats(wv, ["column_name", "Type"])


def class_density_curves(spark: SparkSession, root: str, values: DataFrame | None = None) -> DataFrame:
    """Per-label densities of age, fibros, got and gpt, scaled by the label's share of numbers."""
    values = _weighted(spark, root, PAIR_COLUMNS, values).where(F.col("Type").isNotNull())
    wv = profile.weighted_numbers(values, ["column_name", "Type"])
    curves = profile.kde_curves(wv, ["column_name", "Type"], pad_bandwidths=3.0)
    totals = wv.groupBy("column_name").agg(F.sum("w").alias("label_total"))
    return curves.join(totals, "column_name").select(
        "column_name", "Type", "point", "x", "density", (F.col("density") * F.col("n") / F.col("label_total")).alias("scaled"))


def correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of every ordered pair of numeric columns, over rows where both exist."""
    dispat, chain_frames = _wide_parts(spark, root)
    return profile.correlations(wide.correlation_terms(dispat, chain_frames, NUMERIC_COLUMNS, parse_number), NUMERIC_COLUMNS)


def pair_counts_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Joint value counts of each ordered pair among age, fibros, got and gpt, per label.

    Counted from per-patient value combinations of each chain, without building the wide rows.
    """
    dispat, chain_frames = _wide_parts(spark, root)
    return wide.pair_value_counts(dispat, chain_frames, PAIR_COLUMNS, parse_number)


def pair_grid_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Joint counts of each ordered pair among age, fibros, got and gpt on the bins of their histograms, per label.

    The form of ``pair_counts_by_type`` for measurements with many distinct values: its size is bounded
    by the bins.  Returns the lower edge of each bin beside its number.
    """
    dispat, chain_frames = _wide_parts(spark, root)
    wv = profile.weighted_numbers(wide.weighted_values(dispat, chain_frames, PAIR_COLUMNS), ["column_name"])
    bins = materialize(profile.histogram_bins(wv), "bins")
    counts = wide.pair_value_counts(dispat, chain_frames, PAIR_COLUMNS, parse_number, bins)
    for side in "xy":
        lower = F.col("lo") + F.col(side) * (F.col("hi") - F.col("lo")) / F.col("bins")
        counts = counts.join(bins.withColumnRenamed("column_name", f"{side}_col"), f"{side}_col") \
            .withColumn(f"{side}_lower", lower).drop("n", "lo", "hi", "bins", "width")
    return counts.select("x_col", "y_col", F.col("x").alias("x_bin"), F.col("y").alias("y_bin"), "x_lower", "y_lower", "Type", "count")


def approx_describe_numeric(spark: SparkSession, root: str) -> DataFrame:
    """Summary statistics with quartiles from summaries, for columns with very many distinct values."""
    return profile.approx_describe(profile.weighted_numbers(_weighted(spark, root, NUMERIC_COLUMNS), ["column_name"]), NUMERIC_COLUMNS)


def explore_patient_profile(spark: SparkSession, root: str) -> DataFrame:
    """Run the whole exploration and store each report; returns (report, rows, path).

    The wide table, the patients' multiplicities and the weighted values are stored once and shared
    by the reports.
    """
    dispat, chain_frames = _wide_parts(spark, root)
    mult = wide.stored_multiplicities(dispat, chain_frames)
    values = wide.weighted_values(dispat, chain_frames, TEXT_COLUMNS + NUMERIC_COLUMNS, mult)
    rows = wide_patient_table(spark, root)
    reports = {
        "describe_numeric": describe_numeric(spark, root, values),
        "describe_categorical": describe_categorical(spark, root, values),
        "null_profile_wide": wide.missing_counts(dispat, chain_frames, relate.WIDE_COLUMNS, mult, values),
        "feature_histograms": feature_histograms(spark, root, values),
        "density_curves": density_curves(spark, root, values),
        "box_stats_by_type": box_stats_by_type(spark, root, values),
        "correlation_matrix": correlation_matrix(spark, root),
        "pair_counts_by_type": pair_counts_by_type(spark, root),
        "class_density_curves": class_density_curves(spark, root, values),
    }
    out = [("wide_patient_table", rows.count(), table_folder(spark, "wide_patient_table"))]
    for name, report in reports.items():
        stored = write_table(report, spark, f"profile_{name}", view=False)
        out.append((name, stored.count(), table_folder(spark, f"profile_{name}")))
    return spark.createDataFrame(out, "report string, rows long, path string")


# Reference SQL (DuckDB dialect) over the source tables registered under their own names.

def _num(expr: str) -> str:
    return (f"CASE WHEN regexp_full_match(trim({expr}), '[+-]?[0-9]+(\\.[0-9]+)?') "
            f"THEN CAST(trim({expr}) AS DOUBLE) END")


def _unpivot(columns: list[str], extra: str = "") -> str:
    return " UNION ALL ".join(f"SELECT '{c}' AS c, {_num(c)} AS x{extra} FROM w" for c in columns)


WIDE_PATIENT_TABLE_SQL = WIDE_TABLE_SQL

DESCRIBE_NUMERIC_SQL = f"""
WITH w AS ({WIDE_TABLE_SQL}), u AS ({_unpivot(NUMERIC_COLUMNS)})
SELECT c AS column_name, count(x) AS count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
       quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75, max(x) AS max
FROM u GROUP BY c
"""

DESCRIBE_CATEGORICAL_SQL = f"""
WITH w AS ({WIDE_TABLE_SQL}),
u AS (SELECT 'sex' AS c, sex AS v FROM w UNION ALL SELECT 'Type', Type FROM w),
f AS (SELECT c, v, count(*) AS n FROM u WHERE v IS NOT NULL GROUP BY c, v),
r AS (SELECT c, v, n, row_number() OVER (PARTITION BY c ORDER BY n DESC, v) AS rn FROM f),
names AS (SELECT 'sex' AS c UNION ALL SELECT 'Type')
SELECT names.c AS column_name, coalesce(sum(f.n), 0) AS count, count(f.v) AS distinct_count,
       (SELECT v FROM r WHERE r.c = names.c AND rn = 1) AS top,
       coalesce((SELECT n FROM r WHERE r.c = names.c AND rn = 1), 0) AS freq
FROM names LEFT JOIN f ON f.c = names.c GROUP BY names.c
"""

_BINS_SQL = f"""
WITH w AS ({WIDE_TABLE_SQL}), u AS (SELECT * FROM ({_unpivot(NUMERIC_COLUMNS)}) WHERE x IS NOT NULL),
s AS (SELECT c, count(*) AS n, min(x) AS mn, max(x) AS mx, quantile_cont(x, 0.25) AS q1,
             quantile_cont(x, 0.75) AS q3 FROM u GROUP BY c),
b AS (SELECT c, n, CASE WHEN mx > mn THEN mn ELSE mn - 0.5 END AS lo, CASE WHEN mx > mn THEN mx ELSE mx + 0.5 END AS hi,
             CASE WHEN mx > mn THEN CAST(ceil((mx - mn) / least(greatest(2 * (q3 - q1) * pow(n, -1.0 / 3),
                  (mx - mn) / sqrt(n) / 2), (mx - mn) / (log2(n) + 1))) AS INTEGER) ELSE 1 END AS bins FROM s),
g AS (SELECT c, n, lo, hi, bins, CAST(unnest(range(bins)) AS INTEGER) AS bin FROM b),
e AS (SELECT c, n, bins, bin, lo + bin * (hi - lo) / bins AS lower,
             CASE WHEN bin = bins - 1 THEN hi ELSE lo + (bin + 1) * (hi - lo) / bins END AS upper,
             (hi - lo) / bins AS width FROM g)
"""

FEATURE_HISTOGRAMS_SQL = _BINS_SQL + """
SELECT e.c AS column_name, e.bin, e.lower, e.upper,
       count(u.x) AS count
FROM e LEFT JOIN u ON u.c = e.c AND u.x >= e.lower AND (u.x < e.upper OR (e.bin = e.bins - 1 AND u.x <= e.upper))
GROUP BY e.c, e.bin, e.lower, e.upper
"""

DENSITY_CURVES_SQL = _BINS_SQL + """,
m AS (SELECT c, count(*) AS n, stddev_samp(x) AS sd, min(x) AS mn, max(x) AS mx FROM u GROUP BY c),
k AS (SELECT c, n, sd * pow(n, -0.2) AS bw, mn, mx FROM m WHERE n >= 2 AND sd > 0),
p AS (SELECT c, n, bw, CAST(unnest(range(200)) AS INTEGER) AS point, mn, mx FROM k),
d AS (SELECT p.c, p.point, p.mn + p.point * (p.mx - p.mn) / 199 AS x, p.n, p.bw FROM p)
SELECT d.c AS column_name, d.point, d.x,
       sum(exp(-0.5 * pow((d.x - u.x) / d.bw, 2))) / (d.n * d.bw * sqrt(2 * pi())) AS density,
       sum(exp(-0.5 * pow((d.x - u.x) / d.bw, 2))) / (d.n * d.bw * sqrt(2 * pi())) * d.n
         * (SELECT any_value(width) FROM e WHERE e.c = d.c) AS count_density
FROM d JOIN u ON u.c = d.c GROUP BY d.c, d.point, d.x, d.n, d.bw
"""

BOX_STATS_BY_TYPE_SQL = f"""
WITH w AS (SELECT * FROM ({WIDE_TABLE_SQL}) WHERE Type IS NOT NULL),
u AS (SELECT * FROM ({_unpivot(NUMERIC_COLUMNS, ', Type')}) WHERE x IS NOT NULL),
q AS (SELECT c, Type, count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
             quantile_cont(x, 0.75) AS q3 FROM u GROUP BY c, Type),
wh AS (SELECT q.c, q.Type, min(u.x) FILTER (WHERE u.x >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
              max(u.x) FILTER (WHERE u.x <= q3 + 1.5 * (q3 - q1)) AS upper_whisker
       FROM q JOIN u ON u.c = q.c AND u.Type = q.Type GROUP BY q.c, q.Type)
SELECT q.c AS column_name, q.Type, q.n, q.q1, q.median, q.q3, wh.lower_whisker, wh.upper_whisker,
       (SELECT count(*) FROM u WHERE u.c = q.c AND u.Type = q.Type
          AND (u.x < wh.lower_whisker OR u.x > wh.upper_whisker)) AS n_outliers
FROM q JOIN wh ON wh.c = q.c AND wh.Type = q.Type
"""

_NUMS = ", ".join(f"{_num(c)} AS {c}" for c in NUMERIC_COLUMNS)

CORRELATION_MATRIX_SQL = f"""
WITH w AS ({WIDE_TABLE_SQL}), n AS (SELECT {_NUMS} FROM w)
""" + " UNION ALL ".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) AS n, "
    f"CASE WHEN count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) >= 2 "
    f"AND var_pop({a}) FILTER (WHERE {b} IS NOT NULL) > 0 AND var_pop({b}) FILTER (WHERE {a} IS NOT NULL) > 0 "
    f"THEN corr({a}, {b}) END AS r FROM n"
    for a in NUMERIC_COLUMNS for b in NUMERIC_COLUMNS)

PAIR_COUNTS_BY_TYPE_SQL = f"""
WITH w AS (SELECT * FROM ({WIDE_TABLE_SQL}) WHERE Type IS NOT NULL),
n AS (SELECT Type, {", ".join(f"{_num(c)} AS {c}" for c in PAIR_COLUMNS)} FROM w)
""" + " UNION ALL ".join(
    f"SELECT '{a}' AS x_col, '{b}' AS y_col, {a} AS x, {b} AS y, Type, count(*) AS count FROM n "
    f"WHERE {a} IS NOT NULL AND {b} IS NOT NULL GROUP BY {a}, {b}, Type"
    for a in PAIR_COLUMNS for b in PAIR_COLUMNS if a != b)

PAIR_GRID_BY_TYPE_SQL = _BINS_SQL + f""",
r AS (SELECT Type, {", ".join(f"{_num(c)} AS {c}" for c in PAIR_COLUMNS)} FROM w WHERE Type IS NOT NULL)
""" + " UNION ALL ".join(
    f"SELECT '{a}' AS x_col, '{b}' AS y_col, ex.bin AS x_bin, ey.bin AS y_bin, ex.lower AS x_lower, ey.lower AS y_lower, Type, "
    f"count(*) AS count FROM r JOIN e ex ON ex.c = '{a}' AND {a} >= ex.lower AND ({a} < ex.upper OR (ex.bin = ex.bins - 1 AND {a} <= ex.upper)) "
    f"JOIN e ey ON ey.c = '{b}' AND {b} >= ey.lower AND ({b} < ey.upper OR (ey.bin = ey.bins - 1 AND {b} <= ey.upper)) GROUP BY ALL"
    for a in PAIR_COLUMNS for b in PAIR_COLUMNS if a != b)

CLASS_DENSITY_CURVES_SQL = f"""
WITH w AS (SELECT * FROM ({WIDE_TABLE_SQL}) WHERE Type IS NOT NULL),
u AS (SELECT * FROM ({_unpivot(PAIR_COLUMNS, ', Type')}) WHERE x IS NOT NULL),
tot AS (SELECT c, count(*) AS big_n FROM u GROUP BY c),
m AS (SELECT c, Type, count(*) AS n, stddev_samp(x) AS sd, min(x) AS mn, max(x) AS mx FROM u GROUP BY c, Type),
k AS (SELECT c, Type, n, sd * pow(n, -0.2) AS bw, mn, mx FROM m WHERE n >= 2 AND sd > 0),
p AS (SELECT c, Type, n, bw, CAST(unnest(range(200)) AS INTEGER) AS point,
             mn - 3 * bw AS lo, mx + 3 * bw AS hi FROM k),
d AS (SELECT c, Type, point, lo + point * (hi - lo) / 199 AS x, n, bw FROM p)
SELECT d.c AS column_name, d.Type, d.point, d.x,
       sum(exp(-0.5 * pow((d.x - u.x) / d.bw, 2))) / (d.n * d.bw * sqrt(2 * pi())) AS density,
       sum(exp(-0.5 * pow((d.x - u.x) / d.bw, 2))) / (d.n * d.bw * sqrt(2 * pi())) * d.n
         / (SELECT big_n FROM tot WHERE tot.c = d.c) AS scaled
FROM d JOIN u ON u.c = d.c AND u.Type = d.Type GROUP BY d.c, d.Type, d.point, d.x, d.n, d.bw
"""
