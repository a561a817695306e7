"""Split jobs: stratified train/test split of feature rows, patient-level split, validation
hold-out, and the checks and fitted parameters that training needs from the split."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabflow.functions.arrays import one_hot_col
from tabflow.functions.parsing import all_plain_numbers, plain_number
from tabflow.operators.relate import feature_rows
from tabflow.operators.split import exact_split
from tabflow.plans.common import output_path, source_state, sources, write_table
from tabflow.plans.prepare import FEATURE_SOURCES, FEATURE_TABLE_SQL, clean_patient_rows, feature_rows_of
from tabflow.session import materialize
from tabflow.sources.csv_io import export_csv

#: Model inputs, in model order.
FEATURES = ["sex", "age", "fibros", "activity", "got", "gpt", "albumin_level", "tbil", "dbil",
            "che", "ttt", "ztt", "tcho", "tp"]
LABEL = "target"
KEYS = ["m_id", "in_id", "b_id"]
#: Column of stored rows that tells whether :func:`is_complete` holds.
COMPLETE = "complete"
SPLIT_SEED = 42
TRAIN_FRACTION = 0.8
FIT_FRACTION = 0.85


_STORED_SPLITS: dict[tuple, DataFrame] = {}


def split_rows(spark: SparkSession, root: str, seed: int = SPLIT_SEED) -> DataFrame:
    """Feature rows with ``split``: exactly 80% of each target class in train."""
    return checked_split_rows(spark, root, seed).drop(COMPLETE)


def checked_split_rows(spark: SparkSession, root: str, seed: int = SPLIT_SEED) -> DataFrame:
    """The rows of :func:`split_rows` with ``complete``, so that their texts are checked only once.

    The split of a source folder is computed and stored once per application, and again when the
    folder's files change; every job that needs it (checks, label map, scaler, hold-out, training,
    exports) reads the stored rows.
    """
    key = (spark.sparkContext.applicationId, source_state(spark, root, *FEATURE_SOURCES), seed)
    if key not in _STORED_SPLITS:
        rows = feature_rows_of(spark, root)
        _STORED_SPLITS[key] = exact_split(rows.withColumn(COMPLETE, is_complete()), LABEL, TRAIN_FRACTION, seed,
                                          hash_cols=rows.columns)
    return _STORED_SPLITS[key]


def stratified_split(spark: SparkSession, root: str, seed: int = SPLIT_SEED) -> DataFrame:
    """Split feature rows 80/20 per class; write train and test tables and CSV exports."""
    stored = split_rows(spark, root, seed)
    for side in ("train", "test"):
        part = write_table(stored.where(F.col("split") == side).drop("split"), spark, f"{side}_data")
        export_csv(part, output_path(spark, "exports", f"{side}_data"))
    return stored


def patient_level_split(spark: SparkSession, root: str, seed: int = SPLIT_SEED) -> DataFrame:
    """Split clean patients 80/20 per target class; each patient's rows follow it."""
    patients = clean_patient_rows(spark, root).select("m_id", LABEL)
    return exact_split(patients, LABEL, TRAIN_FRACTION, seed, hash_cols=["m_id"])


def patient_split_rows(spark: SparkSession, root: str, seed: int = SPLIT_SEED) -> DataFrame:
    """Feature rows with the side of their patient in :func:`patient_level_split`, not yet stored."""
    sides = materialize(patient_level_split(spark, root, seed).select("m_id", "split"), "patient-sides")
    dispat, *details = sources(spark, root, *FEATURE_SOURCES)
    # A merge join, because the sides' small files hold too many patients to broadcast through the driver.
    return feature_rows(dispat.join(sides.hint("merge"), "m_id"), *details, also=("split",))


def checked_patient_split(spark: SparkSession, root: str, seed: int = SPLIT_SEED) -> DataFrame:
    """The rows of :func:`patient_level_feature_split` with ``complete``; writes its train and test tables."""
    rows = patient_split_rows(spark, root, seed).withColumn(COMPLETE, is_complete())
    stored = materialize(rows, "patient-feature-split")
    for side in ("train", "test"):
        write_table(stored.where(F.col("split") == side).drop("split", COMPLETE), spark, f"patient_{side}_data")
    return stored


def patient_level_feature_split(spark: SparkSession, root: str, seed: int = SPLIT_SEED) -> DataFrame:
    """Split feature rows by patient, so that none is on both sides; write train and test tables."""
    return checked_patient_split(spark, root, seed).drop(COMPLETE)


def without_nulls(df: DataFrame) -> DataFrame:
    """Rows whose features and label are all present (raw text, not parsed)."""
    return df.na.drop("any", subset=FEATURES + [LABEL])


def is_complete() -> Column:
    """Whether a row's features all parse as numbers and its label is present."""
    present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in FEATURES + [LABEL]])
    return present & all_plain_numbers(FEATURES)


def numeric_complete(df: DataFrame) -> DataFrame:
    """Rows for which :func:`is_complete` holds, as their column ``complete`` says if they have one."""
    return df.where(F.col(COMPLETE) if COMPLETE in df.columns else is_complete()).drop(COMPLETE)


def validation_rows(spark: SparkSession, root: str, seed: int = SPLIT_SEED) -> DataFrame:
    """Complete train rows with ``role``: exactly 85% 'fit', the rest 'validation'."""
    return hold_out(numeric_complete(checked_split_rows(spark, root, seed).where(F.col("split") == "train")).drop("split"), seed)


def hold_out(train: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    """Train rows, read from a stored table, with ``role``: exactly 85% 'fit', the rest 'validation'."""
    return exact_split(train, None, FIT_FRACTION, seed, salt="holdout", out_col="role", sides=("fit", "validation"),
                       materialize=False)


def validation_holdout(spark: SparkSession, root: str) -> DataFrame:
    """Hold out 15% of the complete training rows for validation, repeatably."""
    return validation_rows(spark, root)


def check_training_data(rows: DataFrame) -> DataFrame:
    """One row for complete rows with ``split``: train_rows, test_rows, unseen_test_labels, valid."""
    per_label = rows.groupBy(LABEL).agg(
        F.count_if(F.col("split") == "train").alias("tr"), F.count_if(F.col("split") == "test").alias("te"))
    return per_label.agg(
        F.coalesce(F.sum("tr"), F.lit(0)).cast("long").alias("train_rows"),
        F.coalesce(F.sum("te"), F.lit(0)).cast("long").alias("test_rows"),
        F.count_if((F.col("te") > 0) & (F.col("tr") == 0)).cast("long").alias("unseen_test_labels"),
    ).withColumn("valid", (F.col("train_rows") > 0) & (F.col("test_rows") > 0) & (F.col("unseen_test_labels") == 0))


def validate_training_data(spark: SparkSession, root: str) -> DataFrame:
    """Non-empty train and test sets of complete rows, and no test label missing from train."""
    return check_training_data(numeric_complete(checked_split_rows(spark, root)))


def encode_labels(train: DataFrame) -> DataFrame:
    """Distinct training labels in binary sort order with index 0..k-1 and one-hot vectors.

    The window runs over the distinct labels only (k rows), not over data rows.
    """
    labels = train.select(LABEL).where(F.col(LABEL).isNotNull()).distinct()
    indexed = labels.withColumn("label_index", (F.row_number().over(Window.orderBy(LABEL)) - 1).cast("int"))
    k = F.count(F.lit(1)).over(Window.partitionBy(F.lit(0)))
    return indexed.withColumn("one_hot", one_hot_col("label_index", k)).select(LABEL, "label_index", "one_hot")


def label_encoding(spark: SparkSession, root: str) -> DataFrame:
    """Class index and one-hot vector of each training label, in sorted order."""
    rows = without_nulls(split_rows(spark, root))
    return encode_labels(rows.where(F.col("split") == "train"))


def scaling_params(train: DataFrame) -> DataFrame:
    """Per feature of complete rows: position, rows used, mean and population std (1 when the std is 0)."""
    parsed = train.select(*[plain_number(c).alias(c) for c in FEATURES])
    stats = parsed.agg(F.count(F.lit(1)).alias("n"),
                       *[F.avg(c).alias(f"m{i}") for i, c in enumerate(FEATURES)],
                       *[F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(FEATURES)])
    entries = [F.struct(F.lit(c).alias("feature"), F.lit(i).cast("int").alias("position"),
                        F.col("n").cast("long").alias("n"), F.col(f"m{i}").alias("mean"),
                        F.when(F.col(f"s{i}") == 0, F.lit(1.0)).otherwise(F.col(f"s{i}")).alias("std"))
               for i, c in enumerate(FEATURES)]
    return stats.select(F.inline(F.array(*entries)))


def feature_scaling_params(spark: SparkSession, root: str) -> DataFrame:
    """Mean and population standard deviation of each feature over complete train rows."""
    train = numeric_complete(checked_split_rows(spark, root).where(F.col("split") == "train"))
    return scaling_params(train)


# Reference SQL (DuckDB dialect) over the source tables registered under their own names.

_ALL = KEYS + ["sex", "age", "fibros", "activity", "got", "gpt", "albumin_level", "tbil", "dbil",
               "che", "ttt", "ztt", "tcho", "tp", "target"]


def _hash_sql(cols: list[str], prefix: str) -> str:
    return "md5(concat_ws('|', '" + prefix + "', " + ", ".join(f"CAST({c} AS VARCHAR)" for c in cols) + "))"


def _split_sql(source: str, label: str | None, cols: list[str], hash_cols: list[str], prefix: str,
               num: int, den: int, out: str, first: str, second: str) -> str:
    part = f"PARTITION BY {label}" if label else ""
    order = ", ".join(f"{c} NULLS FIRST" for c in cols)
    return f"""
SELECT {", ".join(cols)},
       CASE WHEN row_number() OVER ({part} ORDER BY {_hash_sql(hash_cols, prefix)}, {order})
                 <= (count(*) OVER ({part})) * {num} // {den}
            THEN '{first}' ELSE '{second}' END AS {out}
FROM ({source})
"""


STRATIFIED_SPLIT_SQL = _split_sql(FEATURE_TABLE_SQL, "target", _ALL, _ALL, "42", 4, 5, "split", "train", "test")

_PATIENTS = f"""SELECT DISTINCT m_id, CASE target WHEN 'AH' THEN 'Acute_Hepatitis' WHEN 'CH' THEN 'Chronic_Hepatitis'
  WHEN 'LC' THEN 'Liver_Cirrhosis' ELSE target END AS target FROM ({FEATURE_TABLE_SQL})"""

PATIENT_LEVEL_FEATURE_SPLIT_SQL = f"""
WITH s AS ({_split_sql(_PATIENTS, "target", ["m_id", "target"], ["m_id"], "42", 4, 5, "split", "train", "test")})
SELECT f.*, s.split FROM ({FEATURE_TABLE_SQL}) f JOIN s ON s.m_id = f.m_id
"""

_NUM_OK = " AND ".join(
    f"regexp_full_match(trim({c}), '[+-]?[0-9]+(\\.[0-9]+)?')" for c in FEATURES) + " AND target IS NOT NULL"
_NOT_NULL = " AND ".join(f"{c} IS NOT NULL" for c in FEATURES + ["target"])

VALIDATION_HOLDOUT_SQL = _split_sql(
    f"SELECT * FROM ({STRATIFIED_SPLIT_SQL}) WHERE split = 'train' AND {_NUM_OK}",
    None, _ALL, _ALL, "holdout|42", 17, 20, "role", "fit", "validation")

VALIDATE_TRAINING_DATA_SQL = f"""
WITH s AS (SELECT * FROM ({STRATIFIED_SPLIT_SQL}) WHERE {_NUM_OK}),
tr AS (SELECT DISTINCT target FROM s WHERE split = 'train'),
te AS (SELECT DISTINCT target FROM s WHERE split = 'test')
SELECT count(*) FILTER (WHERE split = 'train') AS train_rows,
       count(*) FILTER (WHERE split = 'test') AS test_rows,
       (SELECT count(*) FROM te WHERE target NOT IN (SELECT target FROM tr)) AS unseen_test_labels,
       count(*) FILTER (WHERE split = 'train') > 0 AND count(*) FILTER (WHERE split = 'test') > 0
         AND (SELECT count(*) FROM te WHERE target NOT IN (SELECT target FROM tr)) = 0 AS valid
FROM s
"""

LABEL_ENCODING_SQL = f"""
WITH l AS (SELECT DISTINCT target FROM ({STRATIFIED_SPLIT_SQL}) WHERE split = 'train' AND {_NOT_NULL}),
i AS (SELECT target, CAST(row_number() OVER (ORDER BY target) - 1 AS INTEGER) AS label_index,
             count(*) OVER () AS k FROM l)
SELECT target, label_index,
       list_transform(range(k), lambda j: CASE WHEN j = label_index THEN 1.0 ELSE 0.0 END)::DOUBLE[] AS one_hot
FROM i
"""

FEATURE_SCALING_PARAMS_SQL = f"""
WITH t AS (SELECT * FROM ({STRATIFIED_SPLIT_SQL}) WHERE split = 'train' AND {_NUM_OK})
""" + " UNION ALL ".join(
    f"SELECT '{c}' AS feature, {i} AS position, count(*) AS n, avg(CAST(trim({c}) AS DOUBLE)) AS mean, "
    f"CASE WHEN stddev_pop(CAST(trim({c}) AS DOUBLE)) = 0 THEN 1.0 "
    f"ELSE stddev_pop(CAST(trim({c}) AS DOUBLE)) END AS std FROM t"
    for i, c in enumerate(FEATURES))
