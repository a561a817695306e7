"""Preparation jobs: feature rows, clean patients, model-ready z-scores, imputation means."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.operators import clean, relate
from tabflow.plans.common import output_path, publish_view, sources, write_table
from tabflow.session import materialize
from tabflow.sources.csv_io import export_csv

FEATURE_SOURCES = ("dispat", "rel12", "indis", "rel11", "bio")


def feature_rows_of(spark: SparkSession, root: str) -> DataFrame:
    return relate.feature_rows(*sources(spark, root, *FEATURE_SOURCES))


def feature_table(spark: SparkSession, root: str) -> DataFrame:
    """Labelled feature rows (patient x panel x biopsy), published as a view and exported as CSV."""
    rows = write_table(feature_rows_of(spark, root), spark, "feature_table")
    export_csv(rows, output_path(spark, "exports", "feature_table"))
    return rows


def source_means(spark: SparkSession, root: str) -> DataFrame:
    """Imputation means of the thirteen numeric attributes, from the base tables before any join."""
    dispat, bio, indis = sources(spark, root, "dispat", "bio", "indis")
    return clean.source_means(dispat, bio, indis)


def clean_patient_rows(spark: SparkSession, root: str) -> DataFrame:
    """The clean patient rows, not yet stored."""
    return clean.clean_patients(clean.first_details(*sources(spark, root, *FEATURE_SOURCES)), source_means(spark, root))


def clean_patients(spark: SparkSession, root: str) -> DataFrame:
    """One cleaned, labelled row per patient, written as the clean patient table."""
    return write_table(clean_patient_rows(spark, root), spark, "clean_patients")


def ml_ready_patients(spark: SparkSession, root: str) -> DataFrame:
    """Five lab columns of the clean patient table as z-scores, published as a view."""
    return publish_view(clean.ml_ready_patients(clean_patients(spark, root)), "ml_ready_patients")


def class_share_rows_vs_patients(spark: SparkSession, root: str) -> DataFrame:
    """Each label's share of patients beside its share of joined feature rows."""
    per_label = materialize(feature_rows_of(spark, root).groupBy("target").agg(
        F.count_distinct("m_id").alias("patients"), F.count(F.lit(1)).alias("rows")), "label-counts")
    # a patient has one label, so the labels' patients add up to all patients
    totals_row = relate.scalar_row(per_label.agg(F.sum("patients").alias("all_patients"), F.sum("rows").alias("all_rows")))
    return per_label.select(
        "target", "patients", "rows",
        (F.col("patients") / F.lit(totals_row["all_patients"])).alias("patient_share"),
        (F.col("rows") / F.lit(totals_row["all_rows"])).alias("row_share"),
    )


# Reference SQL (DuckDB dialect) stating what the jobs above return, over the source tables
# registered as views under their own names.  Tests compare the jobs with these.

def _num(expr: str) -> str:
    """SQL for the plain-number parse of a text expression."""
    return (f"CASE WHEN regexp_full_match(trim({expr}), '[+-]?[0-9]+(\\.[0-9]+)?') "
            f"THEN CAST(trim({expr}) AS DOUBLE) END")


FEATURE_TABLE_SQL = """
SELECT d.m_id, c.in_id, a.b_id, d.sex, d.age, b.fibros, b.activity, i.got, i.gpt,
       i.alb AS albumin_level, i.tbil, i.dbil, i.che, i.ttt, i.ztt, i.tcho, i.tp, d.Type AS target
FROM dispat d
JOIN rel12 c ON c.m_id = d.m_id
JOIN indis i ON i.in_id = c.in_id
JOIN rel11 a ON a.m_id = d.m_id
JOIN bio b ON b.b_id = a.b_id
WHERE d.Type IS NOT NULL
"""

SOURCE_MEANS_SQL = "SELECT " + ", ".join(
    [f"(SELECT avg({_num(c)}) FROM indis) AS mean_{c}"
     for c in ["got", "gpt", "alb", "tbil", "dbil", "che", "ttt", "ztt", "tcho", "tp"]]
    + [f"(SELECT avg({_num('age')}) FROM dispat) AS mean_age",
       f"(SELECT avg({_num('fibros')}) FROM bio) AS mean_fibros",
       f"(SELECT avg({_num('activity')}) FROM bio) AS mean_activity"])

CLASS_SHARE_ROWS_VS_PATIENTS_SQL = f"""
WITH f AS ({FEATURE_TABLE_SQL})
SELECT target, count(DISTINCT m_id) AS patients, count(*) AS rows,
       count(DISTINCT m_id) / (SELECT count(DISTINCT m_id) FROM f) AS patient_share,
       count(*) / (SELECT count(*) FROM f) AS row_share
FROM f GROUP BY target
"""
