"""Audit jobs over the raw source tables: schema, counts, NULLs, keys, orphans and categories."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.functions.recode import recode, standardize_category
from tabflow.operators import audit, keys, relate, wide
from tabflow.plans.common import sources, write_table
from tabflow.session import materialize
from tabflow.sources.tables import FOREIGN_KEYS, LAB_CODE_MAX, PRIMARY_KEYS, SCHEMAS, SOURCE_TABLES, read_tables, stored_table

#: Columns checked by the NULL audit, as (table, column).
AUDITED_COLUMNS = [("bio", "fibros"), ("bio", "activity"), ("dispat", "sex"), ("dispat", "age"),
                   ("indis", "got"), ("inf", "dur")]

WIDE_SOURCES = ("dispat", "rel11", "bio", "rel12", "indis", "rel13", "inf")


def column_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Every column of the seven source tables with type, nullability, position and NULL count."""
    stored = {name: stored_table(spark, root, name) for name in SOURCE_TABLES}
    return audit.column_catalog(stored).orderBy("table_name", "ordinal")


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row count of each of the seven source tables."""
    return audit.table_row_counts(read_tables(spark, root, SOURCE_TABLES)).orderBy("table_name")


def null_audit(spark: SparkSession, root: str) -> DataFrame:
    """NULL counts of the audited columns, labelled ``table - column``."""
    tables = read_tables(spark, root, ["bio", "dispat", "indis", "inf"])
    return audit.null_audit(tables, AUDITED_COLUMNS).orderBy("column_check")


def key_violations(spark: SparkSession, root: str) -> DataFrame:
    """Rows breaking each declared primary and foreign key."""
    return audit.key_violations(read_tables(spark, root, SOURCE_TABLES), PRIMARY_KEYS, FOREIGN_KEYS)


def enforce_table_keys(spark: SparkSession, root: str) -> DataFrame:
    """Write copies of the source tables that satisfy every declared key, and the removed rows with the reason.

    Lab panels keep one row of their latest version; link rows must refer to rows that exist, and
    each distinct one stays once.
    """
    tables = read_tables(spark, root, SOURCE_TABLES)
    parts = []
    for name, table in tables.items():
        parents = {column: tables[target] for source, column, target, _ in FOREIGN_KEYS if source == name}
        if parents:
            judged = keys.judge_links(table, parents)
        elif name == "indis":
            judged = keys.judge_versions(table, "in_id", "received_at")
        else:
            judged = table.select("*", F.lit(1).cast("long").alias("n"), F.lit(False).alias("dangling"), F.lit(True).alias("kept"))
        judged = materialize(judged, "judged")
        write_table(judged.where("kept").select(*table.columns), spark, f"{name}_enforced", view=False)
        parts.append((keys.removed_rows(judged, name), keys.key_counts(judged, name)))
    removed, counts = (reduce(DataFrame.unionByName, part) for part in zip(*parts))
    write_table(removed, spark, "key_violating_rows")
    return counts


def orphan_biopsies(spark: SparkSession, root: str) -> DataFrame:
    """Biopsy grade rows that no patient link refers to."""
    bio, rel11 = sources(spark, root, "bio", "rel11")
    return relate.orphan_count(bio, rel11, "b_id").select(F.col("n").cast("long").alias("orphaned_bio_records"))


def orphan_patients(spark: SparkSession, root: str) -> DataFrame:
    """Patients linked to no biopsy, no lab panel and no treatment."""
    dispat, rel11, rel12, rel13 = sources(spark, root, "dispat", "rel11", "rel12", "rel13")
    return relate.orphan_count_all(dispat, [rel11, rel12, rel13], "m_id") \
        .select(F.col("n").cast("long").alias("orphaned_dispat_records"))


def patient_category_counts(spark: SparkSession, root: str) -> DataFrame:
    """Frequency of each raw sex value and raw diagnosis label, largest first."""
    (dispat,) = sources(spark, root, "dispat")
    return audit.value_counts(dispat, ["sex", "Type"]) \
        .orderBy("column_name", F.col("count").desc(), F.col("value").asc_nulls_first())


def lab_code_domain_report(spark: SparkSession, root: str) -> DataFrame:
    """Valid, NULL and invalid value counts of each lab column over raw panel rows."""
    (indis,) = sources(spark, root, "indis")
    return audit.code_domain_report(indis, LAB_CODE_MAX)


def sex_standardization_audit(spark: SparkSession, root: str) -> DataFrame:
    """Each raw sex value with its standardized value and patient count."""
    (dispat,) = sources(spark, root, "dispat")
    return audit.mapping_audit(dispat, "sex", standardize_category("sex"), "sex_standardized", "patients")


def label_recode_audit(spark: SparkSession, root: str) -> DataFrame:
    """Each raw diagnosis label with its recoded target and patient count."""
    (dispat,) = sources(spark, root, "dispat")
    return audit.mapping_audit(dispat, "Type", recode("Type"), "target", "patients")


def _wide_parts(spark: SparkSession, root: str):
    dispat, rel11, bio, rel12, indis, rel13, inf = sources(spark, root, *WIDE_SOURCES)
    return dispat, wide.chains(rel11, bio, rel12, indis, rel13, inf)


def null_profile_wide(spark: SparkSession, root: str) -> DataFrame:
    """Missing values of every column of the wide patient table, counted without building it."""
    dispat, chain_frames = _wide_parts(spark, root)
    return wide.missing_counts(dispat, chain_frames, relate.WIDE_COLUMNS)


def sex_by_type_counts(spark: SparkSession, root: str) -> DataFrame:
    """Wide-table rows per (raw sex, raw label) pair, both non-NULL."""
    dispat, chain_frames = _wide_parts(spark, root)
    return wide.pair_counts(dispat.where(F.col("sex").isNotNull() & F.col("Type").isNotNull()),
                            chain_frames, "sex", "Type")


def patient_wide_fanout(spark: SparkSession, root: str) -> DataFrame:
    """Per patient: rows in each chain (biopsies, lab panels, treatments) and wide-table rows.

    The wide table multiplies each patient's chains, so a few heavy patients can dominate its
    statistics; this table shows by how much, without building the wide table.
    """
    dispat, chain_frames = _wide_parts(spark, root)
    mult = wide.patient_multiplicities(dispat, chain_frames)
    return mult.select(
        "m_id",
        *[F.when(F.col(f"has_{c}"), F.col(f"n_{c}")).otherwise(F.lit(0)).cast("long").alias(f"{c}_rows")
          for c in ("biopsy", "lab", "treatment")],
        F.col("wide_rows").cast("long"))


# Reference SQL (DuckDB dialect) over the source tables registered under their own names.

COLUMN_CATALOG_SQL = """
WITH cols AS (
  SELECT table_name, column_name, CAST(ordinal_position AS INTEGER) AS ordinal,
         CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'VARCHAR' THEN 'string'
                        WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' ELSE lower(data_type) END AS data_type,
         is_nullable = 'YES' AS is_nullable
  FROM information_schema.columns WHERE table_name IN (""" + ", ".join(f"'{t}'" for t in SOURCE_TABLES) + """)
),
nulls AS (""" + " UNION ALL ".join(
    f"SELECT '{t}' AS t, '{f.name}' AS c, count(*) FILTER (WHERE \"{f.name}\" IS NULL) AS n FROM {t}"
    for t in SOURCE_TABLES for f in SCHEMAS[t].fields) + """)
SELECT table_name, column_name, ordinal, data_type, is_nullable, n AS null_count
FROM cols JOIN nulls ON t = table_name AND c = column_name
ORDER BY table_name, ordinal
"""

TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in SOURCE_TABLES
) + " ORDER BY table_name"

NULL_AUDIT_SQL = " UNION ALL ".join(
    f"SELECT '{t} - {c}' AS column_check, count(*) FILTER (WHERE {c} IS NULL) AS null_count FROM {t}"
    for t, c in AUDITED_COLUMNS
) + " ORDER BY column_check"

KEY_VIOLATIONS_SQL = " UNION ALL ".join(
    [f"SELECT 'pk {t}({', '.join(k)})' AS constraint_name, 'pk' AS kind, "
     f"(SELECT count(*) FROM {t} WHERE {' OR '.join(c + ' IS NULL' for c in k)}) + "
     f"(SELECT count(*) FROM {t} WHERE {' AND '.join(c + ' IS NOT NULL' for c in k)}) - "
     f"(SELECT count(*) FROM (SELECT DISTINCT {', '.join(k)} FROM {t} "
     f"WHERE {' AND '.join(c + ' IS NOT NULL' for c in k)})) AS violations"
     for t, k in PRIMARY_KEYS.items()]
    + [f"SELECT 'fk {t}.{c} -> {tt}' AS constraint_name, 'fk' AS kind, "
       f"(SELECT count(*) FROM {t} x WHERE x.{c} IS NOT NULL AND NOT EXISTS "
       f"(SELECT 1 FROM {tt} y WHERE y.{tk} = x.{c})) AS violations"
       for t, c, tt, tk in FOREIGN_KEYS])

def _enforced(table: str) -> str:
    """SQL for one table's counts: rows read, and of the links those with two existing ids, all and distinct."""
    key = PRIMARY_KEYS[table]
    known = " AND ".join([f"{c} IN (SELECT {tk} FROM {tt})" for t, c, tt, tk in FOREIGN_KEYS if t == table] or ["true"])
    return f"""SELECT '{table}' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE NOT ({known})) AS dangling_rows,
      count(*) FILTER (WHERE {known}) - count(DISTINCT ({', '.join(key)}, 0)) FILTER (WHERE {known}) AS repeated_rows,
      count(DISTINCT ({', '.join(key)}, 0)) FILTER (WHERE {known}) AS rows_kept FROM {table}"""


ENFORCE_TABLE_KEYS_SQL = " UNION ALL ".join(_enforced(t) for t in SOURCE_TABLES)

ORPHAN_BIOPSIES_SQL = """
SELECT count(*) AS orphaned_bio_records FROM bio b
WHERE NOT EXISTS (SELECT 1 FROM rel11 r WHERE r.b_id = b.b_id)
"""

ORPHAN_PATIENTS_SQL = """
SELECT count(*) AS orphaned_dispat_records FROM dispat d
WHERE NOT EXISTS (SELECT 1 FROM rel11 r WHERE r.m_id = d.m_id)
  AND NOT EXISTS (SELECT 1 FROM rel12 r WHERE r.m_id = d.m_id)
  AND NOT EXISTS (SELECT 1 FROM rel13 r WHERE r.m_id = d.m_id)
"""

PATIENT_CATEGORY_COUNTS_SQL = """
SELECT column_name, value, count(*) AS count FROM (
  SELECT 'sex' AS column_name, sex AS value FROM dispat
  UNION ALL SELECT 'Type', Type FROM dispat)
GROUP BY column_name, value
ORDER BY column_name, count DESC, value NULLS FIRST
"""

LAB_CODE_DOMAIN_REPORT_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE v_ok) AS valid_rows,
       count(*) FILTER (WHERE {c} IS NULL) AS null_rows,
       count(*) FILTER (WHERE {c} IS NOT NULL AND NOT v_ok) AS invalid_rows,
       count(DISTINCT CASE WHEN {c} IS NOT NULL AND NOT v_ok THEN {c} END) AS distinct_invalid
    FROM (SELECT {c}, coalesce(regexp_full_match(trim({c}), '[0-9]+')
                 AND TRY_CAST(trim({c}) AS INTEGER) BETWEEN 0 AND {m}, false) AS v_ok FROM indis)"""
    for c, m in LAB_CODE_MAX.items())

SEX_STANDARDIZATION_AUDIT_SQL = """
SELECT sex, CASE WHEN lower(sex) IN ('m', 'male') THEN 'M' WHEN lower(sex) IN ('f', 'female') THEN 'F'
                 ELSE coalesce(sex, 'Unknown') END AS sex_standardized, count(*) AS patients
FROM dispat GROUP BY sex
"""

LABEL_RECODE_AUDIT_SQL = """
SELECT Type, CASE Type WHEN 'AH' THEN 'Acute_Hepatitis' WHEN 'CH' THEN 'Chronic_Hepatitis'
                       WHEN 'LC' THEN 'Liver_Cirrhosis' ELSE Type END AS target, count(*) AS patients
FROM dispat GROUP BY Type
"""

WIDE_TABLE_SQL = """
SELECT d.m_id, d.Type, d.sex, d.age, b.fibros, b.activity, i.got, i.gpt, i.alb, i.tbil, i.dbil,
       i.che, i.ttt, i.ztt, i.tcho, i.tp, f.dur
FROM dispat d
LEFT JOIN rel11 a ON a.m_id = d.m_id
LEFT JOIN bio b ON b.b_id = a.b_id
LEFT JOIN rel12 c ON c.m_id = d.m_id
LEFT JOIN indis i ON i.in_id = c.in_id
LEFT JOIN rel13 t ON t.m_id = d.m_id
LEFT JOIN inf f ON f.a_id = t.a_id
"""

NULL_PROFILE_WIDE_SQL = f"WITH w AS ({WIDE_TABLE_SQL}) " + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS missing_count FROM w"
    for c in relate.WIDE_COLUMNS)

SEX_BY_TYPE_COUNTS_SQL = f"""
WITH w AS ({WIDE_TABLE_SQL})
SELECT sex, Type, count(*) AS count FROM w WHERE sex IS NOT NULL AND Type IS NOT NULL GROUP BY sex, Type
"""

PATIENT_WIDE_FANOUT_SQL = """
WITH b AS (SELECT a.m_id, count(*) AS n FROM rel11 a LEFT JOIN bio x ON x.b_id = a.b_id GROUP BY a.m_id),
l AS (SELECT c.m_id, count(*) AS n FROM rel12 c LEFT JOIN indis i ON i.in_id = c.in_id GROUP BY c.m_id),
t AS (SELECT r.m_id, count(*) AS n FROM rel13 r LEFT JOIN inf f ON f.a_id = r.a_id GROUP BY r.m_id)
SELECT d.m_id, coalesce(b.n, 0) AS biopsy_rows, coalesce(l.n, 0) AS lab_rows, coalesce(t.n, 0) AS treatment_rows,
       greatest(coalesce(b.n, 0), 1) * greatest(coalesce(l.n, 0), 1) * greatest(coalesce(t.n, 0), 1) AS wide_rows
FROM dispat d LEFT JOIN b ON b.m_id = d.m_id LEFT JOIN l ON l.m_id = d.m_id LEFT JOIN t ON t.m_id = d.m_id
"""
