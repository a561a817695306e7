"""Audit jobs against their reference SQL on the sf0.01 tables."""

import pytest

from sql_check import assert_same_rows, duck
from tabflow.plans import audit

CASES = [
    (audit.column_catalog, audit.COLUMN_CATALOG_SQL),
    (audit.table_row_counts, audit.TABLE_ROW_COUNTS_SQL),
    (audit.null_audit, audit.NULL_AUDIT_SQL),
    (audit.key_violations, audit.KEY_VIOLATIONS_SQL),
    (audit.enforce_table_keys, audit.ENFORCE_TABLE_KEYS_SQL),
    (audit.orphan_biopsies, audit.ORPHAN_BIOPSIES_SQL),
    (audit.orphan_patients, audit.ORPHAN_PATIENTS_SQL),
    (audit.patient_category_counts, audit.PATIENT_CATEGORY_COUNTS_SQL),
    (audit.lab_code_domain_report, audit.LAB_CODE_DOMAIN_REPORT_SQL),
    (audit.sex_standardization_audit, audit.SEX_STANDARDIZATION_AUDIT_SQL),
    (audit.label_recode_audit, audit.LABEL_RECODE_AUDIT_SQL),
    (audit.null_profile_wide, audit.NULL_PROFILE_WIDE_SQL),
    (audit.sex_by_type_counts, audit.SEX_BY_TYPE_COUNTS_SQL),
    (audit.patient_wide_fanout, audit.PATIENT_WIDE_FANOUT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), duck(sf001), sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_tables(spark, job, sql):
    """The small copy with NULLs, repeated rows and repeated keys."""
    import os
    root = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert_same_rows(job(spark, root), duck(root), sql)


def test_sorted_outputs(spark, sf001):
    rows = audit.patient_category_counts(spark, sf001).collect()
    keys = [(r.column_name, -r["count"]) for r in rows]
    assert keys == sorted(keys)


def test_fanout_sums_to_wide_rows(spark, sf001):
    from tabflow.plans import explore
    total = spark.createDataFrame(audit.patient_wide_fanout(spark, sf001).collect()).groupBy().sum("wide_rows").first()[0]
    assert total == explore.wide_rows_of(spark, sf001).count()
