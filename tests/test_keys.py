"""Enforcing keys on made-up tables with every kind of violation, and its laws on real ones."""

import json

from tabflow.operators import keys
from tabflow.plans import audit
from tabflow.plans.common import table_folder
from tabflow.sources.tables import FOREIGN_KEYS, PRIMARY_KEYS, SOURCE_TABLES


def test_links_lose_dangling_rows_and_repeats(spark):
    links = spark.createDataFrame([(1, 7), (1, 7), (1, 7), (2, 7), (9, 7), (9, 7), (1, 8), (None, 7)], "in_id long, m_id long")
    panels, patients = spark.createDataFrame([(1,), (1,), (2,)], "in_id long"), spark.createDataFrame([(7,)], "m_id long")
    judged = keys.judge_links(links, {"in_id": panels, "m_id": patients})
    assert sorted(map(tuple, judged.where("kept").select("in_id", "m_id").collect())) == [(1, 7), (2, 7)]
    assert tuple(keys.key_counts(judged, "rel12").first()) == ("rel12", 8, 4, 2, 2)
    removed = [(r.reason, *json.loads(r.row).values()) for r in keys.removed_rows(judged, "rel12").collect()]
    missing, repeated = "refers to a missing row", "another row has its key"
    assert sorted(removed, key=repr) == sorted([(repeated, 1, 7)] * 2 + [(missing, 9, 7)] * 2 + [(missing, 1, 8), (missing, None, 7)], key=repr)


def test_latest_version_stays(spark):
    rows = spark.createDataFrame([(1, 5, "a"), (1, 6, "b"), (1, 6, "b"), (2, None, None)], "id long, at long, v string")
    judged = keys.judge_versions(rows, "id", "at")
    assert sorted(map(tuple, judged.where("kept").select("id", "at", "v").collect())) == [(1, 6, "b"), (2, None, None)]
    assert keys.removed_rows(judged, "t").count() == 2


def test_written_copies_have_no_violations_and_stay_as_they_are(spark, sf0001, tmp_path):
    found = audit.enforce_table_keys(spark, sf0001).collect()
    assert all(r.rows_read == r.dangling_rows + r.repeated_rows + r.rows_kept for r in found)
    copies = {name: spark.read.parquet(table_folder(spark, f"{name}_enforced")) for name in SOURCE_TABLES}
    from tabflow.operators.audit import key_violations
    assert {r.violations for r in key_violations(copies, PRIMARY_KEYS, FOREIGN_KEYS).collect()} == {0}
    assert spark.table("key_violating_rows").count() == sum(r.dangling_rows + r.repeated_rows for r in found)
    for name, copy in copies.items():
        copy.write.parquet(f"{tmp_path}/{name}.parquet")
    assert all(r.rows_read == r.rows_kept for r in audit.enforce_table_keys(spark, str(tmp_path)).collect())
