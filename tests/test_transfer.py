"""CSV copies read back to the same rows; the split's CSV export reconciles with the split."""

import os

import pytest
from pyspark.sql import types as T

from sql_check import duck
from tabflow.plans import transfer
from tabflow.sources.csv_io import export_csv, read_csv
from tabflow.sources.tables import read_table


@pytest.mark.parametrize("root_name", ["sf0.01", "odd"])
def test_round_trip_is_lossless(spark, root_name):
    root = os.path.join(os.environ["TEST_DATA_DIR"], root_name)
    con = duck(root)
    for r in transfer.csv_round_trip_tables(spark, root).collect():
        (n,) = con.execute(f"SELECT count(*) FROM {r.table_name}").fetchone()
        assert (r.rows_read, r.rows_missing, r.rows_extra) == (n, 0, 0), r


def test_export_counts_rows(spark, sf001):
    con = duck(sf001)
    rows = transfer.export_tables_to_csv(spark, sf001).collect()
    assert len(rows) == 8
    for r in rows:
        assert r.rows_written == con.execute(f"SELECT count(*) FROM {r.table_name}").fetchone()[0]


def test_split_csv_reconciles(spark, sf001):
    rows = {r.split: r for r in transfer.read_split_csv(spark, sf001).collect()}
    assert set(rows) == {"train", "test"}
    for r in rows.values():
        assert r.rows_missing == 0 and r.rows_extra == 0 and r.rows_read > 0


@pytest.mark.parametrize("columns", [["m_id", "sex"], ["m_id", "age", "sex", "target"]])
def test_missing_or_reordered_columns_are_rejected(spark, tmp_path, columns):
    schema = T.StructType([T.StructField(c, T.StringType()) for c in ("m_id", "sex", "age", "target")])
    export_csv(spark.createDataFrame([tuple("1" for _ in columns)], columns), str(tmp_path / "part"))
    with pytest.raises(Exception, match="(?i)header"):
        read_csv(spark, str(tmp_path / "part"), schema).collect()


def test_table_without_a_column_is_rejected(spark, tmp_path):
    spark.createDataFrame([(1, "2")], "b_id long, activity string").write.parquet(str(tmp_path / "bio.parquet"))
    with pytest.raises(ValueError, match="fibros"):
        read_table(spark, str(tmp_path), "bio")
