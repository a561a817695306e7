"""Streams give the batch answer, in any batch sizes and across a stop and restart."""

import datetime
import os
import shutil
import tempfile

import pytest

from sql_check import assert_same_rows, duck
from tabflow.plans import prepare, streams


def _write_slices(root, table, folder, slices):
    """Copy a table into ``slices`` Parquet files, keeping stored order."""
    import duckdb

    con = duckdb.connect()
    n = con.execute(f"SELECT count(*) FROM read_parquet('{root}/{table}.parquet')").fetchone()[0]
    step = -(-n // slices)
    paths = []
    for i in range(slices):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        con.execute(f"COPY (SELECT * FROM read_parquet('{root}/{table}.parquet') LIMIT {step} OFFSET {i * step}) "
                    f"TO '{path}' (FORMAT parquet)")
        paths.append(path)
    return paths


def _run_with_stops(root, table, work, run):
    """Stream a table in five files: two of them, then a stop, the others, and one more run without news."""
    source = os.path.join(work, "source")
    os.makedirs(source)
    parts = _write_slices(root, table, source, 5)
    for p in parts[2:]:
        os.rename(p, os.path.join(work, os.path.basename(p)))
    run(source, 1)
    for p in parts[2:]:
        os.rename(os.path.join(work, os.path.basename(p)), p)
    run(source, 2)
    run(source, 2)


@pytest.mark.parametrize("first", ["indis", "rel12"])
def test_patient_status_with_either_stream_ahead(spark, sf0001, tmp_path, first):
    folders = {}
    for table in ("indis", "rel12"):
        folders[table] = tmp_path / table
        folders[table].mkdir()
        parts = _write_slices(sf0001, table, str(folders[table]), 3)
        if table != first:
            for p in parts[1:]:
                os.rename(p, tmp_path / f"{table}-{os.path.basename(p)}")
    sink, checkpoint = f"{tmp_path}/sink", f"{tmp_path}/checkpoint"
    for files in (2, 1, 1):
        streams.run_patient_status(spark, str(folders["indis"]), str(folders["rel12"]), sink, checkpoint, files)
        for p in tmp_path.glob("*-part-*"):
            table, name = p.name.split("-", 1)
            os.rename(p, folders[table] / name)
    assert_same_rows(streams.patient_status_result(spark, sink), duck(sf0001), streams.STREAM_PATIENT_STATUS_SQL)


def test_feature_stream_restarts(spark, sf0001, tmp_path):
    sink, checkpoint = f"{tmp_path}/sink", f"{tmp_path}/checkpoint"
    _run_with_stops(sf0001, "indis", tmp_path, lambda source, files: streams.run_feature_rows(spark, sf0001, source, sink, checkpoint, files))
    assert_same_rows(spark.read.parquet(sink), duck(sf0001), prepare.FEATURE_TABLE_SQL)


def test_single_file_on_a_store_that_only_spark_opens(spark, sf0001):
    spark._jsc.hadoopConfiguration().set("fs.viewfs.mounttable.tables.link./in", f"file://{sf0001}")
    assert_same_rows(streams.stream_late_panels(spark, "viewfs://tables/in"), duck(sf0001), streams.STREAM_LATE_PANELS_SQL)


def test_compaction_between_stops_and_repeated_batches(spark, sf0001, tmp_path):
    from tabflow.streaming import compaction

    name, source = "lab_null_rates", tmp_path / "source"
    source.mkdir()
    parts = _write_slices(sf0001, "indis", str(source), 5)
    os.rename(parts[-1], tmp_path / "later.parquet")
    sink, checkpoint, counts = f"{tmp_path}/sink", f"{tmp_path}/checkpoint", streams.COMPACTED_JOBS[name]
    streams.run_job(spark, name, str(source), sink, checkpoint, files_per_batch=1, compact_every=2)
    assert compaction.finished(spark, f"{sink}/compacted", "upto") == 3
    # a compaction that was stopped leaves a folder without a success mark
    os.makedirs(f"{sink}/compacted/upto=9")
    os.rename(tmp_path / "later.parquet", parts[-1])
    streams.run_job(spark, name, str(source), sink, checkpoint, files_per_batch=1, compact_every=100)
    for _ in range(2):  # the second time changes nothing
        compaction.compact(spark, sink, counts)
        got = compaction.compacted(spark, sink).select("group_key", "item", "rows", "null_rows")
        assert_same_rows(got, duck(sf0001), f"SELECT CAST(day AS VARCHAR), column_name, rows, null_rows FROM ({streams.STREAM_LAB_NULL_RATES_SQL})")
