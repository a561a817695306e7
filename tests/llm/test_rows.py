"""Rows keep their identity when Spark cuts the files in another way between two reads."""

import random
from collections import Counter

import pytest

from odd_rows import odd_documents, prose
from tabflow.llm import exact_dedup, mixing, quality, repeats, simhash, warc
from tabflow.llm.rows import ROW, numbered, stored
from tabflow.session import new_work_dir


@pytest.fixture
def in_parts(spark):
    """Documents in many small files, and a way to read them with another number of tasks from then on."""
    rng = random.Random(4)
    texts = [prose(rng, 40) for _ in range(300)]
    rows = [(i, texts[i % 250], "en", "web", i) for i in range(600)]
    path = new_work_dir(spark, "documents")
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, _row long").repartition(23).write.parquet(path)
    setting = "spark.sql.leafNodeDefaultParallelism"

    def cut(tasks):
        spark.conf.set(setting, str(tasks))

    cut(4)
    yield spark.read.parquet(path), cut
    spark.conf.unset(setting)


def test_numbers_do_not_depend_on_the_tasks(in_parts):
    documents, cut = in_parts
    before = {(r[ROW], r["doc_id"]) for r in numbered(documents.select("doc_id")).collect()}
    cut(3)
    assert before == {(r[ROW], r["doc_id"]) for r in numbered(documents.select("doc_id")).collect()}
    assert len({r for r, _ in before}) == 600


def test_other_tables_are_stored_once(spark, in_parts):
    documents, _ = in_parts
    assert stored(documents.where("doc_id > 3")).inputFiles() == documents.inputFiles()
    for table in (odd_documents(spark), documents.where("rand() < 0.5"), documents.selectExpr("explode(array(1, 1)) as a")):
        kept = stored(table)
        assert kept.count() > 0 and not set(kept.inputFiles()) & set(documents.inputFiles())


@pytest.mark.parametrize("drop", [
    exact_dedup.drop_copies, simhash.drop_near_copies,
    lambda d: mixing.mix(d.unionByName(d.withColumn("source", d["lang"]))).distinct(),
    lambda d: quality.drop_poor(d, d.selectExpr("doc_id", "1 as quality"))])
def test_dropping_survives_another_cut(in_parts, drop):
    documents, cut = in_parts
    want = sorted(drop(documents).collect())
    late = drop(documents)
    cut(3)
    assert sorted(late.collect()) == want
    assert late.columns == documents.columns and all(r["_row"] == r["doc_id"] for r in want)


def test_one_copy_of_each_text_stays(in_parts):
    documents, cut = in_parts
    kept = exact_dedup.drop_copies(documents)
    cut(3)
    assert sorted(r["doc_id"] for r in kept.collect()) == list(range(250))


def test_repeats_and_archives_survive_another_cut(spark, in_parts):
    documents, cut = in_parts
    passages = repeats.remove_repeats(documents)
    archives = warc.archive_round_trip(documents, id_col="doc_id", url_col="lang", html_col="text", revisit_bytes=10)
    cut(3)
    # the first 250 texts occur at least twice, and nothing else
    assert {r["id"] for r in passages.where("n_bytes > 199 and n_removed = n_bytes").collect()} == {
        r["id"] for r in passages.where("n_bytes > 199").collect()}
    kinds = Counter(r["record_type"] for r in archives.where("last").collect())
    assert kinds == {"response": 250, "revisit": 350}
