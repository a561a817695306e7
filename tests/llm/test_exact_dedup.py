"""Exact duplicates against a plain grouping in Python."""

import hashlib
import os
import re
from collections import Counter, defaultdict

import duckdb

from odd_rows import empty_documents, odd_documents
from tabflow.llm import exact_dedup, queries


def plain(text):
    return hashlib.sha256(re.sub(r"[\x20\x09-\x0d]+", " ", text or "").encode()).hexdigest()


def test_groups_match_plain_grouping(spark):
    documents = odd_documents(spark)
    found = exact_dedup.find_copies(documents, counters=5).collect()
    rows = documents.collect()
    groups = defaultdict(list)
    for r in rows:
        groups[plain(r["text"])].append(r["doc_id"])
    assert len(found) == len(rows)
    for r in found:
        ids = groups[r["digest"]]
        assert r["group_size"] == len(ids)
        assert r["keep_id"] == min((i for i in ids if i is not None), default=None)
    assert Counter(r["digest"] for r in found if r["kept"]) == Counter(groups.keys())


def test_dropping_keeps_one_row_of_each_text_with_all_columns(spark):
    documents = odd_documents(spark)
    kept = exact_dedup.drop_copies(documents)
    assert sorted(kept.columns) == sorted(documents.columns)
    texts = [plain(r["text"]) for r in kept.collect()]
    assert sorted(texts) == sorted({plain(r["text"]) for r in documents.collect()})


def test_empty_table(spark):
    assert exact_dedup.find_copies(empty_documents(spark)).count() == 0


def test_summary_keeps_every_frequent_digest():
    counts = Counter({"a": 50, "b": 30, **{f"x{i}": 1 for i in range(40)}})
    small = exact_dedup.shrink(counts, 5)
    assert {"a", "b"} <= set(small) and len(small) <= 5


def test_query_matches_sql(spark, sf001):
    con = duckdb.connect()
    con.execute(f"create view documents as select * from read_parquet('{os.path.join(sf001, 'documents.parquet')}')")
    want = con.execute(queries.EXACT_COPIES_SQL).fetchall()
    assert sorted(map(tuple, queries.exact_copies(spark, sf001).collect())) == sorted(want)
