"""The whole corpus pipeline on odd and on empty tables."""

import random
from collections import Counter

import corpus_pipeline
from odd_rows import empty_documents, odd_documents
from tabflow.session import new_work_dir


def folder(spark, documents):
    path = new_work_dir(spark, "corpus")
    documents.write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, 1) for i in range(0, 80, 2)] + [(None, 1), (2, None)], "doc_id long, quality int").write.parquet(f"{path}/labels.parquet")
    return path


def test_stages_keep_clean_documents_once(spark):
    rng = random.Random(8)
    # made-up texts without repeated words, each also as a copy
    clean = {i: " ".join(f"v{rng.randrange(10**6)}" for _ in range(60)) for i in range(1000, 1040)}
    rows = [(i + 100 * copy, t, "en", "web", i, "x", None) for i, t in clean.items() for copy in (0, 1)]
    documents = odd_documents(spark)
    documents = documents.unionByName(spark.createDataFrame(rows, documents.schema))
    out = corpus_pipeline.run(spark, folder(spark, documents)).collect()
    texts = Counter(r["text"] for r in out if (r["doc_id"] or 0) >= 1000)
    assert set(texts) <= set(clean.values()) and len(texts) > 10  # the mix may thin a source
    assert all(r["doc_id"] in clean for r in out if (r["doc_id"] or 0) >= 1000)  # copies have larger ids
    assert all(r["text"] and len(r["text"].split()) >= 10 for r in out)


def test_empty_tables(spark):
    assert corpus_pipeline.run(spark, folder(spark, empty_documents(spark))).count() == 0
