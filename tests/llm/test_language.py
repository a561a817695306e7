"""Language labels: held-out accuracy, mixed texts, and Viterbi against a search of all paths."""

from itertools import product

import numpy as np
from pyspark.sql import functions as F

from odd_rows import empty_documents, odd_documents
from tabflow.llm import language, queries


def test_held_out_accuracy(spark, sf001):
    truth = queries.read(spark, sf001, "documents").select("doc_id", "lang")
    found = queries.document_languages(spark, sf001).join(truth, "doc_id").where("held_out and lang is not null and lang_pred <> 'und'")
    right, n = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert n > 150 and right > 0.97


def test_spans_of_mixed_text(spark):
    english, german = "the quick brown fox jumps over the lazy dog and runs away", "der schnelle braune fuchs springt über den faulen hund"
    greek = "η γρήγορη καφέ αλεπού"
    documents = spark.createDataFrame([(1, english, "en"), (2, german, "de"), (3, greek, "el"), (4, None, "en"), (5, "x", None)],
                                      "doc_id long, text string, lang string")
    model = language.train(documents)
    mixed = spark.createDataFrame([(1, f"{english}. {german} {greek} 12", 0)], "doc_id long, text string, lang int")
    row = language.label_spans(mixed, model).first()
    assert [(s["lang"], s["words"]) for s in row["spans"]] == [("en", 12), ("de", 9), ("el", 4)]
    assert row["lang"] == "de" and 0.4 < row["score"] < 0.6


def test_best_paths_match_all_paths():
    rng = np.random.default_rng(2)
    lengths = np.array([3, 0, 5, 1, 5])
    scores = rng.normal(0, 3, (lengths.sum(), 3)).astype(np.float32)
    got = language.best_paths(scores, lengths, switch=2.0)
    at = 0
    for n in lengths:
        own = scores[at:at + n]

        def value(path):
            return sum(own[i][p] for i, p in enumerate(path)) - 2.0 * sum(a != b for a, b in zip(path, path[1:]))

        assert tuple(got[at:at + n]) == max(product(range(3), repeat=int(n)), key=value)
        at += n


def test_long_texts_are_read_in_parts():
    text = "Aä b" * 50 + " end"
    parts = list(language._parts([text, None], size=10))
    assert "".join(p for _, p in parts) == text.lower() and {i for i, _ in parts} == {0}


def test_odd_rows(spark):
    documents = odd_documents(spark)
    model = language.train(documents)
    rows = language.label_spans(documents, model).collect()
    assert len(rows) == documents.count()
    blank = {r["doc_id"] for r in documents.collect() if not any(c.isalpha() for c in r["text"] or "")}
    assert all((r["lang"] == "und") == (r["id"] in blank) and 0 <= r["score"] <= 1 for r in rows)
    nothing = language.train(empty_documents(spark))
    assert {r["lang"] for r in language.label_spans(documents, nothing).collect()} == {"und"}
    assert language.label_spans(empty_documents(spark), model).count() == 0
