"""Quality rules: counts against plain Python, cutoffs against the risk they promise."""

import random
import re
from collections import Counter

from odd_rows import empty_documents, odd_documents, prose
from tabflow.llm import quality


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0d]+", text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    inside = {i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0d]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside))


def test_counts_match_plain_python(spark):
    rng = random.Random(2)
    extra = [prose(rng, 200, vocabulary=6) for _ in range(30)]
    documents = odd_documents(spark)
    for text in [r["text"] for r in documents.collect()] + extra:
        assert quality.measure((text or "").encode())[:5] == plain_counts(text)


def test_binomial_sum():
    assert abs(quality.chance_of_at_most(2, 10, 0.3) - sum(
        c * 0.3 ** k * 0.7 ** (10 - k) for k, c in enumerate([1, 10, 45]))) < 1e-12
    assert quality.chance_of_at_most(5, 5, 0.1) == 1


def labelled_documents(spark, n=4000):
    """Made-up prose in two languages; a tenth is junk with signs, labelled 0."""
    rng = random.Random(4)
    rows, labels = [], []
    for i in range(n):
        junk = i % 10 == 0
        words = prose(rng, 40).split()
        rows.append((i, " ".join(w + "###" for w in words) if junk else " ".join(words), "en" if i % 4 else None))
        labels.append((i, int(not junk)))
    return (spark.createDataFrame(rows, "doc_id long, text string, lang string"),
            spark.createDataFrame(labels, "doc_id long, quality int"))


def test_rejects_junk_and_spares_good_documents(spark):
    documents, labels = labelled_documents(spark)
    rows = [r for r in quality.judge(documents, labels).collect() if not r["base_failed"]]
    good, junk = [r["kept"] for r in rows if r["id"] % 10], [r["kept"] for r in rows if r["id"] % 10 == 0]
    assert good.count(False) <= quality.RISK * len(good)
    assert junk.count(True) == 0


def test_losses_to_the_base_rules(spark):
    long = "one two three four five six seven eight nine ten"
    documents = spark.createDataFrame([(1, long, "en"), (2, "short", "en"), (3, "short", "en"), (4, "short", None), (5, long, "de")],
                                      "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(1, 1), (2, 1), (3, 0), (4, 1), (5, 1)], "doc_id long, quality int")
    assert {tuple(r) for r in quality.base_losses(documents, labels).collect()} == {("en", 2, 1), (None, 1, 1), ("de", 1, 0)}


def test_few_labels_certify_nothing(spark):
    documents, labels = labelled_documents(spark)
    rows = quality.judge(documents, labels.limit(60)).collect()
    assert all(r["kept"] != r["base_failed"] for r in rows)


def test_odd_rows(spark):
    documents = odd_documents(spark)
    labels = spark.createDataFrame([(1, 1), (1, 1), (2, None), (None, 1)], "doc_id long, quality int")
    rows = quality.judge(documents, labels).collect()
    assert len(rows) == documents.count()
    assert quality.drop_poor(documents, labels).count() == sum(r["kept"] for r in rows)
    assert quality.judge(empty_documents(spark), labels.limit(0)).count() == 0
