"""Repeated passages against a search for every window in every text."""

import random
from collections import Counter

import numpy as np
import pytest

from odd_rows import empty_documents, odd_documents, prose
from tabflow.llm import repeats


def plain_removal(texts, length):
    """Count every window of all texts; a byte goes if a window over it was seen twice."""
    seen = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for t in texts:
        gone = np.zeros(len(t), bool)
        for i in range(len(t) - length + 1):
            if seen[t[i:i + length]] > 1:
                gone[i:i + length] = True
        out.append((len(t), bytes(np.frombuffer(t, np.uint8)[~gone]), int(np.diff(np.r_[False, gone].astype(int)).clip(0).sum())))
    return out


def repetitive_texts(seed):
    """Made-up prose with shared passages, copies with small changes, and periodic text."""
    rng = random.Random(seed)
    passages = [prose(rng, 60) for _ in range(3)]
    texts = [prose(rng, 30) + rng.choice(passages) + prose(rng, 20) + rng.choice(["", passages[0]]) for _ in range(50)]
    near = list(prose(rng, 300))
    for _ in range(8):
        near[rng.randrange(len(near))] = "é"
        texts.append("".join(near))
    return texts + ["ab" * 300, "a" * 250, "ba" * 150, "x" * 199, "x" * 200, "", None, texts[0], texts[0]]


@pytest.mark.parametrize("settings", [{}, {"together": 2}, {"index_bytes": 2000}, {"gram": 7}])
def test_matches_search_for_every_window(spark, settings):
    texts = repetitive_texts(11)
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = sorted(repeats.remove_repeats(documents, **settings).collect())
    want = plain_removal([(t or "").encode() for t in texts], 200)
    assert [(r["n_bytes"], bytes(r["kept"]), len(r["spans"])) for r in rows] == want
    assert sum(r["n_removed"] for r in rows) > 5000


def test_index_gives_longest_string_found_elsewhere():
    rng = random.Random(7)
    texts = ["".join(rng.choice("ab") for _ in range(rng.randrange(1, 60))).encode() for _ in range(12)] + [b"ab" * 20, b"\xff\x00" * 9, b""]
    index = repeats.RunIndex(texts)
    got = index.statistics()
    strings = Counter(t[i:j] for t in texts for i in range(len(t)) for j in range(i + 1, len(t) + 1))
    for start, text in zip(index.starts, texts):
        for i in range(len(text)):
            assert got[start + i] == max((j - i for j in range(i + 1, len(text) + 1) if strings[text[i:j]] > 1), default=0)


def test_texts_longer_than_a_slice(spark, monkeypatch):
    monkeypatch.setattr(repeats, "_SLICE", 300)
    texts = [t.encode() for t in repetitive_texts(3) if t]
    ends = np.r_[0, np.cumsum([len(t) for t in texts])]
    windows = Counter()
    for text, first, count, part, digest in repeats.fragments(np.frombuffer(b"".join(texts), np.uint8), ends, 200, 32):
        for t, f, n in zip(text, first, count):
            windows.update((t, f + i) for i in range(n))
    assert windows == Counter((t, i) for t, text in enumerate(texts) for i in range(len(text) - 199))


def test_odd_rows(spark):
    documents = odd_documents(spark)
    rows = repeats.remove_repeats(documents, length=20, gram=5).collect()
    want = plain_removal([(r["text"] or "").encode() for r in documents.collect()], 20)
    assert sorted((r["n_bytes"], bytes(r["kept"]), len(r["spans"])) for r in rows) == sorted(want)
    assert repeats.remove_repeats(empty_documents(spark)).count() == 0
