"""Personal data against plain patterns, and the checks against known numbers (all made up or public examples)."""

import hashlib
import random
import re
import time

from odd_rows import empty_documents, odd_documents
from tabflow.llm import pii, queries

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def passes(kind, span):
    number = re.sub("[^0-9]", "", span)
    if kind == "ip":
        return all(int(p) <= 255 for p in span.split("."))
    if kind == "card":
        doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(number))]
        return 16 <= len(number) <= 19 and sum(d // 10 + d % 10 for d in doubled) % 10 == 0
    return kind == "email" or 8 <= len(number) <= 15


def plain(text):
    return [(kind, *m.span()) for kind, p in PLAIN.items() for m in re.finditer(p, text or "") if passes(kind, m.group())]


def test_certain_kinds_match_plain_patterns():
    rng, seen = random.Random(3), 0
    pieces = ["0123456789", "a@.-+ %", "()é\n_", ["@a.b", "4111 1111 1111 1111", "10.0.0.255", "+49 (30) 1234567", "x@y"]]
    for _ in range(20_000):
        text = "".join(rng.choice(rng.choice(pieces)) for _ in range(rng.randint(0, 40)))
        want = plain(text)
        assert [s[:3] for s in pii.find(text) if s[0] in pii.CERTAIN] == want, text
        seen += len(want)
    assert seen > 5000


def test_checksums():
    assert pii.luhn("4111111111111111") and not pii.luhn("4111111111111112")
    assert pii.mod97("DE89370400440532013000") and not pii.mod97("DE89370400440532013001")


def test_context_decides_uncertain_kinds():
    kinds = lambda text: [s[0] for s in pii.find(text)]
    assert kinds("call me: 030 1234567") == ["local_phone"]
    assert kinds("about 030 1234567 of them") == []
    assert kinds("call about invoice 030 1234567") == []
    assert kinds("SSN 123-45-6789") == ["ssn"]
    assert kinds("to DE89 3704 0044 0532 0130 00 AND more") == ["iban"]
    assert kinds("to DE89 3704 0044 0532 0130 01") == []
    assert kinds("order 4111 1111 1111 1111") == ["card"]  # certain kinds stay in any context
    assert [s[0] for s in pii.find("tel +49 30 1234567, 4111111111111111")] == ["card", "phone"]  # no part is found twice


def test_long_runs_take_one_pass():
    began = time.time()
    for run in ("1", "@", "a", "A", "AB", "a.", "1-"):
        pii.find(run * 300_000)
    assert time.time() - began < 20


def test_every_row_gives_a_row(spark):
    documents = odd_documents(spark).unionByName(spark.createDataFrame(
        [(1000, "é write to a.b@example.org", "x")], "doc_id long, text string, Spans string"), allowMissingColumns=True)
    found = pii.find_personal_data(documents).collect()
    texts = documents.collect()
    assert sorted((r["id"] or -1, len(r["spans"])) for r in found) == sorted((r["doc_id"] or -1, len(pii.find(r["text"] or ""))) for r in texts)
    assert [(s["kind"], s["first"], s["last"]) for s in next(r for r in found if r["id"] == 1000)["spans"]] == [("email", 11, 26)]
    assert pii.find_personal_data(empty_documents(spark)).count() == 0


def test_query_matches_plain_patterns(spark, sf0001):
    texts = {r["doc_id"]: r["text"] for r in queries.read(spark, sf0001, "documents").collect()}
    found = queries.personal_data(spark, sf0001).collect()
    assert len(found) == len(texts)
    for r in found:
        want = plain(texts[r["doc_id"]])
        assert [r[f"n_{k}"] for k in PLAIN] == [sum(w[0] == k for w in want) for k in PLAIN]
        spelled = ",".join(":".join(map(str, w)) for w in want)
        assert r["base_sha256"] == hashlib.sha256(spelled.encode()).hexdigest()
        assert r["spans"].startswith(spelled)
