"""The tree of common beginnings against a plain walk in Python; all conversations are made up."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from tabflow.llm import trie

SCHEMA = "conv_id long, turn long, role string, text string, a int, Depth string"


def plain(rows, silent=()):
    turns = defaultdict(list, {c: [] for c in silent})
    for c, t, r, x, *_ in rows:
        if c is not None:
            turns[c].append((t is not None, t or 0, r or "", x or ""))
    turns = {c: [t[2:] for t in sorted(l)] for c, l in turns.items()}
    members, children = defaultdict(list), defaultdict(list)
    for c, l in turns.items():
        for d in range(len(l) + 1):
            members[tuple(l[:d])].append(c)
    for n in members:
        if n:
            children[n[:-1]].append(n)
    leaves, saved, out = {}, {}, []
    for n in sorted(members, key=len, reverse=True):
        words = len(re.findall(r"[^\x20\x09-\x0d]+", n[-1][1])) if n else 0
        saved[n] = (len(members[n]) - 1) * words + sum(saved[k] for k in children[n])
        leaves[n] = sum(leaves[k] for k in children[n]) or 1
        ends = ",".join(str(c) for c in sorted(members[n]) if len(turns[c]) == len(n))
        out.append((min(members[n]), len(n), min(members[n[:-1]]) if n else None, len(members[n]), len(children[n]), leaves[n], saved[n],
                    hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=repr)


def found(spark, rows, silent=None):
    ids = None if silent is None else spark.createDataFrame([(r[0],) for r in rows] + [(c,) for c in silent], "conv_id long")
    nodes, ends = trie.prefix_tree(spark.createDataFrame(rows, SCHEMA), ids)
    return sorted((tuple(r) for r in trie.with_end_digests(nodes, ends).collect()), key=repr)


@pytest.fixture
def rows():
    rng, rows = random.Random(2), []
    for c in range(60):
        shared = random.Random(c % 4)  # four openings, followed by turns of the conversation's own
        length = rng.choice([1, 2, 3, 7, 8, 9, 16, 17, 30])
        turns = [(shared if i < 9 else rng).choice(["yes", "no it is", "", "a  b\tc", None]) for i in range(length)]
        rows += [(c, i, rng.choice(["user"]) if i % 2 else None, t, 1, "x") for i, t in enumerate(turns)]
    rows += [(100 + i, 0, "user", "the same opening", 1, "x") for i in range(50)]
    rng.shuffle(rows)
    return rows


def test_matches_a_walk(spark, rows):
    want = plain(rows)
    assert len(want) > 200 and found(spark, rows) == want


def test_long_conversations_are_cut_into_chunks(spark, rows, monkeypatch):
    monkeypatch.setattr(trie, "CHUNK", 2)
    monkeypatch.setattr(trie, "PIECE", 3)
    rows = rows[:80] + [(c, i, "user", f"turn {i}", 1, "x") for c in (200, 201, 202) for i in range(70 - c % 2)]
    assert found(spark, rows) == plain(rows)


def test_odd_rows(spark, rows):
    odd = rows[:40] + rows[:5] + [(None, 0, "user", "lost", 1, "x"), (7, None, "user", "first", 1, None), (7, None, None, None, 1, "x"), (-3, 5, "user", "x", 1, "x")]
    assert found(spark, odd, silent=[500, 501, 7]) == plain(odd, silent=[500, 501])
    assert found(spark, [], silent=[]) == []
    assert found(spark, [], silent=[4, 9]) == plain([], silent=[4, 9])
