"""Near duplicates against a comparison of all pairs."""

import random
import re
from itertools import combinations

import xxhash

from odd_rows import empty_documents, odd_documents, prose
from tabflow.llm import simhash
from tabflow.llm.rows import word_blocks


def plain_fingerprint(text, n):
    words = re.findall(r"[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + n]) for i in range(len(words) - n + 1)] if len(words) >= n else [" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, radius):
    """Smallest number reachable over pairs within the radius."""
    group = list(range(len(prints)))
    for a, b in combinations(range(len(prints)), 2):
        if (prints[a] ^ prints[b]).bit_count() <= radius:
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    return group


def test_groups_match_all_pairs(spark):
    rng = random.Random(5)
    texts = []
    for _ in range(40):
        words = prose(rng, 400).split()
        texts.append(" ".join(words))
        for _ in range(3):
            words[rng.randrange(len(words))] = "CHANGED"
            texts.append(" ".join(words))
    texts += [None, "", "a b", "A  b", "one"]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    got = {r["id"]: r for r in simhash.near_groups(documents.sort("doc_id")).collect()}
    prints = [plain_fingerprint(t, 3) for t in texts]
    assert [int(got[i]["fingerprint"], 16) for i in range(len(texts))] == prints
    groups = plain_groups(prints, 2)
    assert len(set(groups)) < len(texts) - 20
    assert [got[i]["component_id"] for i in range(len(texts))] == groups


def test_every_choice_of_bits_is_outside_some_mask():
    for radius in (1, 2, 3):
        masks = simhash.covering_masks(radius)
        assert all(any(not any(m >> b & 1 for b in bits) for m in masks) for bits in combinations(range(64), radius))


def test_large_groups_lose_no_link(spark):
    """Fingerprints so close that most share a key, compared with groups of at most 5 and of any size."""
    rng = random.Random(3)
    base = rng.getrandbits(63)
    prints = sorted({base ^ sum(1 << b for b in rng.sample(range(60), rng.choice([1, 3, 4, 5]))) for _ in range(150)})
    table = spark.createDataFrame([(p,) for p in prints], "fp long")
    for group in (5, 1000):
        links = [(r["a"], r["b"]) for r in simhash.near_links(table, 2, group).collect()]
        assert all((a ^ b).bit_count() <= 2 for a, b in links)
        at = {p: i for i, p in enumerate(prints)}
        joined = list(range(len(prints)))
        for a, b in links:
            low, high = sorted((joined[at[a]], joined[at[b]]))
            joined = [low if g == high else g for g in joined]
        assert joined == plain_groups(prints, 2)


def test_long_text_is_read_whole(monkeypatch):
    text = prose(random.Random(9), 5000)
    words = simhash.word_blocks
    monkeypatch.setattr(simhash, "word_blocks", lambda t, keep: words(t, keep, size=100))
    assert simhash.fingerprint(text.encode(), 3) == plain_fingerprint(text, 3)


def test_blocks_give_each_window_once():
    # blocks end in the middle of white space, at its edges and at the end of the text
    for text in (b"a b c d   e\n  f ", b"aa bb cc dd \n  ", b"ab   ", b"    ", b"", b"a b" + b" " * 40, b" " * 40 + b"a b c"):
        words = text.split()
        for keep in (0, 1, 2):
            for size in range(1, 20):
                blocks = list(word_blocks(text, keep, size))
                windows = [tuple(b[i:i + keep + 1]) for b in blocks for i in range(len(b) - keep)]
                assert windows == [tuple(words[i:i + keep + 1]) for i in range(len(words) - keep)]
                assert len(words) > keep or blocks == [words] * bool(words)


def test_white_space_at_the_end_of_a_long_text():
    text = b"one two three four " * 55_189
    text = text[:1 << 20].rstrip() + b" "
    assert simhash.fingerprint(text + b"\n  ", 3) == simhash.fingerprint(text, 3)


def test_odd_rows(spark):
    documents = odd_documents(spark)
    found = simhash.near_groups(documents).collect()
    assert len(found) == documents.count()
    kept = simhash.drop_near_copies(documents)
    assert kept.count() == len({r["component_id"] for r in found if r["component_id"] is not None}) + any(
        r["component_id"] is None for r in found)
    assert simhash.near_groups(empty_documents(spark)).count() == 0
