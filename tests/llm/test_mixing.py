"""Source mixing: targets against a plain water-filling, copies against their rates."""

import pytest

from collections import Counter

from odd_rows import empty_documents, odd_documents
from tabflow.llm import mixing


def plain_targets(sizes, weights, most):
    """Share the total by weight; whoever is above its limit gets the limit and leaves the sharing."""
    order = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    total, capped = sum(sizes.values()), set()
    while True:
        rest = [s for s in order if s not in capped]
        left = total - sum(most * sizes[s] for s in capped)
        share = left / sum(weight[s] for s in rest) if rest else 0
        above = {s for s in rest if weight[s] * share > most * sizes[s]}
        if not above:
            return {s: most * sizes[s] if s in capped else weight[s] * share for s in order}
        capped |= above


@pytest.mark.parametrize("sizes", [
    {"a": 100, "b": 100, "c": 100}, {"a": 1000, "b": 1, "é": 5, "z": 40, None: 7}, {"a": 0, "b": 10}, {"a": 3}, {None: 0}])
def test_targets_match_plain_sharing(spark, sizes):
    table = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {r["source"]: r["target"] for r in mixing.source_targets(table).collect()}
    assert got == pytest.approx(plain_targets(sizes, mixing.WEIGHTS, mixing.MAX_REPEATS))


def test_copies_follow_the_rate_and_repeat(spark):
    documents = spark.createDataFrame(
        [(i, "one two three four", "en", f"s{i % 4}") for i in range(8000)], "doc_id long, text string, lang string, source string")
    plan = mixing.plan_copies(documents).collect()
    for source in range(4):
        part = [r for r in plan if r["id"] % 4 == source]
        assert sum(r["size"] * r["copies"] for r in part) == pytest.approx(part[0]["target"], rel=0.01)
        assert max(r["copies"] for r in part) - min(r["copies"] for r in part) <= 1
    again = mixing.plan_copies(documents).collect()
    assert sorted(r[1:] for r in plan) == sorted(r[1:] for r in again)


def test_long_documents_do_not_pull_a_source_off_its_target(spark):
    documents = spark.createDataFrame(
        [(i, "w " * (3000 if i < 30 else 50), "en", f"s{i % 3}") for i in range(900)], "doc_id long, text string, lang string, source string")
    plan = mixing.plan_copies(documents).collect()
    for source in range(3):
        part = [r for r in plan if r["id"] % 3 == source]
        assert sum(r["size"] * r["copies"] for r in part) == pytest.approx(part[0]["target"], rel=0.05)


def test_odd_rows(spark):
    documents = odd_documents(spark)
    plan = mixing.plan_copies(documents).collect()
    assert Counter((r["id"], r["size"]) for r in plan) == Counter(
        (r["doc_id"], len((r["text"] or "").encode().split())) for r in documents.collect())
    assert mixing.mix(documents).count() == sum(r["copies"] for r in plan)
    assert mixing.mix(empty_documents(spark)).count() == 0
