"""URL rules on hand-made addresses; trust and distrust against the solved linear system."""

import numpy as np
import pytest

from tabflow.llm import queries, url_trust

PAGES = [  # url, host, path, rule
    ("http://A.Example.ORG/es/1?x#y", "a.example.org", "/es/1", "example.org/es/"),
    ("https://example.org/en/12", "example.org", "/en/12", "example.org/en/1"),
    ("https://badexample.org/en/12", "badexample.org", "/en/12", "org/"),
    ("x://org", "org", "", None), ("x://org/", "org", "/", "org/"),
    ("http://b.com/fr/a://b", "b.com", "/fr/a://b", "com/fr/"), ("http://b.com/de/", "b.com", "/de/", "com/de/"),
    ("http://b.com/DE/", "b.com", "/DE/", None), ("http://c.net?q=/de/", "c.net", "", None),
    ("c.net/no/scheme", "", "", None), (None, "", "", None), ("", "", "", None), ("://", "", "", None)]


def test_rules(spark):
    pages = spark.createDataFrame([(i, p[0], None) for i, p in enumerate(PAGES)], "page_id long, url string, html string")
    rows = sorted(url_trust.judge(pages, queries.URL_RULES).collect())
    assert [(r["host"], r["path"], r["rule"]) for r in rows] == [p[1:] for p in PAGES]
    verdicts = {host + path: verdict for host, path, verdict in queries.URL_RULES}
    assert all(r["verdict"] == verdicts[r["rule"]] for r in rows if r["rule"])
    assert all(r["verdict"] == "allow" for r in rows if not r["host"])


def test_spread_matches_solved_system(spark):
    rng = np.random.default_rng(1)
    n = 12
    weight = np.triu(rng.integers(0, 4, (n, n)), 1) + np.tril(rng.integers(0, 2, (n, n)), -1)
    trust, distrust = np.zeros(n), np.zeros(n)
    trust[[0, 3]], distrust[[5, 6]] = [2, 1], [1, 1]
    links = spark.createDataFrame([(str(i), str(j), int(weight[i, j])) for i in range(n) for j in range(n) if weight[i, j]],
                                  "source string, target string, n long")
    seeds = spark.createDataFrame([(str(i), float(trust[i]), float(distrust[i])) for i in range(n)], "host string, trust double, distrust double")
    got = {int(r["host"]): (r["trust"], r["distrust"]) for r in url_trust.spread(links, seeds).collect()}
    for kind, seed, way in ((0, trust, weight), (1, distrust, weight.T)):
        start = seed / seed.sum()
        step = way / np.maximum(way.sum(axis=1, keepdims=True), 1)
        rank = np.linalg.solve(np.eye(n) - url_trust.DAMPING * step.T, (1 - url_trust.DAMPING) * start)
        assert [got.get(i, (0, 0))[kind] for i in range(n)] == pytest.approx(rank, rel=1e-9, abs=0)


def test_distrust_reaches_hosts_many_links_away(spark):
    n = 23
    links = spark.createDataFrame([(str(i), str(i + 1), 1) for i in range(n)], "source string, target string, n long")
    seeds = spark.createDataFrame([(str(n), 0.0, 1.0)], "host string, trust double, distrust double")
    got = {int(r["host"]): r["distrust"] for r in url_trust.spread(links, seeds).collect()}
    assert got == pytest.approx({i: 0.15 * 0.85 ** (n - i) for i in range(n + 1)})


def test_distrust_reaches_hosts_that_link_to_blocked_ones(spark):
    pages = spark.createDataFrame([  # made-up pages
        (1, "http://good.org/", "see friend.net"), (2, "http://friend.net/", "hello"),
        (3, "http://farm.net/", '<a href="http://spam.com/de/">'), (4, "http://spam.com/de/", "x"), (5, "http://alone.net/", "y")],
        "page_id long, url string, html string")
    got = {r["id"]: r["verdict"] for r in url_trust.judge(pages, queries.URL_RULES).collect()}
    assert got == {1: "allow", 2: "allow", 3: "block", 4: "block", 5: "allow"}


@pytest.mark.parametrize("html, hosts", [  # made-up pages
    ('<a href="http://XN--e1afmkfd.xn--p1ai/x">', ["xn--e1afmkfd.xn--p1ai"]), ("see 10.0.0.1.", ["10.0.0.1"]),
    ("http://bücher.de", ["bücher.de"]), ("bei bücher.de, heute", ["bücher.de"]), ("на почта.рф", ["почта.рф"]),
    ("http://my_shop.example.com?a", ["my_shop.example.com"]), ("my_shop.example.com", ["my_shop.example.com"]),
    ("<a href='http://a.org:8080/'>", ["a.org:8080"]), ("a.org:8080", ["a.org:8080"]), ("http://a.org/:8080", ["a.org"]),
    ("http://localhost/ http://[::1]:80/", ["[::1]:80", "localhost"]), ("localhost", []), ("1.10.0.0.1", []),
    ("请看a.org的", ["a.org"]), ("_a.org_ (a.org) a.org.2", ["a.org"]), ("a.org: 1", ["a.org"]), ("xa.org a.orgs -a.org", [])])
def test_hosts_that_a_page_names(spark, html, hosts):
    known = ["xn--e1afmkfd.xn--p1ai", "10.0.0.1", "bücher.de", "cher.de", "почта.рф", "my_shop.example.com", "shop.example.com",
             "a.org", "a.org:8080", "localhost", "[::1]:80"]
    pages = spark.createDataFrame([("from.net", html), *[(h, None) for h in known]], "host string, html string")
    assert sorted(r["target"] for r in url_trust.host_links(pages).collect()) == hosts


def test_empty_table(spark):
    assert url_trust.judge(spark.createDataFrame([], "page_id long, url string, html string"), queries.URL_RULES).count() == 0
