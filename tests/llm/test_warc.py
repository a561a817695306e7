"""Web archives: an exact round trip, revisits, and records larger than a chunk."""

import gzip
import hashlib
from collections import defaultdict

from tabflow.llm import warc
from tabflow.session import new_work_dir

#: Made-up pages: equal payloads above and below the size for revisits, nulls, odd addresses, repeated rows.
HTML = ["<p>é</p>" * 200, "<p>é</p>" * 200, "<p>é</p>" * 200, "short", "short", None, "", "\r\n\r\n" * 500, "x" * 70_000, "WARC/1.1\r\n\r\n"]
ROWS = [(i, f"http://h/{i} \r\nX: 1" if i % 2 else None, h, "extra") for i, h in enumerate(HTML)]
ROWS += [(None, "u", "y" * 2000, ""), (None, "u", "y" * 2000, ""), (3, "u", "y" * 2000, ""), ROWS[8], ROWS[8]]


def test_round_trip(spark):
    pages = spark.createDataFrame(ROWS, "page_id long, url string, html string, size string")
    archives = warc.write_archives(pages, new_work_dir(spark, "archives"), chunk=500)
    rows = warc.read_archives(spark, archives, chunk=300).collect()
    records = defaultdict(list)
    for r in rows:
        records[r["row"]].append(r)
    assert len(records) == len(ROWS) and archives.agg({"records": "sum"}).first()[0] == len(ROWS)
    groups, found = defaultdict(list), []
    for page, _, html, _ in ROWS:
        groups[html or ""].append(page)
    for chunks in records.values():
        chunks.sort(key=lambda r: r["chunk"])
        end = chunks[-1]
        assert [r["last"] for r in chunks] == [False] * (len(chunks) - 1) + [True] and all(len(r["data"]) <= 300 for r in chunks)
        found.append((end["id"], end["payload_digest"], end["payload_bytes"]))
        if end["record_type"] == "response":
            data = b"".join(r["data"] for r in chunks)
            assert hashlib.sha1(data).hexdigest() == end["payload_digest"] and len(data) == end["payload_bytes"]
            assert end["refers_to"] is None
        else:
            same = next(g for h, g in groups.items() if hashlib.sha1(h.encode()).hexdigest() == end["payload_digest"])
            assert end["payload_bytes"] >= 1000 and int(end["refers_to"]) == max(p for p in same if p is not None)
    want = [(None if p is None else str(p), hashlib.sha1((h or "").encode()).hexdigest(), len((h or "").encode())) for p, _, h, _ in ROWS]
    assert sorted(found, key=str) == sorted(want, key=str)
    stored = sum(r["record_type"] == "response" and r["last"] for r in rows)
    assert stored == len(ROWS) - 2 - 2 - 2  # three groups of three equal payloads


def test_archives_are_plain_gzip_of_whole_records(spark):
    pages = spark.createDataFrame(ROWS[:4], "page_id long, url string, html string, size string").coalesce(1)
    path = warc.write_archives(pages, new_work_dir(spark, "archives")).first()["path"]
    text = gzip.open(path.removeprefix("file:")).read()
    assert text.count(b"WARC/1.1\r\n") == 4 and text.endswith(b"short\r\n\r\n")


def test_empty_table(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.archive_round_trip(pages).count() == 0
