"""The Spark dump parser against a hand-written reader, and on made-up lines."""

import pytest

from dump_reader import parse
from tabflow.functions import parsing
from tabflow.sources.tables import read_table


@pytest.fixture(scope="module")
def dump_lines(spark, sf001):
    return [(r.line_no, r.text) for r in read_table(spark, sf001, "sqldump").collect()]


def _brute_force_merge(spark, root, dump_lines):
    from tabflow.sources.tables import read_table as rt
    table = {r.m_id: (r.sex, r.age, r.Type, "table") for r in rt(spark, root, "dispat").collect()}
    want, _ = parse(dump_lines, "dispat", 4)
    for line_no, k, f in sorted(want):
        if f[0] is not None and f[0].lstrip("-").isdigit():
            table[int(f[0])] = (f[1], f[2], f[3], "dump")
    return table


def test_line_breaks_do_not_pass_as_numbers(spark):
    texts = spark.createDataFrame([("1\n",), ("3.5\n",), (" 2 ",), ("4.5",)], "t string")
    got = texts.select(parsing.parse_number("t").alias("n"), parsing.code_value("t", 9).alias("c")).collect()
    assert [tuple(r) for r in got] == [(None, None), (None, None), (2.0, 2), (4.5, None)]


def _copy_tables(spark, root, folder, **changed):
    for name in ("dispat", "rel12", "indis", "rel11", "bio", "sqldump"):
        changed.get(name, read_table(spark, root, name)).write.parquet(f"{folder}/{name}.parquet")
