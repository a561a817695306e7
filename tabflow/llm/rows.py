"""Helpers shared by the corpus operators: row identities, gapless ranks, column clean-up, words."""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabflow.session import materialize

#: ASCII white space, which separates words everywhere in this package (a Java character class).
SPACE = r"[\x20\x09-\x0D]"
#: A word: a run of anything else.
WORD = r"[^\x20\x09-\x0D]+"

#: Column that names a row by its file (as a hash of the path) and its place in it.
ROW = "_row"
ROW_TYPE = "struct<file: long, row: long>"

_SPACE_BYTE = re.compile(rb"[\x20\x09-\x0d]")


def pick(df: DataFrame, **columns: str | Column) -> DataFrame:
    """Select and rename columns; all other columns, however named, are left behind."""
    return df.select(*[(df[_quoted(c)] if isinstance(c, str) else c).alias(n) for n, c in columns.items()])


def stored(df: DataFrame) -> DataFrame:
    """The DataFrame itself if it only selects from Parquet files, else a stored copy."""
    plan = df._jdf.queryExecution().analyzed()
    repeatable = plan.deterministic()
    while plan.nodeName() in ("Project", "Filter", "SubqueryAlias"):
        plan = plan.children().head()
    if repeatable and plan.nodeName() == "LogicalRelation":
        try:
            df.select(df.metadataColumn("_metadata")["row_index"])
            return df
        except AnalysisException:  # no Parquet
            pass
    return materialize(df, "rows")


def numbered(df: DataFrame, name: str = ROW) -> DataFrame:
    """Add ``_row``, which names each row by its file and place.

    It stays the same however Spark cuts the files into tasks, so a row found in one read is found
    again in the next.  Read a table that is no plain Parquet table once by ``stored`` first.
    """
    df = stored(df)
    place = df.metadataColumn("_metadata")
    place = F.struct(F.xxhash64(place["file_path"]).alias("file"), place["row_index"].alias("row"))
    return df.select(*[df[_quoted(c)] for c in df.columns if c.lower() != name.lower()], place.alias(name))


def fresh(df: DataFrame, name: str) -> str:
    """A column name that the table does not have yet."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = "_" + name
    return name


def without_rows(df: DataFrame, lost: DataFrame) -> DataFrame:
    """The table without the rows that ``lost`` names in ``_row``, all columns as they were."""
    name = fresh(df, ROW)
    return numbered(df, name).join(lost.select(F.col(ROW).alias(name)), name, "left_anti").drop(name)


def ranked(df: DataFrame, name: str, group: list[str], bucket: str, order: list[Column]) -> DataFrame:
    """Number the rows of each group 0, 1, 2, ... without sorting a whole group in one task.

    ``bucket`` cuts a group into ordered parts: rows are ranked inside their part, and each part
    starts where the parts before it end.
    """
    sizes = df.groupBy(*group, bucket).agg(F.count("*").alias("_n"))
    before = Window.partitionBy(*group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(*group, bucket, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    inside = F.row_number().over(Window.partitionBy(*group, bucket).orderBy(*order)) - 1
    return (df.withColumn("_inside", inside).join(starts, [*group, bucket])
            .withColumn(name, F.col("_start") + F.col("_inside")).drop("_inside", "_start"))


def word_blocks(text: bytes, keep: int = 0, size: int = 1 << 20) -> Iterator[list[bytes]]:
    """The words of a text in lists that each cover about ``size`` bytes.

    Each list but the first begins with the last ``keep`` words of the one before, so that windows
    of ``keep + 1`` words are seen whole and once.  A text of fewer words gives one list, one without
    words none.
    """
    last: list[bytes] = []
    at, unseen = 0, False
    while at < len(text):
        cut = _SPACE_BYTE.search(text, at + size) if at + size < len(text) else None
        end = cut.end() if cut else len(text)
        new = text[at:end].split()
        words, unseen = last + new, unseen or bool(new)
        if unseen and (len(words) > keep or end == len(text)):
            yield words
            last, unseen = words[-keep:] if keep else [], False
        else:
            last = words
        at = end


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"

