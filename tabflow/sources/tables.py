"""The clinic's source tables: names, explicit schemas and readers.

A folder of source tables holds one Parquet file or folder per table, named ``<table>.parquet``.
Reads always use the explicit schemas below, never an inferred one, so a drifted file fails
loudly instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

#: Lab result columns of a panel, in the source's stored order.
LAB_COLUMNS = ["got", "gpt", "alb", "tbil", "dbil", "che", "ttt", "ztt", "tcho", "tp"]

#: Highest valid code of each lab column (every range starts at 0).
LAB_CODE_MAX = {
    "got": 4, "gpt": 3, "alb": 1, "tbil": 1, "dbil": 1,
    "che": 9, "ttt": 5, "ztt": 5, "tcho": 3, "tp": 3,
}

#: The seven relational source tables, in audit order.
SOURCE_TABLES = ["bio", "dispat", "indis", "inf", "rel11", "rel12", "rel13"]

#: Every raw table, including the dump text.
RAW_TABLES = ["dispat", "bio", "indis", "rel11", "rel12", "inf", "rel13", "sqldump"]


def _fields(*spec: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in spec])


_S = T.StringType()
_L = T.LongType()
_TS = T.TimestampType()

SCHEMAS: dict[str, T.StructType] = {
    "dispat": _fields(("m_id", _L), ("sex", _S), ("age", _S), ("Type", _S)),
    "bio": _fields(("b_id", _L), ("fibros", _S), ("activity", _S)),
    "indis": _fields(("in_id", _L), *[(c, _S) for c in LAB_COLUMNS],
                     ("drawn_at", _TS), ("received_at", _TS), ("remark", _S)),
    "rel11": _fields(("b_id", _L), ("m_id", _L)),
    "rel12": _fields(("in_id", _L), ("m_id", _L)),
    "inf": _fields(("a_id", _L), ("dur", _S)),
    "rel13": _fields(("a_id", _L), ("m_id", _L)),
    "sqldump": _fields(("line_no", _L), ("text", _S)),
}

#: Declared keys of the relational tables: primary keys and (column, target table, target key).
PRIMARY_KEYS = {
    "bio": ["b_id"], "dispat": ["m_id"], "indis": ["in_id"], "inf": ["a_id"],
    "rel11": ["b_id", "m_id"], "rel12": ["in_id", "m_id"], "rel13": ["a_id", "m_id"],
}
FOREIGN_KEYS = [
    ("rel11", "b_id", "bio", "b_id"),
    ("rel11", "m_id", "dispat", "m_id"),
    ("rel12", "in_id", "indis", "in_id"),
    ("rel12", "m_id", "dispat", "m_id"),
    ("rel13", "a_id", "inf", "a_id"),
    ("rel13", "m_id", "dispat", "m_id"),
]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def stored_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One source table with the columns its files have."""
    return spark.read.parquet(table_path(root, name))


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One source table with its explicit schema; files that lack one of its columns are rejected."""
    schema = SCHEMAS[name]
    missing = set(schema.names) - set(stored_table(spark, root, name).columns)
    if missing:
        raise ValueError(f"{name} has no column {', '.join(sorted(missing))}")
    return spark.read.schema(schema).parquet(table_path(root, name))


def read_tables(spark: SparkSession, root: str, names: list[str] | None = None) -> dict[str, DataFrame]:
    """Read several source tables into a name-to-DataFrame mapping."""
    return {name: read_table(spark, root, name) for name in (names or RAW_TABLES)}

