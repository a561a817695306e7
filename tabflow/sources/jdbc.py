"""Parallel reads from a relational database over JDBC, partitioned by id range.

Spark opens ``num_partitions`` connections, each reading one slice of ``[lower, upper]`` of the
partition column, so a large table is read by many tasks at once instead of one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def id_bounds(spark: SparkSession, url: str, table: str, column: str, properties: dict | None = None):
    """Smallest and largest value of the partition column, read with one small query."""
    q = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, q, properties=properties or {}).first()
    return row["lo"], row["hi"]


def read_jdbc_table(spark: SparkSession, url: str, table: str, column: str, num_partitions: int,
                    properties: dict | None = None, bounds: tuple[int, int] | None = None) -> DataFrame:
    """Read a whole table in ``num_partitions`` parallel id-range slices."""
    lo, hi = bounds or id_bounds(spark, url, table, column, properties)
    if lo is None:
        return spark.read.jdbc(url, table, properties=properties or {})
    return spark.read.jdbc(url, table, column=column, lowerBound=int(lo), upperBound=int(hi) + 1,
                           numPartitions=num_partitions, properties=properties or {})


def read_jdbc_query(spark: SparkSession, url: str, sql: str, column: str, num_partitions: int,
                    bounds: tuple[int, int], properties: dict | None = None) -> DataFrame:
    """Read the result of a query (run inside the database) in parallel id-range slices."""
    return spark.read.jdbc(url, f"({sql}) q", column=column, lowerBound=int(bounds[0]),
                           upperBound=int(bounds[1]) + 1, numPartitions=num_partitions, properties=properties or {})


def copy_tables_to_csv(spark: SparkSession, url: str, tables: dict[str, str], target: str, num_partitions: int,
                       properties: dict | None = None) -> DataFrame:
    """Copy database tables (name -> id column) to CSV folders; ``(table_name, rows)``."""
    from tabflow.sources.csv_io import export_csv, read_csv

    counts = []
    for name, column in tables.items():
        df = read_jdbc_table(spark, url, name, column, num_partitions, properties)
        export_csv(df, f"{target}/{name}")
        counts.append((name, read_csv(spark, f"{target}/{name}", df.schema).count()))
    return spark.createDataFrame(counts, "table_name string, rows long")
