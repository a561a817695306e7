"""Data audits: schema catalog, row and NULL counts, key violations and category frequencies.

Each audit scans a table once: all of a table's counts come from one aggregate, and per-column
results are unpivoted from that one row rather than scanning the table once per column.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabflow.functions.parsing import DIGITS_ONLY


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _lit_str(s: str):
    return F.lit(s).cast("string")


def column_catalog(tables: dict[str, DataFrame]) -> DataFrame:
    """Table, column, 1-based position, type name, nullability and observed NULL count per column."""
    parts = []
    for name, df in tables.items():
        counts = df.agg(*[F.count_if(F.col(f.name).isNull()).alias(f"c{i}")
                          for i, f in enumerate(df.schema.fields)])
        entries = [F.struct(_lit_str(name).alias("table_name"), _lit_str(f.name).alias("column_name"),
                            F.lit(i + 1).cast("int").alias("ordinal"),
                            _lit_str(f.dataType.simpleString()).alias("data_type"),
                            F.lit(f.nullable).alias("is_nullable"),
                            F.col(f"c{i}").cast("long").alias("null_count"))
                   for i, f in enumerate(df.schema.fields)]
        parts.append(counts.select(F.inline(F.array(*entries))))
    return _union(parts)


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, row_count)`` for each table."""
    return _union([df.agg(F.count(F.lit(1)).cast("long").alias("row_count"))
                   .select(_lit_str(name).alias("table_name"), "row_count")
                   for name, df in tables.items()])


def null_audit(tables: dict[str, DataFrame], columns: list[tuple[str, str]]) -> DataFrame:
    """NULL count of chosen ``(table, column)`` pairs, labelled ``table - column``; one scan per table."""
    parts = []
    for table in dict.fromkeys(t for t, _ in columns):
        cols = [c for t, c in columns if t == table]
        counts = tables[table].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        entries = [F.struct(_lit_str(f"{table} - {c}").alias("column_check"),
                            F.col(c).cast("long").alias("null_count")) for c in cols]
        parts.append(counts.select(F.inline(F.array(*entries))))
    return _union(parts)


def key_violations(tables: dict[str, DataFrame], primary_keys: dict[str, list[str]],
                   foreign_keys: list[tuple[str, str, str, str]]) -> DataFrame:
    """Rows breaking primary keys (NULL parts, repeats) and foreign keys (dangling values).

    pk violations = rows with a NULL key column + (rows with a full key - distinct full keys).
    fk violations = rows whose non-NULL value matches no key of the target table.
    """
    parts = []
    for table, keys in primary_keys.items():
        df = tables[table]
        full = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
        per_key = df.where(full).groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
        repeats = per_key.agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("v"))
        nulls = df.where(~full).agg(F.count(F.lit(1)).alias("v"))
        name = f"pk {table}({', '.join(keys)})"
        parts.append(repeats.unionByName(nulls).agg(F.sum("v").cast("long").alias("violations"))
                     .select(_lit_str(name).alias("constraint_name"), _lit_str("pk").alias("kind"), "violations"))
    for table, col, target, target_key in foreign_keys:
        keys = tables[target].select(F.col(target_key).alias(col)).where(F.col(col).isNotNull()).distinct()
        dangling = tables[table].where(F.col(col).isNotNull()).join(keys, col, "left_anti")
        name = f"fk {table}.{col} -> {target}"
        parts.append(dangling.agg(F.count(F.lit(1)).cast("long").alias("violations"))
                     .select(_lit_str(name).alias("constraint_name"), _lit_str("fk").alias("kind"), "violations"))
    return _union(parts)


def value_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """``(column_name, value, count)`` of raw text values; NULL is its own group."""
    stacked = df.select(F.explode(F.array(*[
        F.struct(_lit_str(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in columns])).alias("e")).select("e.*")
    return stacked.groupBy("column_name", "value").agg(F.count(F.lit(1)).cast("long").alias("count"))


def code_domain_report(df: DataFrame, code_max: dict[str, int]) -> DataFrame:
    """Per code column: rows, valid codes, NULLs, invalid texts and distinct invalid texts.

    Values are first reduced to ``(column, raw text, count)`` so the distinct count of invalid
    texts is taken over the reduced table, not over raw rows.
    """
    per_value = value_counts(df, list(code_max))
    valid_max = F.create_map(*[x for c, m in code_max.items() for x in (F.lit(c), F.lit(m))])
    trimmed = F.trim(F.col("value"))
    as_int = trimmed.try_cast("int")
    is_valid = trimmed.rlike(DIGITS_ONLY) & (as_int >= 0) & (as_int <= valid_max[F.col("column_name")])
    status = F.when(F.col("value").isNull(), "null").when(is_valid, "valid").otherwise("invalid")
    classified = per_value.withColumn("status", status)
    return classified.groupBy("column_name").agg(
        F.sum("count").cast("long").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("status") == "valid", F.col("count"))), F.lit(0)).cast("long").alias("valid_rows"),
        F.coalesce(F.sum(F.when(F.col("status") == "null", F.col("count"))), F.lit(0)).cast("long").alias("null_rows"),
        F.coalesce(F.sum(F.when(F.col("status") == "invalid", F.col("count"))), F.lit(0)).cast("long").alias("invalid_rows"),
        F.count_if(F.col("status") == "invalid").cast("long").alias("distinct_invalid"),
    )


def mapping_audit(df: DataFrame, source: str, mapped, mapped_name: str, count_name: str) -> DataFrame:
    """Each distinct raw value beside the value a recode maps it to, with row counts."""
    return df.groupBy(source).agg(F.count(F.lit(1)).cast("long").alias(count_name)) \
        .select(source, mapped.alias(mapped_name), count_name)
