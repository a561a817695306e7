"""The tree of common beginnings of conversations.

Each node is a sequence of turns that some conversations start with.  Turn ids stand in columns by
position, and one ROLLUP over these columns counts every beginning at once.  A long conversation goes
on in further rows, each keyed by the node that the row before ended in.

A turn id is a 128-bit hash of position, role and text, and a node's key the XOR of its turns' ids.  So
a node's key gives its parent's, and the keys along a conversation of any length are found piece by
piece.  Sums over subtrees need no walk through the tree: every node's value goes to its smallest
member, and a second ROLLUP adds up the members of each node.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabflow.llm.mixing import word_count
from tabflow.llm.rows import pick, ranked
from tabflow.session import materialize

#: Turns in one row.
WIDTH = 8
#: Rows of one conversation that are added up in one task.
CHUNK = 4096
#: Conversation ids in one piece of a node's list.
PIECE = 10_000

_TURNS = [f"t{i}" for i in range(WIDTH)]


def in_order(turns: DataFrame, conversation: str, order: list[Column]) -> DataFrame:
    """Add ``position``, the place of each turn in its conversation from 0.

    The table is sorted in parts of equal size, so a conversation of any length is shared by tasks.
    """
    parts = turns.repartitionByRange(conversation, *order).withColumn("_part", F.spark_partition_id())
    return ranked(materialize(parts, "turns"), "position", [conversation], "_part", order).drop("_part")


def before(rows: DataFrame, group: str, order: str, columns: list[str], total, add) -> DataFrame:
    """Add ``before_<column>``: the total over the earlier rows of the group, or 0.

    ``total`` is the aggregate and ``add`` joins two totals; ``order`` counts 0, 1, 2, ... at most with gaps.
    """
    cut = rows.withColumn("_chunk", F.floor(F.col(order) / CHUNK))
    chunks = cut.groupBy(group, "_chunk").agg(*[total(c).alias(c) for c in columns])
    earlier = Window.partitionBy(group).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy(group, "_chunk").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.select(group, "_chunk", *[F.coalesce(total(c).over(earlier), F.lit(0)).alias(f"_{c}") for c in columns])
    within = cut.select("*", *[F.coalesce(total(c).over(inside), F.lit(0)).alias(f"before_{c}") for c in columns])
    joined = within.join(chunks, [group, "_chunk"])
    return joined.withColumns({f"before_{c}": add(F.col(f"before_{c}"), F.col(f"_{c}")) for c in columns}).drop("_chunk", *[f"_{c}" for c in columns])


def xor(*columns: Column) -> Column:
    return reduce(lambda x, y: x.bitwiseXOR(y), columns)


def rolled_up(rows: DataFrame, totals: str) -> DataFrame:
    """Every node with ``a`` and ``b`` (its key), ``depth``, ``last`` (its last turn) and some totals over its members.

    ``rows`` has ``conv_id, block, before_a, before_b`` and the turns ``t0``, ``t1``, ... of the block.
    """
    turns = ", ".join(_TURNS)
    found = rows.sparkSession.sql(
        f"SELECT block, before_a, before_b, {turns}, {WIDTH} - bit_count(grouping_id()) AS level, {totals} "
        f"FROM {{rows}} GROUP BY block, before_a, before_b, ROLLUP({turns})", rows=rows)
    # A conversation that ended earlier has no turn at this level; the first level of a further row
    # is the last of the row before.
    last = F.coalesce(*reversed(_TURNS))
    there = F.when(F.col("level") == 0, F.col("block") == 0).otherwise(F.element_at(F.array(*_TURNS), F.greatest("level", F.lit(1))).isNotNull())
    keys = [xor(F.col(f"before_{k}"), *[F.coalesce(F.col(t)[k], F.lit(0)) for t in _TURNS]).alias(k) for k in ("a", "b")]
    return found.where(there).select(*keys, (F.col("block") * WIDTH + F.col("level")).alias("depth"), last.alias("last"),
                                     *[c for c in found.columns if c not in ("block", "before_a", "before_b", "level", *_TURNS)])


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, conv_col: str = "conv_id", turn_col: str = "turn",
                role_col: str = "role", text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """The tree of the conversations' beginnings, and where each conversation ends in it.

    The first table has one row per node: its key ``a, b``, ``conv_id`` (its smallest member: the
    conversations that start with it), ``depth`` (turns; the root has 0), ``parent_conv_id`` (of the
    node one turn shorter; null for the root), ``n_convs`` (members), ``n_children``, ``n_leaves`` (nodes
    without children in its subtree, which includes itself) and ``saved_tokens``: words that need not be
    read again if each node of the subtree is read once for all its members.  The second table has
    ``conv_id`` and the key ``a, b`` of the node that the conversation ends in.

    Turns go by number, those without one first; equal numbers by a hash of role and text, so repeated
    turns stay.  A null role or text is empty.  ``conversations`` lists all ids in ``conv_col``, also of
    conversations without turns; by default those that have turns.  Turns without a conversation take
    no part.  Without conversations both tables are empty.  Other columns are left behind.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    read = pick(turns, conv_id=conv_col, turn=turn_col, role=role_col, text=text_col).where("conv_id is not null")
    said = read.select("conv_id", "turn", F.md5(F.concat(F.length(role), F.lit(":"), role, text)).alias("said"), word_count(text).alias("words"))
    placed = in_order(said, "conv_id", [F.col("turn").asc_nulls_first(), F.col("said")])
    # Different first arguments give hashes that do not collide together.
    turn = F.struct("position", *[F.xxhash64(F.lit(i), "position", "said").alias(k) for i, k in enumerate("ab")], "words")
    rows = placed.select("conv_id", F.floor(F.col("position") / WIDTH).alias("block"), turn.alias("turn")).groupBy("conv_id", "block").agg(
        F.sort_array(F.collect_list("turn")).alias("turns"), *[F.bit_xor(F.col("turn")[k]).alias(k) for k in "ab"])
    rows = before(materialize(rows, "blocks"), "conv_id", "block", ["a", "b"], F.bit_xor, xor)
    rows = rows.select("conv_id", "block", "a", "b", "before_a", "before_b", *[
        F.when(F.size("turns") > i, F.struct(*[F.col("turns")[i][k].alias(k) for k in ("a", "b", "words")])).alias(t) for i, t in enumerate(_TURNS)])
    if conversations is not None:
        silent = pick(conversations, conv_id=conv_col).where("conv_id is not null").distinct().join(rows, "conv_id", "left_anti")
        zero = F.lit(0).cast("long")
        rows = rows.unionByName(silent.select("conv_id", *[zero.alias(c) for c in ("block", "a", "b", "before_a", "before_b")]), allowMissingColumns=True)
    rows = materialize(rows, "rows")

    nodes = rolled_up(rows, "min(conv_id) AS conv_id, count(*) AS n_convs")
    value = F.coalesce((F.col("n_convs") - 1) * F.col("last.words"), F.lit(0))
    nodes = materialize(nodes.select("a", "b", "depth", "conv_id", "n_convs", value.alias("value"), *[
        xor(F.col(k), F.col("last")[k]).alias(f"parent_{k}") for k in "ab"]), "nodes")
    children = nodes.where("depth > 0").groupBy(F.col("parent_a").alias("a"), F.col("parent_b").alias("b")).agg(F.count("*").alias("n_children"))
    nodes = materialize(nodes.join(materialize(children, "children"), ["a", "b"], "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))), "nodes")

    # A member that is the smallest of a node is the smallest of all its later nodes, too.  So a subtree
    # holds all that its members were given, but for what its own smallest member got above it.
    given = nodes.groupBy("conv_id").agg(F.sum("value").alias("given"), F.count_if(F.col("n_children") == 0).alias("leaves"))
    sums = rolled_up(rows.join(materialize(given, "given"), "conv_id", "left"), "sum(given) AS given, sum(leaves) AS n_leaves")
    above = before(nodes, "conv_id", "depth", ["value"], F.sum, lambda x, y: x + y)
    parents = materialize(nodes.select(F.col("a").alias("parent_a"), F.col("b").alias("parent_b"), F.col("conv_id").alias("parent_conv_id")), "parents")
    tree = materialize(above.join(sums.select("a", "b", "given", "n_leaves"), ["a", "b"]), "tree").join(parents, ["parent_a", "parent_b"], "left")
    tree = tree.select("a", "b", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
                       (F.col("given") - F.col("before_value")).alias("saved_tokens"))
    return tree, rows.groupBy("conv_id").agg(F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"))


def list_digests(ends: DataFrame) -> DataFrame:
    """``a``, ``b`` and ``digest``: SHA-256 of the ids under each key in rising order, joined by commas.

    ``ends`` has ``a, b, conv_id``.  Sorted parts of the table join their ids into pieces, and one task
    per key reads its pieces as a stream, so no list is held whole.
    """
    def join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict | None = None
        done: list[dict] = []
        for batch in batches:
            for row in batch.to_pylist():
                if held and (held["a"], held["b"]) == (row["a"], row["b"]) and len(held["ids"]) < PIECE:
                    held["ids"].append(str(row["conv_id"]))
                else:
                    done += [held] if held else []
                    held = row | {"ids": [str(row["conv_id"])]}
            yield pieces(done)
            done = []
        yield pieces([held] if held else [])

    def pieces(done: list[dict]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([d | {"ids": ",".join(d["ids"])} for d in done], schema)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, state = None, None
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if key == (row["a"], row["b"]):
                    state.update(b"," + row["ids"].encode())
                else:
                    done += [(*key, state.hexdigest())] if key else []
                    key, state = (row["a"], row["b"]), hashlib.sha256(row["ids"].encode())
            yield digests(done)
        yield digests([(*key, state.hexdigest())] if key else [])

    def digests(done: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([dict(zip(("a", "b", "digest"), d)) for d in done],
                                          pa.schema([("a", pa.int64()), ("b", pa.int64()), ("digest", pa.string())]))

    schema = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("conv_id", pa.int64()), ("ids", pa.string())])
    order = ["a", "b", "conv_id"]
    joined = ends.select("a", "b", F.col("conv_id").cast("long").alias("conv_id")).repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        join_ids, "a long, b long, conv_id long, ids string")
    return joined.repartition("a", "b").sortWithinPartitions(*order).mapInArrow(digest, "a long, b long, digest string")


def with_end_digests(nodes: DataFrame, ends: DataFrame) -> DataFrame:
    """The nodes of ``prefix_tree`` with ``ends_sha256``, the digest of the conversations that end in each."""
    none = hashlib.sha256().hexdigest()
    return nodes.join(list_digests(ends), ["a", "b"], "left").select(
        *[c for c in nodes.columns if c not in ("a", "b")], F.coalesce("digest", F.lit(none)).alias("ends_sha256"))
