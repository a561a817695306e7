"""Connected components of a graph held as a table of links.

Alternates the large-star and small-star steps of Kiveris et al. (2014): each step ties the
neighbours of a node to the smallest of them, until every component is a star around its smallest
node.  A step is one aggregate and one join over the links.  The aggregate is stored first, which
leaves the join plain shuffles that Spark can split, however many links the centre of a star has.
Each round is stored too, so a lost executor costs one round at most, and no list of links or nodes
reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabflow.session import discard, materialize


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Tie neighbours to the smallest one: the larger neighbours of a node, or the smaller ones and itself."""
    flipped = links.select(F.col("b").alias("a"), F.col("a").alias("b"))
    around = links.unionByName(flipped) if large else links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = around.groupBy("a").agg(F.min("b").alias("least"))
    least = materialize(least.select("a", F.least("a", "least").alias("least")), "least")
    tied = around.join(least, "a")
    if large:
        out = tied.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        out = tied.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            least.select("a", F.col("least").alias("b")))
    return out.where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each linked node: ``node``, ``component``.

    ``links`` has two long columns ``a`` and ``b``.  Links in either direction, repeated links and
    links of a node to itself make no difference; nodes without a link to another are not returned.
    """
    now = materialize(links.select("a", "b").where("a <> b"), "links")
    state = None
    while True:
        stored = materialize(_star(_star(now, large=True), large=False), "links")
        discard(now)
        now = stored
        seen = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state:
            return materialize(now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()), "components")
        state = seen
