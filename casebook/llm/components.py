"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casebook.llm.checkpoints import stored


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Attach neighbours of each node to the least node among them and it.

    ``larger`` attaches the larger neighbours, else the smaller ones and the
    node itself.  The minimum is a partial aggregate joined back to the
    links, so a node with very many neighbours is never one task's work.
    """
    if larger:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        moved = both.filter(F.col("b") > F.col("a")).join(least, "a").select(F.col("b").alias("x"), "m")
    else:
        downward = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        least = downward.groupBy("a").agg(F.min("b").alias("m"))
        moved = downward.join(least, "a").select(F.col("b").alias("x"), "m").unionByName(
            least.select(F.col("a").alias("x"), "m"))
    return moved.filter(F.col("x") != F.col("m")).select(F.col("x").alias("a"), F.col("m").alias("b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the least node it is linked with, for every linked node.

    ``links`` has two integer columns, ``a`` and ``b``; repeated links, both
    directions and loops are fine.  Alternates between attaching larger and
    smaller neighbours to the least one until every node hangs directly on
    the least node of its component, which takes about log(n) rounds.  Only a
    count and a checksum of the links reach Spark's driver.
    """
    current = stored(links.filter(F.col("a") != F.col("b")).select("a", "b").distinct())
    before = None
    while True:
        mark = current.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if mark == before or not mark[0]:
            break
        before = mark
        current = stored(_star(_star(current, larger=True), larger=False))
    roots = current.select(F.col("b").alias("node")).distinct().select("node", F.col("node").alias("component"))
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
