"""Connected components of a link table, by distributed union-find."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.session import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (smallest linked node) of every node of ``links``.

    ``links`` holds two columns of one sortable type, in either order; null
    ends, loops and repeated links do no harm.  Each round hangs every node's
    larger neighbours, then its smaller ones, under its smallest neighbour, so
    paths shrink to stars in a number of rounds that grows with the logarithm
    of the nodes.  Minima are combined before rows move, and hot nodes' joins
    are split at run time.
    """
    checkpoint_root(links.sparkSession)
    one, two = (F.col(c) for c in links.columns)
    edges = (links.select(F.greatest(one, two).alias("node"), F.least(one, two).alias("to"))
             .where(one.isNotNull() & two.isNotNull() & (one != two)).distinct().checkpoint())
    before = _state(edges)
    while before[0]:
        both = edges.unionByName(edges.select(F.col("to").alias("node"), F.col("node").alias("to")))
        low = both.groupBy("node").agg(F.min("to").alias("low"))
        larger = (both.where("to > node").join(low, "node")
                  .select(F.col("to").alias("node"), F.least("low", "node").alias("to")).distinct())
        low = larger.groupBy("node").agg(F.min("to").alias("low"))
        smaller = larger.join(low, "node").select(
            F.when(F.col("to") == F.col("low"), F.col("node")).otherwise(F.col("to")).alias("node"),
            F.col("low").alias("to"))
        own = low.select("node", F.col("low").alias("to"))
        edges = smaller.unionByName(own).distinct().checkpoint()
        now = _state(edges)
        if now == before:
            break
        before = now
    roots = edges.select(F.col("to").alias("node"), F.col("to").alias("component")).distinct()
    return edges.select("node", F.col("to").alias("component")).unionByName(roots)


def _state(edges: DataFrame) -> tuple[int, int]:
    return tuple(edges.agg(F.count("*"), F.coalesce(F.bit_xor(F.xxhash64("node", "to")), F.lit(0))).first())
