"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolens.llm.frames import saved


def components(links: DataFrame) -> DataFrame:
    """Group linked nodes.

    ``links`` has long columns ``a`` and ``b``; direction, repeats and
    self-links don't matter. Returns one row per node that has a link to
    another: ``node`` and ``root``, equal exactly for nodes that reach each
    other. ``root`` is some node of the group.

    Each round sends every node to the neighbour with the least hashed id (or
    keeps it, if its own is least) and links the targets instead. The hash
    changes with the round, so the graph shrinks by a constant factor whatever
    its shape: chains and stars take a logarithmic number of rounds.
    """
    edges = saved(links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    moves: list[DataFrame] = []
    while not edges.isEmpty():
        rank = lambda c, turn=len(moves): F.xxhash64(F.col(c), F.lit(turn))
        both = edges.union(edges.select("b", "a"))
        best = both.groupBy("a").agg(F.min(F.struct(rank("b").alias("rank"), "b")).alias("best"))
        move = saved(best.select(F.col("a").alias("node"),
                                 F.when(F.col("best.rank") < rank("a"), F.col("best.b")).otherwise(F.col("a")).alias("root")))
        moves.append(move)
        ends = edges.join(move.toDF("a", "x"), "a").join(move.toDF("b", "y"), "b").where("x <> y")
        edges = saved(ends.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct())
    if not moves:
        return edges.toDF("node", "root")
    found = moves.pop()
    while moves:
        later = found.toDF("root", "next")
        found = moves.pop().join(later, "root", "left").select("node", F.coalesce("next", "root").alias("root"))
    return found
