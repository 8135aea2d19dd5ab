"""Mix sources to target shares by hash thresholds.

A document is taken if its hash lies under its source's threshold. Thresholds
come from histograms: sizes summed by source and leading hash bits show the
bucket in which a source's budget runs out, and only that bucket is summed
again by its next bits. Nothing is sorted, and every aggregate combines before
it is shuffled, so a source that holds most documents costs no more than others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from promolens.llm.frames import saved, small_side

LEVELS, LEVEL_BITS = 3, 12


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Budget per source from ``sizes`` (``source``, ``source_size``).

    Sources in code-point order, null last, take the ``weights`` in turn and
    divide ``share`` times the total size by them. A source gets at most
    ``most`` times its own size; what it can't take is divided again among the
    others. The table has one row per source, so its windows run in one task.
    """
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighed = sizes.withColumn("weight", F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (turn % len(weights) + 1).cast("int")))
    filled = weighed.withColumn("most", F.col("source_size") * float(most)).withColumn("full_at", F.col("most") / F.col("weight"))
    by_level = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before = F.sum("most").over(by_level.rowsBetween(Window.unboundedPreceding, 0)) - F.col("most")
    left = F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everything) * float(share) - before) / left
    filled = filled.withColumn("level", level)
    common = F.min_by(F.when(F.col("level") < F.col("full_at"), F.col("level")), F.when(F.col("level") < F.col("full_at"), F.col("full_at"))).over(everything)
    return filled.withColumn("common", common).select(
        "source", "source_size", F.least("most", F.coalesce(F.col("common") * F.col("weight"), F.col("most"))).alias("target"))


def _hash(id_col: str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.col(id_col)), 64 - LEVELS * LEVEL_BITS)


def source_cuts(docs: DataFrame, size: Column, id_col: str, source_col: str, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Per source its size and target, how often all its documents are taken, and the hash below which one copy more is."""
    bits = LEVELS * LEVEL_BITS
    rows = saved(docs.select(F.col(source_col).cast("string").alias("source"), size.alias("size"), _hash(id_col).alias("hash")))
    targets = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most)
    whole = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)).cast("int")
    found = saved(targets.withColumn("whole", whole).withColumn("left", F.col("target") - F.col("whole") * F.col("source_size"))
                  .withColumn("start", F.lit(0).cast("long")))
    for level in range(1, LEVELS + 1):
        rest = bits - level * LEVEL_BITS
        open_ = found.select(F.col("source").alias("s"), "start", "left")
        inside = rows.join(small_side(open_), F.col("source").eqNullSafe(F.col("s"))).where(
            F.shiftright("hash", rest + LEVEL_BITS) == F.shiftright("start", rest + LEVEL_BITS))
        summed = inside.groupBy("source", "left", F.shiftright("hash", rest).alias("bucket")).agg(F.sum("size").alias("size"))
        upto = F.sum("size").over(Window.partitionBy("source").orderBy("bucket"))
        edge = summed.withColumn("upto", upto).where("upto > left").groupBy(F.col("source").alias("s")).agg(
            F.min(F.struct("bucket", "upto", "size")).alias("edge"))
        low = F.col("edge.upto") - F.col("edge.size")
        nearer = F.lit(level == LEVELS) & (F.col("edge.upto") - F.col("left") < F.col("left") - low)
        found = saved(found.join(edge, F.col("source").eqNullSafe(F.col("s")), "left").select(
            "source", "source_size", "target", "whole",
            F.coalesce(F.col("left") - low, "left").alias("left"),
            F.coalesce(F.shiftleft(F.col("edge.bucket") + nearer.cast("int"), rest), "start").alias("start")))
    return found.drop("left")


def mix_sources(docs: DataFrame, size: Column, id_col: str = "doc_id", source_col: str = "source",
                weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: int = 2) -> DataFrame:
    """Choose how often each document goes into the mix.

    Returns the documents with a struct column ``mix``: ``source_size``,
    ``target`` (the source's budget) and ``copies``. Every source's taken size
    comes within about one document of its target; no document is taken more
    than ``most`` times. Reruns agree.

    Null is a source of its own. Documents of size 0 cost nothing and are
    taken like others of their source. Rows with equal ids share a hash and are
    taken or left together. An existing column ``mix`` is replaced.
    """
    cuts = source_cuts(docs, size, id_col, source_col, weights, share, most).select(F.struct("*").alias("__cut"))
    copies = F.col("__cut.whole") + (_hash(id_col) < F.col("__cut.start")).cast("int")
    met = docs.join(small_side(cuts), F.col(source_col).cast("string").eqNullSafe(F.col("__cut.source")))
    return met.withColumn("mix", F.struct("__cut.source_size", "__cut.target", copies.alias("copies"))).drop("__cut")
