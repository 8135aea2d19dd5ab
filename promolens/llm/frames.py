"""Lineage cuts and size-checked broadcasts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolens.sources.storage import checkpoint_base

SMALL_ROWS = 500_000


def saved(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the session's shared checkpoint folder."""
    checkpoint_base(df.sparkSession)
    return df.checkpoint()


def join_side(df: DataFrame) -> DataFrame:
    """Compute a join side and deal its rows out evenly.

    Both sides of the join are then shuffled for it, and only then can Spark
    split hot keys.
    """
    return saved(df.repartition(_tasks(df)))


def small_side(df: DataFrame, rows: int = SMALL_ROWS) -> DataFrame:
    """Compute a narrow join side and broadcast it if it has at most ``rows`` rows; beyond that Spark joins by shuffle."""
    df = join_side(df)
    return F.broadcast(df) if df.count() <= rows else df


def _tasks(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def spread(df: DataFrame, key: str) -> DataFrame:
    """Deal few small rows to as many tasks as shuffles have, before a step that multiplies them."""
    return df.repartition(_tasks(df), key)
