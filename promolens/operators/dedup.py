"""Keep one row per key by an explicit preference order.

Implemented as ``row_number() == 1`` over the key, which Spark plans with a
partial ``WindowGroupLimit`` before the shuffle: each map task forwards at
most one row per key, so a hot key cannot flood one reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: list[Column], order: list[Column]) -> DataFrame:
    """One row per ``keys``: the first by ``order`` (which must be total)."""
    key_cols = [k.alias(f"__k{i}") for i, k in enumerate(keys)]
    tmp = df.select("*", *key_cols)
    w = Window.partitionBy(*[F.col(f"__k{i}") for i in range(len(keys))]).orderBy(*order)
    return (tmp.withColumn("__rn", F.row_number().over(w))
            .filter(F.col("__rn") == 1)
            .drop("__rn", *[f"__k{i}" for i in range(len(keys))]))
