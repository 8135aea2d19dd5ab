"""Small report-level helpers shared by the report families."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def all_rows() -> Window:
    """Window over the whole (already aggregated, small) report."""
    return Window.partitionBy()


def rank_desc_nulls_first(col: Column | str, partition: list[str] | None = None) -> Column:
    """Rank descending with NULLs first and ties sharing (database default order)."""
    c = F.col(col) if isinstance(col, str) else col
    w = Window.partitionBy(*(partition or [])).orderBy(c.desc_nulls_first())
    return F.rank().over(w).cast("int")


def rank_desc_nulls_last(col: Column | str, partition: list[str] | None = None) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    w = Window.partitionBy(*(partition or [])).orderBy(c.desc_nulls_last())
    return F.rank().over(w).cast("int")


def stack_rows(df: DataFrame, names: list[str], rows: list[list[Column]],
               keep: list[str] | None = None) -> DataFrame:
    """Turn each row of ``df`` into ``len(rows)`` rows with columns ``names``."""
    structs = [F.struct(*[c.alias(n) for c, n in zip(r, names)]) for r in rows]
    return df.select(F.inline(F.array(*structs)), *(keep or []))
