"""What changed between two exports of the same table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def export_changes(earlier: DataFrame, later: DataFrame, key: str = "customer_id") -> DataFrame:
    """Keys with rows that only one of two exports holds, and how many.

    Rows are equal if all columns are, NULLs included, and each pairs off with one
    row of the other export at most, so repeats count. Both exports are counted in
    one grouping by whole rows, without a join.
    """
    columns = earlier.columns
    count = lambda df, old, new: df.select(*columns, F.lit(old).alias("old"), F.lit(new).alias("new"))
    rows = count(earlier, 1, 0).union(count(later.select(*columns), 0, 1)).groupBy(*columns).agg(F.sum("old").alias("old"), F.sum("new").alias("new"))
    more = lambda a, b: F.sum(F.greatest(F.col(a) - F.col(b), F.lit(0)))
    per_key = rows.groupBy(key).agg(more("new", "old").alias("rows_added"), more("old", "new").alias("rows_removed"), F.sum("old").alias("old"), F.sum("new").alias("new"))
    change = F.when(F.col("old") == 0, "New").when(F.col("new") == 0, "Vanished").otherwise("Changed")
    return per_key.where("rows_added + rows_removed > 0").select(key, change.alias("change"), "rows_added", "rows_removed")
