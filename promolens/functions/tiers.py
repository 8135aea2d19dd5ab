"""First-match labelling of values into ordered tiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_match(rules: list[tuple[Column, str]], otherwise: str | None) -> Column:
    """``CASE WHEN cond1 THEN label1 ... ELSE otherwise END`` from ordered rules."""
    out = None
    for cond, label in rules:
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.otherwise(F.lit(otherwise)) if otherwise is not None else out


def label_order(col: Column, labels: list[str]) -> Column:
    """Position of ``col`` in ``labels`` (1-based), for sorting tiers in business order."""
    out = None
    for i, label in enumerate(labels, start=1):
        out = F.when(col == label, F.lit(i)) if out is None else out.when(col == label, F.lit(i))
    return out.otherwise(F.lit(len(labels) + 1))
