"""Decimal arithmetic that rounds like a finance spreadsheet.

All money stays in decimals; ratios are computed on decimals narrowed to a
small precision so Spark keeps enough fractional digits before the final
half-away-from-zero rounding (Spark's ``round`` on decimals is HALF_UP).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_div(num: Column, den: Column, num_scale: int = 6, den_scale: int = 6) -> Column:
    """``num / den`` as a decimal, NULL when ``den`` is 0 or NULL.

    Both sides are narrowed to ``decimal(24, s)`` first; Spark then keeps
    about 14 fractional digits in the quotient.
    """
    n = num.cast(f"decimal(24,{num_scale})")
    d = den.cast(f"decimal(24,{den_scale})")
    return F.when(d != 0, n / d)


def ratio(num: Column, den: Column, digits: int, times: int = 1,
          out_precision: int = 38, scale: int = 6) -> Column:
    """Round ``num * times / den`` half away from zero to ``digits`` decimals.

    NULL when the denominator is zero or NULL. Returned as
    ``decimal(out_precision, digits)``. Both sides keep ``scale`` decimals:
    money and counts are exact with 6, quotients such as means need 12.
    """
    kind = f"decimal({18 + scale if scale == 6 else 14 + scale},{scale})"
    n = num.cast(kind)
    if times != 1:
        n = (n * F.lit(times)).cast(kind)
    d = den.cast(kind)
    return F.round(F.when(d != 0, n / d), digits).cast(f"decimal({out_precision},{digits})")


def rnd(col: Column, digits: int, out_precision: int = 38) -> Column:
    """Round half away from zero and cast to ``decimal(out_precision, digits)``."""
    return F.round(col.cast("decimal(38,12)"), digits).cast(f"decimal({out_precision},{digits})")


def mean(col: Column) -> Column:
    """Exact mean of a decimal column as sum/count (NULLs skipped)."""
    return F.when(F.count(col) > 0, F.sum(col).cast("decimal(38,12)") / F.count(col).cast("decimal(20,0)"))


def roi(revenue: Column, spend: Column) -> Column:
    """Unrounded return on spend, ``(revenue - spend) / spend``; NULL when undefined."""
    return safe_div(revenue - spend, spend)
