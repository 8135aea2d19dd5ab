"""Purchase ordering shared by every journey, attribution and cohort report.

A customer's purchases are ordered by transaction day with undated
purchases last, then by transaction id. The order key is a struct whose
first field is an is-null flag, so ``min_by``/``max_by`` (partial,
map-side-combinable aggregates) pick the first and last purchase without a
per-customer window; the remaining clean columns break any leftover tie
deterministically.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TIE_BREAK_COLUMNS = ("referral_source", "order_value", "discount_applied", "items_purchased",
                     "campaign_reference")


def purchase_order_key() -> Column:
    """Struct sorting purchases: dated before undated, day, id, then other columns."""
    return F.struct(
        F.col("transaction_date").isNull().alias("undated"),
        F.col("transaction_date").alias("d"),
        F.col("transaction_id").alias("id"),
        *[F.col(c) for c in TIE_BREAK_COLUMNS],
    )
