"""Shared per-customer and per-campaign facts.

Reports never join raw purchases to customers row by row. Purchases are
first reduced to one row per customer (or per customer and day/channel) with
partial, map-side-combinable aggregates, so the hot reseller account that
holds a large share of all purchases collapses to one row before any
shuffle by customer. Joins then run at customer grain.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from promolens.functions.ordering import purchase_order_key


@dataclass(frozen=True)
class PurchaseFacts:
    """Facts stored with the clean purchases, so that reports needn't scan these again."""

    customers: DataFrame
    shared_orders: DataFrame


def _payload():
    # The order key already carries the day, channel, order value and discount.
    return purchase_order_key()


def dealt_out(rows: DataFrame, *keys: str) -> DataFrame:
    """``rows`` by ``keys`` over all of the session's shuffle partitions.

    Ids shuffle as few bytes but take much memory when grouped. Without a number of
    partitions Spark would merge them by their bytes, and a larger table would take
    more memory in each task.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def repeated_orders(txn: DataFrame, *keys: str) -> DataFrame:
    """Per ``keys``, how many purchase rows (``repeats``) name an order that another of their rows names too.

    Rows minus repeats is the exact number of distinct orders. Only the keys and
    ids are shuffled, on all of them, so that a large account still spreads over
    many tasks. Nearly all are different, so tasks don't hold them before the shuffle.
    """
    ids = dealt_out(txn.select(*keys, "transaction_id"), *keys, "transaction_id")
    return (ids.groupBy(*keys, "transaction_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
            .groupBy(*keys).agg(F.sum(F.col("n") - 1).alias("repeats")))


def _finish(per: DataFrame, with_orders: bool) -> DataFrame:
    return per.select(
        "customer_id", "purchases", *(["distinct_orders"] if with_orders else []),
        "ltv", "net_values", "items", "first_date", "last_date",
        F.col("lo.referral_source").alias("first_channel"),
        F.col("hi.referral_source").alias("last_channel"),
        F.col("lo.discount_applied").alias("first_discount"),
        F.col("hi.discount_applied").alias("latest_discount"),
        F.col("lo.order_value").alias("first_order_value"), F.col("lo.d").alias("first_row_date"),
        "min_discount", "min_order_value", "total_discounts", "discounted_rows",
    )


def customer_facts(txn: DataFrame, with_orders: bool = True, stored: PurchaseFacts | None = None) -> DataFrame:
    """One row per customer id in the clean purchases.

    ``purchases`` counts rows (repeats included), ``distinct_orders``
    distinct transaction ids; ``ltv`` sums net revenue (NULL without values).
    ``first_*``/``last_*`` come from the first and last purchase in purchase
    order (day, undated last, then id); ``min_*`` are plain minima. First and
    last purchase are the minimum and maximum of (order key, payload)
    structs, which combine across partial aggregates.

    Purchases are reduced to customers in one aggregation. With ``with_orders``
    the rows that repeat an order of their customer are counted apart and taken
    off; without it ``distinct_orders`` is omitted. ``stored`` facts of the same
    purchases are used instead of ``txn``.
    """
    if stored:
        return stored.customers
    per = txn.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.sum("net_revenue").alias("ltv"),
        F.count("net_revenue").alias("net_values"),
        F.sum("items_purchased").alias("items"),
        F.min("transaction_date").alias("first_date"),
        F.max("transaction_date").alias("last_date"),
        F.min(_payload()).alias("lo"),
        F.max(_payload()).alias("hi"),
        F.min("discount_applied").alias("min_discount"),
        F.min("order_value").alias("min_order_value"),
        F.sum("discount_applied").alias("total_discounts"),
        F.count(F.when(F.col("discount_applied") > 0, 1)).alias("discounted_rows"),
    )
    if not with_orders:
        return _finish(per, False)
    orders = F.col("purchases") - F.coalesce("repeats", F.lit(0))
    return _finish(per.join(repeated_orders(txn, "customer_id"), "customer_id", "left")
                   .withColumn("distinct_orders", orders)
                   .withColumn("ltv", F.col("ltv").cast("decimal(31,2)"))
                   .withColumn("total_discounts", F.col("total_discounts").cast("decimal(30,2)")), True)


def shared_order_pairs(txn: DataFrame, stored: PurchaseFacts | None = None) -> DataFrame:
    """Distinct (transaction_id, customer_id) pairs of ids used by two or more customers.

    Only ids on several rows can be shared. They are few and found by counting
    rows per id, so customers are compared for those alone, and the purchases
    needn't be sorted to meet them. Used to correct per-group distinct order
    counts summed from per-customer counts. ``stored`` facts of the same
    purchases are used instead of ``txn``.
    """
    if stored:
        return stored.shared_orders
    several = txn.groupBy("transaction_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("transaction_id")
    pairs = txn.select("transaction_id", "customer_id").join(several.hint("shuffle_hash"), "transaction_id", "left_semi").distinct()
    holders = F.count(F.lit(1)).over(Window.partitionBy("transaction_id"))
    return pairs.withColumn("holders", holders).where("holders > 1").drop("holders")


def group_order_overcount(shared_pairs: DataFrame, customer_groups: DataFrame,
                          group_cols: list[str]) -> DataFrame:
    """Per group, how often summing per-customer distinct orders counts an id twice.

    ``customer_groups`` maps ``customer_id`` to ``group_cols``. For an id held
    by ``m`` customers of one group, the sum counts it ``m`` times instead of
    once, an excess of ``m - 1``.
    """
    return (shared_pairs.join(customer_groups, "customer_id")
            .groupBy(*group_cols, "transaction_id").agg(F.count(F.lit(1)).alias("m"))
            .groupBy(*group_cols).agg(F.sum(F.col("m") - 1).alias("order_overcount")))


def with_group_orders(grouped: DataFrame, shared_pairs: DataFrame,
                      customer_groups: DataFrame, group_cols: list[str],
                      summed_col: str = "summed_orders",
                      out_col: str = "transactions") -> DataFrame:
    """Exact distinct transaction ids per group from per-customer distinct counts."""
    over = group_order_overcount(shared_pairs, customer_groups, group_cols)
    return (grouped.join(over, [grouped[c].eqNullSafe(over[c]) for c in group_cols], "left")
            .select(grouped["*"], over["order_overcount"])
            .withColumn(out_col, F.coalesce(F.col(summed_col), F.lit(0))
                        - F.coalesce(F.col("order_overcount"), F.lit(0)))
            .drop("order_overcount"))


def campaign_match_stats(txn: DataFrame) -> DataFrame:
    """Per campaign reference: matched purchase rows and their net revenue.

    Purchases are reduced to one row per referenced campaign before meeting
    the (small) email table, so fan-out measures become weights instead of a
    purchase-grain join.
    """
    return (txn.filter(F.col("campaign_reference").isNotNull())
            .groupBy(F.col("campaign_reference").alias("campaign_id"))
            .agg(F.count(F.lit(1)).alias("matched_rows"),
                 F.sum("net_revenue").alias("matched_revenue")))
