"""Purchases by period: subtotals on every level, buyers of any period from daily summaries, and bursts between quiet gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from promolens.sources.storage import has_table, read_table, write_table

DAILY_BUYERS = "daily_buyer_summaries"
#: Log2 of the registers of a daily summary: a standard error of about 0.8 %, in at most 16 KB a day.
SUMMARY_SIZE = 14


def revenue_subtotals(txn: DataFrame, cust: DataFrame) -> DataFrame:
    """Purchases, buyers and revenue for every combination of channel, segment and month, with all subtotals.

    The ``by_`` columns tell a subtotal from a value that is NULL. Purchases are
    first summed up per customer for each level of channel and month. A customer
    has one segment, so buyers are then counted as rows, without a distinct count.
    """
    month = F.date_format("transaction_date", "yyyy-MM").alias("month")
    sums = F.sum("transactions").alias("transactions"), F.sum("revenue").alias("revenue")
    cells = txn.groupBy("customer_id", "referral_source", month).agg(F.count(F.lit(1)).alias("transactions"), F.sum("net_revenue").alias("revenue"))
    known = cells.join(cust.select("customer_id", "customer_segment"), "customer_id", "left")
    who, channel, when = [F.col("customer_id"), F.col("customer_segment")], F.col("referral_source"), F.col("month")
    levels = known.groupingSets([[*who, channel, when], [*who, channel], [*who, when], who], *who, channel, when).agg(
        (F.grouping("referral_source") == 0).alias("by_channel"), (F.grouping("month") == 0).alias("by_month"), *sums)
    base = [F.col(c) for c in ("by_channel", "by_month", "referral_source", "month")]
    segment = F.col("customer_segment")
    return levels.groupingSets([[*base, segment], base], *base, segment).agg(
        (F.grouping("customer_segment") == 0).alias("by_segment"), F.count(F.lit(1)).alias("buyers"), *sums).select(
        "by_channel", "by_segment", "by_month", "referral_source", "customer_segment", "month",
        "transactions", "buyers", F.col("revenue").cast("decimal(38,2)").alias("revenue"))


def add_daily_buyers(spark: SparkSession, txn: DataFrame, base: str, name: str = DAILY_BUYERS) -> None:
    """Add purchases to the stored summaries, one per day. Adding a purchase twice changes nothing."""
    new = txn.where("transaction_date is not null").groupBy("transaction_date").agg(F.hll_sketch_agg("customer_id", SUMMARY_SIZE).alias("buyers"))
    if has_table(spark, base, name):
        new = read_table(spark, base, name).union(new).groupBy("transaction_date").agg(F.hll_union_agg("buyers").alias("buyers"))
    write_table(new, spark, base, name)


def buyers_between(summaries: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """Estimated number of distinct buyers of a period, both days included, from daily summaries."""
    some = summaries.where(F.col("transaction_date").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date")))
    return some.agg(F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("buyers")), F.lit(0)).cast("double").alias("buyers"))


def active_buyers_trend(summaries: DataFrame) -> DataFrame:
    """Estimated distinct buyers of the 7, 30 and 90 days up to each day, from daily summaries alone.

    One task orders the days: a row of at most 16 KB per calendar day, whatever the number of purchases.
    """
    days = Window.partitionBy().orderBy(F.unix_date("transaction_date"))
    period = lambda n: F.hll_sketch_estimate(F.hll_union_agg("buyers").over(days.rangeBetween(1 - n, 0))).cast("double").alias(f"buyers_{n}d")
    return summaries.select("transaction_date", period(7), period(30), period(90))


def purchase_bursts(txn: DataFrame, gap_days: int = 30) -> DataFrame:
    """Each customer's purchases in bursts: runs of purchase days at most ``gap_days`` apart.

    Gaps are found between the distinct days of a customer, and the purchases join
    their day, so a large account is spread over its days and orders.
    """
    dated = txn.where("transaction_date is not null")
    order = Window.partitionBy("customer_id").orderBy("transaction_date")
    days = dated.select("customer_id", "transaction_date").distinct().withColumn("quiet", F.date_diff("transaction_date", F.lag("transaction_date").over(order)))
    opens = F.when(F.col("quiet").isNull() | (F.col("quiet") > gap_days), F.struct(F.col("transaction_date").alias("start"), "quiet"))
    days = days.select("customer_id", "transaction_date", F.last(opens, ignorenulls=True).over(order).alias("burst"))
    orders = dated.join(days, ["customer_id", "transaction_date"]).groupBy("customer_id", "burst", "transaction_id").agg(
        F.max("transaction_date").alias("last"), F.sum("net_revenue").alias("revenue"))
    return orders.groupBy("customer_id", "burst").agg(
        F.max("last").alias("burst_end"), F.count(F.lit(1)).alias("purchases"), F.sum("revenue").cast("decimal(38,2)").alias("revenue")).select(
        "customer_id", F.col("burst.start").alias("burst_start"), "burst_end", "purchases", "revenue", F.col("burst.quiet").alias("quiet_days_before"))
