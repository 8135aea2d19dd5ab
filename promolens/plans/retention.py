"""Reports on customers over their lifetime: channels handed over, value deciles, second purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from promolens.functions.numeric import mean, ratio, rnd
from promolens.plans.common import all_rows
from promolens.plans.facts import PurchaseFacts, customer_facts
from promolens.sources.storage import checkpoint_base


def channel_touch_matrix(txn: DataFrame, stored: PurchaseFacts | None = None) -> DataFrame:
    """Customers and revenue by the channels of the first and the last purchase."""
    return (customer_facts(txn, with_orders=False, stored=stored).groupBy("first_channel", "last_channel")
            .agg(F.count(F.lit(1)).alias("customers"), F.sum("ltv").cast("decimal(38,2)").alias("revenue")))


def _numbered(df: DataFrame, order: list[str]) -> DataFrame:
    """Number rows from 0 by ``order`` (column ``position``), with their count in ``total``.

    Rows are cut into sorted ranges, numbered within each and moved up by the
    rows of the ranges before it; only one row per range meets in one task. The
    ranges are sampled, so they are stored before they are used twice.
    """
    checkpoint_base(df.sparkSession)
    ranged = df.repartitionByRange(*order).withColumn("range", F.spark_partition_id()).checkpoint()
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranged.groupBy("range").agg(F.count(F.lit(1)).alias("rows")).select(
        "range", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start"),
        F.sum("rows").over(all_rows()).alias("total"))
    within = F.row_number().over(Window.partitionBy("range").orderBy(*order))
    return (ranged.withColumn("within", within).join(F.broadcast(starts), "range")
            .withColumn("position", F.col("start") + F.col("within") - 1).drop("range", "within", "start"))


def customer_ltv_deciles(txn: DataFrame, stored: PurchaseFacts | None = None) -> DataFrame:
    """Ten groups of equally many customers by lifetime value, the tenth most valuable.

    Group sizes differ by at most one, the larger groups first; customers
    without any value are left out.
    """
    valued = (customer_facts(txn, with_orders=False, stored=stored).where("ltv is not null")
              .select("customer_id", "ltv", "purchases", "discounted_rows"))
    decile = F.expr("""
        case when position < (total % 10) * (total div 10 + 1) then position div (total div 10 + 1)
             else (position - total % 10) div (total div 10) end + 1""")
    groups = _numbered(valued, ["ltv", "customer_id"]).groupBy(decile.cast("int").alias("ltv_decile")).agg(
        F.count(F.lit(1)).alias("customers"), F.sum("ltv").cast("decimal(38,2)").alias("revenue"),
        F.sum("purchases").alias("purchases"), F.sum("discounted_rows").alias("discounted"))
    return groups.select(
        "ltv_decile", "customers", "revenue",
        ratio(F.col("revenue"), F.sum("revenue").over(all_rows()), 1, times=100).alias("pct_of_total_revenue"),
        "purchases",
        ratio(F.col("discounted"), F.col("purchases"), 1, times=100, out_precision=18).alias("discounted_purchases_pct"))


def second_purchase_timing(txn: DataFrame) -> DataFrame:
    """First order value, and how many buyers return how soon, by the channel of the first purchase.

    Repeated rows of a purchase count once. Only the first two purchases of a
    customer are shuffled by customer, so a large account is no heavier than others.
    """
    row = F.struct("transaction_date", "referral_source", F.col("net_revenue").isNull(), "net_revenue")
    purchases = (txn.where("transaction_date is not null").groupBy("customer_id", "transaction_id")
                 .agg(F.min(row).alias("p")).select("customer_id", "transaction_id", "p.*"))
    order = Window.partitionBy("customer_id").orderBy("transaction_date", "transaction_id")
    first_two = purchases.withColumn("n", F.row_number().over(order)).where("n <= 2")
    first, second = F.col("n") == 1, F.col("n") == 2
    buyers = first_two.groupBy("customer_id").agg(
        F.max(F.when(first, F.col("referral_source"))).alias("acquisition_channel"),
        F.max(F.when(first, F.col("net_revenue"))).alias("first_value"),
        F.datediff(F.max(F.when(second, F.col("transaction_date"))),
                   F.max(F.when(first, F.col("transaction_date")))).alias("days"))
    return buyers.groupBy("acquisition_channel").agg(
        F.count(F.lit(1)).alias("customers"),
        rnd(mean(F.col("first_value")), 2, 18).alias("avg_first_order_value"),
        F.count("days").alias("returning_customers"),
        ratio(F.count("days"), F.count(F.lit(1)), 1, times=100, out_precision=18).alias("returning_pct"),
        F.count_if(F.col("days") <= 90).alias("returned_within_90_days"),
        rnd(F.percentile("days", F.lit(0.5)), 0, 18).alias("median_days_to_second"))
