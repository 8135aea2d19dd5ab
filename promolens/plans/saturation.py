"""Saturation reports: do bigger budgets return less?"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from promolens.functions.numeric import mean, ratio, rnd, safe_div
from promolens.functions.tiers import first_match, label_order
from promolens.plans.campaigns import SPEND_BUCKETS, email_with_matches, spend_bucket


def email_spend_saturation(email: DataFrame, txn: DataFrame, corrected: bool = False) -> DataFrame:
    """Email campaigns in four cost buckets with mean and pooled return.

    By default each bucket's change in mean ROAS compares with the previous
    bucket in alphabetical label order; ``corrected=True`` compares with the
    next cheaper bucket present.
    """
    e = email_with_matches(email, txn)
    keys = ["campaign_id", "campaign_name", "send_date", "emails_sent", "cost"]
    g = e.groupBy(*keys).agg(F.sum("matched_revenue").alias("revenue"))
    g = g.select("cost", F.coalesce(F.col("revenue"), F.lit(0)).alias("revenue"),
                 spend_bucket(F.col("cost")).alias("spend_bucket"))
    b = g.groupBy("spend_bucket").agg(
        F.count(F.lit(1)).alias("campaign_count"),
        mean(F.col("cost")).alias("avg_spend"), mean(F.col("revenue")).alias("avg_revenue"),
        mean(safe_div(F.col("revenue"), F.col("cost"))).alias("avg_roas"),
        F.sum("revenue").alias("sum_rev"), F.sum("cost").alias("sum_cost"))
    order = label_order(F.col("spend_bucket"), SPEND_BUCKETS) if corrected else F.col("spend_bucket")
    w = Window.orderBy(order)
    roas = F.col("avg_roas")
    return b.select(
        "spend_bucket", F.col("campaign_count").cast("bigint"),
        rnd(F.col("avg_spend"), 2, 18).alias("avg_spend"),
        rnd(F.col("avg_revenue"), 2).alias("avg_revenue"),
        rnd(roas, 2).alias("avg_roas"),
        ratio(F.col("avg_revenue") - F.col("avg_spend"), F.col("avg_spend"), 1, times=100, scale=12)
        .alias("avg_roi_pct"),
        ratio(F.col("sum_rev"), F.col("sum_cost"), 2).alias("total_roas"),
        rnd(roas - F.lag(roas).over(w), 2).alias("roas_change_from_previous_tier"))


def ad_spend_deciles(ads: DataFrame) -> DataFrame:
    """Daily platform spend in ten equal-count deciles with mean return per decile."""
    dated = ads.filter(F.col("ad_date").isNotNull())
    daily = dated.groupBy("ad_date", "platform").agg(
        F.sum("spend").alias("spend"), F.sum("revenue").alias("rev"))
    w = Window.partitionBy("platform").orderBy(F.col("spend").asc_nulls_last(), F.col("ad_date"))
    dec = daily.withColumn("spend_decile", F.ntile(10).over(w))
    g = dec.groupBy("platform", "spend_decile").agg(
        F.count(F.lit(1)).alias("days"),
        mean(F.col("spend")).alias("s"), mean(F.col("rev")).alias("r"),
        mean(safe_div(F.col("rev"), F.col("spend"))).alias("roas"))
    pw = Window.partitionBy("platform").orderBy("spend_decile")
    roas = F.col("roas")
    prev = F.lag(roas).over(pw)
    return g.select(
        "platform", F.col("spend_decile").cast("int"), F.col("days").cast("bigint").alias("days_in_decile"),
        rnd(F.col("s"), 2).alias("avg_daily_spend"), rnd(F.col("r"), 2).alias("avg_daily_revenue"),
        rnd(roas, 2).alias("avg_roas"),
        ratio(F.col("r") - F.col("s"), F.col("s"), 1, times=100, scale=12).alias("avg_roi_pct"),
        first_match([(roas < prev, "Diminishing Returns"), (roas > prev, "Increasing Returns")],
                    "Stable Returns").alias("efficiency_trend"))
