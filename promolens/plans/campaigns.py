"""Email and paid-ad campaign optimisation reports.

Purchases attributed to an email campaign carry its id in
``campaign_reference``. They are reduced to one row per referenced campaign
(``campaign_match_stats``) before meeting the email table, and a send's
measures are weighted by its number of matched purchases where the report
pairs every send with every matching purchase.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from promolens.functions.numeric import mean, ratio, rnd, roi, safe_div
from promolens.functions.tiers import first_match
from promolens.plans.common import rank_desc_nulls_first, rank_desc_nulls_last, stack_rows
from promolens.plans.facts import campaign_match_stats


def email_with_matches(email: DataFrame, txn: DataFrame) -> DataFrame:
    """Email rows with matched purchase rows, distinct orders and revenue of their campaign.

    ``w`` is the number of (send, purchase) pairs the send forms when every
    send is paired with each matching purchase, unmatched sends once.
    """
    stats = campaign_match_stats(txn)
    e = email.join(stats, "campaign_id", "left")
    return e.withColumn("w", F.greatest(F.coalesce(F.col("matched_rows"), F.lit(0)), F.lit(1)))


def distinct_matched_orders(email: DataFrame, txn: DataFrame, group_cols: list[str]) -> DataFrame:
    """Distinct transaction ids matched to the sends of each group.

    A transaction id can be re-exported under another campaign reference,
    so per-campaign distinct counts are not additive; the distinct
    (reference, id) pairs are joined to the groups' campaign ids instead.
    """
    refs = (txn.filter(F.col("campaign_reference").isNotNull())
            .select(F.col("campaign_reference").alias("campaign_id"), "transaction_id").distinct())
    keys = email.select("campaign_id", *group_cols).distinct()
    pairs = refs.join(keys, "campaign_id").select(*group_cols, "transaction_id").distinct()
    return pairs.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("conversions"))


def spend_bucket(cost) -> F.Column:
    """Email cost bucket; unknown cost falls in the top bucket."""
    return first_match([(cost < 500, "Low Spend (<$500)"), (cost < 1000, "Medium Spend ($500-$1K)"),
                        (cost < 2000, "High Spend ($1K-$2K)")], "Very High Spend (>$2K)")


SPEND_BUCKETS = ["Low Spend (<$500)", "Medium Spend ($500-$1K)", "High Spend ($1K-$2K)",
                 "Very High Spend (>$2K)"]


def email_type_performance(email: DataFrame, txn: DataFrame) -> DataFrame:
    """Per campaign type: volumes, spend, revenue, funnel rates, return and ranks."""
    e = email_with_matches(email, txn)
    w = F.col("w")
    g = e.groupBy("campaign_name").agg(
        F.countDistinct("campaign_id").alias("campaigns_run"),
        *[F.sum(F.col(c) * w).alias(c) for c in
          ("emails_sent", "delivered", "opens", "clicks", "unsubscribes", "cost")],
        F.sum("matched_revenue").alias("revenue"))
    conv = distinct_matched_orders(email, txn, ["campaign_name"])
    g = (g.join(conv, g["campaign_name"].eqNullSafe(conv["campaign_name"]), "left")
         .select(g["*"], F.coalesce(conv["conversions"], F.lit(0)).alias("conversions")))
    rev = F.coalesce(F.col("revenue"), F.lit(0))
    cost, conv = F.col("cost"), F.col("conversions")
    return g.select(
        "campaign_name", F.col("campaigns_run").cast("bigint"),
        F.col("emails_sent").cast("bigint").alias("total_emails_sent"),
        F.col("opens").cast("bigint").alias("total_opens"),
        F.col("clicks").cast("bigint").alias("total_clicks"),
        conv.cast("bigint").alias("conversions"),
        rnd(cost, 2).alias("total_spend"), rnd(rev, 2).alias("revenue"),
        ratio(F.col("opens"), F.col("delivered"), 2, times=100).alias("open_rate_pct"),
        ratio(F.col("clicks"), F.col("opens"), 2, times=100).alias("click_rate_pct"),
        ratio(conv, F.col("clicks"), 2, times=100).alias("conversion_rate_pct"),
        ratio(F.col("unsubscribes"), F.col("delivered"), 3, times=100).alias("unsubscribe_rate_pct"),
        ratio(cost, conv, 2).alias("cost_per_conversion"),
        ratio(rev, cost, 2).alias("roas"),
        ratio(rev - cost, cost, 2, times=100).alias("roi_pct"),
        rank_desc_nulls_first(rev).alias("revenue_rank"),
        rank_desc_nulls_first(roi(rev, cost)).alias("roi_rank"),
    )


def performance_grade(r) -> F.Column:
    return first_match([(r > 2, "A - Excellent"), (r.between(1, 2), "B - Good"),
                        (r.between(0, 1), "C - Fair"), (r < 0, "F - Poor")], "N/A")


def paid_ad_performance(ads: DataFrame) -> DataFrame:
    """Paid ad results per platform and ad type, with pooled ratios and a grade."""
    a = ads.filter(F.col("platform").isNotNull() & F.col("ad_type").isNotNull())
    g = a.groupBy("platform", "ad_type").agg(
        F.countDistinct("ad_id").alias("total_ads"),
        F.sum("impressions").alias("imp"), F.sum("clicks").alias("clk"),
        F.sum("conversions").alias("conv"), F.sum("spend").alias("spend"),
        F.sum("revenue").alias("rev"))
    imp, clk, conv, spend, rev = (F.col(c) for c in ("imp", "clk", "conv", "spend", "rev"))
    return g.select(
        "platform", "ad_type", F.col("total_ads").cast("bigint"),
        imp.cast("bigint").alias("total_impressions"), clk.cast("bigint").alias("total_clicks"),
        conv.cast("bigint").alias("total_conversions"),
        rnd(spend, 2).alias("total_spend"), rnd(rev, 2).alias("total_revenue"),
        ratio(clk, imp, 2, times=100).alias("ctr_pct"),
        ratio(conv, clk, 2, times=100).alias("conversion_rate_pct"),
        ratio(spend, clk, 2).alias("avg_cpc"),
        ratio(spend, conv, 2).alias("cost_per_conversion"),
        ratio(rev, spend, 2).alias("roas"),
        ratio(rev - spend, spend, 2, times=100).alias("roi_pct"),
        performance_grade(roi(rev, spend)).alias("performance_grade"),
    )


def underperforming_emails(email: DataFrame, txn: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` sends losing the most money (revenue under half the cost).

    ``roi_pct`` is revenue over cost times 100 (a return on spend, not a
    profit rate).
    """
    e = email_with_matches(email, txn)
    keys = ["campaign_id", "campaign_name", "send_date", "emails_sent", "clicks", "cost"]
    g = e.groupBy(*keys).agg(
        F.sum(F.coalesce(F.col("matched_rows"), F.lit(0))).alias("conversions"),
        F.sum("matched_revenue").alias("revenue"))
    rev = F.coalesce(F.col("revenue"), F.lit(0))
    cost = F.col("cost")
    kept = g.withColumn("revenue", rev).filter((cost > 0) & (safe_div(F.col("revenue"), cost) < 0.5))
    lost = cost - F.col("revenue")
    out = kept.select(
        *keys[:5], F.col("conversions").cast("bigint"),
        rnd(cost, 2).alias("spend"), rnd(F.col("revenue"), 2).alias("revenue"),
        rnd(lost, 2).alias("money_lost"),
        ratio(F.col("revenue"), cost, 0, times=100).alias("roi_pct"),
        F.lit("Review targeting or pause").alias("recommendation"),
        lost.alias("_lost"), cost.alias("_cost"))
    return (out.orderBy(F.col("_lost").desc(), *[F.col(c).asc_nulls_last() for c in keys[:5]],
                        F.col("_cost").asc_nulls_last())
            .limit(k).drop("_lost", "_cost"))


def underperforming_ads(ads: DataFrame) -> DataFrame:
    """Platform and ad-type groups of ads returning under half their spend."""
    a = ads.filter((F.col("spend") > 0) & (safe_div(F.col("revenue"), F.col("spend")) < 0.5))
    g = a.groupBy("platform", "ad_type").agg(
        F.count(F.lit(1)).alias("n"), F.sum("spend").alias("spend"),
        F.sum("revenue").alias("rev"),
        mean(roi(F.col("revenue"), F.col("spend"))).alias("r"))
    avg_roi = rnd(F.col("r") * 100, 1, 18)
    return g.select(
        "platform", "ad_type", F.col("n").cast("bigint").alias("underperforming_ads"),
        rnd(F.col("spend"), 2).alias("wasted_spend"), rnd(F.col("rev"), 2).alias("poor_revenue"),
        avg_roi.alias("avg_roi_pct"),
        first_match([(avg_roi < -50, "URGENT: Pause immediately"), (avg_roi < 0, "HIGH: Reduce budget 50%")],
                    "MEDIUM: Optimize targeting/creative").alias("priority_action"))


def scale_up_candidates(email: DataFrame, txn: DataFrame, k: int = 10) -> DataFrame:
    """Up to ``k`` campaigns returning over three times their cost, scaled by 1.5."""
    e = email_with_matches(email, txn)
    keys = ["campaign_id", "campaign_name", "cost"]
    g = e.groupBy(*keys).agg(
        F.sum(F.coalesce(F.col("matched_rows"), F.lit(0))).alias("conversions"),
        F.sum("matched_revenue").alias("revenue"))
    g = g.withColumn("revenue", F.coalesce(F.col("revenue"), F.lit(0)))
    cost, rev = F.col("cost"), F.col("revenue")
    kept = g.filter((cost > 0) & (safe_div(rev, cost) > 3))
    roi_r = ratio(rev - cost, cost, 0, times=100)
    out = kept.select(
        "campaign_name", F.col("conversions").cast("bigint"),
        rnd(cost, 2).alias("current_spend"), rnd(rev, 2).alias("current_revenue"),
        roi_r.alias("roi_pct"),
        rnd(cost * F.lit(1.5).cast("decimal(2,1)"), 2).alias("recommended_new_budget"),
        rnd(rev * F.lit(1.5).cast("decimal(2,1)"), 2).alias("projected_revenue"),
        F.lit("Scale up by 50%").alias("recommendation"),
        F.col("campaign_id").alias("_id"), cost.alias("_cost"))
    return (out.orderBy(F.col("roi_pct").desc_nulls_last(), F.col("_id").asc_nulls_last(),
                        F.col("campaign_name").asc_nulls_last(), F.col("_cost").asc_nulls_last())
            .limit(k).drop("_id", "_cost"))


def campaign_profitability(email: DataFrame, txn: DataFrame) -> DataFrame:
    """Total, profitable and unprofitable email campaigns as three text lines."""
    e = email_with_matches(email, txn)
    total = email.agg(F.countDistinct("campaign_id").alias("total"))
    g = e.groupBy("campaign_id", "cost").agg(F.sum("matched_revenue").alias("rev"))
    rev, cost = F.coalesce(F.col("rev"), F.lit(0)), F.col("cost")
    counts = g.agg(F.count(F.when(rev > cost, 1)).alias("prof"),
                   F.count(F.when((rev <= cost) & (cost > 0), 1)).alias("unprof"))
    one = total.crossJoin(counts)
    rows = stack_rows(one, ["metric", "value"], [
        [F.lit("Total Campaigns"), F.col("total")],
        [F.lit("Profitable Campaigns"), F.col("prof")],
        [F.lit("Unprofitable Campaigns"), F.col("unprof")]])
    return rows.select("metric", F.col("value").cast("string"))


def frequency_context(c) -> F.Column:
    return first_match([(c >= 15, "High Frequency Period (15+)"),
                        (c >= 10, "Medium Frequency Period (10-14)"),
                        (c >= 5, "Low Frequency Period (5-9)")], "Very Low Frequency (<5)")


def sends_past_30_days(email: DataFrame) -> DataFrame:
    """Per send day, the sends with delivered above 0 in the trailing 30 days (inclusive).

    Sends are reduced to daily counts first, so the range window runs over
    calendar days; the undated sends count only each other.
    """
    active = email.filter(F.col("delivered") > 0)
    daily = active.groupBy("send_date").agg(F.count(F.lit(1)).alias("n"))
    w = Window.orderBy(F.unix_date("send_date")).rangeBetween(-30, 0)
    dated = daily.filter(F.col("send_date").isNotNull()).select(
        "send_date", F.sum("n").over(w).alias("c"))
    undated = daily.filter(F.col("send_date").isNull()).select("send_date", F.col("n").alias("c"))
    return dated.unionByName(undated)


def campaign_scorecard(email: DataFrame, txn: DataFrame) -> DataFrame:
    """One row per send with matched purchases, revenue, return, spend bucket and pressure."""
    e = email_with_matches(email, txn)
    counts = sends_past_30_days(email)
    j = e.join(counts, e["send_date"].eqNullSafe(counts["send_date"]), "left") \
        .select(e["*"], counts["c"])
    c = F.when(F.col("delivered") > 0, F.col("c"))
    rev = F.coalesce(F.col("matched_revenue"), F.lit(0))
    return j.select(
        "campaign_id", "campaign_name", "send_date", "cost",
        F.coalesce(F.col("matched_rows"), F.lit(0)).cast("bigint").alias("matched_transactions"),
        rnd(rev, 2).alias("revenue"),
        ratio(rev, F.col("cost"), 2).alias("roas"),
        spend_bucket(F.col("cost")).alias("spend_bucket"),
        c.cast("bigint").alias("sends_past_30_days"),
        F.when(c.isNotNull(), frequency_context(c)).alias("frequency_context"))


def campaign_reference_coverage(email: DataFrame, txn: DataFrame) -> DataFrame:
    """Per send, its matched purchases beside how many email purchases of its month name no campaign.

    A high share without a reference means that the matched purchases of that
    month's sends understate what they brought in.
    """
    month = F.trunc("transaction_date", "month")
    months = (txn.where("referral_source = 'Email' and transaction_date is not null")
              .groupBy(month.alias("send_month"))
              .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("campaign_reference").isNull()).alias("missing")))
    sends = email.select("campaign_id", "send_date", F.trunc("send_date", "month").alias("send_month")).distinct()
    dated = F.col("send_month").isNotNull()
    return (sends.join(campaign_match_stats(txn), "campaign_id", "left").join(months, "send_month", "left").select(
        "campaign_id", "send_date", "send_month", F.coalesce("matched_rows", F.lit(0)).alias("matched_purchases"),
        F.when(dated, F.coalesce("n", F.lit(0))).alias("email_purchases"),
        F.when(dated, F.coalesce("missing", F.lit(0))).alias("without_reference"),
        ratio(F.col("missing"), F.col("n"), 1, times=100, out_precision=18).alias("without_reference_pct")))


def social_post_performance(social: DataFrame) -> DataFrame:
    """Reach, engagement and link clicks per platform and post type, ranked by engagement rate."""
    def total(name):
        return F.coalesce(F.sum(name), F.lit(0))

    g = social.groupBy("platform", "post_type").agg(
        F.countDistinct("post_id").alias("posts"), total("impressions").alias("impressions"),
        total("total_engagement").alias("engagement"), total("link_clicks").alias("link_clicks"))
    shown = F.col("impressions")
    return g.select(
        "*", ratio(F.col("engagement"), shown, 2, times=100).alias("engagement_rate_pct"),
        ratio(F.col("link_clicks"), shown, 2, times=100).alias("link_click_rate_pct"),
        rank_desc_nulls_last(safe_div(F.col("engagement"), shown)).alias("engagement_rank"))
