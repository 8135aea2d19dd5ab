"""Message-fatigue reports: email pressure against purchases and unsubscribes.

There is no recipient list, so exposure is inferred from the calendar: the
sends of a purchase's month, or the sends within 90 days of a signup.
Sends are tiny next to purchases and customers; they are reduced to
per-month or per-signup-day tables (bounded by the calendar) before meeting
the large tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from promolens.functions.numeric import mean, ratio, rnd, safe_div
from promolens.functions.tiers import first_match
from promolens.plans.campaigns import frequency_context, sends_past_30_days
from promolens.plans.common import rank_desc_nulls_first
from promolens.plans.facts import PurchaseFacts, customer_facts
from promolens.plans.inputs import DEFAULT_AS_OF

ONBOARDING_DAYS = 90


def frequency_tier(n) -> F.Column:
    return first_match([(n == 0, "0 - No Emails"), (n <= 2, "1-2 - Low Frequency"),
                        (n <= 5, "3-5 - Medium Frequency"), (n <= 8, "6-8 - High Frequency")],
                       "9+ - Very High Frequency")


def _email_months(email: DataFrame) -> DataFrame:
    return (email.filter(F.col("send_date").isNotNull())
            .groupBy(F.trunc("send_date", "month").alias("m"))
            .agg(F.count(F.lit(1)).alias("sends"),
                 F.countDistinct("campaign_id").alias("emails")))


def _tier_report(groups: DataFrame) -> DataFrame:
    e, p, r = F.col("emails"), F.col("purchases"), F.col("revenue")
    g = groups.groupBy(frequency_tier(e).alias("email_frequency_tier")).agg(
        F.countDistinct("customer_id").alias("unique_customers"),
        mean(e).alias("ae"), mean(p).alias("ap"), mean(r).alias("ar"), F.sum(r).alias("tr"),
        mean(safe_div(p * 100, e)).alias("conv"), mean(safe_div(r, e)).alias("rpe"))
    return g.select(
        "email_frequency_tier", F.col("unique_customers").cast("bigint"),
        rnd(F.col("ae"), 1, 18).alias("avg_emails"), rnd(F.col("ap"), 2, 18).alias("avg_purchases"),
        rnd(F.col("ar"), 2).alias("avg_revenue"), rnd(F.col("tr"), 2).alias("total_revenue"),
        rnd(F.col("conv"), 2, 18).alias("conversion_rate_pct"),
        rnd(F.col("rpe"), 2).alias("revenue_per_email"),
        rank_desc_nulls_first("rpe").alias("efficiency_rank"))


def email_frequency_response(txn: DataFrame, cust: DataFrame, email: DataFrame,
                             corrected: bool = False) -> DataFrame:
    """Purchase behaviour by the number of campaigns sent in the purchase month.

    By default each purchase pairs with every send of its month, so its
    revenue repeats once per send, and a customer's purchases in months
    without sends (or undated) merge into one group. ``corrected=True``
    groups by customer and purchase month and counts each purchase once.
    Purchases are summed per customer and month before they meet the customer
    table, so a hot account reaches that join as a few rows.
    """
    known = cust.select("customer_id")
    months = _email_months(email)
    if corrected:
        dated = txn.filter(F.col("transaction_date").isNotNull()) \
            .withColumn("m", F.trunc("transaction_date", "month"))
        per = dated.groupBy("customer_id", "m").agg(
            F.countDistinct("transaction_id").alias("purchases"),
            F.sum("net_revenue").alias("revenue"))
        groups = per.join(known, "customer_id", "left_semi").join(months, "m", "left").select(
            "customer_id", F.coalesce(F.col("emails"), F.lit(0)).alias("emails"),
            "purchases", "revenue")
        return _tier_report(groups)
    t = txn.withColumn("pm", F.trunc("transaction_date", "month"))
    t = t.join(months, t["pm"] == months["m"], "left").select(
        "customer_id", "transaction_id", "net_revenue", "m", "sends", "emails")
    per = t.groupBy("customer_id", "m").agg(
        F.countDistinct("transaction_id").alias("purchases"),
        F.sum(F.col("net_revenue") * F.coalesce(F.col("sends"), F.lit(1))).alias("revenue"),
        F.max(F.coalesce(F.col("emails"), F.lit(0))).alias("emails"))
    return _tier_report(per.join(known, "customer_id", "left_semi"))


def onboarding_emails(cust: DataFrame, email: DataFrame, days: int = ONBOARDING_DAYS) -> DataFrame:
    """Per customer, distinct campaigns sent within signup .. signup + ``days``.

    Each send reaches the signup days ``send - days .. send``; expanding the
    sends (not the customers) gives a per-signup-day table bounded by the
    calendar, joined to customers on the signup day.
    """
    sends = email.filter(F.col("send_date").isNotNull()).select("campaign_id", "send_date")
    reach = (sends.withColumn("i", F.explode(F.sequence(F.lit(0), F.lit(days))))
             .select("campaign_id", F.date_sub("send_date", F.col("i")).alias("signup_date"))
             .groupBy("signup_date").agg(F.countDistinct("campaign_id").alias("onboarding_emails")))
    c = cust.select("customer_id", "signup_date")
    return c.join(reach, "signup_date", "left").select(
        "customer_id", F.coalesce(F.col("onboarding_emails"), F.lit(0)).alias("onboarding_emails"))


def _as_of_col(as_of):
    return F.to_date(F.lit(str(as_of if as_of is not None else DEFAULT_AS_OF)[:10]))


def customer_status(last_date, orders, as_of) -> F.Column:
    return first_match([
        (last_date < F.date_sub(_as_of_col(as_of), 90), "Churned"),
        (orders >= 3, "Active Repeat"), (orders == 1, "One-Time Buyer")], "Occasional")


def onboarding_intensity_outcomes(cust: DataFrame, email: DataFrame, txn: DataFrame,
                                  as_of=None, stored: PurchaseFacts | None = None) -> DataFrame:
    """Repeat buying and churn by the number of emails in a customer's first 90 days."""
    ob = onboarding_emails(cust, email)
    f = customer_facts(txn, stored=stored).select("customer_id", "distinct_orders", "ltv", "last_date")
    c = cust.select("customer_id", "signup_date").join(ob, "customer_id").join(f, "customer_id", "left")
    e = F.col("onboarding_emails")
    tier = first_match([(e <= 5, "Low Touch (≤5 emails)"), (e <= 10, "Medium Touch (6-10 emails)"),
                        (e <= 15, "High Touch (11-15 emails)")], "Very High Touch (>15 emails)")
    orders = F.coalesce(F.col("distinct_orders"), F.lit(0))
    status = customer_status(F.col("last_date"), orders, as_of)
    per = c.select(tier.alias("onboarding_intensity"), orders.alias("purchases"), "ltv",
                   F.datediff("last_date", "signup_date").alias("lifespan"), status.alias("status"))
    g = per.groupBy("onboarding_intensity").agg(
        F.count(F.lit(1)).alias("n"), mean(F.col("ltv")).alias("ltv"),
        mean(F.col("purchases")).alias("p"), mean(F.col("lifespan")).alias("life"),
        F.count(F.when(F.col("status") == "Active Repeat", 1)).alias("rep"),
        F.count(F.when(F.col("status") == "Churned", 1)).alias("churn"),
        F.count(F.when(F.col("status") == "One-Time Buyer", 1)).alias("one"))
    n = F.col("n")
    health = F.col("ltv") * (safe_div(F.col("rep"), n) - safe_div(F.col("churn"), n))
    return g.select(
        "onboarding_intensity", n.cast("bigint").alias("total_customers"),
        rnd(F.col("ltv"), 2).alias("avg_ltv"), rnd(F.col("p"), 1, 18).alias("avg_purchases"),
        rnd(F.col("life"), 0, 18).alias("avg_lifespan_days"),
        F.col("rep").cast("bigint").alias("active_repeat_count"),
        F.col("churn").cast("bigint").alias("churned_count"),
        F.col("one").cast("bigint").alias("one_time_buyer_count"),
        ratio(F.col("churn"), n, 1, times=100, out_precision=18).alias("churn_rate_pct"),
        ratio(F.col("rep"), n, 1, times=100, out_precision=18).alias("repeat_customer_rate_pct"),
        rnd(health, 2).alias("customer_health_score"))


def unsubscribe_pressure(email: DataFrame) -> DataFrame:
    """Unsubscribe rates of sends grouped by sends in the trailing 30 days."""
    active = email.filter(F.col("delivered") > 0)
    counts = sends_past_30_days(email)
    j = active.join(counts, active["send_date"].eqNullSafe(counts["send_date"]), "left") \
        .select(active["unsubscribes"], active["delivered"], counts["c"])
    rate = ratio(F.col("unsubscribes"), F.col("delivered"), 3, times=100, out_precision=18)
    per = j.select(frequency_context(F.col("c")).alias("frequency_context"), "c", rate.alias("rate"))
    g = per.groupBy("frequency_context").agg(
        F.count(F.lit(1)).alias("n"), mean(F.col("c")).alias("ac"),
        mean(F.col("rate")).alias("ar"), F.max("rate").alias("mr"))
    ar = F.col("ar")
    return g.select(
        "frequency_context", F.col("n").cast("bigint").alias("campaign_count"),
        rnd(F.col("ac"), 1, 18).alias("avg_campaigns_per_month"),
        rnd(ar, 3, 18).alias("avg_unsubscribe_rate_pct"),
        F.col("mr").cast("decimal(18,3)").alias("max_unsubscribe_rate_pct"),
        first_match([(ar > 0.5, "HIGH RISK - Reduce Frequency"), (ar > 0.3, "MODERATE RISK - Monitor Closely")],
                    "LOW RISK - Healthy Rate").alias("risk_level"))


def fatigue_signals(email: DataFrame) -> DataFrame:
    """Month by month: do more sends come with falling open and click rates?"""
    g = email.groupBy(F.trunc("send_date", "month").alias("m")).agg(
        F.countDistinct("campaign_id").alias("campaigns_sent"),
        rnd(mean(F.col("open_rate_pct")), 2, 18).alias("o"),
        rnd(mean(F.col("click_through_rate_pct")), 2, 18).alias("c"),
        F.sum("unsubscribes").alias("u"), F.sum("delivered").alias("d"))
    w = Window.orderBy(F.col("m").asc_nulls_last())
    o, c, n = F.col("o"), F.col("c"), F.col("campaigns_sent")
    po, pc, pn = F.lag(o).over(w), F.lag(c).over(w), F.lag(n).over(w)
    return g.select(
        F.date_format("m", "yyyy-MM").alias("month"), n.cast("bigint").alias("campaigns_sent"),
        o.alias("avg_open_rate"), c.alias("avg_ctr"),
        ratio(F.col("u"), F.col("d"), 3, times=100, out_precision=18).alias("monthly_unsubscribe_rate"),
        (o - po).cast("decimal(18,2)").alias("mom_open_rate_change"),
        (c - pc).cast("decimal(18,2)").alias("mom_ctr_change"),
        first_match([((o < po) & (c < pc) & (n > pn), "FATIGUE SIGNAL - More sends, worse engagement"),
                     ((o > po) & (n > pn), "Healthy scaling")], "Stable").alias("fatigue_indicator"))
