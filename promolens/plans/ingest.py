"""Cleaning pipelines: raw all-text exports to typed clean tables.

Each pipeline is a single select/filter (plus a keyed dedup for email sends
and customers), so Spark runs it as one narrow, codegen'd stage per input
split. Unparseable values become NULL rather than aborting the load.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promolens.functions.parse import (
    ad_day, blank_to_null, email_send_date, is_true_flag, plain_date, strip_currency,
    title_case, to_count, to_money, to_number)
from promolens.functions.tiers import first_match
from promolens.operators.dedup import keep_first


def _as_of(as_of) -> Column:
    if as_of is None:
        return F.current_date()
    if isinstance(as_of, Column):
        return as_of
    if isinstance(as_of, (_dt.date, _dt.datetime)):
        as_of = as_of.isoformat()[:10]
    return F.to_date(F.lit(str(as_of)))


def _rate(num: Column, den: Column, digits: int, times: int) -> Column:
    """Rounded ``num/den*times``; 0 when either is NULL or ``den`` is 0."""
    n = num.cast("decimal(24,6)")
    d = den.cast("decimal(24,6)")
    q = F.when(d != 0, n / d)
    return F.round(F.coalesce(q, F.lit(0)) * F.lit(times), digits)


# Age bands used by the customer table and every age report.
AGE_GROUPS = ["18-24", "25-34", "35-44", "45-54", "55-64", "65+"]


def age_group(age: Column) -> Column:
    """Age band label; NULL age gives 'Unknown'."""
    return first_match([
        (age.between(18, 24), "18-24"),
        (age.between(25, 34), "25-34"),
        (age.between(35, 44), "35-44"),
        (age.between(45, 54), "45-54"),
        (age.between(55, 64), "55-64"),
        (age >= 65, "65+"),
    ], "Unknown")


def dedup_email_sends(raw: DataFrame) -> DataFrame:
    """One raw row per send (trimmed id, raw name, raw date); NULL ids dropped.

    The survivor has the greatest ``emails_sent`` text (NULL first), then the
    smallest remaining texts in column order.
    """
    return keep_first(
        raw.filter(F.col("campaign_id").isNotNull()),
        keys=[F.trim("campaign_id"), F.col("campaign_name"), F.col("send_date")],
        order=[F.col("emails_sent").desc_nulls_first()] + [
            F.col(c).asc_nulls_last() for c in
            ("campaign_id", "delivered", "opens", "clicks", "unsubscribes", "cost")],
    )


def type_email_sends(kept: DataFrame) -> DataFrame:
    """Type deduplicated raw email rows, capping the funnel and deriving rates.

    Funnel counts are capped at the stage before, each test reading
    uncapped values; rates read the uncapped values and are 0 when
    undefined.
    """
    typed = kept.select(
        F.trim("campaign_id").alias("campaign_id"),
        F.trim("campaign_name").alias("campaign_name"),
        email_send_date("send_date").alias("send_date"),
        to_count("emails_sent").alias("emails_sent"),
        to_count("delivered").alias("delivered"),
        to_count("opens").alias("opens"),
        to_count("clicks").alias("clicks"),
        to_count("unsubscribes").alias("unsubscribes"),
        to_money("cost").alias("cost"),
    )
    sent, dlv, opn, clk = (F.col(c) for c in ("emails_sent", "delivered", "opens", "clicks"))
    return typed.select(
        "campaign_id", "campaign_name", "send_date", "emails_sent",
        F.when(dlv > sent, sent).otherwise(dlv).alias("delivered"),
        F.when(opn > F.coalesce(dlv, sent), F.coalesce(dlv, sent)).otherwise(opn).alias("opens"),
        F.when(clk > F.coalesce(opn, F.lit(0)), opn).otherwise(clk).alias("clicks"),
        "unsubscribes", "cost",
        _rate(opn, dlv, 2, 100).cast("decimal(18,2)").alias("open_rate_pct"),
        _rate(clk, opn, 2, 100).cast("decimal(18,2)").alias("click_through_rate_pct"),
        _rate(F.col("cost"), sent, 4, 1).cast("decimal(18,4)").alias("cost_per_email"),
    )


def clean_email_campaigns(raw: DataFrame) -> DataFrame:
    """One typed row per distinct send, with capped funnel counts and rates."""
    return type_email_sends(dedup_email_sends(raw))


def canonical_platform(raw_platform: Column) -> Column:
    """Ad platform name: Google Ads, Facebook, Instagram, LinkedIn, else title case."""
    up = F.upper(raw_platform)
    return (
        F.when(F.upper(F.regexp_replace(raw_platform, "_", " ")).contains("GOOGLE"),
               F.lit("Google Ads"))
        .when(up.isin("FACEBOOK", "FB"), F.lit("Facebook"))
        .when(up == "INSTAGRAM", F.lit("Instagram"))
        .when(up == "LINKEDIN", F.lit("LinkedIn"))
        .otherwise(title_case(F.trim(raw_platform)))
    )


def clean_paid_ads(raw: DataFrame) -> DataFrame:
    """Typed ad rows (repeats kept) with CTR, CPC, ROAS and ROI, 0 when undefined."""
    typed = raw.filter(F.col("ad_id").isNotNull()).select(
        F.trim("ad_id").alias("ad_id"),
        ad_day("date").alias("ad_date"),
        canonical_platform(F.col("platform")).alias("platform"),
        F.trim("ad_type").alias("ad_type"),
        to_count("impressions").alias("impressions"),
        to_count("clicks").alias("clicks"),
        to_money("spend").alias("spend"),
        to_money(strip_currency("revenue")).alias("revenue"),
        to_count("conversions").alias("conversions"),
    )
    imp, clk, spend, rev = (F.col(c) for c in ("impressions", "clicks", "spend", "revenue"))
    return typed.select(
        "*",
        _rate(clk, imp, 2, 100).cast("decimal(18,2)").alias("ctr_pct"),
        _rate(spend, clk, 2, 1).cast("decimal(18,2)").alias("cpc"),
        _rate(rev, spend, 2, 1).cast("decimal(18,2)").alias("roas"),
        _rate(rev - spend, spend, 2, 100).cast("decimal(18,2)").alias("roi_pct"),
    )


def _packed(es: Column, key: str) -> Column:
    digits = F.regexp_extract(es, key + r":(\d+)", 1)
    return F.when(digits != "", digits).try_cast("int")


def clean_social_posts(raw: DataFrame) -> DataFrame:
    """Typed posts (repeats kept); packed ``likes:n,...`` text wins over the columns."""
    es = F.col("engagement_string")
    typed = raw.filter(F.col("post_id").isNotNull()).select(
        F.trim("post_id").alias("post_id"),
        plain_date("post_date").alias("post_date"),
        title_case(F.trim("platform")).alias("platform"),
        F.trim("post_type").alias("post_type"),
        to_count("impressions").alias("impressions"),
        F.coalesce(_packed(es, "likes"), to_count("likes")).alias("likes"),
        F.coalesce(_packed(es, "comments"), to_count("comments")).alias("comments"),
        F.coalesce(_packed(es, "shares"), to_count("shares")).alias("shares"),
        to_count("link_clicks").alias("link_clicks"),
    )
    total = (F.coalesce(F.col("likes"), F.lit(0)) + F.coalesce(F.col("comments"), F.lit(0))
             + F.coalesce(F.col("shares"), F.lit(0)))
    return typed.select(
        "*", total.alias("total_engagement"),
        _rate(total, F.col("impressions"), 2, 100).cast("decimal(18,2)")
        .alias("engagement_rate_pct"),
    )


def canonical_referral(raw_source: Column) -> Column:
    """Referral channel: Unknown, Email, Paid Search, Social, Organic, Direct, else title case."""
    t = F.upper(F.trim(raw_source))
    return (
        F.when(raw_source.isNull() | t.isin("", "UNKNOWN"), F.lit("Unknown"))
        .when(t == "EMAIL", F.lit("Email"))
        .when(F.upper(F.regexp_replace(F.trim(raw_source), "_", " ")).like("%PAID%SEARCH%"),
              F.lit("Paid Search"))
        .when(t == "SOCIAL", F.lit("Social"))
        .when(t == "ORGANIC", F.lit("Organic"))
        .when(t == "DIRECT", F.lit("Direct"))
        .otherwise(title_case(F.trim(raw_source)))
    )


def clean_transactions(raw: DataFrame) -> DataFrame:
    """Typed purchases (repeats kept) with canonical channel and net revenue."""
    typed = raw.filter(F.col("transaction_id").isNotNull() & F.col("customer_id").isNotNull()) \
        .select(
            F.trim("transaction_id").alias("transaction_id"),
            F.trim("customer_id").alias("customer_id"),
            plain_date("transaction_date").alias("transaction_date"),
            to_money("order_value").alias("order_value"),
            to_count("items_purchased").alias("items_purchased"),
            canonical_referral(F.col("referral_source")).alias("referral_source"),
            blank_to_null("campaign_reference").alias("campaign_reference"),
            F.coalesce(to_money("discount_applied"), F.lit(0).cast("decimal(10,2)"))
            .alias("discount_applied"),
        )
    ov, items = F.col("order_value"), F.col("items_purchased")
    return typed.select(
        "*",
        (ov - F.col("discount_applied")).cast("decimal(11,2)").alias("net_revenue"),
        F.round(F.when(items != 0, ov.cast("decimal(24,6)") / items.cast("decimal(24,6)")), 2)
        .cast("decimal(18,2)").alias("avg_item_value"),
    )


def customer_preference() -> list[Column]:
    """Most complete raw customer record first: age present, state present,
    greatest signup text (NULL first), then the smallest remaining texts."""
    return [
        F.col("age").isNull().asc(),
        F.col("state").isNull().asc(),
        F.col("signup_date").desc_nulls_first(),
    ] + [F.col(c).asc_nulls_last() for c in
         ("customer_id", "age", "state", "customer_segment", "email_opt_in", "lifetime_orders")]


def dedup_customers(raw: DataFrame) -> DataFrame:
    """One raw row per trimmed customer id, the most complete record first."""
    return keep_first(raw.filter(F.col("customer_id").isNotNull()),
                      keys=[F.trim("customer_id")], order=customer_preference())


def type_customers(kept: DataFrame, as_of=None) -> DataFrame:
    """Type deduplicated raw customer rows."""
    age_num = F.floor(to_number("age")).try_cast("int")
    typed = kept.select(
        F.trim("customer_id").alias("customer_id"),
        plain_date("signup_date").alias("signup_date"),
        F.when(age_num.between(18, 100), age_num).alias("age"),
        F.upper(F.trim("state")).alias("state"),
        F.trim("customer_segment").alias("customer_segment"),
        is_true_flag("email_opt_in").alias("email_opt_in"),
        to_count("lifetime_orders").alias("lifetime_orders"),
    )
    return typed.select(
        "*",
        F.timestamp_diff("YEAR", F.col("signup_date"), _as_of(as_of)).cast("int")
        .alias("customer_tenure_years"),
        age_group(F.col("age")).alias("age_group"),
    )


def clean_customers(raw: DataFrame, as_of=None) -> DataFrame:
    """One typed record per customer with validated age, opt-in, tenure and age band."""
    return type_customers(dedup_customers(raw), as_of)


#: So many order lines fill about 100 MB of a task's memory while repeats are removed.
LINES_PER_TASK = 250_000


def clean_order_lines(raw: DataFrame) -> DataFrame:
    """Typed order lines, each distinct line once; lines without an order or product id are dropped.

    Lines are dealt out by order before repeats are removed, so that basket and
    product-mix plans go on by order without another shuffle. There is a task for
    every ``LINES_PER_TASK`` lines, so that a larger export takes more tasks and not
    more memory in each.
    """
    tasks = max(raw.sparkSession.sparkContext.defaultParallelism, raw.count() // LINES_PER_TASK + 1)
    lines = raw.select(
        blank_to_null("transaction_id").alias("transaction_id"),
        F.upper(blank_to_null("product_id")).alias("product_id"),
        F.coalesce(title_case(blank_to_null("product_category")), F.lit("Unknown")).alias("product_category"),
        to_count("quantity").alias("quantity"),
        to_money("line_value").alias("line_value"),
    )
    return lines.dropna(subset=["transaction_id", "product_id"]).repartition(tasks, "transaction_id").distinct()


def clean_recipients(raw: DataFrame) -> DataFrame:
    """Which customer is on the list of which email campaign, each pair once; rows without either id are dropped."""
    return raw.select(*[blank_to_null(c).alias(c) for c in ("campaign_id", "customer_id")]).dropna().distinct()
