"""One-row checks of the clean tables, and a data-quality audit of the raw exports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolens.functions.numeric import mean, rnd
from promolens.functions.parse import (
    ad_day, email_send_date, plain_date, strip_currency, to_number)
from promolens.plans.fatigue import customer_status, onboarding_emails
from promolens.plans.facts import PurchaseFacts, customer_facts
from promolens.sources.schemas import RAW_COLUMNS


def profile_paid_ads(ads: DataFrame) -> DataFrame:
    return ads.agg(
        F.lit("Clean Paid Ads").alias("table_name"), F.count(F.lit(1)).alias("total_rows"),
        F.countDistinct("platform").alias("unique_platforms"),
        F.min("ad_date").alias("earliest_date"), F.max("ad_date").alias("latest_date"))


def profile_social_posts(social: DataFrame) -> DataFrame:
    return social.agg(
        F.lit("Clean Social Media").alias("table_name"), F.count(F.lit(1)).alias("total_rows"),
        F.countDistinct("platform").alias("unique_platforms"),
        mean(F.col("engagement_rate_pct")).cast("double").alias("avg_engagement_rate"),
        F.min("post_date").alias("earliest_date"), F.max("post_date").alias("latest_date"))


def profile_transactions(txn: DataFrame) -> DataFrame:
    return txn.agg(
        F.lit("Clean Transactions").alias("table_name"), F.count(F.lit(1)).alias("total_rows"),
        F.countDistinct("customer_id").alias("unique_customers"),
        F.countDistinct("referral_source").alias("unique_sources"),
        rnd(F.sum("net_revenue"), 2).alias("total_revenue"),
        F.min("transaction_date").alias("earliest_transaction"),
        F.max("transaction_date").alias("latest_transaction"))


def profile_customers(cust: DataFrame) -> DataFrame:
    return cust.agg(
        F.lit("Clean Customer Master").alias("table_name"), F.count(F.lit(1)).alias("total_rows"),
        F.countDistinct("customer_id").alias("unique_customers"),
        F.count(F.when(F.col("age").isNull(), 1)).alias("missing_age"),
        F.count(F.when(F.col("state").isNull(), 1)).alias("missing_state"),
        F.count(F.when(F.col("email_opt_in"), 1)).alias("opted_in_count"),
        F.min("signup_date").alias("earliest_signup"), F.max("signup_date").alias("latest_signup"))


def _count_parse(raw: str) -> F.Column:
    return F.floor(to_number(raw)).try_cast("int")


def _money_parse(raw: str, precision: int = 10) -> F.Column:
    return F.round(to_number(raw), 2).try_cast(f"decimal({precision},2)")


def _packed_any(es: F.Column) -> F.Column:
    return (F.regexp_extract(es, r"likes:(\d+)", 1) != "") | \
        (F.regexp_extract(es, r"comments:(\d+)", 1) != "") | \
        (F.regexp_extract(es, r"shares:(\d+)", 1) != "")


def _parsers(table: str) -> dict[str, F.Column]:
    """Clean reading of each parsed raw column (text columns are absent)."""
    c = F.col
    if table == "staging_email_campaigns":
        p = {k: _count_parse(k) for k in ("emails_sent", "delivered", "opens", "clicks", "unsubscribes")}
        p.update(send_date=email_send_date(c("send_date")), cost=_money_parse("cost"))
    elif table == "staging_paid_ads":
        p = {k: _count_parse(k) for k in ("impressions", "clicks", "conversions")}
        p.update(date=ad_day(c("date")), spend=_money_parse("spend"),
                 revenue=F.round(strip_currency("revenue").try_cast("decimal(38,10)"), 2)
                 .try_cast("decimal(10,2)"))
    elif table == "staging_social_media_organic":
        p = {k: _count_parse(k) for k in ("impressions", "likes", "comments", "shares", "link_clicks")}
        p.update(post_date=plain_date(c("post_date")),
                 engagement_string=F.when(_packed_any(c("engagement_string")), F.lit(1)))
    elif table == "staging_customer_transactions":
        p = {"transaction_date": plain_date(c("transaction_date")),
             "order_value": _money_parse("order_value"),
             "items_purchased": _count_parse("items_purchased"),
             "discount_applied": _money_parse("discount_applied")}
    else:
        p = {"signup_date": plain_date(c("signup_date")), "age": _count_parse("age"),
             "lifetime_orders": _count_parse("lifetime_orders")}
    return p


def _invalid_rules(table: str) -> dict[str, F.Column]:
    if table == "staging_customer_master":
        a = _count_parse("age")
        return {"age": a.isNotNull() & ~a.between(18, 100)}
    if table == "staging_email_campaigns":
        s, d, o, k = (_count_parse(x) for x in ("emails_sent", "delivered", "opens", "clicks"))
        return {"delivered": d > s, "opens": o > F.coalesce(d, s), "clicks": k > F.coalesce(o, F.lit(0))}
    return {}


def data_quality_audit_table(raw: DataFrame, table: str) -> DataFrame:
    """Per raw column: rows, NULLs, blanks, padded, unparseable and rule-breaking values."""
    parsers, rules = _parsers(table), _invalid_rules(table)
    aggs = [F.count(F.lit(1)).alias("rows")]
    for col in RAW_COLUMNS[table]:
        v = F.col(col)
        blank = F.trim(v) == ""
        aggs += [
            F.count(F.when(v.isNull(), 1)).alias(f"{col}__null"),
            F.count(F.when(blank, 1)).alias(f"{col}__blank"),
            F.count(F.when(~blank & (v != F.trim(v)), 1)).alias(f"{col}__padded"),
            (F.count(F.when(~blank & parsers[col].isNull(), 1)) if col in parsers else F.lit(0))
            .alias(f"{col}__unparseable"),
            (F.count(F.when(rules[col], 1)) if col in rules else F.lit(0)).alias(f"{col}__invalid"),
        ]
    one = raw.agg(*aggs)
    names = ["column_name", "null_values", "blank_values", "padded_values", "unparseable_values",
             "invalid_values"]
    structs = [F.struct(F.lit(c).alias(names[0]), *[F.col(f"{c}__{k}").cast("bigint").alias(n) for k, n in
                        zip(("null", "blank", "padded", "unparseable", "invalid"), names[1:])])
               for c in RAW_COLUMNS[table]]
    return one.select(F.lit(table).alias("table_name"), F.inline(F.array(*structs)),
                      F.col("rows").cast("bigint")).select(
        "table_name", "column_name", "rows", *names[1:])


def data_quality_audit(raws: dict[str, DataFrame]) -> DataFrame:
    """Audit of every raw table: one row per table and column."""
    parts = [data_quality_audit_table(df, t) for t, df in raws.items()]
    return reduce(DataFrame.unionByName, parts)


def customer_360(cust: DataFrame, txn: DataFrame, email: DataFrame, as_of=None,
                 stored: PurchaseFacts | None = None) -> DataFrame:
    """One row per customer in the master or the purchases: profile, history, status."""
    facts = customer_facts(txn, stored=stored)
    ob = onboarding_emails(cust, email)
    c = cust.select("customer_id", "signup_date", "customer_segment", "age_group", "email_opt_in",
                    F.lit(True).alias("in_master")).join(ob, "customer_id", "left")
    j = c.join(facts, "customer_id", "full_outer")
    orders = F.coalesce(F.col("distinct_orders"), F.lit(0))
    return j.select(
        "customer_id", F.coalesce(F.col("in_master"), F.lit(False)).alias("in_master"),
        "signup_date", "customer_segment", "age_group", "email_opt_in",
        F.coalesce(F.col("purchases"), F.lit(0)).cast("bigint").alias("purchases"),
        orders.cast("bigint").alias("distinct_orders"),
        F.col("ltv").cast("decimal(38,2)").alias("lifetime_revenue"),
        F.col("first_date").alias("first_purchase_date"),
        F.col("last_date").alias("last_purchase_date"),
        "first_channel", "last_channel",
        (F.col("min_discount") > 0).alias("discount_acquired"),
        F.coalesce(F.col("onboarding_emails"), F.lit(0)).cast("bigint").alias("onboarding_emails"),
        customer_status(F.col("last_date"), orders, as_of).alias("customer_status"))
