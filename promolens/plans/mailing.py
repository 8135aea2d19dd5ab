"""Who gets the next email: consent, a gap between sends and a cap on emails a month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolens.sources.storage import read_table, warehouse, write_table

#: Emails a customer may get in RECENT_DAYS days.
NEW_CAP, HIGH_VALUE_CAP, QUIET_CAP, USUAL_CAP = 8, 4, 3, 6
#: Days since signup that a customer counts as new, and without a purchase before one counts as quiet.
NEW_DAYS, QUIET_DAYS = 90, 60
RECENT_DAYS, GAP_DAYS = 30, 2


def next_email_audience(email: DataFrame, recipients: DataFrame, cust: DataFrame, txn: DataFrame, send_day: str) -> DataFrame:
    """Every customer with the decision whether to mail them on ``send_day``, and what it rests on.

    ``recipients`` comes from ``ingest.clean_recipients``. Only sends and
    purchases before ``send_day`` count. Sends are summed up per campaign before
    they meet the recipients, so a list that was mailed many times is read once,
    and each task adds up its part of a customer's emails before the shuffle.
    """
    day = F.lit(send_day).cast("date")
    since = lambda days: F.date_sub(day, days)
    campaigns = email.where(F.col("send_date") < day).select("campaign_id", "send_date").distinct().groupBy("campaign_id").agg(
        F.count_if(F.col("send_date") >= since(RECENT_DAYS)).alias("recent"), F.max("send_date").alias("last"))
    reached = recipients.join(campaigns, "campaign_id").groupBy("customer_id").agg(
        F.sum("recent").alias("emails_30d"), F.max("last").alias("last_email_date"))
    buyers = txn.where((F.col("transaction_date") >= since(QUIET_DAYS)) & (F.col("transaction_date") < day)).select(
        "customer_id", F.lit(True).alias("bought")).distinct()

    cap = (F.when(F.date_diff(day, "signup_date").between(0, NEW_DAYS), NEW_CAP)
           .when(F.lower("customer_segment") == "high value", HIGH_VALUE_CAP)
           .when(F.col("bought").isNull(), QUIET_CAP).otherwise(USUAL_CAP))
    decision = (F.when(~F.col("email_opt_in"), "No consent")
                .when(F.date_diff(day, "last_email_date") < GAP_DAYS, "Too soon")
                .when(F.col("emails_30d") >= F.col("monthly_cap"), "Cap reached").otherwise("Send"))
    known = cust.where("trim(customer_id) <> ''").select("customer_id", "signup_date", "customer_segment", "email_opt_in")
    return (known.join(reached, "customer_id", "left").join(buyers, "customer_id", "left")
            .withColumns({"emails_30d": F.coalesce("emails_30d", F.lit(0)), "monthly_cap": cap})
            .select("customer_id", "emails_30d", "last_email_date", "monthly_cap", decision.alias("decision")))


def store_audience(audience: DataFrame, send_day: str, base: str | None = None) -> DataFrame:
    """Store the customers to mail as ``mailing/<send_day>/send`` and the others, with the reason, as ``mailing/<send_day>/held_back``.

    Both are cut from one stored copy of all decisions, which is returned, so the
    lists agree even if the tables they were made from change meanwhile.
    """
    spark = audience.sparkSession
    wh, name = warehouse(spark, base), f"mailing/{send_day}"
    write_table(audience, spark, wh, f"{name}/decisions")
    stored = read_table(spark, wh, f"{name}/decisions")
    write_table(stored.where("decision = 'Send'").select("customer_id"), spark, wh, f"{name}/send")
    write_table(stored.where("decision <> 'Send'"), spark, wh, f"{name}/held_back")
    return stored
