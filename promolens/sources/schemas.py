"""Schemas of the raw exports (all text, in file column order) and of the
clean tables built from them."""

from __future__ import annotations

from pyspark.sql.types import StringType, StructField, StructType

RAW_COLUMNS: dict[str, list[str]] = {
    "staging_email_campaigns": [
        "campaign_id", "campaign_name", "send_date", "emails_sent", "delivered", "opens",
        "clicks", "unsubscribes", "cost"],
    "staging_paid_ads": [
        "ad_id", "date", "platform", "ad_type", "impressions", "clicks", "spend", "revenue",
        "conversions"],
    "staging_social_media_organic": [
        "post_id", "post_date", "platform", "post_type", "impressions", "engagement_string",
        "likes", "comments", "shares", "link_clicks"],
    "staging_customer_transactions": [
        "transaction_id", "customer_id", "transaction_date", "order_value", "items_purchased",
        "referral_source", "campaign_reference", "discount_applied"],
    "staging_customer_master": [
        "customer_id", "signup_date", "age", "state", "customer_segment", "email_opt_in",
        "lifetime_orders"],
    "staging_order_lines": [
        "transaction_id", "product_id", "product_category", "quantity", "line_value"],
    "staging_email_recipients": ["campaign_id", "customer_id"],
}

# The five exports that every full refresh reads; order lines and email recipients have their own jobs.
RAW_TABLES = [t for t in RAW_COLUMNS if t not in ("staging_order_lines", "staging_email_recipients")]


def raw_schema(table: str) -> StructType:
    """All-text schema of a raw export."""
    return StructType([StructField(c, StringType(), True) for c in RAW_COLUMNS[table]])


CLEAN_DDL: dict[str, str] = {
    "clean_email_campaigns": (
        "campaign_id string, campaign_name string, send_date date, emails_sent int, "
        "delivered int, opens int, clicks int, unsubscribes int, cost decimal(10,2), "
        "open_rate_pct decimal(18,2), click_through_rate_pct decimal(18,2), "
        "cost_per_email decimal(18,4)"),
    "clean_paid_ads": (
        "ad_id string, ad_date date, platform string, ad_type string, impressions int, "
        "clicks int, spend decimal(10,2), revenue decimal(10,2), conversions int, "
        "ctr_pct decimal(18,2), cpc decimal(18,2), roas decimal(18,2), roi_pct decimal(18,2)"),
    "clean_social_media_organic": (
        "post_id string, post_date date, platform string, post_type string, impressions int, "
        "likes int, comments int, shares int, link_clicks int, total_engagement int, "
        "engagement_rate_pct decimal(18,2)"),
    "clean_customer_transactions": (
        "transaction_id string, customer_id string, transaction_date date, "
        "order_value decimal(10,2), items_purchased int, referral_source string, "
        "campaign_reference string, discount_applied decimal(10,2), net_revenue decimal(11,2), "
        "avg_item_value decimal(18,2)"),
    "clean_customer_master": (
        "customer_id string, signup_date date, age int, state string, customer_segment string, "
        "email_opt_in boolean, lifetime_orders int, customer_tenure_years int, age_group string"),
}

# Raw export feeding each clean table.
CLEAN_SOURCE = {
    "clean_email_campaigns": "staging_email_campaigns",
    "clean_paid_ads": "staging_paid_ads",
    "clean_social_media_organic": "staging_social_media_organic",
    "clean_customer_transactions": "staging_customer_transactions",
    "clean_customer_master": "staging_customer_master",
}
