"""Cleaning pipelines: hand-worked rows and agreement with the SQL definition."""

import datetime as dt
from decimal import Decimal

import duckdb

from promolens.plans import ingest
from promolens.sources.schemas import RAW_COLUMNS, raw_schema


def raw_df(spark, table, rows):
    cols = RAW_COLUMNS[table]
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], raw_schema(table))


def test_email_caps_and_rates(spark):
    rows = [dict(campaign_id=" E1 ", campaign_name="Newsletter", send_date="2024-03-04",
                 emails_sent="100.0", delivered="120", opens="110", clicks="115", cost="50"),
            dict(campaign_id="E2", campaign_name="Promo", send_date="03-04-2024", emails_sent="10",
                 delivered="10", opens=None, clicks="5", cost="1")]
    out = {r.campaign_id: r for r in ingest.clean_email_campaigns(
        raw_df(spark, "staging_email_campaigns", rows)).collect()}
    e1 = out["E1"]
    assert (e1.emails_sent, e1.delivered, e1.opens, e1.clicks) == (100, 100, 110, 110)
    assert e1.open_rate_pct == Decimal("91.67")
    assert e1.click_through_rate_pct == Decimal("104.55")
    assert e1.cost_per_email == Decimal("0.5000")
    e2 = out["E2"]
    assert e2.clicks is None and e2.open_rate_pct == 0 and e2.click_through_rate_pct == 0
    assert e2.send_date == dt.date(2024, 4, 3)


def test_email_dedup_prefers_greatest_sent_text(spark):
    base = dict(campaign_id="E1", campaign_name="N", send_date="2024-03-04", cost="1")
    rows = [dict(base, emails_sent="9000"), dict(base, emails_sent="10000"),
            dict(base, send_date="03/04/2024", emails_sent="5"), dict(base, campaign_id=None)]
    out = ingest.clean_email_campaigns(raw_df(spark, "staging_email_campaigns", rows)).collect()
    assert sorted(r.emails_sent for r in out) == [5, 9000]
    assert {r.send_date for r in out} == {dt.date(2024, 3, 4)}


def test_email_dates_by_shape(spark):
    rows = [dict(campaign_id=f"E{i}", send_date=d) for i, d in
            enumerate(["03-04-2024", "March 4, 2024", " 2024-03-04", "2023-02-30"])]
    out = {r.campaign_id: r.send_date for r in ingest.clean_email_campaigns(
        raw_df(spark, "staging_email_campaigns", rows)).collect()}
    assert out == {"E0": dt.date(2024, 4, 3), "E1": None, "E2": None, "E3": None}


def test_ads_platforms_money_and_ratios(spark):
    rows = [dict(ad_id="A1", date="03-04-2024", platform="google_ads", impressions="1000.0",
                 clicks="30", spend="60", revenue="$150.00", conversions=""),
            dict(ad_id="A2", platform="fb", spend="60", revenue=""),
            dict(ad_id="A3", platform=" fb ", revenue="$1,200.00"),
            dict(ad_id="A4", platform="tik_tok", date="02-30-2024"),
            dict(ad_id=None, platform="x")]
    out = {r.ad_id: r for r in ingest.clean_paid_ads(raw_df(spark, "staging_paid_ads", rows)).collect()}
    a1 = out["A1"]
    assert a1.ad_date == dt.date(2024, 3, 4) and a1.platform == "Google Ads"
    assert (a1.ctr_pct, a1.cpc, a1.roas, a1.roi_pct) == (Decimal("3.00"), Decimal("2.00"),
                                                         Decimal("2.50"), Decimal("150.00"))
    assert a1.conversions is None
    assert out["A2"].platform == "Facebook" and out["A2"].revenue is None and out["A2"].roi_pct == 0
    assert out["A3"].platform == "Fb" and out["A3"].revenue is None
    assert out["A4"].platform == "Tik_Tok" and out["A4"].ad_date is None
    assert len(out) == 4


def test_social_packed_engagement(spark):
    rows = [dict(post_id="P1", engagement_string="likes:10,shares:2", likes="99", comments="3.0",
                 impressions="200", platform="linkedIn"),
            dict(post_id="P2", engagement_string="likes: 10", likes="7", platform="LinkedIn",
                 post_date="2024-03-04T14:03:00")]
    out = {r.post_id: r for r in ingest.clean_social_posts(
        raw_df(spark, "staging_social_media_organic", rows)).collect()}
    p1 = out["P1"]
    assert (p1.likes, p1.comments, p1.shares, p1.total_engagement) == (10, 3, 2, 15)
    assert p1.engagement_rate_pct == Decimal("7.50")
    assert out["P2"].likes == 7 and out["P2"].platform == "Linkedin"
    assert out["P2"].post_date == dt.date(2024, 3, 4)


def test_transactions_money_and_channels(spark):
    rows = [dict(transaction_id="T1", customer_id="C1", order_value="100.005", items_purchased="0",
                 discount_applied="", referral_source=None),
            dict(transaction_id="T2", customer_id="C1", referral_source=""),
            dict(transaction_id="T3", customer_id="C1", referral_source="PAID_SEARCH"),
            dict(transaction_id="T4", customer_id="C1", referral_source=" email "),
            dict(transaction_id="T5", customer_id="C1", referral_source="affiliate"),
            dict(transaction_id="T6", customer_id=None)]
    out = {r.transaction_id: r for r in ingest.clean_transactions(
        raw_df(spark, "staging_customer_transactions", rows)).collect()}
    t1 = out["T1"]
    assert t1.order_value == Decimal("100.01") and t1.discount_applied == 0
    assert t1.net_revenue == Decimal("100.01") and t1.avg_item_value is None
    assert [out[k].referral_source for k in ("T1", "T2", "T3", "T4", "T5")] == [
        "Unknown", "Unknown", "Paid Search", "Email", "Affiliate"]
    assert "T6" not in out


def test_customers_age_optin_dedup_tenure(spark):
    rows = [dict(customer_id="C1", age="17"), dict(customer_id="C2", age="24"),
            dict(customer_id="C3", age="100.9"), dict(customer_id="C4", age="101"),
            dict(customer_id="C5", email_opt_in=" t ", signup_date="2024-02-28"),
            dict(customer_id="C6", email_opt_in="1.0", signup_date="2024-02-29"),
            dict(customer_id="C7", age="", state=None), dict(customer_id="C7", age=None, state="ca")]
    out = {r.customer_id: r for r in ingest.clean_customers(
        raw_df(spark, "staging_customer_master", rows), "2025-02-28").collect()}
    assert [(out[c].age, out[c].age_group) for c in ("C1", "C2", "C3", "C4")] == [
        (None, "Unknown"), (24, "18-24"), (100, "65+"), (None, "Unknown")]
    assert out["C5"].email_opt_in and not out["C6"].email_opt_in
    assert out["C5"].customer_tenure_years == 1 and out["C6"].customer_tenure_years == 0
    assert out["C7"].age is None and out["C7"].state is None
