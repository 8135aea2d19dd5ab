"""Batch jobs: each reads the raw exports under a folder and returns a report.

Every job has the signature ``job(spark, raw_dir)`` and returns a lazy
DataFrame; nothing is collected to the driver. The raw folder holds one
Parquet file or folder per export (``staging_customer_transactions.parquet``
and so on). Jobs whose name ends in ``_corrected`` fix a known flaw of the
classic report of the same name (fan-out double counting, NULL ordering,
month-of-year offsets and the like); see each plan's docstring.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from promolens.plans import (campaigns, channels, churn, discounts, exposure, fatigue, ingest, journeys, mailing, periods, products,
                             profiles, refresh, retention, saturation, segments, touches, trends)
from promolens.plans.inputs import clean_tables, report_as_of
from promolens.sources.raw import read_raw
from promolens.sources.schemas import RAW_TABLES
from promolens.sources.storage import job_dir, read_table


def _t(spark, raw_dir, tables=None):
    return tables if tables is not None else clean_tables(spark, raw_dir)


# Cleaning and profiles -----------------------------------------------------

def ingest_email_campaigns(spark: SparkSession, raw_dir: str) -> DataFrame:
    return refresh.ingest_table(spark, raw_dir, "clean_email_campaigns")


def ingest_paid_ads(spark: SparkSession, raw_dir: str) -> DataFrame:
    return refresh.ingest_table(spark, raw_dir, "clean_paid_ads")


def ingest_social_posts(spark: SparkSession, raw_dir: str) -> DataFrame:
    return refresh.ingest_table(spark, raw_dir, "clean_social_media_organic")


def ingest_transactions(spark: SparkSession, raw_dir: str) -> DataFrame:
    return refresh.ingest_table(spark, raw_dir, "clean_customer_transactions")


def ingest_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    return refresh.ingest_table(spark, raw_dir, "clean_customer_master",
                                as_of=report_as_of(spark))


def ingest_order_lines(spark: SparkSession, raw_dir: str) -> DataFrame:
    return refresh.ingest_order_lines(spark, raw_dir)


def refresh_clean_tables(spark: SparkSession, raw_dir: str) -> DataFrame:
    return refresh.refresh_clean_tables(spark, raw_dir, as_of=report_as_of(spark))


def write_clustered_transactions(spark: SparkSession, raw_dir: str) -> DataFrame:
    return refresh.write_clustered_transactions(spark, raw_dir)


def profile_paid_ads(spark: SparkSession, raw_dir: str) -> DataFrame:
    return profiles.profile_paid_ads(_t(spark, raw_dir).ads)


def profile_social_posts(spark: SparkSession, raw_dir: str) -> DataFrame:
    return profiles.profile_social_posts(_t(spark, raw_dir).social)


def profile_transactions(spark: SparkSession, raw_dir: str) -> DataFrame:
    return profiles.profile_transactions(_t(spark, raw_dir).txn)


def profile_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    return profiles.profile_customers(_t(spark, raw_dir).cust)


def data_quality_audit(spark: SparkSession, raw_dir: str) -> DataFrame:
    return profiles.data_quality_audit({t: read_raw(spark, raw_dir, t) for t in RAW_TABLES})


def customer_360(spark: SparkSession, raw_dir: str, tables=None) -> DataFrame:
    t = _t(spark, raw_dir, tables)
    return profiles.customer_360(t.cust, t.txn, t.email, as_of=report_as_of(spark), stored=t.facts)


def churn_risk_scores(spark: SparkSession, raw_dir: str, tables=None, score_date: str | None = None) -> DataFrame:
    """Churn risk on ``score_date``; by default the last day whose outcome is known on the report day."""
    day = score_date or churn.last_checkable_day(report_as_of(spark))
    return churn.churn_risk_scores(_t(spark, raw_dir, tables).txn, day)


# Channels --------------------------------------------------------------------

def channel_scorecard(spark: SparkSession, raw_dir: str, tables=None) -> DataFrame:
    t = _t(spark, raw_dir, tables)
    return channels.channel_scorecard(t.email, t.ads, t.social, t.txn)


def channel_scorecard_corrected(spark: SparkSession, raw_dir: str, tables=None) -> DataFrame:
    t = _t(spark, raw_dir, tables)
    return channels.channel_scorecard(t.email, t.ads, t.social, t.txn, corrected=True)


def channel_roi_ranking(spark: SparkSession, raw_dir: str, tables=None) -> DataFrame:
    t = _t(spark, raw_dir, tables)
    return channels.channel_roi_ranking(t.email, t.ads, t.social, t.txn)


def channel_roi_ranking_corrected(spark: SparkSession, raw_dir: str, tables=None) -> DataFrame:
    t = _t(spark, raw_dir, tables)
    return channels.channel_roi_ranking(t.email, t.ads, t.social, t.txn, corrected=True)


def channel_budget_actions(spark: SparkSession, raw_dir: str, tables=None) -> DataFrame:
    t = _t(spark, raw_dir, tables)
    return channels.channel_budget_actions(t.email, t.ads, t.social, t.txn)


def channel_headroom(spark: SparkSession, raw_dir: str, tables=None) -> DataFrame:
    t = _t(spark, raw_dir, tables)
    return channels.channel_headroom(t.email, t.ads, t.social, t.txn)


def budget_scenarios(spark: SparkSession, raw_dir: str, tables=None) -> DataFrame:
    t = _t(spark, raw_dir, tables)
    return channels.budget_scenarios(t.email, t.ads, t.txn)


def channel_budget_actions_corrected(spark: SparkSession, raw_dir: str, tables=None) -> DataFrame:
    t = _t(spark, raw_dir, tables)
    return channels.channel_budget_actions(t.email, t.ads, t.social, t.txn, corrected=True)


def channel_headroom_corrected(spark: SparkSession, raw_dir: str, tables=None) -> DataFrame:
    t = _t(spark, raw_dir, tables)
    return channels.channel_headroom(t.email, t.ads, t.social, t.txn, corrected=True)


def budget_scenarios_corrected(spark: SparkSession, raw_dir: str, tables=None) -> DataFrame:
    t = _t(spark, raw_dir, tables)
    return channels.budget_scenarios(t.email, t.ads, t.txn, corrected=True)


def budget_cut_scenarios(spark: SparkSession, raw_dir: str, tables=None) -> DataFrame:
    t = _t(spark, raw_dir, tables)
    return channels.budget_cut_scenarios(t.email, t.ads, t.txn)


# Journeys --------------------------------------------------------------------

def first_touch_attribution(spark: SparkSession, raw_dir: str, tables=None) -> DataFrame:
    t = _t(spark, raw_dir, tables)
    return journeys.first_touch_attribution(t.txn, stored=t.facts)


def last_touch_attribution(spark: SparkSession, raw_dir: str, tables=None) -> DataFrame:
    t = _t(spark, raw_dir, tables)
    return journeys.last_touch_attribution(t.txn, stored=t.facts)


def linear_touch_attribution(spark: SparkSession, raw_dir: str, tables=None) -> DataFrame:
    return journeys.linear_touch_attribution(_t(spark, raw_dir, tables).txn)


def channel_roles(spark: SparkSession, raw_dir: str, tables=None) -> DataFrame:
    return journeys.channel_roles(_t(spark, raw_dir, tables).txn)


def journey_paths(spark: SparkSession, raw_dir: str, tables=None) -> DataFrame:
    return journeys.journey_paths(_t(spark, raw_dir, tables).txn)


def time_to_first_purchase(spark: SparkSession, raw_dir: str, tables=None) -> DataFrame:
    t = _t(spark, raw_dir, tables)
    return journeys.time_to_first_purchase(t.txn, t.cust)


def conversion_speed_by_channel(spark: SparkSession, raw_dir: str, tables=None) -> DataFrame:
    t = _t(spark, raw_dir, tables)
    return journeys.conversion_speed_by_channel(t.txn, t.cust)


def approx_days_to_first_purchase_quantiles(spark: SparkSession, raw_dir: str, tables=None) -> DataFrame:
    t = _t(spark, raw_dir, tables)
    return journeys.approx_days_to_first_purchase_quantiles(t.txn, t.cust)


def purchase_funnel(spark: SparkSession, raw_dir: str, tables=None) -> DataFrame:
    t = _t(spark, raw_dir, tables)
    return journeys.purchase_funnel(t.cust, t.txn)


def touch_count_value(spark: SparkSession, raw_dir: str, tables=None) -> DataFrame:
    t = _t(spark, raw_dir, tables)
    return journeys.touch_count_value(t.txn, stored=t.facts)


def channel_touch_matrix(spark: SparkSession, raw_dir: str, tables=None) -> DataFrame:
    t = _t(spark, raw_dir, tables)
    return retention.channel_touch_matrix(t.txn, stored=t.facts)


def second_purchase_timing(spark: SparkSession, raw_dir: str, tables=None) -> DataFrame:
    return retention.second_purchase_timing(_t(spark, raw_dir, tables).txn)


def last_email_before_purchase(spark: SparkSession, raw_dir: str, tables=None) -> DataFrame:
    t = _t(spark, raw_dir, tables)
    recipients = ingest.clean_recipients(read_raw(spark, raw_dir, "staging_email_recipients"))
    return touches.last_email_before_purchase(t.email, recipients, t.txn)


def removal_effect_attribution(spark: SparkSession, raw_dir: str, tables=None) -> DataFrame:
    return touches.removal_effect_attribution(_t(spark, raw_dir, tables).txn)


def purchase_bursts(spark: SparkSession, raw_dir: str, tables=None, gap_days: int = 30) -> DataFrame:
    return periods.purchase_bursts(_t(spark, raw_dir, tables).txn, gap_days)


# Campaigns -------------------------------------------------------------------

def email_type_performance(spark: SparkSession, raw_dir: str, tables=None) -> DataFrame:
    t = _t(spark, raw_dir, tables)
    return campaigns.email_type_performance(t.email, t.txn)


def paid_ad_performance(spark: SparkSession, raw_dir: str, tables=None) -> DataFrame:
    return campaigns.paid_ad_performance(_t(spark, raw_dir, tables).ads)


def discount_tier_impact(spark: SparkSession, raw_dir: str, tables=None) -> DataFrame:
    return discounts.discount_tier_impact(_t(spark, raw_dir, tables).txn)


def underperforming_emails(spark: SparkSession, raw_dir: str, tables=None) -> DataFrame:
    t = _t(spark, raw_dir, tables)
    return campaigns.underperforming_emails(t.email, t.txn)


def underperforming_ads(spark: SparkSession, raw_dir: str, tables=None) -> DataFrame:
    return campaigns.underperforming_ads(_t(spark, raw_dir, tables).ads)


def scale_up_candidates(spark: SparkSession, raw_dir: str, tables=None) -> DataFrame:
    t = _t(spark, raw_dir, tables)
    return campaigns.scale_up_candidates(t.email, t.txn)


def campaign_profitability(spark: SparkSession, raw_dir: str, tables=None) -> DataFrame:
    t = _t(spark, raw_dir, tables)
    return campaigns.campaign_profitability(t.email, t.txn)


def campaign_scorecard(spark: SparkSession, raw_dir: str, tables=None) -> DataFrame:
    t = _t(spark, raw_dir, tables)
    return campaigns.campaign_scorecard(t.email, t.txn)


def campaign_reference_coverage(spark: SparkSession, raw_dir: str, tables=None) -> DataFrame:
    t = _t(spark, raw_dir, tables)
    return campaigns.campaign_reference_coverage(t.email, t.txn)


def social_post_performance(spark: SparkSession, raw_dir: str, tables=None) -> DataFrame:
    return campaigns.social_post_performance(_t(spark, raw_dir, tables).social)


# Products --------------------------------------------------------------------

def product_mix_by_channel(spark: SparkSession, raw_dir: str, tables=None) -> DataFrame:
    t = _t(spark, raw_dir, tables)
    return products.product_mix_by_channel(t.lines, t.txn)


def products_bought_together(spark: SparkSession, raw_dir: str, tables=None) -> DataFrame:
    return products.products_bought_together(_t(spark, raw_dir, tables).lines)


def order_line_reconciliation(spark: SparkSession, raw_dir: str, tables=None, start_day: str = "2024-07-01") -> DataFrame:
    """Orders compared between the two exports; ``start_day`` is when order lines begin."""
    t = _t(spark, raw_dir, tables)
    return products.order_line_reconciliation(t.lines, t.txn, start_day)


# Segments --------------------------------------------------------------------

def segment_overview(spark: SparkSession, raw_dir: str, tables=None) -> DataFrame:
    t = _t(spark, raw_dir, tables)
    return segments.segment_overview(t.cust, t.txn, stored=t.facts)


def segment_overview_corrected(spark: SparkSession, raw_dir: str, tables=None) -> DataFrame:
    t = _t(spark, raw_dir, tables)
    return segments.segment_overview(t.cust, t.txn, corrected=True, stored=t.facts)


def segment_channel_matrix(spark: SparkSession, raw_dir: str, tables=None) -> DataFrame:
    t = _t(spark, raw_dir, tables)
    return segments.segment_channel_matrix(t.txn, t.cust)


def best_channel_per_segment(spark: SparkSession, raw_dir: str, tables=None) -> DataFrame:
    t = _t(spark, raw_dir, tables)
    return segments.best_channel_per_segment(t.txn, t.cust)


def age_group_value(spark: SparkSession, raw_dir: str, tables=None) -> DataFrame:
    t = _t(spark, raw_dir, tables)
    return segments.age_group_value(t.cust, t.txn, stored=t.facts)


def state_market_tiers(spark: SparkSession, raw_dir: str, tables=None) -> DataFrame:
    t = _t(spark, raw_dir, tables)
    return segments.state_market_tiers(t.cust, t.txn, stored=t.facts)


def opt_in_comparison(spark: SparkSession, raw_dir: str, tables=None) -> DataFrame:
    t = _t(spark, raw_dir, tables)
    return segments.opt_in_comparison(t.cust, t.txn, stored=t.facts)


def opt_in_lift(spark: SparkSession, raw_dir: str, tables=None) -> DataFrame:
    t = _t(spark, raw_dir, tables)
    return segments.opt_in_lift(t.cust, t.txn, stored=t.facts)


def segment_targeting(spark: SparkSession, raw_dir: str, tables=None) -> DataFrame:
    t = _t(spark, raw_dir, tables)
    return segments.segment_targeting(t.cust, t.txn, stored=t.facts)


def repeat_customer_rate(spark: SparkSession, raw_dir: str, tables=None) -> DataFrame:
    t = _t(spark, raw_dir, tables)
    return segments.repeat_customer_rate(t.cust, t.txn)


def segment_price_sensitivity(spark: SparkSession, raw_dir: str, tables=None) -> DataFrame:
    t = _t(spark, raw_dir, tables)
    return segments.segment_price_sensitivity(t.cust, t.txn)


def customer_ltv_deciles(spark: SparkSession, raw_dir: str, tables=None) -> DataFrame:
    t = _t(spark, raw_dir, tables)
    return retention.customer_ltv_deciles(t.txn, stored=t.facts)


# Trends ----------------------------------------------------------------------

def monthly_revenue_trend(spark: SparkSession, raw_dir: str, tables=None) -> DataFrame:
    return trends.monthly_revenue_trend(_t(spark, raw_dir, tables).txn)


def monthly_revenue_trend_corrected(spark: SparkSession, raw_dir: str, tables=None) -> DataFrame:
    return trends.monthly_revenue_trend(_t(spark, raw_dir, tables).txn, corrected=True)


def day_of_week_performance(spark: SparkSession, raw_dir: str, tables=None) -> DataFrame:
    return trends.day_of_week_performance(_t(spark, raw_dir, tables).txn)


def weekend_vs_weekday(spark: SparkSession, raw_dir: str, tables=None) -> DataFrame:
    return trends.weekend_vs_weekday(_t(spark, raw_dir, tables).txn)


def quarterly_seasonality(spark: SparkSession, raw_dir: str, tables=None) -> DataFrame:
    return trends.quarterly_seasonality(_t(spark, raw_dir, tables).txn)


def email_monthly_trend(spark: SparkSession, raw_dir: str, tables=None) -> DataFrame:
    return trends.email_monthly_trend(_t(spark, raw_dir, tables).email)


def ad_cost_trend(spark: SparkSession, raw_dir: str, tables=None) -> DataFrame:
    return trends.ad_cost_trend(_t(spark, raw_dir, tables).ads)


def signup_cohorts(spark: SparkSession, raw_dir: str, tables=None) -> DataFrame:
    t = _t(spark, raw_dir, tables)
    return trends.signup_cohorts(t.cust, t.txn, stored=t.facts)


def trend_summary(spark: SparkSession, raw_dir: str, tables=None) -> DataFrame:
    return trends.trend_summary(_t(spark, raw_dir, tables).txn)


def trend_summary_corrected(spark: SparkSession, raw_dir: str, tables=None) -> DataFrame:
    return trends.trend_summary(_t(spark, raw_dir, tables).txn, corrected=True)


def approx_distinct_buyers_by_month(spark: SparkSession, raw_dir: str, tables=None) -> DataFrame:
    return trends.approx_distinct_buyers_by_month(_t(spark, raw_dir, tables).txn)


def revenue_subtotals(spark: SparkSession, raw_dir: str, tables=None) -> DataFrame:
    t = _t(spark, raw_dir, tables)
    return periods.revenue_subtotals(t.txn, t.cust)


def active_buyers_trend(spark: SparkSession, raw_dir: str, tables=None, base: str | None = None) -> DataFrame:
    """Adds the purchases to the daily summaries stored for this export folder, then reads only those."""
    folder = job_dir(spark, "active_buyers_trend", raw_dir, base)
    periods.add_daily_buyers(spark, _t(spark, raw_dir, tables).txn, folder)
    return periods.active_buyers_trend(read_table(spark, folder, periods.DAILY_BUYERS))


# Discounts -------------------------------------------------------------------

def discount_acquisition_value(spark: SparkSession, raw_dir: str, tables=None) -> DataFrame:
    t = _t(spark, raw_dir, tables)
    return discounts.discount_acquisition_value(t.txn, stored=t.facts)


def discount_acquisition_value_corrected(spark: SparkSession, raw_dir: str, tables=None) -> DataFrame:
    t = _t(spark, raw_dir, tables)
    return discounts.discount_acquisition_value(t.txn, corrected=True, stored=t.facts)


def discount_escalation(spark: SparkSession, raw_dir: str, tables=None) -> DataFrame:
    t = _t(spark, raw_dir, tables)
    return discounts.discount_escalation(t.txn, stored=t.facts)


def discount_retention_curve(spark: SparkSession, raw_dir: str, tables=None) -> DataFrame:
    t = _t(spark, raw_dir, tables)
    return discounts.discount_retention_curve(t.txn, stored=t.facts)


def discount_retention_curve_corrected(spark: SparkSession, raw_dir: str, tables=None) -> DataFrame:
    t = _t(spark, raw_dir, tables)
    return discounts.discount_retention_curve(t.txn, corrected=True, stored=t.facts)


def discount_ltv_premium(spark: SparkSession, raw_dir: str, tables=None) -> DataFrame:
    t = _t(spark, raw_dir, tables)
    return discounts.discount_ltv_premium(t.txn, stored=t.facts)


def discount_ltv_premium_corrected(spark: SparkSession, raw_dir: str, tables=None) -> DataFrame:
    t = _t(spark, raw_dir, tables)
    return discounts.discount_ltv_premium(t.txn, corrected=True, stored=t.facts)


# Saturation and fatigue ------------------------------------------------------

def email_spend_saturation(spark: SparkSession, raw_dir: str, tables=None) -> DataFrame:
    t = _t(spark, raw_dir, tables)
    return saturation.email_spend_saturation(t.email, t.txn)


def email_spend_saturation_corrected(spark: SparkSession, raw_dir: str, tables=None) -> DataFrame:
    t = _t(spark, raw_dir, tables)
    return saturation.email_spend_saturation(t.email, t.txn, corrected=True)


def ad_spend_deciles(spark: SparkSession, raw_dir: str, tables=None) -> DataFrame:
    return saturation.ad_spend_deciles(_t(spark, raw_dir, tables).ads)


def email_frequency_response(spark: SparkSession, raw_dir: str, tables=None) -> DataFrame:
    t = _t(spark, raw_dir, tables)
    return fatigue.email_frequency_response(t.txn, t.cust, t.email)


def email_frequency_response_corrected(spark: SparkSession, raw_dir: str, tables=None) -> DataFrame:
    t = _t(spark, raw_dir, tables)
    return fatigue.email_frequency_response(t.txn, t.cust, t.email, corrected=True)


def onboarding_intensity_outcomes(spark: SparkSession, raw_dir: str, tables=None) -> DataFrame:
    t = _t(spark, raw_dir, tables)
    return fatigue.onboarding_intensity_outcomes(t.cust, t.email, t.txn, as_of=report_as_of(spark), stored=t.facts)


def unsubscribe_pressure(spark: SparkSession, raw_dir: str, tables=None) -> DataFrame:
    return fatigue.unsubscribe_pressure(_t(spark, raw_dir, tables).email)


def fatigue_signals(spark: SparkSession, raw_dir: str, tables=None) -> DataFrame:
    return fatigue.fatigue_signals(_t(spark, raw_dir, tables).email)


def email_exposure_lift(spark: SparkSession, raw_dir: str, tables=None) -> DataFrame:
    t = _t(spark, raw_dir, tables)
    return exposure.email_exposure_lift(t.email, read_raw(spark, raw_dir, "staging_email_recipients"), t.cust, t.txn)


#: The first Tuesday of the exports' last month.
DEFAULT_SEND_DAY = "2024-12-03"


def next_email_audience(spark: SparkSession, raw_dir: str, tables=None, send_day: str = DEFAULT_SEND_DAY) -> DataFrame:
    """Decide for every customer whether the email of ``send_day`` may go to them, and store the mailing list."""
    t = _t(spark, raw_dir, tables)
    recipients = ingest.clean_recipients(read_raw(spark, raw_dir, "staging_email_recipients"))
    return mailing.store_audience(mailing.next_email_audience(t.email, recipients, t.cust, t.txn, send_day), send_day)


# The analytical reports a full scheduled run stores, in run order.
REPORTS = [
    "channel_scorecard", "channel_roi_ranking", "channel_budget_actions",
    "time_to_first_purchase", "journey_paths", "purchase_funnel", "first_touch_attribution",
    "last_touch_attribution", "channel_roles", "conversion_speed_by_channel", "touch_count_value",
    "email_type_performance", "paid_ad_performance", "discount_tier_impact",
    "underperforming_emails", "underperforming_ads", "scale_up_candidates",
    "campaign_profitability", "segment_overview", "segment_channel_matrix",
    "best_channel_per_segment", "age_group_value", "state_market_tiers", "opt_in_comparison",
    "opt_in_lift", "segment_targeting", "monthly_revenue_trend", "day_of_week_performance",
    "weekend_vs_weekday", "quarterly_seasonality", "email_monthly_trend", "ad_cost_trend",
    "signup_cohorts", "trend_summary", "discount_acquisition_value", "discount_escalation",
    "discount_retention_curve", "discount_ltv_premium", "email_spend_saturation",
    "ad_spend_deciles", "channel_headroom", "budget_scenarios", "email_frequency_response",
    "onboarding_intensity_outcomes", "unsubscribe_pressure", "fatigue_signals",
    "repeat_customer_rate",
]


#: So many reports of a full run are computed at the same time.
REPORTS_AT_ONCE = 4


def full_refresh_and_reports(spark: SparkSession, raw_dir: str, base: str | None = None) -> DataFrame:
    """The whole scheduled run: rebuild the clean tables, then store every report.

    All reports read the freshly stored clean tables with one as-of day. Several
    are stored at a time, so that cores don't wait for the last task of each.
    Returns one row per report with its row count, read from the stored
    report.
    """
    from functools import reduce
    from multiprocessing.pool import ThreadPool

    from pyspark import inheritable_thread_target
    from pyspark.sql import functions as F

    from promolens.sources.storage import read_table, warehouse, write_table

    wh = warehouse(spark, base)
    as_of = report_as_of(spark)
    refresh.refresh_clean_tables(spark, raw_dir, as_of=as_of, base=wh)
    stored = refresh.clean_tables_from_warehouse(spark, wh, as_of)

    def store(name: str) -> None:
        write_table(globals()[name](spark, raw_dir, tables=stored), spark, wh, f"reports/{name}")

    with ThreadPool(REPORTS_AT_ONCE) as pool:
        pool.map(inheritable_thread_target(spark)(store), REPORTS, chunksize=1)
    return reduce(DataFrame.unionByName, [
        read_table(spark, wh, f"reports/{name}").agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(F.lit(name).alias("report"), "rows")
        for name in REPORTS])
