"""Hand-worked report cases, laws and plan shapes."""

import datetime as dt
import uuid
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from promolens import jobs
from promolens.plans import campaigns, churn, fatigue, ingest, retention, saturation
from promolens.sources.raw import read_raw
from promolens.sources.schemas import CLEAN_DDL

D = dt.date


def clean(spark, table, rows):
    ddl = CLEAN_DDL[table]
    names = [p.strip().split(" ")[0] for p in ddl.replace("decimal(", "decimal[").split(",")]
    names = [n for n in names if n and not n[0].isdigit()]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], ddl)


def txn_row(tid, cid, day, net, channel="Email", ref=None, disc="0"):
    return dict(transaction_id=tid, customer_id=cid, transaction_date=day,
                order_value=Decimal(net) + Decimal(disc), items_purchased=1, referral_source=channel,
                campaign_reference=ref, discount_applied=Decimal(disc), net_revenue=Decimal(net),
                avg_item_value=None)


def test_monthly_email_frequency_repeats_revenue_per_send(spark):
    email = clean(spark, "clean_email_campaigns", [
        dict(campaign_id=f"C{i}", send_date=D(2024, 1, 3 + i), cost=Decimal("1")) for i in range(3)])
    txn = clean(spark, "clean_customer_transactions", [txn_row("T1", "U", D(2024, 1, 20), "50")])
    cust = clean(spark, "clean_customer_master", [dict(customer_id="U", email_opt_in=True)])
    r = fatigue.email_frequency_response(txn, cust, email).collect()[0]
    assert r.total_revenue == Decimal("150.00") and r.email_frequency_tier == "3-5 - Medium Frequency"
    r = fatigue.email_frequency_response(txn, cust, email, corrected=True).collect()[0]
    assert r.total_revenue == Decimal("50.00")


def test_spend_saturation_previous_bucket_order(spark):
    email = clean(spark, "clean_email_campaigns", [
        dict(campaign_id="L", cost=Decimal("100")), dict(campaign_id="M", cost=Decimal("600")),
        dict(campaign_id="H", cost=Decimal("1500"))])
    txn = clean(spark, "clean_customer_transactions", [
        txn_row("T1", "U", None, "400", ref="L"), txn_row("T2", "U", None, "1800", ref="M"),
        txn_row("T3", "U", None, "3000", ref="H")])
    got = {r.spend_bucket: r.roas_change_from_previous_tier
           for r in saturation.email_spend_saturation(email, txn).collect()}
    assert got == {"High Spend ($1K-$2K)": None, "Low Spend (<$500)": Decimal("2.00"),
                   "Medium Spend ($500-$1K)": Decimal("-1.00")}
    got = {r.spend_bucket: r.roas_change_from_previous_tier
           for r in saturation.email_spend_saturation(email, txn, corrected=True).collect()}
    assert got == {"Low Spend (<$500)": None, "Medium Spend ($500-$1K)": Decimal("-1.00"),
                   "High Spend ($1K-$2K)": Decimal("-1.00")}


def test_underperforming_roi_is_return_on_spend(spark):
    email = clean(spark, "clean_email_campaigns", [dict(campaign_id="C1", cost=Decimal("100"))])
    txn = clean(spark, "clean_customer_transactions", [txn_row("T1", "U", None, "30", ref="C1")])
    r = campaigns.underperforming_emails(email, txn).collect()[0]
    assert r.roi_pct == Decimal("30") and r.money_lost == Decimal("70.00")


def test_onboarding_status_against_as_of(spark):
    cust = clean(spark, "clean_customer_master", [dict(customer_id="U", signup_date=D(2023, 12, 1))])
    email = clean(spark, "clean_email_campaigns", [])
    txn = clean(spark, "clean_customer_transactions", [txn_row("T1", "U", D(2024, 1, 1), "5")])
    r = fatigue.onboarding_intensity_outcomes(cust, email, txn, as_of="2024-03-31").collect()[0]
    assert r.one_time_buyer_count == 1 and r.churned_count == 0
    r = fatigue.onboarding_intensity_outcomes(cust, email, txn, as_of="2024-04-01").collect()[0]
    assert r.churned_count == 1


def test_trailing_send_counts(spark):
    email = clean(spark, "clean_email_campaigns", [
        dict(campaign_id=f"C{i}", send_date=d, delivered=10, unsubscribes=1)
        for i, d in enumerate([D(2024, 1, 1), D(2024, 1, 31), D(2024, 1, 31), D(2024, 2, 1)])])
    txn = clean(spark, "clean_customer_transactions", [])
    got = sorted(r.sends_past_30_days for r in campaigns.campaign_scorecard(email, txn).collect())
    assert got == [1, 3, 3, 3]


def test_attribution_laws(spark, sf01):
    txn_total = jobs.profile_transactions(spark, sf01).collect()[0].total_revenue
    for fn, col in [(jobs.first_touch_attribution, "first_touch_attributed_revenue"),
                    (jobs.last_touch_attribution, "last_touch_attributed_revenue"),
                    (jobs.linear_touch_attribution, "attributed_revenue")]:
        s = fn(spark, sf01).agg(F.sum(col)).collect()[0][0]
        assert abs(s - txn_total) <= Decimal("0.01") * 20


@pytest.mark.parametrize("name", ["channel_scorecard", "segment_overview", "journey_paths",
                                  "onboarding_intensity_outcomes", "unsubscribe_pressure",
                                  "customer_360", "linear_touch_attribution"])
def test_plans_avoid_python_and_nested_loops(spark, sf01, name):
    df = getattr(jobs, name)(spark, sf01)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan
    for line in plan.splitlines():
        # Cross joins only ever attach one-row global aggregates; a nested loop with a
        # join condition would be a range or theta join executed row by row.
        if "BroadcastNestedLoopJoin" in line and not line.rstrip().endswith("Cross"):
            pytest.fail(f"nested loop join in {name}: {line}")


def test_approx_distinct_buyers_within_five_percent(spark, sf01):
    from promolens.plans.inputs import clean_tables
    t = clean_tables(spark, sf01).txn.filter(F.col("transaction_date").isNotNull())
    exact = {(r[0], r[1]): r[2] for r in t.groupBy(
        F.date_format("transaction_date", "yyyy-MM"), "referral_source")
        .agg(F.countDistinct("customer_id")).collect()}
    rows = jobs.approx_distinct_buyers_by_month(spark, sf01).collect()
    assert len(rows) == len(exact)
    for r in rows:
        e = exact[(r.month, r.referral_source)]
        assert abs(r.buyers_estimate - e) <= 0.05 * e


def test_churn_scores_use_nothing_after_their_day_and_beat_recency(spark, sf01):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    txn = ingest.clean_transactions(read_raw(spark, sf01, "staging_customer_transactions"))
    scores = churn.churn_risk_scores(txn, "2024-10-03").checkpoint()
    earlier = churn.churn_risk_scores(txn.where("transaction_date < '2024-10-03'"), "2024-10-03")
    both = scores.join(earlier, ["customer_id", "purchases", "last_purchase_date"])
    assert both.count() == scores.count() == earlier.count() == scores.where("churn_probability between 0 and 1").count()
    assert both.where(F.abs(scores.churn_probability - earlier.churn_probability) > 1e-6).isEmpty()
    known = churn.with_outcome(scores, txn, "2024-10-03").withColumn("last", -F.unix_date("last_purchase_date").cast("double"))
    model, recency = (BinaryClassificationEvaluator(rawPredictionCol=c, labelCol="churned", numBins=0).evaluate(known)
                      for c in ("churn_probability", "last"))
    assert model >= recency


def test_churn_scores_without_an_earlier_period(spark):
    txn = clean(spark, "clean_customer_transactions", [
        txn_row("T1", "U1", D(2024, 9, 1), "5"), txn_row("T1", "U1", D(2024, 9, 1), "5"),
        txn_row("T2", "U2", D(2024, 10, 1), "5"), txn_row("T3", "U3", None, "5"), txn_row("T4", "U4", D(2024, 10, 3), "5")])
    rows = {r.customer_id: r for r in churn.churn_risk_scores(txn, "2024-10-03").collect()}
    assert set(rows) == {"U1", "U2"} and rows["U1"].purchases == 1
    assert 0 < rows["U2"].churn_probability < rows["U1"].churn_probability < 1
    assert churn.churn_risk_scores(txn.limit(0), "2024-10-03").isEmpty()


def test_full_run_stores_every_report_and_repeats(spark, data_root):
    base = f"{spark.sparkContext.getCheckpointDir()}/full-run-{uuid.uuid4().hex}"
    runs = [{r.report: r.rows for r in jobs.full_refresh_and_reports(spark, f"{data_root}/sf0.001", base).collect()} for _ in range(2)]
    assert runs[0] == runs[1] and set(runs[0]) == set(jobs.REPORTS)
    assert runs[0]["channel_scorecard"] == 3


def test_ad_spend_deciles_compare_with_the_next_lower_spend(spark):
    ads = clean(spark, "clean_paid_ads", [dict(
        ad_id=f"A{i}", ad_date=D(2024, 1, i), platform="Google", spend=Decimal(i), revenue=Decimal(10)) for i in range(1, 11)])
    rows = sorted(saturation.ad_spend_deciles(ads).collect(), key=lambda r: r.spend_decile)
    assert [r.avg_daily_spend for r in rows] == list(range(1, 11))
    assert [r.efficiency_trend for r in rows] == ["Stable Returns"] + ["Diminishing Returns"] * 9


def test_fatigue_needs_more_sends_and_falling_rates(spark):
    rates = {1: (1, "50", "20"), 2: (2, "40", "10"), 3: (3, "45", "9"), 4: (1, "30", "5")}
    email = clean(spark, "clean_email_campaigns", [dict(
        campaign_id=f"C{m}{i}", send_date=D(2024, m, 1 + i), open_rate_pct=Decimal(o), click_through_rate_pct=Decimal(c))
        for m, (n, o, c) in rates.items() for i in range(n)])
    signals = [r.fatigue_indicator for r in sorted(fatigue.fatigue_signals(email).collect(), key=lambda r: r.month)]
    assert [s.split(" ")[0] for s in signals] == ["Stable", "FATIGUE", "Healthy", "Stable"]


@pytest.mark.parametrize("customers", [0, 3, 23])
def test_value_deciles_differ_by_one_customer_at_most(spark, customers):
    txn = clean(spark, "clean_customer_transactions",
                [txn_row(f"T{i}", f"U{i:02}", D(2024, 1, 2), str(i // 2)) for i in range(customers)])
    rows = sorted(retention.customer_ltv_deciles(txn).collect(), key=lambda r: r.ltv_decile)
    assert [r.customers for r in rows] == {0: [], 3: [1] * 3, 23: [3] * 3 + [2] * 7}[customers]
    means = [r.revenue / r.customers for r in rows]
    assert means == sorted(means) and sum(r.revenue for r in rows) == sum(i // 2 for i in range(customers))
