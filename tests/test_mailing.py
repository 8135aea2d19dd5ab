"""The next email's audience: a hand-worked case for every rule, and a plain loop over the clean rows."""

import datetime as dt
from collections import defaultdict

from promolens.plans import ingest
from promolens.plans.inputs import clean_tables
from promolens.plans.mailing import next_email_audience, store_audience
from promolens.sources.raw import read_raw
from promolens.sources.storage import checkpoint_base, read_table

DAY = dt.date(2024, 12, 3)


def ago(days):
    return DAY - dt.timedelta(days=days)


def test_every_rule_by_hand(spark):
    # Made-up customers: id, days since signup, segment, consent.
    cust = [("no", 400, "New", False), ("new", 90, "High Value", True), ("old", 91, "HIGH value", True), ("quiet", 400, None, True),
            ("buyer", None, "Low Value", True), ("soon", 400, "Low Value", True), ("later", -1, "Low Value", True), (" ", 5, "New", True), (None, 5, "New", True)]
    cust = spark.createDataFrame([(c, None if d is None else ago(d), s, ok) for c, d, s, ok in cust],
                                 "customer_id string, signup_date date, customer_segment string, email_opt_in boolean")
    sends = [("a", 2), ("a", 2), ("a", 30), ("a", 31), ("b", 10), ("b", 11), ("c", 1), ("d", 0), ("d", -5), (None, 3), ("e", None)]
    email = spark.createDataFrame([(c, None if d is None else ago(d)) for c, d in sends], "campaign_id string, send_date date")
    lists = [("a", "new"), ("b", "new"), ("a", "old"), ("b", "old"), ("b", "old "), ("a", "quiet"), ("a", "buyer"), ("b", "buyer"), ("c", "soon"), ("d", "quiet"),
             ("e", "later"), ("a", None), ("", "later")]
    recipients = ingest.clean_recipients(spark.createDataFrame(lists, "campaign_id string, customer_id string"))
    txn = spark.createDataFrame([("buyer", ago(60)), ("buyer", ago(60)), ("quiet", ago(61)), ("quiet", DAY), ("quiet", None), (None, ago(5))],
                                "customer_id string, transaction_date date")
    got = next_email_audience(email, recipients, cust, txn, str(DAY))
    assert {r[0]: tuple(r[1:]) for r in got.collect()} == {
        "no": (0, None, 3, "No consent"), "new": (4, ago(2), 8, "Send"), "old": (4, ago(2), 4, "Cap reached"), "quiet": (2, ago(2), 3, "Send"),
        "buyer": (4, ago(2), 6, "Send"), "soon": (1, ago(1), 3, "Too soon"), "later": (0, None, 3, "Send")}
    assert next_email_audience(email, recipients, cust.limit(0), txn, str(DAY)).count() == 0


def test_audience_equals_a_plain_loop_and_is_stored(spark, data_root):
    raw = f"{data_root}/sf0.001"
    t, recipients = clean_tables(spark, raw, "2025-01-01"), ingest.clean_recipients(read_raw(spark, raw, "staging_email_recipients"))
    sends, reached, bought = defaultdict(set), defaultdict(list), defaultdict(set)
    for r in t.email.where("send_date is not null").collect():
        sends[r.campaign_id].add(r.send_date)
    for r in recipients.collect():
        reached[r.customer_id] += [d for d in sends[r.campaign_id] if d < DAY]
    for r in t.txn.where("transaction_date is not null").collect():
        bought[r.customer_id].add(r.transaction_date)
    want = {}
    for r in t.cust.where("trim(customer_id) <> ''").collect():
        got, last = reached[r.customer_id], max(reached[r.customer_id], default=None)
        recent = sum(d >= ago(30) for d in got)
        cap = (8 if r.signup_date and ago(90) <= r.signup_date <= DAY else 4 if (r.customer_segment or "").lower() == "high value"
               else 6 if any(ago(60) <= d < DAY for d in bought[r.customer_id]) else 3)
        decision = "No consent" if not r.email_opt_in else "Too soon" if last and last > ago(2) else "Cap reached" if recent >= cap else "Send"
        want[r.customer_id] = (recent, last, cap, decision)

    base = f"{checkpoint_base(spark)}/mailing-test"
    stored = store_audience(next_email_audience(t.email, recipients, t.cust, t.txn, str(DAY)), str(DAY), base)
    assert {r[0]: tuple(r[1:]) for r in stored.collect()} == want and len({w[3] for w in want.values()}) >= 3
    assert {r[0] for r in read_table(spark, base, f"mailing/{DAY}/send").collect()} == {c for c, w in want.items() if w[3] == "Send"}
    assert read_table(spark, base, f"mailing/{DAY}/held_back").count() == sum(w[3] != "Send" for w in want.values())
