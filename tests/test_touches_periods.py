"""Reports on order, periods and changes, against plain loops over the clean rows and hand-worked cases."""

import datetime as dt
from collections import Counter, defaultdict
from itertools import product

import pytest

from promolens.plans import periods
from promolens.plans.changes import export_changes
from promolens.plans.inputs import clean_tables
from promolens.sources.storage import checkpoint_base, read_table


@pytest.fixture(scope="module")
def clean(spark, data_root):
    return clean_tables(spark, f"{data_root}/sf0.001", "2025-01-01")


@pytest.fixture(scope="module")
def txn(clean):
    return clean.txn.collect()


def test_subtotals(clean, txn):
    segment = {r.customer_id: r.customer_segment for r in clean.cust.collect()}
    rows, buyers, revenue = Counter(), defaultdict(set), {}
    for r in txn:
        values = (r.referral_source, segment.get(r.customer_id), r.transaction_date.strftime("%Y-%m") if r.transaction_date else None)
        for by in product([True, False], repeat=3):
            key = (*by, *(v if b else None for b, v in zip(by, values)))
            rows[key] += 1
            buyers[key].add(r.customer_id)
            revenue.setdefault(key, None)
            if r.net_revenue is not None:
                revenue[key] = (revenue[key] or 0) + r.net_revenue
    got = {tuple(r)[:6]: tuple(r)[6:] for r in periods.revenue_subtotals(clean.txn, clean.cust).collect()}
    assert got == {k: (n, len(buyers[k]), revenue[k]) for k, n in rows.items()}


def test_buyers_from_daily_summaries(spark, clean, txn):
    base = f"{checkpoint_base(spark)}/daily-buyers-test"
    for part in ("transaction_id like '%3'", "transaction_id not like '%3'", "transaction_id like '%5'"):
        periods.add_daily_buyers(spark, clean.txn.where(part), base)
    stored, days = read_table(spark, base, periods.DAILY_BUYERS), defaultdict(set)
    for r in txn:
        if r.transaction_date:
            days[r.transaction_date].add(r.customer_id)
    exact = lambda last, n: len(set().union(*(days.get(last - dt.timedelta(k), ()) for k in range(n))))
    rows = periods.active_buyers_trend(stored).collect()
    assert {r.transaction_date for r in rows} == days.keys()
    for r in rows:
        for n in (7, 30, 90):
            assert r[f"buyers_{n}d"] == pytest.approx(exact(r.transaction_date, n), rel=0.05)
    assert periods.buyers_between(stored, "2023-01-01", "2023-12-31").first()[0] == pytest.approx(exact(dt.date(2023, 12, 31), 365), rel=0.05)
    assert periods.buyers_between(stored, "1990-01-01", "1990-12-31").first()[0] == 0


@pytest.mark.parametrize("gap", [0, 30])
def test_bursts(clean, txn, gap):
    rows, want = defaultdict(list), Counter()
    for r in txn:
        if r.transaction_date:
            rows[r.customer_id].append(r)
    for customer, bought in rows.items():
        bursts = []
        for r in sorted(bought, key=lambda r: r.transaction_date):
            if not bursts or (r.transaction_date - bursts[-1][-1].transaction_date).days > gap:
                bursts.append([])
            bursts[-1].append(r)
        for before, burst in zip([None, *bursts], bursts):
            paid = [r.net_revenue for r in burst if r.net_revenue is not None]
            first = burst[0].transaction_date
            want[customer, first, burst[-1].transaction_date, len({r.transaction_id for r in burst}), sum(paid) if paid else None,
                 (first - before[-1].transaction_date).days if before else None] += 1
    assert Counter(map(tuple, periods.purchase_bursts(clean.txn, gap).collect())) == want


def test_export_changes_by_hand(spark):
    table = lambda rows: spark.createDataFrame(rows, "customer_id string, state string")
    old = table([("same", None), ("twice", "CA"), ("twice", "CA"), ("gone", "NY"), ("blank", None), ("moved", "TX")])
    new = table([("same", None), ("twice", "CA"), ("new", "NY"), ("new", "NY"), ("blank", ""), ("moved", "tx")])
    assert {tuple(r) for r in export_changes(old, new).collect()} == {
        ("twice", "Changed", 0, 1), ("gone", "Vanished", 0, 1), ("new", "New", 2, 0), ("blank", "Changed", 1, 1), ("moved", "Changed", 1, 1)}
    assert export_changes(old, old).count() == 0
