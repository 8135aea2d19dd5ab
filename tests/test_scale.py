"""Plans that stay within a task's memory as exports grow, with results worked out by hand."""

import datetime as dt
import re
import threading
from decimal import Decimal

import pytest

from promolens import jobs
from promolens.plans import facts, ingest
from promolens.sources.schemas import CLEAN_DDL

#: Customer, order and day: an order on two rows, an order of two customers, and one without a day.
ORDERS = [("a", "1", "2024-01-05"), ("a", "1", "2024-01-05"), ("a", "2", "2024-02-01"), ("b", "2", "2024-02-03"), ("b", "3", None), ("b", "3", None)]


@pytest.fixture
def txn(spark):
    rows = [(order, who, day and dt.date.fromisoformat(day), Decimal(9), 1, "Email", None, Decimal(0), Decimal(9), Decimal(9)) for who, order, day in ORDERS]
    return spark.createDataFrame(rows, CLEAN_DDL["clean_customer_transactions"])


def plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_customer_facts_shuffle_no_whole_orders(txn):
    found = facts.customer_facts(txn)
    by_order = re.findall(r"Aggregate \[customer_id#\d+, transaction_id#\d+\], (.*)", plan(found))
    assert by_order and not any("order_value" in sums for sums in by_order)
    assert {(r.customer_id, r.purchases, r.distinct_orders, r.ltv) for r in found.collect()} == {("a", 3, 2, 27), ("b", 3, 2, 27)}


def test_only_repeated_ids_are_compared_for_shared_orders(txn):
    found = facts.shared_order_pairs(txn)
    assert plan(found).count("Join LeftSemi") == 1
    assert sorted(map(tuple, found.collect())) == [("2", "a"), ("2", "b")]


def test_more_order_lines_take_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(ingest, "LINES_PER_TASK", 10)
    lines = spark.range(1000).selectExpr("string(id div 2) transaction_id", "string(id % 2) product_id", "'Toys' product_category", "'1' quantity", "'2' line_value")
    found = ingest.clean_order_lines(lines.union(lines))
    assert found.rdd.getNumPartitions() == 201 and found.count() == 1000


def test_reports_of_a_full_run_are_stored_side_by_side(spark, monkeypatch, tmp_path):
    both = threading.Barrier(2, timeout=60)

    def report(spark, raw_dir, tables):
        both.wait()
        return spark.range(3)

    monkeypatch.setattr(jobs.refresh, "refresh_clean_tables", lambda *a, **k: None)
    monkeypatch.setattr(jobs.refresh, "clean_tables_from_warehouse", lambda *a: None)
    monkeypatch.setattr(jobs, "REPORTS", ["one", "two"])
    for name in jobs.REPORTS:
        monkeypatch.setattr(jobs, name, report, raising=False)
    assert sorted(map(tuple, jobs.full_refresh_and_reports(spark, "", str(tmp_path)).collect())) == [("one", 3), ("two", 3)]


@pytest.mark.parametrize("report", [facts.customer_facts])
def test_ids_are_grouped_in_a_fixed_number_of_tasks(spark, txn, report):
    tasks = spark.conf.get("spark.sql.shuffle.partitions")
    dealt = re.findall(r"RepartitionByExpression \[[^\]]*\](.*)", plan(report(txn)))
    assert dealt and all(rest.startswith(f", {tasks}") for rest in dealt)
