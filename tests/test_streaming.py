"""Streaming jobs: results over a growing export equal the batch results, across restarts."""

import uuid

from pyspark.sql import functions as F

from promolens.plans import facts, ingest
from promolens.sources.raw import read_raw
from promolens.sources.storage import is_directory, job_dir
from promolens.streaming import transactions as streams


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_streams_resume_and_match_batch(spark, data_root, tmp_path):
    raw = read_raw(spark, f"{data_root}/sf0.001", "staging_customer_transactions")
    export = tmp_path / "export" / "staging_customer_transactions.parquet"
    parts = raw.randomSplit([0.5, 0.3, 0.2], seed=7)
    base = f"{spark.sparkContext.getCheckpointDir()}/stream-test-{uuid.uuid4().hex}"
    parts[0].write.parquet(str(export / "part=0"))
    first = streams.stream_ingest_transactions(spark, str(tmp_path / "export"), base=base).count()
    streams.stream_daily_channel_revenue(spark, str(tmp_path / "export"), base=base)
    streams.stream_customer_first_touch(spark, str(tmp_path / "export"), base=base)
    # The export grows (later files may hold earlier-dated rows); the jobs resume.
    parts[1].write.parquet(str(export / "part=1"))
    parts[2].write.parquet(str(export / "part=2"))
    out = streams.stream_ingest_transactions(spark, str(tmp_path / "export"), base=base)
    full = ingest.clean_transactions(spark.read.schema(raw.schema).parquet(*[
        str(export / f"part={i}") for i in range(3)]))
    assert first < out.count()
    assert _same(out.select(*full.columns), full)
    daily = streams.stream_daily_channel_revenue(spark, str(tmp_path / "export"), base=base)
    want = full.filter(F.col("transaction_date").isNotNull()).groupBy(
        "transaction_date", "referral_source").agg(
        F.count(F.lit(1)).alias("transactions"), F.countDistinct("customer_id").alias("unique_customers"),
        F.sum("net_revenue").cast("decimal(38,2)").alias("revenue"))
    assert _same(daily, want)
    touch = streams.stream_customer_first_touch(spark, str(tmp_path / "export"), base=base)
    cf = facts.customer_facts(full).select(
        "customer_id", F.col("purchases").cast("bigint"), F.col("ltv").cast("decimal(38,2)").alias("revenue"),
        F.col("first_date").alias("first_purchase_date"), "first_channel")
    assert _same(touch, cf)
    # A rerun with nothing new changes nothing.
    assert _same(streams.stream_customer_first_touch(spark, str(tmp_path / "export"), base=base), cf)


def test_daily_revenue_keeps_no_state_per_buyer(spark, data_root):
    base = f"{spark.sparkContext.getCheckpointDir()}/stream-test-{uuid.uuid4().hex}"
    source = f"{data_root}/sf0.001"
    streams.stream_daily_channel_revenue(spark, source, base=base)
    job = job_dir(spark, "stream_daily_channel_revenue", source, base)
    assert is_directory(spark, job) and not any(is_directory(spark, f"{job}{at}/checkpoint/state") for at in ("", "/daily"))
