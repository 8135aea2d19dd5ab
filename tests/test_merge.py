"""Merges touch only the buckets of their batch, and reports show what was merged."""

import os
import uuid
from promolens.plans import merge
from promolens.sources.raw import read_raw
from promolens.sources.storage import partition_paths


def test_buckets_follow_the_first_batch(spark, monkeypatch, data_root):
    base = f"{spark.sparkContext.getCheckpointDir()}/merge-test-{uuid.uuid4().hex}"
    monkeypatch.setattr(merge, "ROWS_PER_BUCKET", 100)
    raw = read_raw(spark, f"{data_root}/sf0.001", "staging_customer_master")
    merge.merge_customer_batch(spark, raw, base)
    names = set(partition_paths(spark, base, merge.CUSTOMERS, "bucket"))
    n = raw.where("customer_id is not null").count() // 100 + 1
    assert names <= {f"{n}-{i}" for i in range(n)} and len(names) > n / 2
