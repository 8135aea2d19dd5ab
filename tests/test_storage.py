"""Table storage: committed versions, idempotent refresh and the clustered purchase layout."""

import os
import uuid
from promolens.sources.storage import read_table, write_table


def _base(spark):
    return f"{spark.sparkContext.getCheckpointDir()}/storage-test-{uuid.uuid4().hex}"


def test_uncommitted_version_is_ignored(spark, tmp_path):
    base = _base(spark)
    write_table(spark.range(3), spark, base, "t")
    # A version folder without a commit marker (a write stopped part-way) is not read.
    local = base.replace("file:", "")
    os.makedirs(f"{local}/t/v=99999999999999999999-deadbeef", exist_ok=True)
    assert read_table(spark, base, "t").count() == 3
    write_table(spark.range(5), spark, base, "t")
    assert read_table(spark, base, "t").count() == 5
