"""Incremental merges of new export batches into the clean customer and email tables.

A merged table keeps, per key, the surviving raw record (the one the batch
cleaning rules prefer) in hash buckets of the key; readers type it. A merge
opens only the folders of the buckets its batch touches, re-runs the keyed
preference over the stored survivors plus the batch, and writes those buckets
as a new version. Because the survivor of a key depends only on the set of raw
rows merged for it, any split and order of batches gives the batch result, and
merging a batch twice changes nothing.

The first batch, usually the whole export, sets the number of buckets: one per
``ROWS_PER_BUCKET`` rows. Bucket names carry that number (``16-3`` is bucket 3
of 16), so later merges keep it. ``incremental_tables`` gives reports the
merged rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promolens.plans import ingest
from promolens.plans.inputs import CleanTables, report_as_of
from promolens.plans.refresh import clean_tables_from_warehouse
from promolens.sources.schemas import raw_schema
from promolens.sources.storage import partition_paths, warehouse, write_partitioned_version

ROWS_PER_BUCKET = 1_000_000
CUSTOMERS, EMAILS = "merged_customer_master", "merged_email_campaigns"


def _merge(batch: DataFrame, base: str, name: str, table: str, key: str,
           survivors: Callable[[DataFrame], DataFrame], buckets: int | None) -> None:
    spark, schema = batch.sparkSession, raw_schema(table)
    incoming = batch.select(*schema.names).where(F.col(key).isNotNull())
    stored = partition_paths(spark, base, name, "bucket")
    if stored:
        buckets = int(next(iter(stored)).split("-")[0])
    elif not buckets:
        buckets = incoming.count() // ROWS_PER_BUCKET + 1
    hashed = F.xxhash64(F.trim(key))
    bucket = F.concat(F.lit(f"{buckets}-"), F.pmod(hashed, F.lit(buckets)))

    pool = incoming
    if stored:
        touched = [r.bucket for r in incoming.select(bucket.alias("bucket")).distinct().collect()]
        paths = [stored[b] for b in sorted(touched) if b in stored]
        if paths:
            pool = incoming.unionByName(spark.read.schema(schema).parquet(*paths))
    # Keys of a bucket are dealt to several tasks, so a bucket that has grown is still written in parallel.
    kept = survivors(pool).withColumn("bucket", bucket).repartition("bucket", F.pmod(F.shiftright(hashed, 32), F.lit(8)))
    write_partitioned_version(kept, spark, base, name, "bucket")


def _survivors(spark: SparkSession, base: str, name: str, table: str) -> DataFrame:
    paths = sorted(partition_paths(spark, base, name, "bucket").values())
    schema = raw_schema(table)
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def merge_customer_batch(spark: SparkSession, batch_raw: DataFrame, base: str | None = None,
                         name: str = CUSTOMERS, buckets: int | None = None) -> None:
    """Merge raw customer rows into the stored per-customer survivors (NULL ids never enter)."""
    _merge(batch_raw, warehouse(spark, base), name, "staging_customer_master", "customer_id",
           ingest.dedup_customers, buckets)


def merged_customers(spark: SparkSession, as_of, base: str | None = None, name: str = CUSTOMERS) -> DataFrame:
    """The clean customer table as merged so far."""
    return ingest.type_customers(_survivors(spark, warehouse(spark, base), name, "staging_customer_master"), as_of)


def merge_email_batch(spark: SparkSession, batch_raw: DataFrame, base: str | None = None,
                      name: str = EMAILS, buckets: int | None = None) -> None:
    """Merge raw email rows into the stored per-send survivors (NULL ids never enter)."""
    _merge(batch_raw, warehouse(spark, base), name, "staging_email_campaigns", "campaign_id",
           ingest.dedup_email_sends, buckets)


def merged_email_campaigns(spark: SparkSession, base: str | None = None, name: str = EMAILS) -> DataFrame:
    """The clean email table as merged so far."""
    return ingest.type_email_sends(_survivors(spark, warehouse(spark, base), name, "staging_email_campaigns"))


def incremental_tables(spark: SparkSession, base: str | None = None, as_of=None) -> CleanTables:
    """Clean tables for reports: customers and email sends as merged so far, the others as last refreshed."""
    wh, day = warehouse(spark, base), report_as_of(spark, as_of)
    tables = clean_tables_from_warehouse(spark, wh, day)

    class _Merged(type(tables)):
        @property
        def email(self):
            return merged_email_campaigns(spark, wh)

        @property
        def cust(self):
            return merged_customers(spark, day, wh)

    return _Merged(spark, wh, day)
