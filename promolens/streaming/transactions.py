"""Structured Streaming over the purchase export.

The raw export is read as a file stream with the all-text schema, files in
arrival order, and cleaned with the same expressions as
the batch ingest. Progress lives in a checkpoint under the shared checkpoint
folder, so a stopped job resumes where it left off.

The job per customer keeps its aggregates in Spark's state store and emits
changed keys each micro-batch. Each batch's changes are
written once per batch id as a committed folder; the result takes the
newest change per key, which makes replays after a failure harmless.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promolens.functions.ordering import purchase_order_key
from promolens.plans.ingest import clean_transactions
from promolens.sources.raw import table_path
from promolens.sources.schemas import CLEAN_DDL, raw_schema
from promolens.sources.storage import is_directory, job_dir, list_committed

TXN = "staging_customer_transactions"


def raw_transaction_stream(spark: SparkSession, raw_dir: str, files_per_batch: int = 64) -> DataFrame:
    """The raw purchase export as a stream of appended files, all columns text.

    Files are taken in arrival order, up to ``files_per_batch`` per
    micro-batch, so a large backlog is consumed in a few batches.
    """
    path = table_path(raw_dir, TXN)
    reader = spark.readStream.schema(raw_schema(TXN)).option("maxFilesPerTrigger", files_per_batch)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", path.rsplit("/", 1)[1]).parquet(path.rsplit("/", 1)[0])


def stream_ingest_transactions(spark: SparkSession, raw_dir: str, base: str | None = None) -> DataFrame:
    """Clean purchases as the export grows, appended exactly once to the clean table.

    The Parquet file sink commits each micro-batch in its metadata log, so
    rows are neither lost nor written twice across restarts. Returns the
    clean table as committed so far.
    """
    d = job_dir(spark, "stream_ingest_transactions", raw_dir, base)
    q = (clean_transactions(raw_transaction_stream(spark, raw_dir)).writeStream
         .format("parquet").outputMode("append")
         .option("checkpointLocation", f"{d}/checkpoint").option("path", f"{d}/table")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.schema(CLEAN_DDL["clean_customer_transactions"]).parquet(f"{d}/table")


def _changes_sink(folder: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        target = f"{folder}/b={batch_id:012d}-{uuid.uuid4().hex[:8]}"
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.parquet(target)
    return write


def _run_stateful(spark: SparkSession, agg: DataFrame, d: str) -> None:
    q = (agg.writeStream.outputMode("update").foreachBatch(_changes_sink(f"{d}/changes"))
         .option("checkpointLocation", f"{d}/checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()


def _latest_changes(spark: SparkSession, d: str, schema: str, keys: list[str]) -> DataFrame:
    committed = list_committed(spark, f"{d}/changes", "b=")
    if not committed:
        return spark.createDataFrame([], schema + ", batch_id bigint")
    df = spark.read.schema(schema + ", batch_id bigint").parquet(*[f"{d}/changes/{c}" for c in committed])
    vals = [c.split(" ")[0] for c in schema.split(", ") if c.split(" ")[0] not in keys]
    latest = df.groupBy(*keys).agg(F.max_by(F.struct(*vals), "batch_id").alias("v"))
    return latest.select(*keys, "v.*")


def stream_daily_channel_revenue(spark: SparkSession, raw_dir: str, base: str | None = None) -> DataFrame:
    """Daily purchases, buyers and net revenue per channel, kept current as rows stream in.

    Each micro-batch stores its own sums per day, channel and customer, and the
    result adds them up. So distinct buyers stay exact, late rows update their own
    day, and no state grows in memory with the purchases. A batch that is repeated
    after a stop counts once.
    """
    d = job_dir(spark, "stream_daily_channel_revenue", raw_dir, base) + "/daily"
    schema = "transaction_date date, referral_source string, customer_id string, rows bigint, revenue decimal(38,2)"
    keys = ["transaction_date", "referral_source", "customer_id"]
    store = _changes_sink(f"{d}/sums")

    def add(batch: DataFrame, batch_id: int) -> None:
        store(batch.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"), F.sum("net_revenue").cast("decimal(38,2)").alias("revenue")), batch_id)

    clean = clean_transactions(raw_transaction_stream(spark, raw_dir)).filter(F.col("transaction_date").isNotNull())
    q = clean.writeStream.foreachBatch(add).option("checkpointLocation", f"{d}/checkpoint").trigger(availableNow=True).start()
    q.awaitTermination()
    found = {name.split("-")[0]: f"{d}/sums/{name}" for name in list_committed(spark, f"{d}/sums", "b=")}
    sums = spark.read.schema(schema).parquet(*found.values()) if found else spark.createDataFrame([], schema)
    buyers = sums.groupBy(*keys).agg(F.sum("rows").alias("rows"), F.sum("revenue").alias("revenue"))
    return buyers.groupBy("transaction_date", "referral_source").agg(
        F.sum("rows").cast("bigint").alias("transactions"),
        F.count(F.lit(1)).cast("bigint").alias("unique_customers"),
        F.sum("revenue").cast("decimal(38,2)").alias("revenue"))


def stream_customer_first_touch(spark: SparkSession, raw_dir: str, base: str | None = None) -> DataFrame:
    """Each customer's first purchase, its channel, and running purchases and revenue.

    The first touch is the minimum of (purchase order key, channel), so a
    late-arriving earlier purchase replaces it.
    """
    d = job_dir(spark, "stream_customer_first_touch", raw_dir, base)
    clean = clean_transactions(raw_transaction_stream(spark, raw_dir))
    agg = clean.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("purchases"), F.sum("net_revenue").alias("revenue"),
        F.min("transaction_date").alias("first_purchase_date"),
        F.min(F.struct(purchase_order_key().alias("k"), F.col("referral_source").alias("ch")))
        .alias("first"))
    agg = agg.select("customer_id", "purchases", "revenue", "first_purchase_date",
                     F.col("first.ch").alias("first_channel"))
    _run_stateful(spark, agg, d)
    state = _latest_changes(
        spark, d, "customer_id string, purchases bigint, revenue decimal(21,2), "
                  "first_purchase_date date, first_channel string", ["customer_id"])
    return state.select("customer_id", F.col("purchases").cast("bigint"),
                        F.col("revenue").cast("decimal(38,2)"), "first_purchase_date", "first_channel")
