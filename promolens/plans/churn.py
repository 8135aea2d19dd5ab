"""Churn risk: a model that learns from an earlier period who stops buying."""

from __future__ import annotations

import datetime as dt
import time
import uuid

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolens.sources.storage import warehouse, write_table

OUTCOME_DAYS = 90
RECENT_DAYS = (30, 90, 180, 365)


def last_checkable_day(as_of) -> str:
    """The latest day whose following 90 days are over on ``as_of``."""
    return str(dt.date.fromisoformat(str(as_of)[:10]) - dt.timedelta(days=OUTCOME_DAYS))


def buying_habits(txn: DataFrame, day: str) -> DataFrame:
    """How each customer bought before ``day``: recency, frequency and pace, as known on that day.

    Purchases are reduced to one row each before they meet by customer, so
    repeated rows count once and a large account is spread over many tasks.
    """
    ago = F.datediff(F.lit(day).cast("date"), F.col("transaction_date"))
    orders = (txn.where(F.col("customer_id").isNotNull() & (ago > 0)).groupBy("customer_id", "transaction_id")
              .agg(F.min(ago).alias("ago"), F.max(ago).alias("oldest")))
    seen = orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("purchases"), F.min("ago").alias("idle_days"), F.max("oldest").alias("known_days"),
        *[F.count_if(F.col("ago") <= d).alias(f"last_{d}") for d in RECENT_DAYS])
    pace = F.col("known_days") / F.col("purchases")
    return seen.select(
        "customer_id", "purchases", F.date_sub(F.lit(day).cast("date"), F.col("idle_days")).alias("last_purchase_date"),
        "idle_days", F.log1p("idle_days").alias("log_idle"), F.log1p("purchases").alias("log_purchases"),
        F.log1p("known_days").alias("log_known"), F.log1p(pace).alias("log_pace"),
        F.log1p(F.col("idle_days") / pace).alias("log_overdue"),
        *[F.log1p(f"last_{d}").alias(f"log_last_{d}") for d in RECENT_DAYS])


def with_outcome(habits: DataFrame, txn: DataFrame, day: str) -> DataFrame:
    """Add ``churned``: 1 for customers without a purchase in the 90 days from ``day`` on, else 0."""
    since = F.datediff(F.col("transaction_date"), F.lit(day).cast("date"))
    back = txn.where(since.between(0, OUTCOME_DAYS - 1)).select("customer_id", F.lit(0.0).alias("churned")).distinct()
    return habits.join(back, "customer_id", "left").fillna(1.0, ["churned"])


def fit_churn_model(txn: DataFrame, day: str, base: str | None = None) -> PipelineModel | None:
    """Fit, check and store the model for scores on ``day``.

    It learns from habits 90 days before ``day`` and from what followed, so
    nothing from ``day`` on is used. A fifth of the customers, chosen by a
    hash of their id, is kept out of the fit; how well the model ranks them,
    beside days since the last purchase alone, is stored in table
    ``churn_model_quality``. The model is stored in ``models/churn``.
    Returns None where the earlier period doesn't hold both outcomes.
    """
    spark = txn.sparkSession
    cut = last_checkable_day(day)
    known = with_outcome(buying_habits(txn, cut), txn, cut).withColumn(
        "held_out", F.pmod(F.xxhash64("customer_id"), F.lit(5)) == 0).checkpoint()
    learn, check = known.where("not held_out"), known.where("held_out")
    if learn.select("churned").distinct().count() < 2:
        return None
    inputs = ["idle_days", *[c for c in known.columns if c.startswith("log_")]]
    model = Pipeline(stages=[
        VectorAssembler(inputCols=inputs, outputCol="habits"),
        LogisticRegression(featuresCol="habits", labelCol="churned", regParam=1e-4, maxIter=50)]).fit(learn)

    wh = warehouse(spark, base)
    model.save(f"{wh}/models/churn/v={time.time_ns():020d}-{uuid.uuid4().hex[:8]}")
    if check.select("churned").distinct().count() == 2:
        def area(df: DataFrame, score: str) -> float:
            return BinaryClassificationEvaluator(rawPredictionCol=score, labelCol="churned", numBins=0).evaluate(df)

        quality = [(day, area(model.transform(check), "rawPrediction"),
                    area(check.withColumn("idle", F.col("idle_days").cast("double")), "idle"))]
        write_table(spark.createDataFrame(quality, "score_date string, model_auc double, idle_days_auc double"),
                    spark, wh, "churn_model_quality")
    return model


def churn_risk_scores(txn: DataFrame, day: str, base: str | None = None) -> DataFrame:
    """The chance of each past buyer not to buy in the 90 days from ``day`` on.

    Where there is no earlier period to learn from, the risk rises with the
    days since the last purchase.
    """
    habits = buying_habits(txn, day)
    model = fit_churn_model(txn, day, base)
    if model:
        scored, risk = model.transform(habits), vector_to_array("probability")[1]
    else:
        scored, risk = habits, F.col("idle_days") / (F.col("idle_days") + OUTCOME_DAYS)
    return scored.select("customer_id", "purchases", "last_purchase_date", risk.alias("churn_probability"))
