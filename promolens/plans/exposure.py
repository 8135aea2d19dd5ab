"""Whether email changes what customers do: recipients against customers who were not sent the email."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from promolens.functions.numeric import ratio

WARM_DAYS, RESPONSE_DAYS = 90, 7

#: Beyond every day number, for periods without an end.
NEVER = 10_000_000


def _periods(cust: DataFrame, txn: DataFrame) -> DataFrame:
    """Cut each customer's days since signup into periods of one audience and one outcome.

    Between two purchase days a customer is warm for 90 days after the first
    and responds to an email sent up to 7 days before the second. Returns
    ``customer_id``, ``warm``, ``responds`` and day numbers ``since`` and
    ``until``, both included. A customer has at most a few periods per
    calendar day, however many purchases there are.
    """
    members = cust.where("signup_date is not null").select("customer_id", F.unix_date("signup_date").alias("signup"))
    bought = txn.select("customer_id", F.unix_date("transaction_date").alias("day")).dropna().distinct()
    ends = bought.unionByName(members.select("customer_id", F.lit(NEVER).alias("day")))
    gaps = ends.withColumn("last", F.lag("day", 1, -NEVER).over(Window.partitionBy("customer_id").orderBy("day")))
    first = F.greatest(F.col("last") + 1, F.col("signup"))
    cold_from = F.greatest(F.col("last") + WARM_DAYS + 1, first)
    responds_from = F.when(F.col("day") == NEVER, NEVER + 1).otherwise(F.greatest(F.col("day") - RESPONSE_DAYS, first))
    day = F.col("day")

    def period(warm: bool, responds: bool, since, until):
        return F.struct(F.lit(warm).alias("warm"), F.lit(responds).alias("responds"),
                        since.alias("since"), until.alias("until"))

    parts = F.array(
        period(True, False, first, F.least(cold_from, responds_from, day + 1) - 1),
        period(True, True, responds_from, F.least(cold_from - 1, day)),
        period(False, False, cold_from, F.least(responds_from - 1, day)),
        period(False, True, F.greatest(cold_from, responds_from), day))
    return (gaps.join(members, "customer_id").select("customer_id", F.inline(parts))
            .where("since <= until"))


def email_exposure_lift(email: DataFrame, recipients: DataFrame, cust: DataFrame, txn: DataFrame) -> DataFrame:
    """Response rates of recipients and non-recipients, for warm and cold customers.

    Every send is set against every customer signed up by then. Warm customers
    bought in the 90 days before the send; a response is a purchase within 7
    days of it. The pairs are never formed: daily changes in the number of
    customers per audience add up to the customers of each send day, and only
    the recipients are looked up one by one.
    """
    sends = email.where("send_date is not null and campaign_id <> ''").select(
        "campaign_id", F.unix_date("send_date").alias("day")).distinct()
    periods = _periods(cust, txn)

    outcome = F.when(F.col("responds"), 1).otherwise(0)
    changes = periods.select("warm", F.inline(F.array(
        F.struct(F.col("since").alias("day"), F.lit(1).alias("customers"), outcome.alias("responders")),
        F.struct((F.col("until") + 1).alias("day"), F.lit(-1).alias("customers"), (-outcome).alias("responders")))))
    send_days = sends.select(F.explode(F.array(F.lit(True), F.lit(False))).alias("warm"), "day", F.lit(1).alias("sends"))
    daily = (changes.unionByName(send_days, allowMissingColumns=True).groupBy("warm", "day")
             .agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("customers", "responders", "sends")]))
    so_far = Window.partitionBy("warm").orderBy("day")
    everyone = daily.select("warm", *[(F.sum(c).over(so_far) * F.col("sends")).alias(c) for c in ("customers", "responders")])

    sent_to = (recipients.select(F.trim("campaign_id").alias("campaign_id"), F.trim("customer_id").alias("customer_id"))
               .dropna().distinct().join(sends, "campaign_id")
               .groupBy("customer_id", "day").agg(F.count(F.lit(1)).alias("customers")))
    received = sent_to.join(periods, "customer_id").where("day between since and until").select(
        "warm", "customers", (F.col("customers") * outcome).alias("responders"))

    def signed(received: bool, sign: int):
        return F.struct(F.lit(received).alias("received"), (F.col("customers") * sign).alias("customer_sends"),
                        (F.col("responders") * sign).alias("responders"))

    counted = everyone.select("warm", F.inline(F.array(signed(False, 1)))).unionByName(
        received.select("warm", F.inline(F.array(signed(True, 1), signed(False, -1)))))
    total = counted.groupBy("warm", "received").agg(
        F.sum("customer_sends").alias("customer_sends"), F.sum("responders").alias("responders"))
    return total.where("customer_sends > 0").select(
        F.when(F.col("warm"), "Warm").otherwise("Cold").alias("audience"), "received", "customer_sends", "responders",
        ratio(F.col("responders"), F.col("customer_sends"), 2, times=100, out_precision=18).alias("response_rate_pct"))
