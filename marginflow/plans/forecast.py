"""Forecast of the 90-day value of customers who are too young to have one.

The model learns what customers still spent after a day in their first 90 days,
from what was known about them on that day.  Its examples are customers whose
90 days have passed; each is looked at on one day between the ages forecast.
Nothing dated after the forecast day is read, neither for examples nor for
forecasts.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginflow.functions.columns import MONEY_SUM, date_lit
from marginflow.sources.sinks import replace_output

HORIZON, YOUNGEST = 90, 30
#: One customer in so many is held out from learning, to measure the error.
HELD_OUT = 5
FEATURES = ("days_left", "value", "value_left", "orders", "orders_left", "order_value", "recency_left", "renewals", "renewal_value", "subscribed_left")


def _money_by_day(orders: DataFrame, items: DataFrame, refunds: DataFrame, until) -> DataFrame:
    """Money of every order up to a day: when it was ordered, when it became known, and how much."""
    headers = orders.where(F.col("order_date") <= until).select("order_id", "customer_id", "order_date").dropDuplicates(["order_id"])
    lines = items.select("order_item_id", "order_id", F.col("net_revenue_before_refunds").alias("amount")).dropDuplicates(["order_item_id"])
    lines = lines.join(headers, "order_id")
    returned = refunds.where(F.col("refund_date") <= until).select("refund_id", "order_item_id", "refund_date", "refund_amount").dropDuplicates(["refund_id"])
    returned = returned.join(lines.drop("amount"), "order_item_id")
    keys = ["customer_id", "order_date", "known"]
    sold = lines.withColumn("known", F.col("order_date")).groupBy(*keys).agg(F.sum("amount").alias("amount"), F.count_distinct("order_id").alias("orders"))
    back = returned.withColumn("known", F.col("refund_date")).groupBy(*keys).agg(F.sum(-F.col("refund_amount")).alias("amount"), F.lit(0).alias("orders"))
    return sold.unionByName(back)


def customer_snapshots(seen: DataFrame, money: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Each customer of ``seen`` as known on its ``day``, with the FEATURES of the forecast.

    ``seen`` has ``customer_id``, ``first_order_date`` and ``day``.  Adds ``observed``, the
    value so far, and ``later``, the value of the first 90 days as far as ``money`` reaches.
    """
    ends = F.date_add("first_order_date", HORIZON)
    known = (F.col("order_date") <= F.col("day")) & (F.col("known") <= F.col("day"))
    zero = F.lit(0).cast(MONEY_SUM)
    spent = seen.join(money, "customer_id", "left").groupBy("customer_id", "first_order_date", "day").agg(
        F.coalesce(F.sum(F.when(known, F.col("amount"))), zero).cast(MONEY_SUM).alias("observed"),
        F.coalesce(F.sum(F.when(F.col("order_date") < ends, F.col("amount"))), zero).cast(MONEY_SUM).alias("later"),
        F.coalesce(F.sum(F.when(known, F.col("orders"))), F.lit(0)).alias("orders"),
        F.max(F.when(known & (F.col("orders") > 0), F.col("order_date"))).alias("last_order"),
    )
    # A cancellation after the day is not known yet.
    running = (F.col("start_date") <= F.col("day")) & (F.col("cancellation_date").isNull() | (F.col("cancellation_date") > F.col("day")))
    passed = lambda until: F.floor(F.datediff(until, "start_date") / F.col("billing_frequency_days"))
    due = F.when(F.col("billing_frequency_days") > 0, passed(F.date_sub(ends, 1)) - passed(F.col("day"))).otherwise(0)
    plans = subscriptions.select("subscription_id", "customer_id", "start_date", "cancellation_date", "billing_frequency_days").dropDuplicates(["subscription_id"])
    renewals = seen.join(plans, "customer_id").where(running).groupBy("customer_id").agg(F.sum(due).alias("renewals"))
    joined = spent.join(renewals, "customer_id", "left")
    value, left = F.col("observed").cast("double"), F.datediff(ends, "day") / HORIZON
    age = F.greatest(F.datediff("day", "first_order_date"), F.lit(1))
    per_order = F.coalesce(F.try_divide(value, F.col("orders")), F.lit(0.0))
    due = F.coalesce(F.col("renewals"), F.lit(0)).cast("double")
    return joined.select(
        "customer_id", "first_order_date", "day", "observed", "later",
        left.alias("days_left"), value.alias("value"), (value * left).alias("value_left"),
        F.col("orders").cast("double").alias("orders"), (F.col("orders") * left).alias("orders_left"), per_order.alias("order_value"),
        (F.coalesce(F.datediff("day", "last_order"), age) / age * left).alias("recency_left"),
        due.alias("renewals"), (due * per_order).alias("renewal_value"),
        (F.col("renewals").isNotNull().cast("double") * left).alias("subscribed_left"),
    )


def forecast_customer_ltv(
    customers: DataFrame, orders: DataFrame, items: DataFrame, refunds: DataFrame, subscriptions: DataFrame,
    errors: str, as_of: str = "2025-09-30",
) -> DataFrame:
    """Expected 90-day value of every customer aged 30 to 89 days on ``as_of``.

    A linear model adds what is still expected to the value observed.  It
    learns from four fifths of the grown customers; its mean squared error on
    the others goes to the table ``errors``, beside those of predicting the value observed
    and the mean 90-day value.  Without grown customers the value observed is the forecast.
    """
    today = date_lit(as_of)
    money = _money_by_day(orders, items, refunds, today)
    known = customers.where("customer_id is not null").select("customer_id", "first_order_date").dropDuplicates(["customer_id"])
    age = F.datediff(today, "first_order_date")
    # Every example is seen once, on a day of its own.
    seen_at = F.pmod(F.xxhash64("customer_id"), F.lit(HORIZON - YOUNGEST)).cast("int") + YOUNGEST
    grown = known.where(age >= HORIZON).withColumn("day", F.date_add("first_order_date", seen_at))
    young = known.where(age.between(YOUNGEST, HORIZON - 1)).withColumn("day", today)

    assembled = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    examples = customer_snapshots(grown, money, subscriptions).withColumn("more", (F.col("later") - F.col("observed")).cast("double"))
    examples = assembled.transform(examples).withColumn("held_out", F.pmod(F.xxhash64("customer_id", F.lit("held out")), F.lit(HELD_OUT)) == 0)
    examples = examples.select("held_out", "observed", "later", "more", "features").persist()
    learned = examples.where(~F.col("held_out"))
    mean_value = learned.agg(F.avg(F.col("later").cast("double"))).first()[0]
    targets = assembled.transform(customer_snapshots(young, money, subscriptions))
    if mean_value is None:
        forecast, tested = (df.withColumn("prediction", F.lit(0.0)) for df in (targets, examples))
    else:
        model = LinearRegression(labelCol="more", solver="normal", regParam=0.01).fit(learned)
        forecast, tested = model.transform(targets), model.transform(examples)
    later, observed = F.col("later").cast("double"), F.col("observed").cast("double")
    squared = lambda guess: F.avg((later - guess) ** 2)
    report = tested.where("held_out").agg(
        F.lit(as_of).cast("date").alias("as_of"), F.count("*").alias("customers"), squared(observed + F.col("prediction")).alias("model_error"),
        squared(observed).alias("observed_error"), squared(F.lit(mean_value)).alias("mean_error"),
    )
    replace_output(customers.sparkSession, errors, lambda: report.write.mode("overwrite").parquet(errors))
    examples.unpersist()
    return forecast.select(
        "customer_id", "first_order_date", F.col("observed").alias("observed_value"), (observed + F.col("prediction")).alias("predicted_ltv_90d")
    )
