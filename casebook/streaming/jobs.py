"""Incremental versions of the analyses, fed by file streams.

Each function takes a streaming DataFrame of raw rows and a state folder on
shared storage, takes in every available micro-batch and returns the resulting
table (see :mod:`casebook.streaming.merge`).  No watermark drops anything: late
rows update their own key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casebook.functions.temporal import seconds_between
from casebook.plans.delivery import clean_run_columns
from casebook.plans.loyalty import points
from casebook.streaming.merge import LatestTable


def points_balance(purchases: DataFrame, menu: DataFrame, state_dir: str) -> DataFrame:
    """customer_id, points: balances by the rules of the batch points analysis."""
    return LatestTable(points(purchases, menu), ["customer_id"], state_dir).merge()


def runs_table(runner_orders: DataFrame, state_dir: str) -> DataFrame:
    """Cleaned runs, one for each order: the record that came last.  Records are cleaned before they are stored."""
    cleaned = runner_orders.select(clean_run_columns())
    record = F.struct(*(c for c in cleaned.columns if c != "order_id"))
    latest = cleaned.groupBy("order_id").agg(F.last(record).alias("record"))
    return LatestTable(latest, ["order_id"], state_dir).merge().select("order_id", "record.*")


def order_status(customer_orders: DataFrame, runner_orders: DataFrame, state_dir: str) -> DataFrame:
    """order_id, ordered_at, pizzas, runner_id, status, wait_seconds of every order with lines.

    Both streams update one state per order, whichever comes first and
    however late; a run that is sent again changes nothing.  ``status`` is
    cancelled, picked up or waiting.
    """
    run = F.struct(*(F.col(c) for c in ("runner_id", "pickup_time", "cancellation")))
    lines = customer_orders.select("order_id", "order_time", F.lit(1).alias("line"))
    runs = runner_orders.select(clean_run_columns()).select("order_id", run.alias("run"))
    orders = lines.unionByName(runs, allowMissingColumns=True).groupBy("order_id").agg(
        F.min("order_time").alias("ordered_at"), F.count("line").alias("pizzas"), F.max("run").alias("run"))
    board = LatestTable(orders, ["order_id"], state_dir).merge().filter(F.col("pizzas") > 0)
    status = F.when(F.col("run.cancellation").isNotNull(), "cancelled").when(
        F.col("run.pickup_time").isNotNull(), "picked up").otherwise("waiting")
    return board.withColumn("status", status).select(
        "order_id", "ordered_at", "pizzas", "run.runner_id", "status",
        F.when(F.col("status") == "picked up", seconds_between("ordered_at", "run.pickup_time")).alias("wait_seconds"))


def hourly_counts(customer_orders: DataFrame, state_dir: str) -> DataFrame:
    """order_date, hour_of_day, pizzas_ordered."""
    keys = {"order_date": F.to_date("order_time"), "hour_of_day": F.hour("order_time")}
    counts = customer_orders.groupBy(*(c.alias(name) for name, c in keys.items())).agg(
        F.count(F.lit(1)).alias("pizzas_ordered"))
    return LatestTable(counts, list(keys), state_dir).merge()


def daily_delay(flights: DataFrame, state_dir: str) -> DataFrame:
    """year, month, day, flights and the mean departure delay of the flights that left."""
    keys = ["year", "month", "day"]
    sums = flights.groupBy(*keys).agg(F.count(F.lit(1)).alias("flights"), F.avg("dep_delay").alias("delay"))
    return LatestTable(sums, keys, state_dir).merge()
