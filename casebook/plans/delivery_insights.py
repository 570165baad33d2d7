"""Running a delivery business: courier quality, shifts, monthly profit and arrival forecasts.

``lines`` and ``runs`` are the cleaned tables of :mod:`casebook.plans.delivery`.
Lines are always reduced to one row per order before they meet a run, so large
customers and busy couriers never put many rows under one join key.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casebook.functions.temporal import seconds_between
from casebook.functions.text import id_list

#: Runs after which a courier's own pace counts half in a forecast.
STEADY_AFTER = 20


def _delivered_orders(lines: DataFrame, runs: DataFrame) -> DataFrame:
    """One row per delivered order: its run, ``pizzas``, ``extras`` and ``ordered_at``."""
    orders = lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("pizzas"), F.min("order_time").alias("ordered_at"),
        F.sum(F.coalesce(F.size(id_list("extras")), F.lit(0))).alias("extras"))
    return runs.filter(F.col("cancellation").isNull()).join(orders, "order_id")


def runner_ratings(lines: DataFrame, runs: DataFrame, ratings: DataFrame) -> DataFrame:
    """Every delivered order with its rating and its courier's number of ratings and mean rating."""
    rated = _delivered_orders(lines, runs).join(ratings.select("order_id", "rating"), "order_id", "left")
    couriers = rated.groupBy(F.col("runner_id").alias("courier")).agg(
        F.count("rating").alias("runner_ratings"), F.avg("rating").alias("runner_avg_rating"))
    return rated.join(couriers, F.col("runner_id").eqNullSafe(F.col("courier"))).select(
        "order_id", "runner_id", "rating", "pizzas", seconds_between("ordered_at", "pickup_time").alias("wait_seconds"),
        "distance_km", "duration_min", "runner_ratings", "runner_avg_rating")


def peak_load(runs: DataFrame) -> DataFrame:
    """day, runs, peak_runs, peak_at: when most deliveries were on the road at once.

    A run is on the road from its pickup until its duration has passed, that
    moment excluded.  It is cut at midnight; each piece begins with +1 and
    ends with -1.  Changes are summed per moment first, so the running sum of
    a day is bounded by its moments.
    """
    ends = F.expr("timestampadd(MINUTE, duration_min, pickup_time)")
    road = runs.filter(F.col("cancellation").isNull() & F.col("pickup_time").isNotNull() & (F.col("duration_min") > 0)).select(
        F.col("pickup_time").alias("start"), ends.alias("end"))
    last_day = F.to_date(F.col("end") - F.expr("INTERVAL '0.000001' SECOND"))
    pieces = road.withColumn("day", F.explode(F.sequence(F.to_date("start"), last_day, F.expr("INTERVAL 1 DAY"))))
    midnight = F.col("day").cast("timestamp_ntz")
    changes = pieces.select("day", F.explode(F.array(
        F.struct(F.greatest("start", midnight).alias("at"), F.lit(1).alias("change")),
        F.struct(F.least("end", midnight + F.expr("INTERVAL 1 DAY")).alias("at"), F.lit(-1).alias("change")))).alias("c"))
    moments = changes.groupBy("day", "c.at").agg(
        F.sum("c.change").alias("change"), F.count_if(F.col("c.change") > 0).alias("begun"))
    loaded = moments.withColumn("load", F.sum("change").over(Window.partitionBy("day").orderBy("at")))
    return loaded.groupBy("day").agg(
        F.sum("begun").alias("runs"), F.max("load").alias("peak_runs"), F.min_by("at", F.struct(-F.col("load"), F.col("at"))).alias("peak_at"))


def monthly_profit(lines: DataFrame, runs: DataFrame, pizza_price: int = 12, extra_price: int = 1,
                   pay_per_km: Decimal = Decimal("0.30")) -> DataFrame:
    """month, orders, pizzas, extras, revenue, courier_pay, profit of delivered orders, exact."""
    orders = _delivered_orders(lines, runs)
    sums = orders.groupBy(F.trunc("ordered_at", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("pizzas").alias("pizzas"), F.sum("extras").alias("extras"),
        F.coalesce(F.sum("distance_km"), F.lit(0).cast("decimal(28,3)")).alias("km"))
    revenue = pizza_price * F.col("pizzas") + extra_price * F.col("extras")
    pay = (F.col("km") * F.lit(pay_per_km)).cast("decimal(38,5)")
    return sums.select("month", "orders", "pizzas", "extras", revenue.alias("revenue"), pay.alias("courier_pay"),
                       (revenue.cast("decimal(20,0)") - pay).cast("decimal(38,5)").alias("profit"))


def time_forecast(runs: DataFrame, since: dt.date) -> DataFrame:
    """Minutes that each run picked up from ``since`` on will take, learnt from all earlier ones.

    A line through distance and duration gives the time for the way, and the
    courier's mean difference from that line is added, the more of it the more
    runs the courier has.  Only sums of the earlier runs are kept.  Without two
    different distances to learn from, their mean duration is the forecast.
    """
    usable = runs.filter(F.col("cancellation").isNull() & F.col("pickup_time").isNotNull() & F.col("distance_km").isNotNull()).withColumn(
        "km", F.col("distance_km").cast("double"))
    cut = F.lit(since).cast("timestamp_ntz")
    known = usable.filter((F.col("pickup_time") < cut) & F.col("duration_min").isNotNull())
    line = known.agg(F.regr_slope("duration_min", "km").alias("slope"), F.avg("duration_min").alias("minutes"), F.avg("km").alias("way"))
    slope = F.coalesce("slope", F.lit(0.0))
    line = line.select(slope.alias("slope"), (F.col("minutes") - slope * F.col("way")).alias("base"))
    couriers = known.groupBy(F.col("runner_id").alias("courier")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("duration_min").alias("minutes"), F.avg("km").alias("way"))
    base, pace = line.select("base").scalar(), line.select("slope").scalar()
    ahead = usable.filter(F.col("pickup_time") >= cut).join(couriers, F.col("runner_id").eqNullSafe(F.col("courier")), "left").withColumns(
        {"base": base, "slope": pace})
    own = (F.col("minutes") - F.col("base") - F.col("slope") * F.col("way")) * F.col("n") / (F.col("n") + STEADY_AFTER)
    return ahead.select("order_id", "runner_id", "pickup_time", "distance_km", "duration_min",
                        (F.col("base") + F.col("slope") * F.col("km") + F.coalesce(own, F.lit(0.0))).alias("forecast_min"))
