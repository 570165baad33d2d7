"""How disruptions spread: late aircraft on their next flight, and days far worse than usual."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def knock_on_delay(flights: DataFrame) -> DataFrame:
    """carrier, after_late, after_on_time, delay_after_late, delay_after_on_time.

    Each flight is compared with the latest earlier one of the same aircraft
    and day that arrived; of several at one scheduled time the one that came
    latest counts.  An aircraft makes a handful of flights a day, which bounds
    the window.
    """
    known = flights.filter(F.col("tailnum").isNotNull()).select(
        "carrier", "tailnum", "year", "month", "day", "dep_delay", "arr_delay",
        (F.col("hour") * 60 + F.col("minute")).alias("scheduled"))
    earlier = Window.partitionBy("tailnum", "year", "month", "day").orderBy("scheduled").rangeBetween(Window.unboundedPreceding, -1)
    arrived = F.when(F.col("arr_delay").isNotNull(), F.struct("scheduled", "arr_delay"))
    followed = known.withColumn("previous", F.max(arrived).over(earlier)).filter(
        F.col("previous").isNotNull() & F.col("dep_delay").isNotNull())
    late = F.col("previous.arr_delay") > 0
    return followed.groupBy("carrier").agg(
        F.count_if(late).alias("after_late"), F.count_if(~late).alias("after_on_time"),
        F.avg(F.when(late, F.col("dep_delay"))).alias("delay_after_late"),
        F.avg(F.when(~late, F.col("dep_delay"))).alias("delay_after_on_time"))


def disruption_days(flights: DataFrame, late_from: int = 15, days: int = 28) -> DataFrame:
    """origin, day, flights, disrupted, share, usual_share, alert.

    A flight is disrupted when cancelled or more than ``late_from`` minutes
    late.  ``usual_share`` is that of the ``days`` calendar days before, and
    ``alert`` marks days with at least twice as much.
    """
    day = F.format_string("%04d-%02d-%02d", "year", "month", "day").try_cast("date")
    disrupted = F.col("dep_time").isNull() | F.coalesce(F.col("dep_delay") > late_from, F.lit(False))
    daily = flights.select("origin", day.alias("day"), disrupted.alias("bad")).filter(F.col("day").isNotNull()).groupBy(
        "origin", "day").agg(F.count(F.lit(1)).alias("flights"), F.count_if("bad").alias("disrupted"))
    before = Window.partitionBy("origin").orderBy(F.unix_date("day")).rangeBetween(-days, -1)
    known = daily.withColumns({"usual_flights": F.sum("flights").over(before), "usual_disrupted": F.sum("disrupted").over(before)})
    # Compared as whole numbers, so exactly twice as much counts.
    twice = F.col("disrupted") * F.col("usual_flights") >= 2 * F.col("usual_disrupted") * F.col("flights")
    return known.select(
        "origin", "day", "flights", "disrupted", (F.col("disrupted") / F.col("flights")).alias("share"),
        (F.col("usual_disrupted") / F.col("usual_flights")).alias("usual_share"),
        F.coalesce((F.col("disrupted") > 0) & twice, F.lit(False)).alias("alert"))
