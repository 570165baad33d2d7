"""Flight operations analyses: derived metrics, delay summaries, null
profiles, sketches, a least-squares fit and the star join with airports
and aircraft.

``flights`` has one row per scheduled departure (16 columns, exact repeats
possible); ``airports`` (faa unique) and ``planes`` (tailnum unique) are
small fixed lookup tables, so Spark's size check broadcasts them and the
star join never shuffles the fact table, even though one destination holds
a tenth of all flights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casebook.operators.ranking import seeded_sample, top_k
from casebook.operators.relational import null_profile as count_nulls
from casebook.operators.relational import star_join
from casebook.operators.stats import DISTINCT_RSD, approx_quantiles, least_squares

# The 16 columns of the flights table, in table order.
FLIGHT_COLUMNS = (
    "year", "month", "day", "dep_time", "dep_delay", "arr_time", "arr_delay", "carrier",
    "tailnum", "flight", "origin", "dest", "air_time", "distance", "hour", "minute",
)

# Airport and aircraft columns carried into the enriched table, with their
# output names; the plane's build year would clash with the flight's year.
AIRPORT_FIELDS = {"name": "name", "lat": "lat", "lon": "lon", "alt": "alt", "tzone": "tzone"}
PLANE_FIELDS = {
    "year": "plane_year", "manufacturer": "manufacturer", "model": "model",
    "engines": "engines", "seats": "seats", "engine": "engine",
}


def _metric_columns():
    gain = F.col("arr_delay") - F.col("dep_delay")
    hours = F.col("air_time") / F.lit(60)
    return [
        gain.alias("gain"),
        hours.alias("hours"),
        F.when(hours != 0, gain / hours).alias("gain_per_hour"),
    ]


def add_metrics(flights: DataFrame) -> DataFrame:
    """All flight columns plus gain (minutes lost in the air), hours airborne
    and gain per hour (NULL when an input is NULL or hours is 0)."""
    return flights.select(*FLIGHT_COLUMNS, *_metric_columns())


def metrics_only(flights: DataFrame) -> DataFrame:
    """gain, hours, gain_per_hour of every flight."""
    return flights.select(*_metric_columns())


def most_delayed(flights: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` flights with the worst arrival delay, then departure delay.

    NULL delays come last; remaining columns break ties in table order, so
    the result is fully determined.
    """
    rest = [c for c in FLIGHT_COLUMNS if c not in ("arr_delay", "dep_delay")]
    order = [F.desc_nulls_last("arr_delay"), F.desc_nulls_last("dep_delay")]
    order += [F.asc_nulls_last(c) for c in rest]
    return top_k(flights.select(*FLIGHT_COLUMNS), k, order)


def mean_delay(flights: DataFrame) -> DataFrame:
    """delay: mean departure delay over all flights."""
    return flights.agg(F.avg("dep_delay").alias("delay"))


def daily_delay(flights: DataFrame) -> DataFrame:
    """year, month, day, delay: mean departure delay per calendar day, in date order."""
    return (
        flights.groupBy("year", "month", "day")
        .agg(F.avg("dep_delay").alias("delay"))
        .orderBy("year", "month", "day")
    )


def null_profile(flights: DataFrame) -> DataFrame:
    """One row with the number of NULLs in each flight column."""
    return count_nulls(flights, FLIGHT_COLUMNS)


def enriched(flights: DataFrame, airports: DataFrame, planes: DataFrame,
             airlines: DataFrame | None = None) -> DataFrame:
    """Every flight with its destination airport's and aircraft's details.

    ``airlines`` (carrier, name; one row for each carrier) adds ``airline_name``.
    """
    lookups = [
        (airports, "dest", "faa", AIRPORT_FIELDS),
        (planes, "tailnum", "tailnum", PLANE_FIELDS),
    ]
    if airlines is not None:
        lookups.append((airlines, "carrier", "carrier", {"name": "airline_name"}))
    return star_join(flights.select(*FLIGHT_COLUMNS), lookups)


def enriched_sample(flights: DataFrame, airports: DataFrame, planes: DataFrame,
                    n: int = 8, seed: int = 42) -> DataFrame:
    """``n`` enriched flights chosen reproducibly with ``seed``.

    The lookup keys are unique, so every flight has exactly one enriched
    row: the flights are sampled first and only the chosen ``n`` are joined,
    instead of enriching the whole table to keep ``n`` rows.
    """
    chosen = seeded_sample(flights.select(*FLIGHT_COLUMNS), n, seed)
    return enriched(chosen, airports, planes)


def delay_quantiles_approx(flights: DataFrame) -> DataFrame:
    """carrier, n_flights, p50, p90 of arrival delay."""
    return approx_quantiles(flights, ["carrier"], "arr_delay", {"p50": 0.5, "p90": 0.9}, "n_flights")


def distinct_planes_approx(flights: DataFrame) -> DataFrame:
    """carrier, flights (exact), planes (approximate distinct tail numbers)."""
    return flights.groupBy("carrier").agg(
        F.count(F.lit(1)).alias("flights"),
        F.approx_count_distinct("tailnum", DISTINCT_RSD).alias("planes"),
    )


def delay_fit(flights: DataFrame) -> DataFrame:
    """carrier, n, slope, intercept, r2 of arrival delay on departure delay."""
    return least_squares(flights, ["carrier"], "dep_delay", "arr_delay")


def dest_delay_summary(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """dest, name, flights, cancelled, mean_arr_delay, mean_gain per destination.

    Aggregates first, then looks up the few destination names.
    """
    summary = flights.groupBy("dest").agg(
        F.count(F.lit(1)).alias("flights"),
        F.count_if(F.col("dep_time").isNull()).alias("cancelled"),
        F.avg("arr_delay").alias("mean_arr_delay"),
        F.avg(F.col("arr_delay") - F.col("dep_delay")).alias("mean_gain"),
    )
    names = airports.select(F.col("faa").alias("dest"), "name")
    return summary.join(names, "dest", "left").select(
        "dest", "name", "flights", "cancelled", "mean_arr_delay", "mean_gain"
    )


def monthly_carrier_rank(flights: DataFrame) -> DataFrame:
    """year, month, carrier, flights, mean_arr_delay, rank (1 = smallest mean delay).

    Ties share a rank and leave a gap; carriers without any arrival delay
    share the last rank.  The window holds one row per carrier and month.
    """
    monthly = flights.groupBy("year", "month", "carrier").agg(
        F.count(F.lit(1)).alias("flights"),
        F.avg("arr_delay").alias("mean_arr_delay"),
    )
    order = Window.partitionBy("year", "month").orderBy(F.asc_nulls_last("mean_arr_delay"))
    return monthly.withColumn("rank", F.rank().over(order).cast("bigint"))


def route_delays(flights: DataFrame) -> DataFrame:
    """origin, dest, flights, cancelled, mean_dep_delay, mean_arr_delay per route."""
    return flights.groupBy("origin", "dest").agg(
        F.count(F.lit(1)).alias("flights"),
        F.count_if(F.col("dep_time").isNull()).alias("cancelled"),
        F.avg("dep_delay").alias("mean_dep_delay"),
        F.avg("arr_delay").alias("mean_arr_delay"),
    )
