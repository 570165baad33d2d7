"""Pizza delivery analyses: cleaning hand-typed records, then volumes,
time profiles, pickup waits, list-column counts and courier performance.

Inputs are the raw ``customer_orders`` (one row per pizza; identical lines
are separate pizzas), ``runner_orders`` (one record per dispatched order,
re-sent records being identical copies), ``runners``, ``pizza_names``,
``pizza_recipes`` and ``pizza_toppings``.  Most functions take the cleaned
``lines`` (:func:`clean_lines`) and ``runs`` (:func:`clean_runs`).

An order is *delivered* when its cleaned run has no cancellation; delivered
lines are the lines of delivered orders (lines without a run and runs
without lines never count).

Scale notes.  Lines are joined to runs on ``order_id``, which spreads evenly
(orders hold at most a few dozen lines) while customers and couriers are
skewed.  Measures that weight orders by their number of pizzas therefore
first count lines per order, join that to the one run of the order, and only
then aggregate per customer or courier, always with partial aggregation
before the shuffle.  Lookup tables of names are small and fixed, so Spark's
size check broadcasts them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.functions.numeric import rounded_ratio
from casebook.functions.temporal import WEEKDAY_NAMES, period_index, seconds_between, weekday_index
from casebook.functions.text import (
    decimal_from_text,
    id_list,
    int_from_text,
    null_tokens,
    timestamp_from_text,
)
from casebook.operators.ranking import single_winner
from casebook.operators.relational import zero_filled
from casebook.operators.stats import approx_quantiles

# Courier sign-up periods are counted in 7-day steps from this date.
SIGNUP_ORIGIN = dt.date(2021, 1, 1)
SIGNUP_PERIOD_DAYS = 7


# --- cleaning ---------------------------------------------------------------


def clean_lines(customer_orders: DataFrame) -> DataFrame:
    """Order lines with every spelling of "nothing" in the change lists as NULL."""
    return customer_orders.select(
        "order_id",
        "customer_id",
        "pizza_id",
        null_tokens("exclusions").alias("exclusions"),
        null_tokens("extras").alias("extras"),
        "order_time",
    )


# Types the hand-typed run fields are read as.
_RUN_FIELD_TYPES = {"pickup_time": "timestamp_ntz", "distance": "decimal(18,3)", "duration": "int"}


def _strict(raw: str, cleaned: Column) -> Column:
    """``cleaned``, failing the job when a given ``raw`` value could not be read."""
    given = null_tokens(raw).isNotNull()
    message = F.concat(F.lit(f"unreadable {raw}: "), F.col(raw))
    failure = F.raise_error(message).cast(_RUN_FIELD_TYPES[raw])
    return F.when(given & cleaned.isNull(), failure).otherwise(cleaned)


def clean_run_columns(strict: bool = False) -> list[Column]:
    """The cleaned columns of one raw run record; see :func:`clean_runs`."""
    parsed = {
        "pickup_time": timestamp_from_text(null_tokens("pickup_time")),
        "distance": decimal_from_text(null_tokens("distance")),
        "duration": int_from_text(null_tokens("duration")),
    }
    if strict:
        parsed = {raw: _strict(raw, value) for raw, value in parsed.items()}
    return [
        F.col("order_id"),
        F.col("runner_id"),
        parsed["pickup_time"].alias("pickup_time"),
        parsed["distance"].alias("distance_km"),
        parsed["duration"].alias("duration_min"),
        null_tokens("cancellation").alias("cancellation"),
    ]


def clean_runs(runner_orders: DataFrame, strict: bool = False) -> DataFrame:
    """One cleaned run per order.

    Re-sent records are identical, so dropping equal rows leaves one for each
    order; rows are dealt out by order first, so this needs no sort.  Text
    is trimmed and null spellings removed; units are stripped (not
    converted) from distance and duration, which become decimal(18,3) km and
    int minutes; unreadable values become NULL, or fail the job with
    ``strict`` (see :func:`runs_validation` to list them instead).
    """
    fields = ["order_id", "runner_id", "pickup_time", "distance", "duration", "cancellation"]
    once = runner_orders.select(*fields).repartition("order_id").distinct()
    return once.select(clean_run_columns(strict))


def delivered_lines(lines: DataFrame, runs: DataFrame) -> DataFrame:
    """Lines whose order has a run without cancellation."""
    delivered = runs.filter(F.col("cancellation").isNull()).select("order_id")
    return lines.join(delivered, "order_id", "left_semi")


# --- volumes ----------------------------------------------------------------


def item_count(customer_orders: DataFrame) -> DataFrame:
    """pizzas_ordered: lines with a pizza, cancelled orders included."""
    return customer_orders.agg(F.count("pizza_id").alias("pizzas_ordered"))


def order_count(customer_orders: DataFrame) -> DataFrame:
    """customer_orders: distinct order ids."""
    return customer_orders.agg(F.count_distinct("order_id").alias("customer_orders"))


def by_courier(runs: DataFrame) -> DataFrame:
    """runner_id, orders_delivered."""
    return (
        runs.filter(F.col("cancellation").isNull())
        .groupBy("runner_id")
        .agg(F.count(F.lit(1)).alias("orders_delivered"))
    )


def by_item(lines: DataFrame, runs: DataFrame) -> DataFrame:
    """pizza_id, delivered: delivered pizzas per type."""
    return delivered_lines(lines, runs).groupBy("pizza_id").agg(
        F.count(F.lit(1)).alias("delivered")
    )


def customer_mix(lines: DataFrame, pizza_names: DataFrame) -> DataFrame:
    """customer_id, pizza_name, pizzas_ordered over all lines.

    Lines are counted per (customer, pizza id) first, so the name lookup
    touches one row per pair rather than one per pizza.
    """
    per_pizza = lines.groupBy("customer_id", "pizza_id").agg(F.count(F.lit(1)).alias("n"))
    named = per_pizza.join(pizza_names.select("pizza_id", "pizza_name"), "pizza_id", "left")
    return named.groupBy("customer_id", "pizza_name").agg(
        F.sum("n").cast("bigint").alias("pizzas_ordered")
    )


def largest_order(lines: DataFrame, runs: DataFrame) -> DataFrame:
    """order_id, delivered: the delivered order with most pizzas (lowest id on ties)."""
    sizes = delivered_lines(lines, runs).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("delivered")
    )
    return single_winner(sizes, "delivered", "order_id")


def changed_items(lines: DataFrame, runs: DataFrame) -> DataFrame:
    """customer_id, changed, unchanged: delivered pizzas with and without changes."""
    changed = F.col("exclusions").isNotNull() | F.col("extras").isNotNull()
    return delivered_lines(lines, runs).groupBy("customer_id").agg(
        F.count_if(changed).alias("changed"),
        F.count_if(~changed).alias("unchanged"),
    )


def both_changes(lines: DataFrame, runs: DataFrame) -> DataFrame:
    """pizzas_w_exclusions_and_extras: delivered pizzas with both kinds of change."""
    both = F.col("exclusions").isNotNull() & F.col("extras").isNotNull()
    return delivered_lines(lines, runs).agg(
        F.count_if(both).alias("pizzas_w_exclusions_and_extras")
    )


def duration_range(runs: DataFrame) -> DataFrame:
    """longest_min, shortest_min, difference_min over recorded durations."""
    longest, shortest = F.max("duration_min"), F.min("duration_min")
    return runs.agg(
        longest.alias("longest_min"),
        shortest.alias("shortest_min"),
        (longest - shortest).alias("difference_min"),
    )


# --- time profiles ----------------------------------------------------------


def hourly_profile(spark: SparkSession, lines: DataFrame, first_hour: int = 8,
                   last_hour: int = 23) -> DataFrame:
    """hour_of_day, pizzas_ordered for every hour in the range, 0 when empty."""
    counts = lines.groupBy(F.hour("order_time").cast("bigint").alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("pizzas_ordered")
    )
    hours = spark.range(first_hour, last_hour + 1).withColumnRenamed("id", "hour_of_day")
    return zero_filled(hours, counts, "hour_of_day", "pizzas_ordered").orderBy("hour_of_day")


def weekday_profile(spark: SparkSession, lines: DataFrame) -> DataFrame:
    """day_name, pizzas_ordered: distinct orders per weekday, Sunday first, 0 when empty.

    The column keeps its historical name although it counts orders.
    """
    orders = lines.select("order_id", weekday_index("order_time").alias("day")).distinct()
    counts = orders.groupBy("day").agg(F.count(F.lit(1)).alias("pizzas_ordered"))
    days = spark.range(len(WEEKDAY_NAMES)).select(
        F.col("id").cast("int").alias("day"),
        F.element_at(F.array(*[F.lit(n) for n in WEEKDAY_NAMES]), F.col("id").cast("int") + 1)
        .alias("day_name"),
    )
    return zero_filled(days, counts, "day", "pizzas_ordered").orderBy("day").select(
        "day_name", "pizzas_ordered"
    )


def signup_weeks(runners: DataFrame, origin: dt.date = SIGNUP_ORIGIN,
                 days: int = SIGNUP_PERIOD_DAYS) -> DataFrame:
    """week, runners_registered: sign-ups per ``days``-day period from ``origin``.

    Periods floor, so sign-ups before the origin fall in negative weeks;
    empty weeks are not filled.
    """
    return runners.groupBy(period_index("registration_date", origin, days).alias("week")).agg(
        F.count(F.lit(1)).alias("runners_registered")
    )


# --- pickup waits and distances ---------------------------------------------


def _lines_per_order(lines: DataFrame, *keep: str) -> DataFrame:
    return lines.groupBy("order_id", *keep).agg(F.count(F.lit(1)).alias("n_lines"))


def pickup_minutes(lines: DataFrame, runs: DataFrame, per_order: bool = False) -> DataFrame:
    """runner_id, avg_pickup_time: mean minutes to pickup, weighted by pizzas, 2 decimals.

    Every line with a picked-up run counts, cancelled or not; waits may be
    negative.  With ``per_order`` every order counts once whatever its
    size.  Rounded half away from zero from the exact mean.
    """
    orders = _lines_per_order(lines, "order_time")
    picked = runs.filter(F.col("pickup_time").isNotNull()).select("order_id", "runner_id", "pickup_time")
    waits = orders.join(picked, "order_id").withColumn(
        "wait_s", seconds_between("order_time", "pickup_time")
    )
    weight = F.lit(1) if per_order else F.col("n_lines")
    return waits.groupBy("runner_id").agg(
        rounded_ratio(F.sum(F.col("wait_s") * weight), F.sum(weight) * 60, 2)
        .alias("avg_pickup_time")
    )


def prep_by_size(lines: DataFrame, runs: DataFrame) -> DataFrame:
    """pizzas, average_pickup_time: mean wait in minutes per delivered order size.

    Each delivered order counts once; orders without a pickup time are
    skipped; 1 decimal, rounded half away from zero from the exact mean.
    Lines are counted per order and joined once to the delivered runs, which
    keeps exactly the delivered orders that have lines.
    """
    sizes = lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("pizzas"), F.min("order_time").alias("order_time")
    )
    delivered = runs.filter(F.col("cancellation").isNull()).select("order_id", "pickup_time")
    orders = sizes.join(delivered, "order_id").withColumn(
        "wait_s", seconds_between("order_time", "pickup_time")
    )
    return orders.groupBy("pizzas").agg(
        rounded_ratio(F.sum("wait_s"), F.count("wait_s") * 60, 1).alias("average_pickup_time")
    )


def customer_distance(lines: DataFrame, runs: DataFrame) -> DataFrame:
    """customer_id, avg_distance_km: distance weighted by pizzas, 1 decimal.

    Cancellation is not tested; lines whose run has no distance are skipped;
    NULL when none has one.
    """
    per_order = _lines_per_order(lines, "customer_id")
    joined = per_order.join(runs.select("order_id", "distance_km"), "order_id", "left")
    metres = (F.col("distance_km") * 1000).cast("decimal(38,0)")
    weighted = F.sum(metres * F.col("n_lines"))
    counted = F.sum(F.when(F.col("distance_km").isNotNull(), F.col("n_lines"))) * 1000
    return joined.groupBy("customer_id").agg(
        rounded_ratio(weighted, counted, 1).alias("avg_distance_km")
    )


def pickup_quantiles_approx(lines: DataFrame, runs: DataFrame) -> DataFrame:
    """runner_id, n_lines, median_wait_s, p90_wait_s over per-pizza pickup waits."""
    picked = runs.filter(F.col("pickup_time").isNotNull()).select("order_id", "runner_id", "pickup_time")
    waits = lines.select("order_id", "order_time").join(picked, "order_id").select(
        "runner_id", seconds_between("order_time", "pickup_time").alias("wait_s")
    )
    return approx_quantiles(
        waits, ["runner_id"], "wait_s", {"median_wait_s": 0.5, "p90_wait_s": 0.9}, "n_lines"
    )


# --- list columns -----------------------------------------------------------


def component_ids(lines: DataFrame, column: str) -> DataFrame:
    """topping_id: one row per id listed in ``column``, repeats kept."""
    return lines.select(F.explode(id_list(column)).alias("topping_id"))


def top_component(lines: DataFrame, toppings: DataFrame, column: str) -> DataFrame:
    """topping_id, topping_name, count: the id listed most often in ``column``."""
    counts = component_ids(lines, column).groupBy("topping_id").agg(
        F.count(F.lit(1)).alias("count")
    )
    best = single_winner(counts, "count", "topping_id")
    return best.join(toppings.select("topping_id", "topping_name"), "topping_id", "left").select(
        "topping_id", "topping_name", "count"
    )


def component_usage(lines: DataFrame, toppings: DataFrame) -> DataFrame:
    """topping_id, topping_name, times_extra, times_excluded.

    One row per component known to ``toppings`` or found in any list.  Both
    lists of a line are exploded in one pass, each id tagged with its kind.
    """
    tagged = F.concat(
        F.transform(F.coalesce(id_list("extras"), F.array().cast("array<int>")),
                    lambda i: F.struct(i.alias("topping_id"), F.lit(1).alias("extra"),
                                       F.lit(0).alias("excluded"))),
        F.transform(F.coalesce(id_list("exclusions"), F.array().cast("array<int>")),
                    lambda i: F.struct(i.alias("topping_id"), F.lit(0).alias("extra"),
                                       F.lit(1).alias("excluded"))),
    )
    uses = lines.select(F.explode(tagged).alias("u")).select("u.*")
    counts = uses.groupBy("topping_id").agg(
        F.sum("extra").cast("bigint").alias("times_extra"),
        F.sum("excluded").cast("bigint").alias("times_excluded"),
    )
    known = toppings.select("topping_id", "topping_name")
    return known.join(counts, "topping_id", "full_outer").select(
        "topping_id",
        "topping_name",
        F.coalesce("times_extra", F.lit(0)).cast("bigint").alias("times_extra"),
        F.coalesce("times_excluded", F.lit(0)).cast("bigint").alias("times_excluded"),
    )


def recipe_components(recipes: DataFrame, toppings: DataFrame, pizza_names: DataFrame) -> DataFrame:
    """pizza_id, pizza_name, toppings: each recipe's component names.

    Names are sorted in code-point order (upper case before lower case) and
    joined with ', '; unknown ids are skipped and repeats kept.
    """
    ids = F.split(F.replace(F.col("toppings"), F.lit(" "), F.lit("")), ",")
    listed = recipes.select(
        "pizza_id",
        F.explode_outer(F.transform(ids, lambda p: p.try_cast("int"))).alias("topping_id"),
    )
    named = listed.join(toppings.select("topping_id", "topping_name"), "topping_id", "left")
    names = named.groupBy("pizza_id").agg(
        F.array_sort(F.collect_list("topping_name")).alias("_names")
    )
    return (
        recipes.select("pizza_id")
        .join(names, "pizza_id", "left")
        .join(pizza_names.select("pizza_id", "pizza_name"), "pizza_id", "left")
        .select(
            "pizza_id",
            "pizza_name",
            F.when(F.size("_names") > 0, F.array_join("_names", ", ")).alias("toppings"),
        )
    )


# --- fact table and courier performance -------------------------------------


def order_fact(lines: DataFrame, runs: DataFrame, pizza_names: DataFrame) -> DataFrame:
    """Every cleaned line with its pizza name, its order's cleaned run, a
    delivered flag and the whole seconds waited for pickup."""
    with_run = runs.withColumn("_has_run", F.lit(True))
    joined = (
        lines.join(with_run, "order_id", "left")
        .join(pizza_names.select("pizza_id", "pizza_name"), "pizza_id", "left")
    )
    return joined.select(
        "order_id",
        "customer_id",
        "pizza_id",
        "exclusions",
        "extras",
        "order_time",
        "pizza_name",
        "runner_id",
        "pickup_time",
        "distance_km",
        "duration_min",
        "cancellation",
        (F.coalesce(F.col("_has_run"), F.lit(False)) & F.col("cancellation").isNull()).alias("delivered"),
        seconds_between("order_time", "pickup_time").alias("wait_seconds"),
    )


def courier_scorecard(lines: DataFrame, runs: DataFrame, runners: DataFrame) -> DataFrame:
    """runner_id, orders, delivered, cancelled, lines_delivered, avg_distance_km,
    avg_speed_kmh, registration_date.

    Speeds are km per hour over delivered runs with a distance and a
    positive duration.
    """
    delivered = F.col("cancellation").isNull()
    per_order = _lines_per_order(lines)
    speed = F.col("distance_km").cast("double") * 60 / F.col("duration_min")
    timed = delivered & F.col("distance_km").isNotNull() & (F.col("duration_min") > 0)
    scores = (
        runs.join(per_order, "order_id", "left")
        .groupBy("runner_id")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count_if(delivered).alias("delivered"),
            F.count_if(~delivered).alias("cancelled"),
            F.coalesce(F.sum(F.when(delivered, F.col("n_lines"))), F.lit(0))
            .cast("bigint").alias("lines_delivered"),
            (F.sum(F.when(delivered, F.col("distance_km"))).cast("double")
             / F.count(F.when(delivered, F.col("distance_km")))).alias("avg_distance_km"),
            F.avg(F.when(timed, speed)).alias("avg_speed_kmh"),
        )
    )
    return scores.join(runners.select("runner_id", "registration_date"), "runner_id", "left")


# --- validation -------------------------------------------------------------


def runs_validation(runner_orders: DataFrame) -> DataFrame:
    """order_id, field, raw_value for every given run value that cleaning turns into NULL.

    A value is given when it is not a spelling of "nothing"; it fails when
    it cannot be read as a timestamp, a distance or a duration.
    """
    runs = runner_orders.dropDuplicates(["order_id"])
    checks = [
        ("pickup_time", timestamp_from_text(null_tokens("pickup_time"))),
        ("distance", decimal_from_text(null_tokens("distance"))),
        ("duration", int_from_text(null_tokens("duration"))),
    ]
    failures = F.array(*[
        F.when(null_tokens(field).isNotNull() & cleaned.isNull(),
               F.struct(F.lit(field).alias("field"), F.col(field).alias("raw_value")))
        for field, cleaned in checks
    ])
    return runs.select(
        "order_id", F.explode(F.filter(failures, lambda f: f.isNotNull())).alias("f")
    ).select("order_id", "f.field", "f.raw_value")


# --- kitchen tickets and stock ----------------------------------------------


def component_name_map(toppings: DataFrame) -> Column:
    """Scalar map from component id to name, built once from the fixed lookup table."""
    entries = F.collect_list(F.struct("topping_id", "topping_name"))
    return toppings.filter(F.col("topping_id").isNotNull()).agg(F.map_from_entries(entries)).scalar()


def _names(ids: Column, names: Column) -> Column:
    """Component names of ``ids`` in listed order; an unknown id shows as its number."""
    return F.array_join(
        F.transform(ids, lambda i: F.coalesce(F.try_element_at(names, i), i.cast("string"))), ", "
    )


def item_labels(lines: DataFrame, pizza_names: DataFrame, toppings: DataFrame) -> DataFrame:
    """Every order line with a ticket label such as
    ``'Meatlovers - Exclude Cheese - Extra Bacon, Chicken'``.

    Components keep the order in which they were typed, repeats included;
    a pizza or component without a name row shows its id.
    """
    excluded, extra = id_list("exclusions"), id_list("extras")
    names = F.col("_names")
    pizza = F.coalesce(
        F.col("pizza_name"), F.concat(F.lit("Pizza "), F.col("pizza_id").cast("string")),
        F.lit("Unknown pizza"),
    )
    label = F.concat(
        pizza,
        F.when(F.size(excluded) > 0, F.concat(F.lit(" - Exclude "), _names(excluded, names)))
        .otherwise(F.lit("")),
        F.when(F.size(extra) > 0, F.concat(F.lit(" - Extra "), _names(extra, names)))
        .otherwise(F.lit("")),
    )
    # The name map is a scalar subquery; lambdas may only read columns, so it
    # is attached as a column first.
    named = lines.join(pizza_names.select("pizza_id", "pizza_name"), "pizza_id", "left").withColumn(
        "_names", component_name_map(toppings)
    )
    return named.select(
        "order_id", "customer_id", "pizza_id", "exclusions", "extras", label.alias("item_label")
    )


def ingredient_totals(lines: DataFrame, runs: DataFrame, recipes: DataFrame,
                      toppings: DataFrame) -> DataFrame:
    """topping_id, topping_name, quantity used by all delivered pizzas, most used first.

    A delivered pizza uses every component of its recipe that was not
    excluded, plus one portion per listed extra.  Lines are first counted
    per (pizza, exclusions, extras), so the per-component expansion runs
    over the few distinct combinations rather than over every pizza.
    """
    combos = delivered_lines(lines, runs).groupBy("pizza_id", "exclusions", "extras").agg(
        F.count(F.lit(1)).alias("n")
    )
    recipe_ids = recipes.select(
        "pizza_id", id_list(F.replace(F.col("toppings"), F.lit(" "), F.lit(""))).alias("recipe")
    )
    empty = F.array().cast("array<int>")
    with_recipe = combos.join(recipe_ids, "pizza_id", "left").select(
        "n",
        F.coalesce("recipe", empty).alias("recipe"),
        F.coalesce(id_list("exclusions"), empty).alias("excluded"),
        F.coalesce(id_list("extras"), empty).alias("extra"),
    )
    kept = F.filter("recipe", lambda r: ~F.array_contains(F.col("excluded"), r))
    uses = with_recipe.select("n", F.explode(F.concat(kept, F.col("extra"))).alias("topping_id"))
    counts = uses.groupBy("topping_id").agg(F.sum("n").cast("bigint").alias("quantity"))
    known = toppings.select("topping_id", "topping_name")
    return (
        known.join(counts, "topping_id", "full_outer")
        .select("topping_id", "topping_name",
                F.coalesce("quantity", F.lit(0)).cast("bigint").alias("quantity"))
        .orderBy(F.desc("quantity"), F.asc("topping_id"))
    )
