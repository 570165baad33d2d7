"""Questions a loyalty team asks month after month: balances, retention, pairs, subtotals and scores.

Inputs are those of :mod:`casebook.plans.loyalty`.  Purchases are reduced to one
row per customer, date and product before anything else, so a house account with
a large share of all purchases is no heavier than the calendar and the menu allow.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casebook.plans.loyalty import (
    BONUS_MULTIPLIER,
    BONUS_PRODUCTS,
    POINTS_PER_UNIT,
    PROMO_DAYS,
    purchase_counts,
)

#: Scores run from 1 to this number.
TOP_SCORE = 5


def points_balance_at(purchases: DataFrame, members: DataFrame, menu: DataFrame, day: dt.date) -> DataFrame:
    """customer_id, points, promo_points: what every customer had earned by the end of ``day``.

    ``promo_points`` also doubles everything in a member's first week.  A
    customer who has earned nothing yet has 0 in both.
    """
    rows = purchase_counts(purchases).join(members.select("customer_id", "join_date"), "customer_id", "left")
    priced = rows.join(menu.select("product_id", "price"), "product_id", "left")
    worth = F.when(F.col("order_date") <= F.lit(day), F.col("price").cast("long") * F.col("n") * POINTS_PER_UNIT)
    bonus = F.coalesce(F.col("product_id").isin(*BONUS_PRODUCTS), F.lit(False))
    first_week = F.coalesce(F.datediff("order_date", "join_date").between(0, PROMO_DAYS - 1), F.lit(False))
    total = lambda doubled: F.coalesce(F.sum(worth * F.when(doubled, BONUS_MULTIPLIER).otherwise(1)), F.lit(0))
    return priced.groupBy("customer_id").agg(
        total(bonus).cast("long").alias("points"), total(bonus | first_week).cast("long").alias("promo_points"))


def _month(day: Column) -> Column:
    return F.trunc(day, "month")


def member_retention(purchases: DataFrame, members: DataFrame) -> DataFrame:
    """cohort_month, months_since, members, active, retention.

    A cohort is everybody who joined in one month; it is followed to the
    month of the latest purchase, months in which nobody came included.
    Purchases before a member joined don't count.
    """
    joined = members.filter(F.col("join_date").isNotNull()).select(
        "customer_id", "join_date", _month(F.col("join_date")).alias("cohort_month"))
    latest = purchases.select(_month(F.max("order_date")).alias("latest")).scalar()
    months = F.sequence("cohort_month", "latest", F.expr("INTERVAL 1 MONTH"))
    calendar = joined.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("members")).withColumn("latest", latest).select(
        "cohort_month", "members", F.explode(F.when(F.col("cohort_month") <= F.col("latest"), months)).alias("month"))
    # The last visit of a month tells whether any was after joining.
    visits = purchases.filter(F.col("order_date").isNotNull()).groupBy(
        "customer_id", _month(F.col("order_date")).alias("month")).agg(F.max("order_date").alias("last_visit"))
    active = visits.join(joined, "customer_id").filter(F.col("last_visit") >= F.col("join_date")).groupBy(
        "cohort_month", "month").agg(F.count(F.lit(1)).alias("active"))
    since = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    count = F.coalesce("active", F.lit(0))
    return calendar.join(active, ["cohort_month", "month"], "left").select(
        "cohort_month", since.cast("int").alias("months_since"), "members", count.cast("long").alias("active"),
        (count / F.col("members")).alias("retention"))


def product_pairs(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """product_a, product_b, name_a, name_b, baskets, lift: products bought on one visit.

    A basket holds the different products of a customer and day, so it is
    bounded by the menu.  A lift above 1 means together more often than by
    chance.
    """
    baskets = purchases.filter(F.col("order_date").isNotNull() & F.col("product_id").isNotNull()).groupBy(
        "customer_id", "order_date").agg(F.sort_array(F.collect_set("product_id")).alias("products"))
    # One pass counts pairs, single products (paired with themselves) and all baskets (the pair of NULLs).
    paired = F.flatten(F.transform("products", lambda a, i: F.transform(
        F.slice("products", i + 1, F.size("products")), lambda b: F.struct(a.alias("a"), b.alias("b")))))
    everything = F.array(F.struct(F.lit(None).cast("int").alias("a"), F.lit(None).cast("int").alias("b")))
    counts = baskets.select(F.inline(F.concat(paired, everything))).groupBy("a", "b").agg(F.count(F.lit(1)).alias("baskets"))
    single = counts.filter(F.col("a") == F.col("b"))
    total = counts.filter(F.col("a").isNull()).select(F.max("baskets")).scalar()
    names = menu.select("product_id", "product_name")
    result = counts.filter(F.col("a") < F.col("b"))
    for side in ("a", "b"):
        result = result.join(single.select(F.col("a").alias(side), F.col("baskets").alias(f"with_{side}")), side).join(
            names.select(F.col("product_id").alias(side), F.col("product_name").alias(f"name_{side}")), side, "left")
    lift = F.col("baskets").cast("double") * total / (F.col("with_a").cast("double") * F.col("with_b"))
    return result.select(F.col("a").alias("product_a"), F.col("b").alias("product_b"), "name_a", "name_b", "baskets", lift.alias("lift"))


def sales_subtotals(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """level, customer_id, product_id, month, items, revenue: five levels of one report that add up alike.

    All levels come from one grouping-sets aggregation.  ``level`` tells a
    missing product or date (a group of its own) from a column that the
    level leaves out.
    """
    keys = ["customer_id", "product_id", "month"]
    counts = purchases.groupBy("customer_id", "product_id", _month(F.col("order_date")).alias("month")).agg(
        F.count(F.lit(1)).alias("n"))
    priced = counts.join(menu.select("product_id", "price"), "product_id", "left").select(
        *keys, "n", (F.col("price") * F.col("n")).alias("paid"))
    levels = {"customer": ["customer_id"], "product": ["product_id"], "month": ["month"],
              "product_month": ["product_id", "month"], "total": []}
    # grouping_id has a bit for every key that a level leaves out, the first key highest.
    level = F.lit(None).cast("string")
    for name, used in levels.items():
        left_out = sum(1 << (len(keys) - 1 - i) for i, key in enumerate(keys) if key not in used)
        level = F.when(F.col("left_out") == left_out, name).otherwise(level)
    grouped = priced.groupingSets([[F.col(k) for k in used] for used in levels.values()], *keys).agg(
        F.grouping_id(*keys).alias("left_out"), F.sum("n").cast("long").alias("items"), F.sum("paid").cast("long").alias("revenue"))
    return grouped.select(level.alias("level"), *keys, "items", "revenue")


def rfm_scores(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """customer_id, last_visit, visit_days, total_spent and a score from 1 to 5 for each of the three.

    A score says which fifth of all customers has lower values; equal values
    share it, and NULL is lowest.  Customers are ranked by way of how many
    have each value, so no task ever sorts all customers.
    """
    counts = purchase_counts(purchases).join(menu.select("product_id", "price"), "product_id", "left")
    customers = counts.groupBy("customer_id", "order_date").agg(F.sum(F.col("price") * F.col("n")).alias("paid")).groupBy(
        "customer_id").agg(F.max("order_date").alias("last_visit"), F.count("order_date").alias("visit_days"),
                           F.sum("paid").cast("long").alias("total_spent"))
    values = {"recency_score": F.unix_date("last_visit").cast("long"), "frequency_score": F.col("visit_days"),
              "money_score": F.col("total_spent")}
    listed = customers.select(F.explode(F.array(*(
        F.struct(F.lit(score).alias("score"), value.alias("value")) for score, value in values.items()))).alias("v"))
    spread = listed.groupBy("v.score", "v.value").agg(F.count(F.lit(1)).alias("customers"))
    of_measure = Window.partitionBy("score")
    lower = F.sum("customers").over(of_measure.orderBy(F.asc_nulls_first("value"))) - F.col("customers")
    everyone = F.sum("customers").over(of_measure)
    scored = spread.select("score", "value", (1 + F.call_function("div", TOP_SCORE * lower, everyone)).cast("int").alias("points"))
    result = customers
    for score, value in values.items():
        own = scored.filter(F.col("score") == score).select(F.col("value").alias(f"{score}_value"), F.col("points").alias(score))
        result = result.join(own, value.eqNullSafe(F.col(f"{score}_value")))
    return result.select("customer_id", "last_visit", "visit_days", "total_spent", *values)
