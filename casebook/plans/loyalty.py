"""Loyalty scheme analyses of a ramen bar.

Inputs are ``purchases`` (customer_id, order_date, product_id; one row per
item bought, identical rows being separate purchases), ``menu`` (product_id,
product_name, price; product_id unique) and ``members`` (customer_id,
join_date; customer_id unique).

Scale notes.  One customer (a walk-in house account) may hold a third of
all purchases, and ``members`` grows with the customers.  Analyses that
only price purchases join the small, fixed menu, which Spark broadcasts, and
aggregate with map-side partial aggregation.  Analyses that join members,
rank or build lists first reduce purchases to :func:`purchase_counts`, one
row per (customer, date, product) with its multiplicity, so every later
join, window and list is bounded by the calendar and the menu rather than by
row counts, whatever the skew.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casebook.operators.lists import ordered_value_lists, repeat_rows, repeat_rows_in_order
from casebook.operators.ranking import rows_at_max
from casebook.operators.stats import DISTINCT_RSD

# Default reward rules: points per currency unit, products earning the bonus,
# the bonus multiplier and the length of the new-member promotion in days
# (the joining day and the seven days after it).
POINTS_PER_UNIT = 10
BONUS_PRODUCTS = (1,)
BONUS_MULTIPLIER = 2
PROMO_DAYS = 8


def purchase_counts(purchases: DataFrame) -> DataFrame:
    """One row per (customer_id, order_date, product_id) with ``n`` purchases.

    The result can stand for the purchases of every analysis that starts from
    these counts: a table of exactly these columns is returned as it is.
    """
    if purchases.columns == ["customer_id", "order_date", "product_id", "n"]:
        return purchases
    return purchases.groupBy("customer_id", "order_date", "product_id").agg(
        F.count(F.lit(1)).alias("n")
    )


def _prices(menu: DataFrame) -> DataFrame:
    return menu.select("product_id", "product_name", "price")


def _with_membership(counts: DataFrame, members: DataFrame) -> DataFrame:
    return counts.join(members.select("customer_id", "join_date"), "customer_id", "left")


def _is_member_purchase(order_date: Column, join_date: Column) -> Column:
    """True only when both dates are known and the purchase is on or after joining."""
    return F.coalesce(order_date >= join_date, F.lit(False))


def _points_factor(product_id: Column, rate: int, bonus_products: Sequence[int],
                   multiplier: int, promo: Column | None = None) -> Column:
    bonus = product_id.isin(*bonus_products)
    if promo is not None:
        bonus = bonus | promo
    return F.when(F.coalesce(bonus, F.lit(False)), F.lit(rate * multiplier)).otherwise(F.lit(rate))


# --- spend and visits -------------------------------------------------------


def total_spend(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """customer_id, total_spent: menu price summed over every purchase.

    Purchases without a price add nothing; NULL when none is priced.
    """
    return (
        purchases.join(menu.select("product_id", "price"), "product_id", "left")
        .groupBy("customer_id")
        .agg(F.sum("price").cast("bigint").alias("total_spent"))
    )


def visit_days(purchases: DataFrame) -> DataFrame:
    """customer_id, days: distinct non-NULL purchase dates (0 when all are NULL)."""
    return purchases.groupBy("customer_id").agg(
        F.count_distinct("order_date").cast("bigint").alias("days")
    )


# --- baskets ----------------------------------------------------------------


def _basket_lists(rows: DataFrame, menu: DataFrame, ids: str, names: str,
                  as_arrays: bool = False) -> DataFrame:
    """Join each customer's (product_id, n) rows into id and name lists in id order."""
    named = rows.join(_prices(menu), "product_id", "left")
    return ordered_value_lists(
        named, ["customer_id"], "product_id", {ids: "product_id", names: "product_name"},
        sep=None if as_arrays else ",",
    )


def first_basket(purchases: DataFrame, menu: DataFrame, as_arrays: bool = False) -> DataFrame:
    """customer_id, first_purchase_ids, first_purchase_names.

    Everything bought on the customer's earliest purchase date, repeats
    included, in product-id order, as comma-joined text (arrays with
    ``as_arrays``).  A customer whose dates are all NULL gets the NULL-dated
    rows.
    """
    counts = purchase_counts(purchases)
    first = F.min("order_date").over(Window.partitionBy("customer_id"))
    basket = counts.withColumn("_first", first).filter(F.col("order_date").eqNullSafe(F.col("_first")))
    return _basket_lists(basket, menu, "first_purchase_ids", "first_purchase_names", as_arrays)


def _customer_product_counts(purchases: DataFrame) -> DataFrame:
    """One row per (customer_id, product_id) with ``n`` purchases, NULL products included."""
    return purchases.groupBy("customer_id", "product_id").agg(F.count(F.lit(1)).alias("n"))


def _favourites(per_product: DataFrame, menu: DataFrame, as_arrays: bool = False) -> DataFrame:
    """Favourite lists from counts per (customer_id, product_id)."""
    known = per_product.filter(F.col("product_id").isNotNull())
    best = F.max("n").over(Window.partitionBy("customer_id"))
    favourites = known.withColumn("_best", best).filter(F.col("n") == F.col("_best"))
    named = favourites.join(_prices(menu), "product_id", "left")
    return ordered_value_lists(
        named,
        ["customer_id"],
        "product_id",
        {"most_popular_item_ids": "product_id", "most_popular_item_names": "product_name"},
        count=None,
        sep=None if as_arrays else ",",
    )


def favourite_products(purchases: DataFrame, menu: DataFrame, as_arrays: bool = False) -> DataFrame:
    """customer_id, most_popular_item_ids, most_popular_item_names.

    Each customer's most-bought products, ties kept, each product once, as
    comma-joined text (arrays with ``as_arrays``).
    """
    return _favourites(_customer_product_counts(purchases), menu, as_arrays)


def _member_counts(purchases: DataFrame, members: DataFrame) -> DataFrame:
    """Purchase counts of customers with a known join date, with that date."""
    known = members.filter(F.col("join_date").isNotNull()).select("customer_id", "join_date")
    return purchase_counts(purchases).join(known, "customer_id")


def first_after_joining(purchases: DataFrame, members: DataFrame, menu: DataFrame) -> DataFrame:
    """customer_id, product_id, product_name, price, order_date.

    One row per purchase made on the member's first purchase date on or
    after joining (the joining day counts); repeats give repeated rows.
    """
    after = _member_counts(purchases, members).filter(F.col("order_date") >= F.col("join_date"))
    first = F.min("order_date").over(Window.partitionBy("customer_id"))
    day = after.withColumn("_first", first).filter(F.col("order_date") == F.col("_first"))
    return repeat_rows(day, "n").join(_prices(menu), "product_id", "left").select(
        "customer_id", "product_id", "product_name", "price", "order_date"
    )


def last_before_joining(purchases: DataFrame, members: DataFrame, menu: DataFrame,
                        as_arrays: bool = False) -> DataFrame:
    """customer_id, product_ids, product_names.

    The member's last basket bought strictly before joining, repeats
    included, in product-id order.  Members only.
    """
    before = _member_counts(purchases, members).filter(F.col("order_date") < F.col("join_date"))
    last = F.max("order_date").over(Window.partitionBy("customer_id"))
    basket = before.withColumn("_last", last).filter(F.col("order_date") == F.col("_last"))
    return _basket_lists(basket, menu, "product_ids", "product_names", as_arrays)


# --- products ---------------------------------------------------------------


def _product_counts(purchases: DataFrame) -> DataFrame:
    return (
        purchases.filter(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("purchases"))
    )


def top_product(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """product_id, product_name, price, purchases: the best seller(s), ties kept."""
    best = rows_at_max(_product_counts(purchases), "purchases")
    return best.join(_prices(menu), "product_id", "left").select(
        "product_id", "product_name", "price", F.col("purchases").cast("bigint")
    )


def top_product_by_customer(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """customer_id, product_id, product_name, n_purchased.

    How often each customer bought the overall best seller (lowest id among
    tied products); NULL for customers who never bought it.  Purchases are
    counted once per (customer, product).  The best seller is a scalar
    subquery over those same counts, referenced once, so the raw table is
    read once and the count shuffle can be reused; its name is looked up in
    the menu after aggregating.
    """
    per_product = _customer_product_counts(purchases)
    totals = per_product.groupBy("product_id").agg(F.sum("n").alias("purchases"))
    ranking = F.struct(F.col("product_id").isNotNull(), F.col("purchases"), -F.col("product_id"))
    best_id = totals.agg(F.max_by("product_id", ranking)).scalar()
    per_customer = (
        per_product.withColumn("_best", best_id)
        .groupBy("customer_id")
        .agg(
            F.max("_best").cast("int").alias("product_id"),
            F.sum(F.when(F.col("product_id") == F.col("_best"), F.col("n"))).cast("bigint")
            .alias("n_purchased"),
        )
    )
    names = menu.select("product_id", "product_name")
    return per_customer.join(names, "product_id", "left").select(
        "customer_id", "product_id", "product_name", "n_purchased"
    )


# --- membership -------------------------------------------------------------


def pre_member_totals(purchases: DataFrame, members: DataFrame, menu: DataFrame,
                      members_only: bool = False) -> DataFrame:
    """customer_id, total_items_purchased, total_spent before becoming a member.

    Customers who never joined (no members row, or no join date) count in
    full; members count purchases strictly before their join date.  With
    ``members_only`` only customers with a join date are reported.
    """
    rows = _with_membership(purchase_counts(purchases), members)
    if members_only:
        qualifies = F.col("order_date") < F.col("join_date")
    else:
        qualifies = F.col("join_date").isNull() | (F.col("order_date") < F.col("join_date"))
    priced = rows.filter(qualifies).join(menu.select("product_id", "price"), "product_id", "left")
    return priced.groupBy("customer_id").agg(
        F.sum("n").cast("bigint").alias("total_items_purchased"),
        F.sum(F.col("price") * F.col("n")).cast("bigint").alias("total_spent"),
    )


def points(
    purchases: DataFrame,
    menu: DataFrame,
    rate: int = POINTS_PER_UNIT,
    bonus_products: Sequence[int] = BONUS_PRODUCTS,
    multiplier: int = BONUS_MULTIPLIER,
) -> DataFrame:
    """customer_id, points: ``rate`` per currency unit, times ``multiplier`` for bonus products."""
    priced = purchases.join(menu.select("product_id", "price"), "product_id", "left")
    factor = _points_factor(F.col("product_id"), rate, bonus_products, multiplier)
    return priced.groupBy("customer_id").agg(
        F.sum(F.col("price") * factor).cast("bigint").alias("points")
    )


def promo_points(
    purchases: DataFrame,
    members: DataFrame,
    menu: DataFrame,
    rate: int = POINTS_PER_UNIT,
    bonus_products: Sequence[int] = BONUS_PRODUCTS,
    multiplier: int = BONUS_MULTIPLIER,
    promo_days: int = PROMO_DAYS,
    until: dt.date | None = None,
) -> DataFrame:
    """customer_id, points with the new-member promotion.

    Everything earns the multiplier during the ``promo_days`` days starting
    on the joining day; bonus products always do; the two never stack.
    With ``until`` only purchases on or before that date count (balances at
    a cut-off date).
    """
    counts = purchase_counts(purchases)
    if until is not None:
        counts = counts.filter(F.col("order_date") <= F.lit(until))
    rows = _with_membership(counts, members)
    priced = rows.join(menu.select("product_id", "price"), "product_id", "left")
    promo = F.datediff(F.col("order_date"), F.col("join_date")).between(0, promo_days - 1)
    factor = _points_factor(F.col("product_id"), rate, bonus_products, multiplier, promo)
    return priced.groupBy("customer_id").agg(
        F.sum(F.col("price") * factor * F.col("n")).cast("bigint").alias("points")
    )


def _ledger_groups(purchases: DataFrame, members: DataFrame, menu: DataFrame) -> DataFrame:
    rows = _with_membership(purchase_counts(purchases), members)
    flag = F.when(_is_member_purchase(F.col("order_date"), F.col("join_date")), "Y").otherwise("N")
    return rows.join(_prices(menu), "product_id", "left").withColumn("member", flag)


def _ledger_order() -> list[Column]:
    return [
        F.asc_nulls_last("customer_id"),
        F.asc_nulls_last("order_date"),
        F.asc_nulls_last("product_name"),
    ]


def member_ledger(purchases: DataFrame, members: DataFrame, menu: DataFrame) -> DataFrame:
    """customer_id, order_date, product_name, price, member ('Y' or 'N').

    One row per purchase, sorted by customer, date and product name.
    """
    columns = ["customer_id", "order_date", "product_name", "price", "member"]
    counted = _ledger_groups(purchases, members, menu).select(*columns, "n")
    return repeat_rows_in_order(counted, "n", _ledger_order())


def ranked_ledger(purchases: DataFrame, members: DataFrame, menu: DataFrame,
                  dense_by_date: bool = False) -> DataFrame:
    """The member ledger plus ranking of member-time purchases.

    ranking is 1 plus the number of the customer's member-time purchases
    strictly before the row by (order_date, product_name), so equal keys
    share a rank and leave a gap; NULL for non-member rows.  Computed on
    purchase counts: a running total of counts up to and including the
    row's peers, minus the peers' own count.  With ``dense_by_date`` the
    ranking numbers the customer's member-time purchase dates 1, 2, 3, ...
    instead.
    """
    groups = _ledger_groups(purchases, members, menu)
    by_customer = Window.partitionBy("customer_id", "member")
    if dense_by_date:
        rank = F.dense_rank().over(by_customer.orderBy(F.asc_nulls_last("order_date")))
    else:
        ordered = by_customer.orderBy(F.asc_nulls_last("order_date"), F.asc_nulls_last("product_name"))
        through_peers = F.sum("n").over(ordered)
        peers = F.sum("n").over(ordered.rangeBetween(Window.currentRow, Window.currentRow))
        rank = through_peers - peers + 1
    ranked = groups.withColumn(
        "ranking", F.when(F.col("member") == "Y", rank).cast("bigint")
    )
    columns = ["customer_id", "order_date", "product_name", "price", "member", "ranking"]
    order = [*_ledger_order(), F.asc_nulls_last("ranking")]
    return repeat_rows_in_order(ranked.select(*columns, "n"), "n", order)


# --- summaries --------------------------------------------------------------


def customer_summary(
    purchases: DataFrame,
    members: DataFrame,
    menu: DataFrame,
    rate: int = POINTS_PER_UNIT,
    bonus_products: Sequence[int] = BONUS_PRODUCTS,
    multiplier: int = BONUS_MULTIPLIER,
    promo_days: int = PROMO_DAYS,
) -> DataFrame:
    """One profile row per customer: spend, visit days, both points schemes,
    favourite products, join date and membership flag.

    The raw purchases are read and counted once.  Windows over those counts
    mark the favourite products, which the profile aggregation collects.
    """
    per_product = F.when(F.col("product_id").isNotNull(), F.sum("n").over(
        Window.partitionBy("customer_id", "product_id")))
    most = F.max("_bought").over(Window.partitionBy("customer_id"))
    counts = purchase_counts(purchases).withColumn("_bought", per_product).withColumn("_most", most)
    rows = _with_membership(counts, members)
    priced = rows.join(menu.select("product_id", "price"), "product_id", "left")
    value = F.col("price") * F.col("n")
    plain = _points_factor(F.col("product_id"), rate, bonus_products, multiplier)
    promo = F.datediff(F.col("order_date"), F.col("join_date")).between(0, promo_days - 1)
    boosted = _points_factor(F.col("product_id"), rate, bonus_products, multiplier, promo)
    profile = priced.groupBy("customer_id").agg(
        F.sum(value).cast("bigint").alias("total_spent"),
        F.count_distinct("order_date").cast("bigint").alias("days"),
        F.sum(value * plain).cast("bigint").alias("points"),
        F.sum(value * boosted).cast("bigint").alias("promo_points"),
        F.max("join_date").alias("join_date"),
        F.array_sort(F.collect_set(F.when(F.col("_bought") == F.col("_most"), F.col("product_id")))).alias("_ids"),
    )
    return profile.select(
        "customer_id",
        "total_spent",
        "days",
        "points",
        "promo_points",
        F.when(F.size("_ids") > 0, F.array_join(F.col("_ids").cast("array<string>"), ",")).alias(
            "most_popular_item_ids"),
        "join_date",
        F.when(F.col("join_date").isNotNull(), "Y").otherwise("N").alias("is_member"),
    )


def daily_customers_approx(purchases: DataFrame) -> DataFrame:
    """order_date, purchases (exact), customers (approximate distinct count)."""
    return (
        purchases.filter(F.col("order_date").isNotNull())
        .groupBy("order_date")
        .agg(
            F.count(F.lit(1)).alias("purchases"),
            F.approx_count_distinct("customer_id", DISTINCT_RSD).alias("customers"),
        )
    )


def monthly_points(
    purchases: DataFrame,
    members: DataFrame,
    menu: DataFrame,
    rate: int = POINTS_PER_UNIT,
    bonus_products: Sequence[int] = BONUS_PRODUCTS,
    multiplier: int = BONUS_MULTIPLIER,
    promo_days: int = PROMO_DAYS,
) -> DataFrame:
    """customer_id, month (first day), points earned that month under the promotion rules.

    Summing a customer's months up to a month end gives the balance at that
    date; purchases without a date form a NULL month.
    """
    rows = _with_membership(purchase_counts(purchases), members)
    priced = rows.join(menu.select("product_id", "price"), "product_id", "left")
    promo = F.datediff(F.col("order_date"), F.col("join_date")).between(0, promo_days - 1)
    factor = _points_factor(F.col("product_id"), rate, bonus_products, multiplier, promo)
    return priced.groupBy("customer_id", F.trunc("order_date", "month").alias("month")).agg(
        F.sum(F.col("price") * factor * F.col("n")).cast("bigint").alias("points")
    )
