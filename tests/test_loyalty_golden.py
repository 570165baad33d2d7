"""Loyalty analyses on small sample rows, with answers worked out by hand,
plus edge cases the sample does not cover."""

from __future__ import annotations

import datetime as dt

import pytest

from casebook.plans import loyalty
from casebook.sources.tables import LOYALTY_SCHEMAS
from tests.samples import as_dict, loyalty_tables

D = dt.date


@pytest.fixture(scope="module")
def t(spark):
    return loyalty_tables(spark)


def test_total_spend(t):
    assert as_dict(loyalty.total_spend(t["purchases"], t["menu"]), "customer_id", "total_spent") == {
        "ivo": 25, "mara": 25, "olu": 20, "tess": 3}


def test_visit_days(t):
    assert as_dict(loyalty.visit_days(t["purchases"]), "customer_id", "days") == {
        "ivo": 3, "mara": 2, "olu": 2, "tess": 1}


def test_first_basket(t):
    rows = {r.customer_id: (r.first_purchase_ids, r.first_purchase_names)
            for r in loyalty.first_basket(t["purchases"], t["menu"]).collect()}
    assert rows == {"ivo": ("4", "tea"), "mara": ("1,3", "broth,noodles"), "olu": ("2", "dumplings"), "tess": ("4", "tea")}


def test_top_product(t):
    rows = [tuple(r) for r in loyalty.top_product(t["purchases"], t["menu"]).collect()]
    assert rows == [(4, "tea", 3, 4)]


def test_top_product_by_customer(t):
    df = loyalty.top_product_by_customer(t["purchases"], t["menu"])
    assert as_dict(df, "customer_id", "n_purchased") == {
        "ivo": 3, "mara": None, "olu": None, "tess": 1}
    assert {r.product_id for r in df.collect()} == {4}


def test_favourite_products(t):
    df = loyalty.favourite_products(t["purchases"], t["menu"])
    assert as_dict(df, "customer_id", "most_popular_item_ids") == {
        "ivo": "4", "mara": "1", "olu": "2,3", "tess": "4"}
    assert as_dict(df, "customer_id", "most_popular_item_names")["olu"] == "dumplings,noodles"


def test_first_after_joining(t):
    rows = sorted(tuple(r) for r in loyalty.first_after_joining(
        t["purchases"], t["members"], t["menu"]).collect())
    assert rows == [
        ("ivo", 1, "broth", 7, D(2021, 3, 5)), ("ivo", 4, "tea", 3, D(2021, 3, 5)), ("ivo", 4, "tea", 3, D(2021, 3, 5)),
        ("mara", 1, "broth", 7, D(2021, 3, 20))]


def test_last_before_joining(t):
    df = loyalty.last_before_joining(t["purchases"], t["members"], t["menu"])
    assert as_dict(df, "customer_id", "product_ids") == {"ivo": "4", "mara": "1,3", "olu": "3"}


def test_pre_member_totals(t):
    rows = {r.customer_id: (r.total_items_purchased, r.total_spent)
            for r in loyalty.pre_member_totals(t["purchases"], t["members"], t["menu"]).collect()}
    assert rows == {"ivo": (1, 3), "mara": (2, 18), "olu": (2, 20), "tess": (1, 3)}


def test_points(t):
    assert as_dict(loyalty.points(t["purchases"], t["menu"]), "customer_id", "points") == {
        "ivo": 320, "mara": 390, "olu": 200, "tess": 30}


def test_promo_points(t):
    df = loyalty.promo_points(t["purchases"], t["members"], t["menu"])
    assert as_dict(df, "customer_id", "points") == {
        "ivo": 380, "mara": 390, "olu": 200, "tess": 30}


def test_member_ledger_keeps_every_row_in_order(t):
    rows = loyalty.member_ledger(t["purchases"], t["members"], t["menu"]).collect()
    assert len(rows) == 11
    keys = [(r.customer_id, r.order_date, r.product_name) for r in rows]
    assert keys == sorted(keys)
    assert sum(r.member == "Y" for r in rows if r.customer_id == "ivo") == 4
    assert sum(r.member == "Y" for r in rows if r.customer_id == "mara") == 1


def test_ranked_ledger(t):
    rows = loyalty.ranked_ledger(t["purchases"], t["members"], t["menu"]).collect()
    by_customer = {}
    for r in rows:
        by_customer.setdefault(r.customer_id, []).append(r.ranking)
    assert by_customer == {
        "ivo": [None, 1, 2, 2, 4], "mara": [None, None, 1], "olu": [None, None], "tess": [None]}


def test_counts_can_stand_for_purchases(t):
    counts = loyalty.purchase_counts(t["purchases"])
    from_rows, from_counts = (loyalty.ranked_ledger(p, t["members"], t["menu"]).collect() for p in (t["purchases"], counts))
    assert from_counts == from_rows


def test_customer_summary_agrees_with_parts(t):
    rows = {r.customer_id: r for r in loyalty.customer_summary(
        t["purchases"], t["members"], t["menu"]).collect()}
    assert (rows["ivo"].total_spent, rows["ivo"].days, rows["ivo"].points, rows["ivo"].promo_points) == (
        25, 3, 320, 380)
    assert rows["tess"].is_member == "N" and rows["tess"].join_date is None
    assert rows["olu"].most_popular_item_ids == "2,3"


def test_edge_cases(spark):
    # Made-up rows: an unknown product, NULL ids and dates, a customer whose
    # dates are all NULL, a product without a price and purchases around a join date.
    purchases = spark.createDataFrame([
        ("X", D(2021, 1, 1), 9), ("X", D(2021, 1, 1), 10), ("X", D(2021, 1, 1), 10),
        ("X", None, 2), ("Y", None, 2), ("Y", None, None),
        ("Z", D(2021, 1, 4), 1), ("Z", D(2021, 1, 5), 2), ("Z", D(2021, 1, 12), 2),
        ("Z", D(2021, 1, 13), 2), ("W", D(2021, 1, 1), 1),
    ], LOYALTY_SCHEMAS["purchases"])
    menu = spark.createDataFrame([(1, "a", 10), (2, "b", None), (10, "j", 3)], LOYALTY_SCHEMAS["menu"])
    members = spark.createDataFrame([("Z", D(2021, 1, 5)), ("Y", None)], LOYALTY_SCHEMAS["members"])

    basket = {r.customer_id: (r.first_purchase_ids, r.first_purchase_names)
              for r in loyalty.first_basket(purchases, menu).collect()}
    assert basket["X"] == ("9,10,10", "j,j")
    assert basket["Y"] == ("2", "b")

    spend = as_dict(loyalty.total_spend(purchases, menu), "customer_id", "total_spent")
    assert spend["Y"] is None and spend["X"] == 6

    assert as_dict(loyalty.visit_days(purchases), "customer_id", "days")["Y"] == 0

    # Product 2 is bought five times, more than any other product.
    top = loyalty.top_product(purchases, menu).collect()
    assert [(r.product_id, r.purchases) for r in top] == [(2, 5)]

    promo = as_dict(loyalty.promo_points(purchases, members, menu), "customer_id", "points")
    # Z: product 1 before joining earns the bonus; product 2 has no price.
    assert promo["Z"] == 200

    pre = {r.customer_id: (r.total_items_purchased, r.total_spent)
           for r in loyalty.pre_member_totals(purchases, members, menu).collect()}
    assert pre["Z"] == (1, 10)
    assert pre["Y"] == (2, None)


def test_ties_in_top_product(spark):
    purchases = spark.createDataFrame(
        [("P", D(2021, 1, 1), 5), ("Q", D(2021, 1, 1), 4), ("R", D(2021, 1, 2), 7)],
        LOYALTY_SCHEMAS["purchases"])
    menu = spark.createDataFrame([(4, "d", 1)], LOYALTY_SCHEMAS["menu"])
    ids = sorted(r.product_id for r in loyalty.top_product(purchases, menu).collect())
    assert ids == [4, 5, 7]
    by_customer = loyalty.top_product_by_customer(purchases, menu).collect()
    assert {r.product_id for r in by_customer} == {4}
    assert as_dict(loyalty.top_product_by_customer(purchases, menu), "customer_id", "n_purchased") == {
        "P": None, "Q": 1, "R": None}


def test_empty_input(spark):
    empty = spark.createDataFrame([], LOYALTY_SCHEMAS["purchases"])
    menu = spark.createDataFrame([], LOYALTY_SCHEMAS["menu"])
    assert loyalty.top_product(empty, menu).count() == 0
    assert loyalty.total_spend(empty, menu).count() == 0


def test_monthly_points_add_up(t):
    rows = {(r.customer_id, r.month): r.points
            for r in loyalty.monthly_points(t["purchases"], t["members"], t["menu"]).collect()}
    assert rows == {("ivo", D(2021, 3, 1)): 290, ("ivo", D(2021, 4, 1)): 90, ("mara", D(2021, 3, 1)): 390,
                    ("olu", D(2021, 5, 1)): 200, ("tess", D(2021, 3, 1)): 30}


def test_alternative_readings(t):
    # The promotion read as one week with a 31 March cut-off.
    promo = loyalty.promo_points(t["purchases"], t["members"], t["menu"], promo_days=7, until=D(2021, 3, 31))
    assert as_dict(promo, "customer_id", "points") == {"ivo": 290, "mara": 390, "tess": 30}
    members_only = loyalty.pre_member_totals(t["purchases"], t["members"], t["menu"], members_only=True)
    assert sorted(r.customer_id for r in members_only.collect()) == ["ivo", "mara", "olu"]
    dense = loyalty.ranked_ledger(t["purchases"], t["members"], t["menu"], dense_by_date=True).collect()
    assert [r.ranking for r in dense if r.customer_id == "ivo"] == [None, 1, 1, 1, 2]
    assert [r.ranking for r in dense if r.customer_id == "mara"] == [None, None, 1]
    arrays = {r.customer_id: (r.first_purchase_ids, r.first_purchase_names)
              for r in loyalty.first_basket(t["purchases"], t["menu"], as_arrays=True).collect()}
    assert arrays["mara"] == ([1, 3], ["broth", "noodles"])
    favourites = loyalty.favourite_products(t["purchases"], t["menu"], as_arrays=True)
    assert as_dict(favourites, "customer_id", "most_popular_item_ids")["olu"] == [2, 3]
