"""A customer holding most of the rows: results equal a brute-force computation."""

from __future__ import annotations

import collections
import datetime as dt

import pytest
from pyspark.sql import functions as F

from casebook.plans import loyalty
from casebook.sources.tables import LOYALTY_SCHEMAS

D = dt.date


@pytest.fixture(scope="module")
def skewed(spark):
    # Made-up purchases: house account H buys 30,000 items over 40 days,
    # 1,000 other customers buy a few items each.
    hot = spark.range(30000).select(
        F.lit("H").alias("customer_id"),
        F.date_add(F.lit(D(2021, 1, 1)), (F.col("id") % 40).cast("int")).alias("order_date"),
        (F.col("id") % 7 + 1).cast("int").alias("product_id"),
    )
    others = spark.range(3000).select(
        F.concat(F.lit("C"), (F.col("id") % 1000).cast("string")).alias("customer_id"),
        F.date_add(F.lit(D(2021, 1, 1)), (F.col("id") % 9).cast("int")).alias("order_date"),
        (F.col("id") % 5 + 1).cast("int").alias("product_id"),
    )
    purchases = hot.unionByName(others).repartition(6)
    menu = spark.createDataFrame([(i, f"p{i}", i) for i in range(1, 8)], LOYALTY_SCHEMAS["menu"])
    members = spark.createDataFrame([("H", D(2021, 1, 20)), ("C7", D(2021, 1, 3))],
                                    LOYALTY_SCHEMAS["members"])
    rows = [tuple(r) for r in purchases.collect()]
    return purchases, menu, members, rows


def test_first_basket_of_hot_customer(skewed):
    purchases, menu, _, rows = skewed
    got = {r.customer_id: r.first_purchase_ids for r in loyalty.first_basket(purchases, menu).collect()}
    first = min(d for c, d, _ in rows if c == "H")
    ids = sorted(p for c, d, p in rows if c == "H" and d == first)
    assert got["H"] == ",".join(map(str, ids))
    assert len(got) == 1001


def test_favourites_of_hot_customer(skewed):
    purchases, menu, _, rows = skewed
    got = {r.customer_id: r.most_popular_item_ids for r in loyalty.favourite_products(purchases, menu).collect()}
    counts = collections.Counter(p for c, _, p in rows if c == "H")
    top = max(counts.values())
    assert got["H"] == ",".join(str(p) for p in sorted(counts) if counts[p] == top)


def test_ranked_ledger_of_hot_customer(skewed):
    purchases, menu, members, rows = skewed
    ledger = loyalty.ranked_ledger(purchases, members, menu).filter(F.col("customer_id") == "H").collect()
    assert len(ledger) == 30000
    member_rows = sorted((d, f"p{p}") for c, d, p in rows if c == "H" and d >= D(2021, 1, 20))
    expected = {}
    for i, key in enumerate(member_rows):
        expected.setdefault(key, i + 1)
    for r in ledger:
        if r.member == "Y":
            assert r.ranking == expected[(r.order_date, r.product_name)]
        else:
            assert r.ranking is None
