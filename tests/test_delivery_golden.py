"""Delivery analyses on small sample rows, with answers worked out by hand,
plus edge cases of cleaning, rounding and zero-filling."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from casebook.plans import delivery
from casebook.sources.tables import DELIVERY_SCHEMAS
from tests.samples import as_dict, delivery_tables

T = dt.datetime


@pytest.fixture(scope="module")
def t(spark):
    tables = delivery_tables(spark)
    tables["lines"] = delivery.clean_lines(tables["customer_orders"])
    tables["runs"] = delivery.clean_runs(tables["runner_orders"])
    return tables


def test_clean_lines(t):
    rows = t["lines"].collect()
    assert len(rows) == 8
    assert sum(r.exclusions is not None for r in rows) == 3
    assert sum(r.extras is not None for r in rows) == 3


def test_clean_lines_is_idempotent(t):
    again = delivery.clean_lines(t["lines"])
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, t["lines"].collect()), key=str)


def test_clean_runs(t):
    rows = {r.order_id: r for r in t["runs"].collect()}
    assert {i: r.distance_km for i, r in rows.items()} == {
        501: Decimal("8.5"), 502: Decimal(3), 503: None, 504: Decimal(12), 505: Decimal("4.5")}
    assert {i: r.duration_min for i, r in rows.items()} == {501: 21, 502: 9, 503: None, 504: 30, 505: 14}
    assert rows[502].pickup_time == T(2020, 5, 4, 19, 40, 30)
    assert rows[503].cancellation == "Customer Cancellation" and rows[502].cancellation is None


def test_counts(t):
    assert delivery.item_count(t["customer_orders"]).first()[0] == 8
    assert delivery.order_count(t["customer_orders"]).first()[0] == 5
    assert as_dict(delivery.by_courier(t["runs"]), "runner_id", "orders_delivered") == {11: 2, 12: 2}
    assert as_dict(delivery.by_item(t["lines"], t["runs"]), "pizza_id", "delivered") == {1: 2, 2: 2, 3: 3}


def test_customer_mix(t):
    rows = {(r.customer_id, r.pizza_name): r.pizzas_ordered
            for r in delivery.customer_mix(t["lines"], t["pizza_names"]).collect()}
    assert rows == {
        (7, "Garden"): 2, (7, "Harbour"): 1, (8, "Harbour"): 1, (8, "Orchard"): 1, (9, "Garden"): 1, (9, "Orchard"): 2}


def test_largest_order_and_changes(t):
    assert tuple(delivery.largest_order(t["lines"], t["runs"]).first()) == (504, 3)
    rows = {r.customer_id: (r.changed, r.unchanged)
            for r in delivery.changed_items(t["lines"], t["runs"]).collect()}
    assert rows == {7: (1, 1), 8: (2, 0), 9: (1, 2)}
    assert delivery.both_changes(t["lines"], t["runs"]).first()[0] == 1


def test_profiles(spark, t):
    hours = as_dict(delivery.hourly_profile(spark, t["lines"]), "hour_of_day", "pizzas_ordered")
    assert sorted(hours) == list(range(8, 24))
    assert {h: n for h, n in hours.items() if n} == {9: 1, 12: 5, 19: 1, 20: 1}
    days = [tuple(r) for r in delivery.weekday_profile(spark, t["lines"]).collect()]
    assert days == [("Sun", 1), ("Mon", 2), ("Tue", 0), ("Wed", 1), ("Thu", 0), ("Fri", 0), ("Sat", 1)]
    weeks = as_dict(delivery.signup_weeks(t["runners"]), "week", "runners_registered")
    assert weeks == {0: 1, 1: 2}


def test_waits_and_distances(t):
    assert as_dict(delivery.pickup_minutes(t["lines"], t["runs"]), "runner_id", "avg_pickup_time") == {
        11: 13.0, 12: 21.38}
    assert as_dict(delivery.prep_by_size(t["lines"], t["runs"]), "pizzas", "average_pickup_time") == {
        1: 12.8, 2: 12.0, 3: 25.0}
    assert as_dict(delivery.customer_distance(t["lines"], t["runs"]), "customer_id", "avg_distance_km") == {
        7: 8.5, 8: 3.8, 9: 12.0}
    assert tuple(delivery.duration_range(t["runs"]).first()) == (30, 9, 21)


def test_lists(t):
    recipes = as_dict(delivery.recipe_components(t["pizza_recipes"], t["pizza_toppings"], t["pizza_names"]),
                      "pizza_id", "toppings")
    assert recipes == {1: "Brie, Capers, Fennel", 2: "Pear, Tuna", 3: "Brie, Capers, Fennel, Pear"}
    assert tuple(delivery.top_component(t["lines"], t["pizza_toppings"], "extras").first()) == (3, "Tuna", 2)
    assert tuple(delivery.top_component(t["lines"], t["pizza_toppings"], "exclusions").first()) == (2, "Capers", 3)
    usage = {r.topping_id: (r.times_extra, r.times_excluded)
             for r in delivery.component_usage(t["lines"], t["pizza_toppings"]).collect()}
    assert usage == {1: (1, 0), 2: (0, 3), 3: (2, 0), 4: (1, 0), 5: (0, 1)}


def test_scorecard(t):
    rows = {r.runner_id: r for r in delivery.courier_scorecard(t["lines"], t["runs"], t["runners"]).collect()}
    assert (rows[11].orders, rows[11].delivered, rows[11].cancelled, rows[11].lines_delivered) == (3, 2, 1, 3)
    assert (rows[12].orders, rows[12].delivered, rows[12].cancelled, rows[12].lines_delivered) == (2, 2, 0, 4)
    assert rows[11].avg_distance_km == pytest.approx((8.5 + 4.5) / 2)
    assert rows[12].avg_speed_kmh == pytest.approx((3 * 60 / 9 + 12 * 60 / 30) / 2)
    assert 13 not in rows


def test_order_fact(t):
    fact = delivery.order_fact(t["lines"], t["runs"], t["pizza_names"]).collect()
    assert len(fact) == 8
    assert sum(r.delivered for r in fact) == 7
    first = [r for r in fact if r.order_id == 502][0]
    assert first.wait_seconds == 630 and first.pizza_name == "Orchard"


def test_dirty_values(spark):
    # Made-up courier records with unusual spellings of null, units and numbers.
    runs = spark.createDataFrame([
        (1, 1, " null ", "km", "1.5 min", " "),
        (2, 1, "2020-01-01 10:00:00", "1.2.3", "NaN", "NULL"),
        (3, None, "not a time", "13.4km", "", " Customer Cancellation "),
        (3, None, "not a time", "13.4km", "", " Customer Cancellation "),
    ], DELIVERY_SCHEMAS["runner_orders"])
    cleaned = {r.order_id: r for r in delivery.clean_runs(runs).collect()}
    assert len(cleaned) == 3
    assert cleaned[1].pickup_time is None and cleaned[1].distance_km is None
    assert cleaned[1].duration_min == 15 and cleaned[1].cancellation is None
    assert cleaned[2].distance_km is None and cleaned[2].duration_min is None
    assert cleaned[2].cancellation == "NULL"
    assert cleaned[3].cancellation == "Customer Cancellation"
    failures = {(r.order_id, r.field): r.raw_value for r in delivery.runs_validation(runs).collect()}
    assert failures == {
        (1, "distance"): "km", (2, "distance"): "1.2.3", (2, "duration"): "NaN",
        (3, "pickup_time"): "not a time",
    }


def test_rounding_exact_halves(spark):
    # Made-up lines whose mean pickup wait is exactly 1.005 minutes.
    lines = spark.createDataFrame(
        [(1, 1, 1, None, None, T(2020, 1, 1, 12, 0, 0))] * 200 + [(2, 1, 1, None, None, T(2020, 1, 1, 12, 0, 0))],
        DELIVERY_SCHEMAS["customer_orders"])
    runs = spark.createDataFrame([
        (1, 7, "2020-01-01 12:01:00", "1", "1", None),
        (2, 7, "2020-01-01 12:03:00", "1", "1", None),
    ], DELIVERY_SCHEMAS["runner_orders"])
    got = delivery.pickup_minutes(delivery.clean_lines(lines), delivery.clean_runs(runs)).first()
    # 200 waits of 60 s and one of 180 s: 12180 / 201 / 60 = 1.00995... -> 1.01
    assert got.avg_pickup_time == 1.01


def test_sign_ups_before_origin(spark):
    runners = spark.createDataFrame(
        [(1, dt.date(2020, 12, 31)), (2, dt.date(2020, 12, 25)), (3, dt.date(2020, 12, 24)), (4, None)],
        DELIVERY_SCHEMAS["runners"])
    weeks = as_dict(delivery.signup_weeks(runners), "week", "runners_registered")
    assert weeks == {-1: 2, -2: 1, None: 1}


def test_item_labels(t):
    labels = sorted(r.item_label for r in delivery.item_labels(
        t["lines"], t["pizza_names"], t["pizza_toppings"]).filter("order_id < 503").collect())
    assert labels == [
        "Garden - Extra Tuna", "Harbour", "Orchard - Exclude Capers, Brie - Extra Tuna, Fennel"]


def test_ingredient_totals(t):
    rows = delivery.ingredient_totals(t["lines"], t["runs"], t["pizza_recipes"], t["pizza_toppings"]).collect()
    assert [(r.topping_name, r.quantity) for r in rows] == [
        ("Fennel", 6), ("Pear", 6), ("Tuna", 4), ("Brie", 4), ("Capers", 3)]


def test_pickup_minutes_per_order(t):
    got = delivery.pickup_minutes(t["lines"], t["runs"], per_order=True)
    assert as_dict(got, "runner_id", "avg_pickup_time") == {11: 13.5, 12: 17.75}


def test_strict_cleaning_fails_on_unreadable_values(spark, t):
    from pyspark.errors import PySparkException
    from py4j.protocol import Py4JJavaError

    assert delivery.clean_runs(t["runner_orders"], strict=True).count() == 5
    # Made-up record whose distance cannot be read.
    bad = spark.createDataFrame([(1, 1, "2020-01-01 10:00:00", "far", "10", None)],
                                DELIVERY_SCHEMAS["runner_orders"])
    with pytest.raises((PySparkException, Py4JJavaError)):
        delivery.clean_runs(bad, strict=True).collect()
