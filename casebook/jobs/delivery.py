"""Delivery analyses run over the Parquet tables of a data folder.

Each function takes a session and the folder holding the six raw delivery
tables, cleans what it needs and returns the analysis as a lazy DataFrame;
the load, fact-table, stream and report jobs also store tables as they run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from casebook.plans import delivery, delivery_insights
from casebook.session import run_dir
from casebook.sources.tables import (
    DELIVERY_SCHEMAS,
    read_table,
    read_tables,
    save_table,
    store_answers,
    store_tables,
)
from casebook.streaming import jobs as streams
from casebook.streaming.merge import table_stream

NAMESPACE = "delivery"


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.clean_lines(read_table(spark, data_dir, "customer_orders"))


def _runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.clean_runs(read_table(spark, data_dir, "runner_orders"))


def clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return _lines(spark, data_dir)


def clean_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return _runs(spark, data_dir)


def item_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.item_count(read_table(spark, data_dir, "customer_orders"))


def order_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.order_count(read_table(spark, data_dir, "customer_orders"))


def by_courier(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.by_courier(_runs(spark, data_dir))


def by_item(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.by_item(_lines(spark, data_dir), _runs(spark, data_dir))


def customer_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.customer_mix(_lines(spark, data_dir), read_table(spark, data_dir, "pizza_names"))


def largest_order(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.largest_order(_lines(spark, data_dir), _runs(spark, data_dir))


def changed_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.changed_items(_lines(spark, data_dir), _runs(spark, data_dir))


def both_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.both_changes(_lines(spark, data_dir), _runs(spark, data_dir))


def duration_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.duration_range(_runs(spark, data_dir))


def hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.hourly_profile(spark, read_table(spark, data_dir, "customer_orders"))


def weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.weekday_profile(spark, read_table(spark, data_dir, "customer_orders"))


def signup_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.signup_weeks(read_table(spark, data_dir, "runners"))


def pickup_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.pickup_minutes(_lines(spark, data_dir), _runs(spark, data_dir))


def prep_by_size(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.prep_by_size(_lines(spark, data_dir), _runs(spark, data_dir))


def customer_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.customer_distance(_lines(spark, data_dir), _runs(spark, data_dir))


def pickup_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.pickup_quantiles_approx(_lines(spark, data_dir), _runs(spark, data_dir))


def recipe_components(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_tables(spark, data_dir, ["pizza_recipes", "pizza_toppings", "pizza_names"])
    return delivery.recipe_components(t["pizza_recipes"], t["pizza_toppings"], t["pizza_names"])


def top_extra(spark: SparkSession, data_dir: str) -> DataFrame:
    toppings = read_table(spark, data_dir, "pizza_toppings")
    return delivery.top_component(_lines(spark, data_dir), toppings, "extras")


def top_exclusion(spark: SparkSession, data_dir: str) -> DataFrame:
    toppings = read_table(spark, data_dir, "pizza_toppings")
    return delivery.top_component(_lines(spark, data_dir), toppings, "exclusions")


def component_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    toppings = read_table(spark, data_dir, "pizza_toppings")
    return delivery.component_usage(_lines(spark, data_dir), toppings)


def courier_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    runners = read_table(spark, data_dir, "runners")
    return delivery.courier_scorecard(_lines(spark, data_dir), _runs(spark, data_dir), runners)


def runs_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.runs_validation(read_table(spark, data_dir, "runner_orders"))


def order_fact(spark: SparkSession, data_dir: str, namespace: str = NAMESPACE) -> DataFrame:
    """Build the delivery fact table, store it as ``<namespace>.order_fact`` and return it."""
    names = read_table(spark, data_dir, "pizza_names")
    fact = delivery.order_fact(_lines(spark, data_dir), _runs(spark, data_dir), names)
    return spark.table(save_table(spark, fact, namespace, "order_fact"))


def load_tables(spark: SparkSession, data_dir: str, namespace: str = NAMESPACE) -> DataFrame:
    """Store the six raw tables, typed and unchanged, in ``namespace``; report row counts."""
    frames = read_tables(spark, data_dir, list(DELIVERY_SCHEMAS))
    return store_tables(spark, frames, DELIVERY_SCHEMAS, namespace)


def runs_upsert(spark: SparkSession, data_dir: str, state_dir: str | None = None,
                max_files_per_batch: int | None = None) -> DataFrame:
    """Stream the courier records of ``data_dir`` into a cleaned runs table keyed by order."""
    state = state_dir or run_dir(spark, "delivery-runs")
    source = table_stream(spark, data_dir, "runner_orders", DELIVERY_SCHEMAS["runner_orders"],
                          max_files_per_batch)
    return streams.runs_table(source, state)


def hourly_stream(spark: SparkSession, data_dir: str, state_dir: str | None = None,
                  max_files_per_batch: int | None = None) -> DataFrame:
    """Stream the order lines of ``data_dir`` into pizzas per calendar day and hour."""
    state = state_dir or run_dir(spark, "delivery-hourly")
    source = table_stream(spark, data_dir, "customer_orders", DELIVERY_SCHEMAS["customer_orders"],
                          max_files_per_batch)
    return streams.hourly_counts(source, state)


def report(spark: SparkSession, data_dir: str, namespace: str = "delivery_report") -> DataFrame:
    """The whole study: load the raw tables, clean both, answer every question, store each answer.

    Returns one row per stored answer with its table name and row count.
    """
    # Runs the load; the summary collected is one row per table.
    load_tables(spark, data_dir, namespace).collect()
    raw = {name: spark.table(f"`{namespace}`.`{name}`") for name in DELIVERY_SCHEMAS}
    lines = delivery.clean_lines(raw["customer_orders"])
    runs = delivery.clean_runs(raw["runner_orders"])
    answers = {
        "clean_lines": lines,
        "clean_runs": runs,
        "item_count": delivery.item_count(raw["customer_orders"]),
        "order_count": delivery.order_count(raw["customer_orders"]),
        "by_courier": delivery.by_courier(runs),
        "by_item": delivery.by_item(lines, runs),
        "customer_mix": delivery.customer_mix(lines, raw["pizza_names"]),
        "largest_order": delivery.largest_order(lines, runs),
        "changed_items": delivery.changed_items(lines, runs),
        "both_changes": delivery.both_changes(lines, runs),
        "duration_range": delivery.duration_range(runs),
        "hourly_profile": delivery.hourly_profile(spark, lines),
        "weekday_profile": delivery.weekday_profile(spark, lines),
        "signup_weeks": delivery.signup_weeks(raw["runners"]),
        "pickup_minutes": delivery.pickup_minutes(lines, runs),
        "prep_by_size": delivery.prep_by_size(lines, runs),
        "customer_distance": delivery.customer_distance(lines, runs),
        "recipe_components": delivery.recipe_components(
            raw["pizza_recipes"], raw["pizza_toppings"], raw["pizza_names"]),
        "top_extra": delivery.top_component(lines, raw["pizza_toppings"], "extras"),
        "top_exclusion": delivery.top_component(lines, raw["pizza_toppings"], "exclusions"),
    }
    return store_answers(spark, answers, namespace)


def item_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_tables(spark, data_dir, ["pizza_names", "pizza_toppings"])
    return delivery.item_labels(_lines(spark, data_dir), t["pizza_names"], t["pizza_toppings"])


def ingredient_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_tables(spark, data_dir, ["pizza_recipes", "pizza_toppings"])
    return delivery.ingredient_totals(_lines(spark, data_dir), _runs(spark, data_dir),
                                      t["pizza_recipes"], t["pizza_toppings"])


def runner_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery_insights.runner_ratings(_lines(spark, data_dir), _runs(spark, data_dir), read_table(spark, data_dir, "ratings"))


def peak_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery_insights.peak_load(_runs(spark, data_dir))


def monthly_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery_insights.monthly_profit(_lines(spark, data_dir), _runs(spark, data_dir))


def time_forecast(spark: SparkSession, data_dir: str, since: dt.date = dt.date(2020, 10, 1)) -> DataFrame:
    return delivery_insights.time_forecast(_runs(spark, data_dir), since)


def order_status_stream(spark: SparkSession, data_dir: str, state_dir: str | None = None,
                        max_files_per_batch: int | None = None) -> DataFrame:
    """Stream order lines and courier runs into a board of all orders; see :func:`casebook.streaming.jobs.order_status`."""
    state = state_dir or run_dir(spark, "delivery-order-status")
    lines, runs = (table_stream(spark, data_dir, table, DELIVERY_SCHEMAS[table], max_files_per_batch)
                   for table in ("customer_orders", "runner_orders"))
    return streams.order_status(lines, runs, state)
