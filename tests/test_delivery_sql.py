"""Every delivery analysis against its plain SQL statement, on two table sets."""

from __future__ import annotations

import pytest

from casebook.jobs import delivery as jobs
from casebook.plans import delivery_sql as sql
from tests.conftest import assert_same_rows, data_dir, duck_rows

TABLES = ["customer_orders", "runner_orders", "runners", "pizza_names", "pizza_recipes",
          "pizza_toppings"]

CASES = {
    "clean_lines": (jobs.clean_lines, sql.CLEAN_LINES),
    "clean_runs": (jobs.clean_runs, sql.CLEAN_RUNS),
    "item_count": (jobs.item_count, sql.ITEM_COUNT),
    "order_count": (jobs.order_count, sql.ORDER_COUNT),
    "by_courier": (jobs.by_courier, sql.BY_COURIER),
    "by_item": (jobs.by_item, sql.BY_ITEM),
    "customer_mix": (jobs.customer_mix, sql.CUSTOMER_MIX),
    "largest_order": (jobs.largest_order, sql.LARGEST_ORDER),
    "changed_items": (jobs.changed_items, sql.CHANGED_ITEMS),
    "both_changes": (jobs.both_changes, sql.BOTH_CHANGES),
    "duration_range": (jobs.duration_range, sql.DURATION_RANGE),
    "hourly_profile": (jobs.hourly_profile, sql.HOURLY_PROFILE),
    "weekday_profile": (jobs.weekday_profile, sql.WEEKDAY_PROFILE),
    "signup_weeks": (jobs.signup_weeks, sql.SIGNUP_WEEKS),
    "pickup_minutes": (jobs.pickup_minutes, sql.PICKUP_MINUTES),
    "prep_by_size": (jobs.prep_by_size, sql.PREP_BY_SIZE),
    "customer_distance": (jobs.customer_distance, sql.CUSTOMER_DISTANCE),
    "recipe_components": (jobs.recipe_components, sql.RECIPE_COMPONENTS),
    "top_extra": (jobs.top_extra, sql.TOP_EXTRA),
    "top_exclusion": (jobs.top_exclusion, sql.TOP_EXCLUSION),
    "component_usage": (jobs.component_usage, sql.COMPONENT_USAGE),
    "courier_scorecard": (jobs.courier_scorecard, sql.COURIER_SCORECARD),
    "runs_validation": (jobs.runs_validation, sql.RUNS_VALIDATION),
    "order_fact": (jobs.order_fact, sql.ORDER_FACT),
    "load_tables": (jobs.load_tables, sql.LOAD_TABLES),
    "item_labels": (jobs.item_labels, sql.ITEM_LABELS),
    "ingredient_totals": (jobs.ingredient_totals, sql.INGREDIENT_TOTALS),
}

ORDERED = {"hourly_profile": ["hour_of_day"], "weekday_profile": ["day_name"]}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, name, folder):
    job, statement = CASES[name]
    path = data_dir(folder)
    assert_same_rows(job(spark, path), duck_rows(statement, path, TABLES),
                     order_by=ORDERED.get(name))
