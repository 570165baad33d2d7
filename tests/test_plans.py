"""Physical-plan checks: every analysis stays on the JVM and never pairs all rows."""

from __future__ import annotations

import contextlib
import io

import pytest

from casebook.jobs import delivery, flights, loyalty
from tests.conftest import data_dir

JOBS = {
    **{f"loyalty.{n}": getattr(loyalty, n) for n in [
        "total_spend", "visit_days", "first_basket", "top_product", "top_product_by_customer",
        "favourite_products", "first_after_joining", "last_before_joining", "pre_member_totals",
        "points", "promo_points", "member_ledger", "ranked_ledger", "customer_summary",
        "daily_customers_approx", "monthly_points"]},
    **{f"delivery.{n}": getattr(delivery, n) for n in [
        "clean_lines", "clean_runs", "item_count", "order_count", "by_courier", "by_item",
        "customer_mix", "largest_order", "changed_items", "both_changes", "duration_range",
        "hourly_profile", "weekday_profile", "signup_weeks", "pickup_minutes", "prep_by_size",
        "customer_distance", "recipe_components", "top_extra", "top_exclusion", "component_usage",
        "courier_scorecard", "pickup_quantiles_approx", "runs_validation", "item_labels",
        "ingredient_totals"]},
    **{f"flights.{n}": getattr(flights, n) for n in [
        "add_metrics", "metrics_only", "most_delayed", "mean_delay", "daily_delay", "null_profile",
        "enriched_sample", "delay_quantiles_approx", "distinct_planes_approx", "delay_fit",
        "dest_delay_summary", "monthly_carrier_rank", "route_delays"]},
}

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin",
             "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plan_stays_in_jvm(spark, name):
    plan = _plan(JOBS[name](spark, data_dir("sf0.001")))
    for node in FORBIDDEN:
        assert node not in plan, f"{name} plans {node}"
    # A window without PARTITION BY would pull every row into one task.
    for line in plan.splitlines():
        if line.startswith("Arguments:") and "windowspecdefinition(" in line:
            assert "windowspecdefinition(" + ")" not in line


def test_scan_prunes_columns(spark):
    plan = _plan(loyalty.visit_days(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<customer_id:string,order_date:date>" in plan


def test_small_lookup_is_broadcast(spark):
    plan = _plan(loyalty.total_spend(spark, data_dir("sf0.001")))
    assert "BroadcastHashJoin" in plan
    assert plan.count("- Exchange (") == 1
