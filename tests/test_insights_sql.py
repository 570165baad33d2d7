"""The insight, audit and log analyses against their plain SQL statements, on two table sets."""

from __future__ import annotations

import pytest

from casebook.jobs import delivery, flights, investigation, links, loyalty
from casebook.plans import delivery_insights_sql, event_log_sql, flight_operations_sql, links_sql, loyalty_insights_sql
from tests.conftest import assert_same_rows, data_dir, duck_rows

TABLES = ["purchases", "members", "menu", "customer_orders", "runner_orders", "runners", "ratings", "pizza_names",
          "pizza_recipes", "flights", "airports", "planes", "events"]

CASES = {
    "points_balance_at": (loyalty.points_balance_at, loyalty_insights_sql.POINTS_BALANCE_AT),
    "member_retention": (loyalty.member_retention, loyalty_insights_sql.MEMBER_RETENTION),
    "product_pairs": (loyalty.product_pairs, loyalty_insights_sql.PRODUCT_PAIRS),
    "sales_subtotals": (loyalty.sales_subtotals, loyalty_insights_sql.SALES_SUBTOTALS),
    "rfm_scores": (loyalty.rfm_scores, loyalty_insights_sql.RFM_SCORES),
    "runner_ratings": (delivery.runner_ratings, delivery_insights_sql.RUNNER_RATINGS),
    "peak_load": (delivery.peak_load, delivery_insights_sql.PEAK_LOAD),
    "monthly_profit": (delivery.monthly_profit, delivery_insights_sql.MONTHLY_PROFIT),
    "order_status_stream": (delivery.order_status_stream, delivery_insights_sql.ORDER_STATUS),
    "knock_on_delay": (flights.knock_on_delay, flight_operations_sql.KNOCK_ON_DELAY),
    "disruption_days": (flights.disruption_days, flight_operations_sql.DISRUPTION_DAYS),
    "links": (links.audit, links_sql.AUDIT),
    "visits": (investigation.visits, event_log_sql.VISITS),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, name, folder):
    job, statement = CASES[name]
    path = data_dir(folder)
    assert_same_rows(job(spark, path), duck_rows(statement, path, TABLES))
