"""Every flight analysis against its plain SQL statement, on two table sets."""

from __future__ import annotations

import pytest

from casebook.jobs import flights as jobs
from casebook.plans import flights_sql as sql
from tests.conftest import assert_same_rows, data_dir, duck_rows

TABLES = ["flights", "airports", "planes"]

CASES = {
    "add_metrics": (jobs.add_metrics, sql.ADD_METRICS),
    "metrics_only": (jobs.metrics_only, sql.METRICS_ONLY),
    "most_delayed": (jobs.most_delayed, sql.MOST_DELAYED),
    "mean_delay": (jobs.mean_delay, sql.MEAN_DELAY),
    "daily_delay": (jobs.daily_delay, sql.DAILY_DELAY),
    "null_profile": (jobs.null_profile, sql.NULL_PROFILE),
    "enriched": (jobs.enriched, sql.ENRICHED),
    "dest_delay_summary": (jobs.dest_delay_summary, sql.DEST_DELAY_SUMMARY),
    "monthly_carrier_rank": (jobs.monthly_carrier_rank, sql.MONTHLY_CARRIER_RANK),
    "delay_fit": (jobs.delay_fit, sql.DELAY_FIT),
    "load_tables": (jobs.load_tables, sql.LOAD_TABLES),
    "route_delays": (jobs.route_delays, sql.ROUTE_DELAYS),
}

ORDERED = {
    "most_delayed": ["year", "month", "day", "dep_time", "arr_delay", "dep_delay", "flight"],
    "daily_delay": ["year", "month", "day"],
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, name, folder):
    job, statement = CASES[name]
    path = data_dir(folder)
    assert_same_rows(job(spark, path), duck_rows(statement, path, TABLES),
                     order_by=ORDERED.get(name))
