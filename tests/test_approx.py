"""Approximate loyalty and delivery queries against brute force, within their error bounds."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from casebook.plans import delivery, loyalty
from casebook.sources.tables import read_table
from tests.conftest import data_dir


def test_daily_customers_within_error(spark):
    purchases = read_table(spark, data_dir("sf0.01"), "purchases")
    got = {r.order_date: (r.purchases, r.customers) for r in loyalty.daily_customers_approx(purchases).collect()}
    exact = {r.order_date: (r.n, r.d) for r in purchases.filter(F.col("order_date").isNotNull())
             .groupBy("order_date").agg(F.count(F.lit(1)).alias("n"),
                                        F.count_distinct("customer_id").alias("d")).collect()}
    assert got.keys() == exact.keys()
    errors = []
    for day, (n, d) in exact.items():
        assert got[day][0] == n
        errors.append(abs(got[day][1] - d) / d)
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_pickup_quantiles_within_rank_tolerance(spark):
    folder = data_dir("sf0.01")
    lines = delivery.clean_lines(read_table(spark, folder, "customer_orders"))
    runs = delivery.clean_runs(read_table(spark, folder, "runner_orders"))
    got = {r.runner_id: r for r in delivery.pickup_quantiles_approx(lines, runs).collect()}
    waits = lines.join(runs.filter(F.col("pickup_time").isNotNull()), "order_id").select(
        "runner_id", F.timestamp_diff("SECOND", "order_time", "pickup_time").alias("w"))
    by_runner: dict = {}
    for r in waits.collect():
        by_runner.setdefault(r.runner_id, []).append(r.w)
    assert got.keys() == by_runner.keys()
    for runner, values in by_runner.items():
        ordered = sorted(values)
        n = len(ordered)
        assert got[runner].n_lines == n
        for q, value in ((0.5, got[runner].median_wait_s), (0.9, got[runner].p90_wait_s)):
            target, slack = math.ceil(q * n), max(1, int(0.01 * n))
            positions = [i + 1 for i, v in enumerate(ordered) if v == value]
            assert any(abs(p - target) <= slack for p in positions)
