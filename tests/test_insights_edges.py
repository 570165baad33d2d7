"""Edge cases of the insight analyses: touching intervals, ties, midnight, restarts and forecast quality."""

from __future__ import annotations

import datetime as dt
import random
import tempfile
from collections import defaultdict

from pyspark.sql import functions as F

from casebook.jobs import delivery as delivery_jobs
from casebook.jobs import links as link_jobs
from casebook.plans import delivery_insights, event_log, flight_operations
from casebook.plans.links import LINKS, orphans
from casebook.sources.tables import read_tables
from tests.conftest import data_dir
from tests.test_streaming import _bag, _split

T = dt.datetime
RUNS = "order_id long, runner_id long, pickup_time timestamp_ntz, distance_km decimal(18,3), duration_min int, cancellation string"


def test_peak_load_cuts_at_midnight_and_parts_touching_runs(spark):
    runs = spark.createDataFrame([
        (1, 1, T(2020, 5, 1, 10), None, 30, None), (2, 1, T(2020, 5, 1, 10, 30), None, 30, None),
        (3, 2, T(2020, 5, 1, 23), None, 26 * 60, None),  # until 01:00 two days later
        (4, 2, T(2020, 5, 4, 23, 30), None, 30, None),  # ends at midnight, so the next day has no run
        (5, 2, T(2020, 5, 5, 9), None, 0, None), (6, 2, T(2020, 5, 5, 9), None, 9, "late"), (7, 2, None, None, 9, None),
    ], RUNS)
    assert _bag(delivery_insights.peak_load(runs)) == [
        (dt.date(2020, 5, 1), 3, 1, T(2020, 5, 1, 10)), (dt.date(2020, 5, 2), 1, 1, T(2020, 5, 2)),
        (dt.date(2020, 5, 3), 1, 1, T(2020, 5, 3)), (dt.date(2020, 5, 4), 1, 1, T(2020, 5, 4, 23, 30))]


def test_knock_on_delay_equals_a_direct_search(spark):
    chance = random.Random(4)
    rows = [(chance.choice("XY"), chance.choice(["a", "A", None]), 2013, 1, chance.randint(1, 2), chance.randint(5, 7),
             chance.choice([0, 30]), chance.choice([None, -2, 0, 9]), chance.choice([None, -5, 0, 20])) for _ in range(60)]
    flights = spark.createDataFrame(
        rows + rows[:9], "carrier string, tailnum string, year int, month int, day int, hour int, minute int, dep_delay int, arr_delay int")
    delays = defaultdict(lambda: ([], []))
    for carrier, tail, _, _, day, hour, minute, left, _ in rows + rows[:9]:
        before = [(h * 60 + m, came) for _, t, _, _, d, h, m, _, came in rows
                  if t == tail and d == day and came is not None and h * 60 + m < hour * 60 + minute]
        if tail and left is not None and before:
            delays[carrier][max(before)[1] <= 0].append(left)
    mean = lambda values: sum(values) / len(values) if values else None
    want = sorted((c, len(late), len(calm), mean(late), mean(calm)) for c, (late, calm) in delays.items())
    assert _bag(flight_operations.knock_on_delay(flights)) == want


def test_visits_equal_a_direct_grouping(spark):
    chance = random.Random(5)
    half_hour, tick = dt.timedelta(minutes=30), dt.timedelta(microseconds=1)
    rows = []
    for user in (1, 2):
        now = T(2024, 1, 1, 20)
        for _ in range(60):
            now += chance.choice([dt.timedelta(0), dt.timedelta(minutes=7), half_hour, half_hour + tick])
            rows.append((user, now, chance.choice(["view", "View", None])))
    want, last = [], {}
    for user, now, kind in rows:
        if user not in last or now - last[user][2] > half_hour:
            last[user] = [user, now, now, 0, set()]
            want.append(last[user])
        last[user][2], last[user][3] = now, last[user][3] + 1
        last[user][4] |= {kind} - {None}
    chance.shuffle(rows)
    found = event_log.visits(spark.createDataFrame(
        [*rows, (None, T(2024, 1, 1), "view"), (1, None, "view")], "user_id long, ts timestamp_ntz, event_type string"))
    assert sorted(tuple(r) for r in found.collect()) == sorted((*v[:4], len(v[4])) for v in want)


def test_contacts_at_the_edge_of_ten_minutes(spark):
    met = T(2024, 1, 1, 23, 55)
    tick, ten = dt.timedelta(microseconds=1), dt.timedelta(minutes=10)
    checkins = spark.createDataFrame([
        (1, "gig", met), (1, "gig", met), (2, "gig", met + ten), (3, "gig", met + ten + tick), (4, "gig", met - ten),
        (5, "gig", met - ten - tick), (6, "Gig", met), (7, None, met), (None, "gig", met),
    ], "person_id long, event string, time timestamp_ntz")
    person = spark.createDataFrame([(2, "Bo")], "id long, name string")
    assert _bag(event_log.suspect_contacts(checkins, person, [1])) == [(1, 2, "Bo", 1, met, met), (1, 4, None, 1, met, met)]


def test_order_board_survives_a_restart(spark):
    source, folder = data_dir("odd"), tempfile.mkdtemp(prefix="stream-input-")
    state = tempfile.mkdtemp(prefix="stream-state-")
    _split("customer_orders", source, folder, 4, last=1)
    _split("runner_orders", source, folder, 3, last=2)
    assert delivery_jobs.order_status_stream(spark, folder, state, max_files_per_batch=1).count() > 0
    _split("customer_orders", source, folder, 4, first=1)
    _split("runner_orders", source, folder, 3, first=2)
    board = delivery_jobs.order_status_stream(spark, folder, state, max_files_per_batch=2)
    assert _bag(board) == _bag(delivery_jobs.order_status_stream(spark, source))


def test_forecasts_are_near_a_line_and_use_the_past_only(spark):
    since = dt.date(2020, 10, 1)
    runs = delivery_jobs.clean_runs(spark, data_dir("sf0.1"))
    usable = runs.filter("cancellation IS NULL AND pickup_time IS NOT NULL AND distance_km IS NOT NULL")
    slope, base = usable.filter(F.col("pickup_time") < F.lit(since)).agg(
        F.regr_slope("duration_min", "distance_km"), F.regr_intercept("duration_min", "distance_km")).first()
    forecast = delivery_insights.time_forecast(runs, since)
    assert forecast.count() == usable.filter(F.col("pickup_time") >= F.lit(since)).count() > 0
    own, line = forecast.agg(
        F.avg(F.abs(F.col("forecast_min") - F.col("duration_min"))),
        F.avg(F.abs(base + slope * F.col("distance_km").cast("double") - F.col("duration_min")))).first()
    assert own <= 0.1 + 1.1 * line
    slower = runs.withColumn("duration_min", F.when(F.col("pickup_time") >= F.lit(since), 999).otherwise(F.col("duration_min")))
    columns = ["order_id", F.round("forecast_min", 6)]
    assert _bag(delivery_insights.time_forecast(slower, since).select(*columns)) == _bag(forecast.select(*columns))


def test_orphans_are_stored_unchanged(spark):
    tables = read_tables(spark, data_dir("odd"), dict.fromkeys(n for link in LINKS for n in (link.table, link.target)))
    assert link_jobs.audit(spark, data_dir("odd"), "repair_test").count() == len(LINKS)
    for link in LINKS:
        stored = spark.table(f"repair_test.{link.table}_{link.column}")
        assert stored.columns == tables[link.table].columns and _bag(stored) == _bag(orphans(tables, link))
