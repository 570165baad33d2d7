"""Flight analyses on hand-made rows and brute-force checks of the sketches and fit."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from casebook.plans import flights
from casebook.sources.tables import FLIGHT_SCHEMAS, read_table
from tests.conftest import data_dir


def _flight(carrier="AA", dep_delay=0, arr_delay=0, air_time=60, dest="JFK", tailnum="N1", day=1,
            dep_time=900):
    return (2023, 1, day, dep_time, dep_delay, 1000, arr_delay, carrier, tailnum, 1, "EWR", dest,
            air_time, 500, 9, 0)


@pytest.fixture(scope="module")
def small(spark):
    # Made-up flights: tied and NULL delays, zero air time, an unknown
    # destination, a missing aircraft and an exact repeat.
    rows = [
        _flight(arr_delay=50, dep_delay=10, tailnum="N1"),
        _flight(arr_delay=50, dep_delay=10, tailnum="N1"),
        _flight(arr_delay=50, dep_delay=20, tailnum="N2"),
        _flight(arr_delay=None, dep_delay=None, air_time=None, dep_time=None, tailnum="N3"),
        _flight(arr_delay=-5, dep_delay=5, air_time=0, dest="ZZ9", tailnum=None, day=2),
        _flight(carrier="BB", arr_delay=7, dep_delay=3, air_time=30, tailnum="N9", day=2),
    ]
    airports = spark.createDataFrame(
        [("JFK", "Kennedy", 40.6, -73.8, 13, -5, "A", "America/New_York")], FLIGHT_SCHEMAS["airports"])
    planes = spark.createDataFrame(
        [("N1", 2001, "Fixed wing", "MAKER", "M1", 2, 150, None, "Turbo-fan"),
         ("N2", 1999, "Fixed wing", "MAKER", "M2", 2, 180, None, "Turbo-fan")],
        FLIGHT_SCHEMAS["planes"])
    return spark.createDataFrame(rows, FLIGHT_SCHEMAS["flights"]), airports, planes


def test_metrics(small):
    f, _, _ = small
    rows = flights.add_metrics(f).collect()
    zero = [r for r in rows if r.air_time == 0][0]
    assert zero.gain == -10 and zero.hours == 0.0 and zero.gain_per_hour is None
    first = rows[0]
    assert first.gain == 40 and first.hours == 1.0 and first.gain_per_hour == 40.0
    assert flights.metrics_only(f).columns == ["gain", "hours", "gain_per_hour"]


def test_most_delayed_orders_ties_and_nulls(small):
    f, _, _ = small
    got = [(r.arr_delay, r.dep_delay) for r in flights.most_delayed(f, k=10).collect()]
    assert got == [(50, 20), (50, 10), (50, 10), (7, 3), (-5, 5), (None, None)]


def test_enriched_keeps_every_flight_and_renames_clashes(small):
    f, airports, planes = small
    wide = flights.enriched(f, airports, planes)
    assert wide.count() == f.count()
    assert "plane_year" in wide.columns and wide.columns.count("year") == 1
    row = wide.filter(F.col("tailnum") == "N2").first()
    assert (row.name, row.plane_year, row.model) == ("Kennedy", 1999, "M2")
    assert wide.filter(F.col("dest") == "ZZ9").first().name is None


def test_sample_is_reproducible_and_whole(small):
    f, airports, planes = small
    everything = flights.enriched_sample(f, airports, planes, n=8)
    assert everything.count() == f.count()
    a = sorted(map(tuple, flights.enriched_sample(f, airports, planes, n=3).collect()), key=str)
    b = sorted(map(tuple, flights.enriched_sample(f.repartition(3), airports, planes, n=3).collect()),
               key=str)
    assert a == b and len(a) == 3


def test_null_profile(small):
    f, _, _ = small
    profile = flights.null_profile(f).first().asDict()
    assert profile["arr_delay"] == 1 and profile["tailnum"] == 1 and profile["dep_time"] == 1
    assert profile["carrier"] == 0


def test_monthly_rank_and_dest_summary(small):
    f, airports, _ = small
    ranks = {r.carrier: r.rank for r in flights.monthly_carrier_rank(f).collect()}
    assert ranks == {"BB": 1, "AA": 2}
    dest = {r.dest: r for r in flights.dest_delay_summary(f, airports).collect()}
    assert dest["JFK"].flights == 5 and dest["JFK"].cancelled == 1
    assert dest["JFK"].mean_gain == pytest.approx((40 + 40 + 30 + 4) / 4)


def test_delay_fit_matches_numpy(spark):
    table = read_table(spark, data_dir("sf0.01"), "flights")
    fits = {r.carrier: r for r in flights.delay_fit(table).collect()}
    pdf = table.select("carrier", "dep_delay", "arr_delay").toPandas()
    for carrier, group in pdf.groupby("carrier"):
        g = group.dropna()
        x, y = g["dep_delay"].to_numpy(float), g["arr_delay"].to_numpy(float)
        slope, intercept = np.polyfit(x, y, 1)
        r2 = np.corrcoef(x, y)[0, 1] ** 2
        assert fits[carrier].n == len(g)
        assert fits[carrier].slope == pytest.approx(slope, rel=1e-9)
        assert fits[carrier].intercept == pytest.approx(intercept, rel=1e-9, abs=1e-9)
        assert fits[carrier].r2 == pytest.approx(r2, rel=1e-9)


def test_delay_fit_degenerate(spark):
    rows = [_flight(carrier="C1", dep_delay=5, arr_delay=v) for v in (1, 2, 3)]
    rows += [_flight(carrier="C2", dep_delay=1, arr_delay=4)]
    rows += [_flight(carrier="C3", dep_delay=None, arr_delay=4)]
    rows += [_flight(carrier="C4", dep_delay=d, arr_delay=9) for d in (1, 2)]
    table = spark.createDataFrame(rows, FLIGHT_SCHEMAS["flights"])
    fits = {r.carrier: r for r in flights.delay_fit(table).collect()}
    assert fits["C1"].slope is None and fits["C2"].slope is None and fits["C3"].n == 0
    assert fits["C4"].slope == 0.0 and fits["C4"].intercept == 9.0 and fits["C4"].r2 is None


def _within_rank(values: list[int], got: int, q: float) -> bool:
    ordered = sorted(values)
    n = len(ordered)
    target = math.ceil(q * n)
    slack = max(1, int(0.01 * n))
    positions = [i + 1 for i, v in enumerate(ordered) if v == got]
    return any(abs(p - target) <= slack for p in positions)


def test_delay_quantiles_within_rank_tolerance(spark):
    table = read_table(spark, data_dir("sf0.01"), "flights")
    got = {r.carrier: r for r in flights.delay_quantiles_approx(table).collect()}
    pdf = table.select("carrier", "arr_delay").toPandas()
    for carrier, group in pdf.groupby("carrier"):
        values = [int(v) for v in group["arr_delay"].dropna()]
        assert got[carrier].n_flights == len(values)
        assert _within_rank(values, got[carrier].p50, 0.5)
        assert _within_rank(values, got[carrier].p90, 0.9)


def test_distinct_planes_within_error(spark):
    table = read_table(spark, data_dir("sf0.01"), "flights")
    got = {r.carrier: r.planes for r in flights.distinct_planes_approx(table).collect()}
    exact = {r.carrier: r.n for r in table.groupBy("carrier").agg(
        F.count_distinct("tailnum").alias("n")).collect()}
    for carrier, n in exact.items():
        assert abs(got[carrier] - n) <= 0.05 * n


def test_enriched_flights_can_name_their_airline(spark):
    f, airports, planes = (read_table(spark, data_dir("odd"), name) for name in ("flights", "airports", "planes"))
    code = f.agg({"carrier": "min"}).first()[0]
    airlines = spark.createDataFrame([(code, "Made-up Air")], "carrier string, name string")
    plain, named = flights.enriched(f, airports, planes), flights.enriched(f, airports, planes, airlines)
    assert named.columns == [*plain.columns, "airline_name"] and named.count() == plain.count()
    assert {(r.carrier == code, r.airline_name) for r in named.select("carrier", "airline_name").distinct().collect()} == {
        (True, "Made-up Air"), (False, None)}
