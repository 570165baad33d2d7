"""Streamed merges end equal to the batch analyses, across restarts and replays."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from casebook.jobs import delivery as delivery_jobs
from casebook.jobs import flights as flight_jobs
from casebook.jobs import loyalty as loyalty_jobs
from casebook.plans import delivery, flights, loyalty
from casebook.sources.tables import read_table
from casebook.streaming import merge
from casebook.streaming.merge import LatestTable, table_stream
from tests.conftest import data_dir


def _split(table: str, source: str, target: str, parts: int, first: int = 0, last: int | None = None):
    """Write rows of ``table`` in reverse order as ``parts`` files; keep files first..last."""
    os.makedirs(os.path.join(target, f"{table}.parquet"), exist_ok=True)
    rows = pq.read_table(os.path.join(source, f"{table}.parquet"))
    rows = rows.take(list(range(rows.num_rows - 1, -1, -1)))
    size = -(-rows.num_rows // parts)
    for i in range(parts)[first:last]:
        pq.write_table(rows.slice(i * size, size), os.path.join(target, f"{table}.parquet", f"part-{i:03d}.parquet"))


def _bag(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.fixture()
def folder():
    return tempfile.mkdtemp(prefix="stream-input-")


def test_points_balance_survives_restart(spark, folder):
    source = data_dir("odd")
    pq.write_table(pq.read_table(os.path.join(source, "menu.parquet")), os.path.join(folder, "menu.parquet"))
    state = tempfile.mkdtemp(prefix="stream-state-")
    _split("purchases", source, folder, 6, last=3)
    first = loyalty_jobs.points_upsert(spark, folder, state, max_files_per_batch=1)
    assert first.count() > 0
    _split("purchases", source, folder, 6, first=3)
    final = loyalty_jobs.points_upsert(spark, folder, state, max_files_per_batch=1)
    expected = loyalty.points(read_table(spark, source, "purchases"), read_table(spark, source, "menu"))
    assert _bag(final) == _bag(expected)
    again = loyalty_jobs.points_upsert(spark, folder, state, max_files_per_batch=2)
    assert _bag(again) == _bag(expected)


def test_runs_table_keeps_one_row_per_order(spark, folder):
    source = data_dir("odd")
    _split("runner_orders", source, folder, 5)
    merged = delivery_jobs.runs_upsert(spark, folder, tempfile.mkdtemp(prefix="stream-state-"),
                                       max_files_per_batch=1)
    expected = delivery.clean_runs(read_table(spark, source, "runner_orders"))
    assert merged.count() == merged.select("order_id").distinct().count()
    assert _bag(merged) == _bag(expected)


def test_hourly_counts_include_late_lines(spark, folder):
    source = data_dir("sf0.01")
    _split("customer_orders", source, folder, 4)
    merged = delivery_jobs.hourly_stream(spark, folder, tempfile.mkdtemp(prefix="stream-state-"),
                                         max_files_per_batch=1)
    lines = read_table(spark, source, "customer_orders")
    expected = lines.groupBy(
        F.to_date("order_time").alias("order_date"), F.hour("order_time").alias("hour_of_day")
    ).agg(F.count(F.lit(1)).alias("pizzas_ordered"))
    assert _bag(merged) == _bag(expected)


def test_daily_delay_equals_batch(spark, folder):
    source = data_dir("odd")
    _split("flights", source, folder, 4)
    merged = flight_jobs.daily_delay_stream(spark, folder, tempfile.mkdtemp(prefix="stream-state-"),
                                            max_files_per_batch=1)
    table = read_table(spark, source, "flights")
    expected = flights.daily_delay(table).join(
        table.groupBy("year", "month", "day").count().withColumnRenamed("count", "flights"),
        ["year", "month", "day"],
    ).select("year", "month", "day", "flights", "delay")
    got = {(r.year, r.month, r.day): (r.flights, r.delay) for r in merged.collect()}
    want = {(r.year, r.month, r.day): (r.flights, r.delay) for r in expected.collect()}
    assert got.keys() == want.keys()
    for key, (n, delay) in want.items():
        assert got[key][0] == n
        assert (got[key][1] is None and delay is None) or got[key][1] == pytest.approx(delay)


def _counts(spark, folder, state):
    source = table_stream(spark, folder, "counters", "k string, v bigint", 1)
    return LatestTable(source.groupBy("k").agg(F.sum("v").alias("v")), ["k"], state)


def _add(spark, folder, rows):
    """Add made-up counter rows as one more file."""
    spark.createDataFrame(rows, "k string, v bigint").coalesce(1).write.mode("append").parquet(
        os.path.join(folder, "counters.parquet"))


def test_streams_read_a_single_file_and_no_look_alike(spark):
    source = data_dir("odd")
    folder = tempfile.mkdtemp(prefix="stream-input-")
    for name, target in (("purchases", "purchases"), ("purchases", "purchases_backup"), ("menu", "menu")):
        pq.write_table(pq.read_table(os.path.join(source, f"{name}.parquet")), os.path.join(folder, f"{target}.parquet"))
    merged = loyalty_jobs.points_upsert(spark, folder, tempfile.mkdtemp(prefix="stream-state-"))
    expected = loyalty.points(read_table(spark, source, "purchases"), read_table(spark, source, "menu"))
    assert _bag(merged) == _bag(expected)


def test_crash_after_a_batch_is_written_counts_once(spark, folder):
    for rows in [[("a", 1), ("b", None)], [("a", 10)], [("c", 5), ("a", 100)]]:
        _add(spark, folder, rows)
    state = tempfile.mkdtemp(prefix="stream-state-")
    crashing = _counts(spark, folder, state)
    write = crashing._write

    def write_and_crash(batch, batch_id):
        write(batch, batch_id)
        if batch_id == 1:
            raise RuntimeError("simulated crash after the batch was written")

    crashing._write = write_and_crash
    with pytest.raises(Exception, match="simulated"):
        crashing.merge()
    assert dict(map(tuple, _counts(spark, folder, state).merge().collect())) == {"a": 111, "b": None, "c": 5}


def test_long_running_stream_picks_up_new_files(spark, folder):
    _add(spark, folder, [("a", 1)])
    table = _counts(spark, folder, tempfile.mkdtemp(prefix="stream-state-"))
    query = table.start(every="1 second")
    try:
        query.processAllAvailable()
        _add(spark, folder, [("a", 2), ("b", 3)])
        query.processAllAvailable()
    finally:
        query.stop()
    assert dict(map(tuple, table.read().collect())) == {"a": 3, "b": 3}


def test_a_stream_without_rows_gives_an_empty_table(spark, folder):
    _add(spark, folder, [])
    assert _counts(spark, folder, tempfile.mkdtemp(prefix="stream-state-")).merge().count() == 0


def test_readers_open_only_the_newest_group_of_batches(spark, folder, monkeypatch):
    monkeypatch.setattr(merge, "GROUP", 2)
    state = tempfile.mkdtemp(prefix="stream-state-")
    for value in range(7):
        _add(spark, folder, [("a", 1), (f"k{value}", value)])
    crashing = _counts(spark, folder, state)
    write = crashing._write

    def write_and_crash(batch, batch_id):
        write(batch, batch_id)
        if batch_id == 4:  # the first of a group
            raise RuntimeError("simulated crash after the batch was written")

    crashing._write = write_and_crash
    with pytest.raises(Exception, match="simulated"):
        crashing.merge()
    assert sorted(os.listdir(os.path.join(state, "updates"))) == ["from=2", "from=4"]
    merged = _counts(spark, folder, state).merge()
    assert dict(map(tuple, merged.collect())) == {"a": 7} | {f"k{value}": value for value in range(7)}
    assert all("from=6" in name for name in merged.inputFiles())
