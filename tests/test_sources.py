"""Typed catalog loads: strict types, replacement rather than appending, counts."""

from __future__ import annotations

import os
import tempfile
import uuid

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from casebook.jobs import delivery, flights, loyalty
from casebook.sources.tables import drop_replaced_copies, replaced_copies, save_table, store_tables
from tests.conftest import data_dir
from tests.samples import loyalty_tables


def test_loyalty_load_replaces_tables(spark):
    first = dict(map(tuple, loyalty.load_tables(spark, data_dir("odd"), "load_test").collect()))
    again = dict(map(tuple, loyalty.load_tables(spark, data_dir("odd"), "load_test").collect()))
    raw = {n: spark.read.parquet(f"{data_dir('odd')}/{n}.parquet").count()
           for n in ("purchases", "menu", "members")}
    assert first == again == raw
    assert spark.table("load_test.purchases").dtypes == [
        ("customer_id", "string"), ("order_date", "date"), ("product_id", "int")]


def test_delivery_load_keeps_raw_text(spark):
    counts = dict(map(tuple, delivery.load_tables(spark, data_dir("odd"), "load_test_d").collect()))
    assert set(counts) == {"customer_orders", "runner_orders", "runners", "pizza_names",
                           "pizza_recipes", "pizza_toppings"}
    stored = spark.table("load_test_d.runner_orders")
    raw = spark.read.parquet(f"{data_dir('odd')}/runner_orders.parquet")
    assert stored.exceptAll(raw).count() == 0 and raw.exceptAll(stored).count() == 0


def test_load_fails_when_value_does_not_fit(spark):
    # Made-up raw rows where a product id is not a number.
    bad = spark.createDataFrame([("C1", "2021-01-01", "x1")], "customer_id string, order_date string, product_id string")
    with pytest.raises((PySparkException, Py4JJavaError)):
        store_tables(spark, {"purchases": bad}, {"purchases": "customer_id string, order_date date, product_id int"},
                     "load_test_bad").collect()


def test_flight_tables_registered(spark):
    counts = dict(map(tuple, flights.load_tables(spark, data_dir("sf0.001")).collect()))
    assert counts["flights"] == spark.sql("SELECT COUNT(*) FROM flights").first()[0]
    assert set(counts) == {"flights", "airports", "planes"}


@pytest.mark.parametrize("value, target", [
    ("1.9D", "int"), ("timestamp'2021-01-02 03:04:05'", "date"), ("'2021'", "date")])
def test_a_value_that_does_not_fit_keeps_the_earlier_table(spark, value, target):
    good = spark.sql("SELECT CAST(NULL AS INT) AS v")
    store_tables(spark, {"t": good}, {"t": "v int"}, "safe_load").collect()
    with pytest.raises(Exception, match="does not fit"):
        store_tables(spark, {"t": spark.sql(f"SELECT {value} AS v")}, {"t": f"v {target}"}, "safe_load")
    assert spark.table("safe_load.t").count() == 1



def test_load_succeeds_over_folders_left_by_an_earlier_session(spark):
    warehouse = spark.conf.get("spark.sql.warehouse.dir").removeprefix("file:")
    # A folder where a managed table of this name would live, as an earlier
    # session that stored the table would have left it.
    leftover = os.path.join(warehouse, "load_test_left.db", "purchases")
    os.makedirs(leftover, exist_ok=True)
    open(os.path.join(leftover, "part-0.txt"), "w").close()
    counts = dict(map(tuple, loyalty.load_tables(spark, data_dir("sf0.001"), "load_test_left").collect()))
    assert counts["purchases"] == spark.read.parquet(f"{data_dir('sf0.001')}/purchases.parquet").count()
    assert os.path.exists(os.path.join(leftover, "part-0.txt"))


def test_replaced_copies_are_found_and_dropped(spark):
    namespace = f"copies_{uuid.uuid4().hex[:8]}"
    for rows in range(3):
        save_table(spark, spark.range(rows), namespace, "numbers")
    other = spark.range(2).selectExpr("id", "id * 2 AS twice")
    save_table(spark, other, namespace, "numbers")  # other columns
    assert spark.table(f"{namespace}.numbers").columns == ["id", "twice"]
    copies = replaced_copies(spark, namespace)
    assert len(copies) == 3
    assert set(copies) <= set(drop_replaced_copies(spark))
    assert replaced_copies(spark, namespace) == [] and spark.table(f"{namespace}.numbers").count() == 2


def test_a_failed_store_leaves_the_earlier_table(spark):
    namespace = f"copies_{uuid.uuid4().hex[:8]}"
    save_table(spark, spark.range(3), namespace, "numbers")
    with pytest.raises((PySparkException, Py4JJavaError)):
        save_table(spark, spark.range(3).selectExpr("raise_error('made to fail') AS id"), namespace, "numbers")
    assert spark.table(f"{namespace}.numbers").count() == 3
