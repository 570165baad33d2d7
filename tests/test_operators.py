"""Reusable operators on small hand-made inputs."""

from __future__ import annotations

import collections

from pyspark.sql import functions as F
from casebook.functions.text import id_list, null_tokens
from casebook.operators.lists import ordered_value_lists, repeat_rows, repeat_rows_in_order
from casebook.operators.ranking import rows_at_max, seeded_sample, single_winner
from casebook.operators.relational import null_profile, zero_filled


def test_repeat_rows_in_blocks(spark):
    df = spark.createDataFrame([("a", 1), ("b", 100000), ("c", 7), ("d", 8)], "k string, n long")
    out = repeat_rows(df, "n", block=7)
    assert out.columns == ["k"]
    assert collections.Counter(r.k for r in out.collect()) == {"a": 1, "b": 100000, "c": 7, "d": 8}


def test_repeat_rows_in_order_expands_after_the_last_shuffle(spark):
    df = spark.createDataFrame([("c", 7), ("a", 1), ("d", 8), ("b", 100000)], "k string, n long")
    out = repeat_rows_in_order(df, "n", [F.asc("k")], block=7)
    assert [r.k for r in out.collect()] == ["a"] + ["b"] * 100000 + ["c"] * 7 + ["d"] * 8
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert 0 <= plan.index("_copy") < plan.index("Exchange")


def test_ordered_value_lists_restore_repeats(spark):
    counts = spark.createDataFrame(
        [("x", 10, "ten", 2), ("x", 9, None, 1), ("x", None, "none", 3), ("y", None, None, 1)],
        "g string, id int, name string, n long")
    rows = {r.g: (r.ids, r.names) for r in ordered_value_lists(
        counts, ["g"], "id", {"ids": "id", "names": "name"}).collect()}
    assert rows["x"] == ("9,10,10", "ten,ten,none,none,none")
    assert rows["y"] == (None, None)


def test_text_helpers(spark):
    df = spark.createDataFrame([(" null ",), ("",), ("NULL",), (" 1, 2 ,,x, 2",), (None,)], "s string")
    assert [r[0] for r in df.select(null_tokens("s")).collect()] == [None, None, "NULL", "1, 2 ,,x, 2", None]
    assert [r[0] for r in df.select(id_list("s")).collect()] == [[], [], [], [1, 2, 2], None]


def test_ranking_helpers(spark):
    df = spark.createDataFrame([(1, 5), (2, 7), (3, 7), (4, None)], "k int, v int")
    assert sorted(r.k for r in rows_at_max(df, "v").collect()) == [2, 3]
    assert [tuple(r) for r in single_winner(df, "v", "k").collect()] == [(2, 7)]
    assert seeded_sample(df, 10).count() == 4
    assert sorted(map(tuple, seeded_sample(df, 2).collect())) == sorted(
        map(tuple, seeded_sample(df.repartition(3), 2).collect()))


def test_zero_fill_and_null_profile(spark):
    keys = spark.range(3).withColumnRenamed("id", "h")
    counts = spark.createDataFrame([(1, 4)], "h long, c long")
    assert sorted(map(tuple, zero_filled(keys, counts, "h", "c").collect())) == [(0, 0), (1, 4), (2, 0)]
    df = spark.createDataFrame([("", None), (" ", 1.0), (None, float("nan"))], "a string, b double")
    assert tuple(null_profile(df).first()) == (1, 1)
    assert null_profile(df.filter(F.lit(False))).first()["a"] == 0
