"""Small hand-checkable tables in the shape of the raw inputs.

The loyalty and delivery rows are made up for the tests: duplicates, ties,
dirty null spellings and units are all present, and every answer can be worked
out by hand.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from casebook.sources.tables import DELIVERY_SCHEMAS, LOYALTY_SCHEMAS

D = dt.date
T = dt.datetime


def loyalty_tables(spark: SparkSession) -> dict[str, DataFrame]:
    purchases = [
        ("ivo", D(2021, 3, 2), 4), ("ivo", D(2021, 3, 5), 1), ("ivo", D(2021, 3, 5), 4), ("ivo", D(2021, 3, 5), 4),
        ("ivo", D(2021, 4, 1), 2),
        ("mara", D(2021, 3, 9), 3), ("mara", D(2021, 3, 9), 1), ("mara", D(2021, 3, 20), 1),
        ("olu", D(2021, 5, 1), 2), ("olu", D(2021, 5, 2), 3),
        ("tess", D(2021, 3, 3), 4),
    ]
    menu = [(1, "broth", 7), (2, "dumplings", 9), (3, "noodles", 11), (4, "tea", 3)]
    members = [("ivo", D(2021, 3, 5)), ("mara", D(2021, 3, 15)), ("olu", D(2021, 5, 9))]
    return {
        "purchases": spark.createDataFrame(purchases, LOYALTY_SCHEMAS["purchases"]),
        "menu": spark.createDataFrame(menu, LOYALTY_SCHEMAS["menu"]),
        "members": spark.createDataFrame(members, LOYALTY_SCHEMAS["members"]),
    }


def delivery_tables(spark: SparkSession) -> dict[str, DataFrame]:
    runners = [(11, D(2021, 1, 2)), (12, D(2021, 1, 9)), (13, D(2021, 1, 10))]
    orders = [
        (501, 7, 1, "null", "3", T(2020, 5, 4, 12, 0, 0)),
        (501, 7, 2, "", "", T(2020, 5, 4, 12, 0, 0)),
        (502, 8, 3, "2, 5", "3,1", T(2020, 5, 4, 19, 30, 0)),
        (503, 7, 1, "2", None, T(2020, 5, 6, 20, 15, 30)),
        (504, 9, 3, " ", "null", T(2020, 5, 9, 12, 45, 0)),
        (504, 9, 3, " ", "null", T(2020, 5, 9, 12, 45, 0)),
        (504, 9, 1, "2", "", T(2020, 5, 9, 12, 45, 0)),
        (505, 8, 2, None, "4", T(2020, 5, 10, 9, 5, 0)),
    ]
    runs = [
        (501, 11, "2020-05-04 12:12:00", "8.5 km", "21 min", None),
        (502, 12, "2020-05-04 19:40:30", "3km", "9minutes", "null"),
        (503, 11, "null", "", None, "Customer Cancellation"),
        (504, 12, "2020-05-09 13:10:00", "12", "30 mins", ""),
        (505, 11, "2020-05-10 09:20:00", "4.5kms", "14", " "),
    ]
    names = [(1, "Garden"), (2, "Harbour"), (3, "Orchard")]
    recipes = [(1, "5, 2, 1"), (2, "3,4"), (3, "1, 2, 4, 5")]
    toppings = [(1, "Fennel"), (2, "Capers"), (3, "Tuna"), (4, "Pear"), (5, "Brie")]
    rows = {
        "runners": runners, "customer_orders": orders, "runner_orders": runs,
        "pizza_names": names, "pizza_recipes": recipes, "pizza_toppings": toppings,
    }
    return {name: spark.createDataFrame(data, DELIVERY_SCHEMAS[name]) for name, data in rows.items()}


def as_dict(df: DataFrame, key: str, value: str) -> dict:
    return {r[key]: r[value] for r in df.collect()}
