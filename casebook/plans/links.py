"""Rows that name a record which does not exist, across all raw tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.sources.tables import save_table


class Link(NamedTuple):
    """A column that refers to a column of another table."""

    table: str
    column: str
    target: str
    target_column: str


LINKS = (
    Link("purchases", "product_id", "menu", "product_id"),
    Link("customer_orders", "order_id", "runner_orders", "order_id"),
    Link("customer_orders", "pizza_id", "pizza_names", "pizza_id"),
    Link("runner_orders", "order_id", "customer_orders", "order_id"),
    Link("runner_orders", "runner_id", "runners", "runner_id"),
    Link("ratings", "order_id", "runner_orders", "order_id"),
    Link("pizza_recipes", "pizza_id", "pizza_names", "pizza_id"),
    Link("flights", "dest", "airports", "faa"),
    Link("flights", "tailnum", "planes", "tailnum"),
)


def orphans(tables: Mapping[str, DataFrame], link: Link) -> DataFrame:
    """The rows whose value is missing in the target, unchanged; rows with NULL refer to nothing."""
    rows = tables[link.table]
    known = tables[link.target].select(F.col(link.target_column).alias("known")).distinct()
    return rows.filter(F.col(link.column).isNotNull()).join(known, F.col(link.column) == F.col("known"), "left_anti")


def audit(spark: SparkSession, tables: Mapping[str, DataFrame], namespace: str, links: Sequence[Link] = LINKS) -> DataFrame:
    """One row per link with its row, NULL and orphan counts; orphans are stored for repair.

    They go to the tables ``<table>_<column>`` of ``namespace``, which replace
    earlier ones.  Each raw table is counted once for all its links.
    """
    found = None
    for name in dict.fromkeys(link.table for link in links):
        own = [link for link in links if link.table == name]
        sums = tables[name].agg(F.count(F.lit(1)).alias("row_count"), F.array(*(
            F.struct(F.lit(link.column).alias("column_name"), F.lit(link.target).alias("target_table"),
                     F.count_if(F.col(link.column).isNull()).alias("null_rows")) for link in own)).alias("links"))
        counts = sums.select("row_count", F.inline("links"))
        broken = None
        for link in own:
            stored = spark.table(save_table(spark, orphans(tables, link), namespace, f"{link.table}_{link.column}"))
            one = stored.agg(F.count(F.lit(1)).alias("orphan_rows"), F.count_distinct(link.column).alias("orphan_values")).withColumn(
                "column_name", F.lit(link.column))
            broken = one if broken is None else broken.unionByName(one)
        part = counts.join(broken, "column_name").select(
            F.lit(name).alias("table_name"), "column_name", "target_table", "row_count", "null_rows", "orphan_rows", "orphan_values")
        found = part if found is None else found.unionByName(part)
    return found
