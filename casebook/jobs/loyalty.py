"""Loyalty analyses run over the Parquet tables of a data folder.

Each function takes a session and the folder holding ``purchases``,
``members`` and ``menu`` and returns the analysis as a lazy DataFrame; the
load, merge and report jobs also store tables as they run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from casebook.plans import loyalty, loyalty_insights
from casebook.session import run_dir
from casebook.sources.tables import (
    LOYALTY_SCHEMAS,
    read_table,
    read_tables,
    store_answers,
    store_tables,
)
from casebook.streaming import jobs as streams
from casebook.streaming.merge import table_stream

NAMESPACE = "loyalty"


def _purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "purchases")


def _tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {"purchases": _purchases(spark, data_dir), **read_tables(spark, data_dir, ["members", "menu"])}


def total_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return loyalty.total_spend(t["purchases"], t["menu"])


def visit_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return loyalty.visit_days(_purchases(spark, data_dir))


def first_basket(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return loyalty.first_basket(t["purchases"], t["menu"])


def top_product(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return loyalty.top_product(t["purchases"], t["menu"])


def top_product_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return loyalty.top_product_by_customer(t["purchases"], t["menu"])


def favourite_products(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return loyalty.favourite_products(t["purchases"], t["menu"])


def first_after_joining(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return loyalty.first_after_joining(t["purchases"], t["members"], t["menu"])


def last_before_joining(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return loyalty.last_before_joining(t["purchases"], t["members"], t["menu"])


def pre_member_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return loyalty.pre_member_totals(t["purchases"], t["members"], t["menu"])


def points(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return loyalty.points(t["purchases"], t["menu"])


def promo_points(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return loyalty.promo_points(t["purchases"], t["members"], t["menu"])


def member_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return loyalty.member_ledger(t["purchases"], t["members"], t["menu"])


def ranked_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return loyalty.ranked_ledger(t["purchases"], t["members"], t["menu"])


def visit_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The member ledger with each member's visits numbered 1, 2, 3, ... from joining on."""
    t = _tables(spark, data_dir)
    return loyalty.ranked_ledger(t["purchases"], t["members"], t["menu"], dense_by_date=True)


def customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return loyalty.customer_summary(t["purchases"], t["members"], t["menu"])


def daily_customers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return loyalty.daily_customers_approx(_purchases(spark, data_dir))


def load_tables(spark: SparkSession, data_dir: str, namespace: str = NAMESPACE) -> DataFrame:
    """Store the three raw tables, typed, in catalog ``namespace``; report row counts."""
    return store_tables(spark, _tables(spark, data_dir), LOYALTY_SCHEMAS, namespace)


def points_upsert(spark: SparkSession, data_dir: str, state_dir: str | None = None,
                  max_files_per_batch: int | None = None, table: str = "purchases") -> DataFrame:
    """Stream ``table`` into a points balance table merged by customer.

    The stream reads the purchase files of ``data_dir``; progress and the
    balance table live under ``state_dir`` (a new folder under the session's
    checkpoint folder by default).  Returns the balance table after every
    available file has been merged.
    """
    state = state_dir or run_dir(spark, "loyalty-points-balance")
    menu = read_table(spark, data_dir, "menu")
    source = table_stream(spark, data_dir, table, LOYALTY_SCHEMAS["purchases"], max_files_per_batch)
    return streams.points_balance(source, menu, state)


def report(spark: SparkSession, data_dir: str, namespace: str = "loyalty_report") -> DataFrame:
    """The whole study: load the raw tables, answer every question, store each answer.

    The questions read the freshly loaded catalog tables.  Returns one row
    per stored answer with its table name and row count.
    """
    # Runs the load; the summary collected is one row per table.
    loaded = load_tables(spark, data_dir, namespace)
    loaded.collect()
    tables = {name: spark.table(f"`{namespace}`.`{name}`") for name in LOYALTY_SCHEMAS}
    # Most answers start from the same counts, so the purchases are shuffled for them only once.
    path = run_dir(spark, "purchase-counts")
    loyalty.purchase_counts(tables["purchases"]).write.parquet(path)
    counts = spark.read.parquet(path)
    answers = {
        "total_spend": loyalty.total_spend(tables["purchases"], tables["menu"]),
        "visit_days": loyalty.visit_days(tables["purchases"]),
        "first_basket": loyalty.first_basket(counts, tables["menu"]),
        "top_product": loyalty.top_product(tables["purchases"], tables["menu"]),
        "top_product_by_customer": loyalty.top_product_by_customer(tables["purchases"], tables["menu"]),
        "favourite_products": loyalty.favourite_products(tables["purchases"], tables["menu"]),
        "first_after_joining": loyalty.first_after_joining(
            counts, tables["members"], tables["menu"]),
        "last_before_joining": loyalty.last_before_joining(
            counts, tables["members"], tables["menu"]),
        "pre_member_totals": loyalty.pre_member_totals(
            counts, tables["members"], tables["menu"]),
        "points": loyalty.points(tables["purchases"], tables["menu"]),
        "promo_points": loyalty.promo_points(counts, tables["members"], tables["menu"]),
        "member_ledger": loyalty.member_ledger(counts, tables["members"], tables["menu"]),
        "ranked_ledger": loyalty.ranked_ledger(counts, tables["members"], tables["menu"]),
    }
    return store_answers(spark, answers, namespace)


def monthly_points(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return loyalty.monthly_points(t["purchases"], t["members"], t["menu"])


def points_balance_at(spark: SparkSession, data_dir: str, day: dt.date = dt.date(2021, 1, 31)) -> DataFrame:
    t = _tables(spark, data_dir)
    return loyalty_insights.points_balance_at(t["purchases"], t["members"], t["menu"], day)


def member_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return loyalty_insights.member_retention(t["purchases"], t["members"])


def product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return loyalty_insights.product_pairs(t["purchases"], t["menu"])


def sales_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return loyalty_insights.sales_subtotals(t["purchases"], t["menu"])


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return loyalty_insights.rfm_scores(t["purchases"], t["menu"])
