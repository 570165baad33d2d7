"""Indicator trends from a CSV extract with a header and ``NA`` for missing values.

The extract has one row per country and year with at least the columns
``g_whoregion``, ``year``, ``e_inc_100k`` and ``e_mort_100k``; other
columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.plans import indicators
from casebook.sources.tables import save_table

REGION = "g_whoregion"


def load(spark: SparkSession, csv_path: str) -> DataFrame:
    return indicators.load_csv(spark, csv_path)


def incidence_trend(spark: SparkSession, csv_path: str) -> DataFrame:
    return indicators.incidence_trend(load(spark, csv_path), region=REGION)


def mortality_trend(spark: SparkSession, csv_path: str) -> DataFrame:
    return indicators.mortality_trend(load(spark, csv_path), region=REGION)


def trend_series(spark: SparkSession, csv_path: str) -> DataFrame:
    return indicators.trend_series(load(spark, csv_path), region=REGION)


def year_span(spark: SparkSession, csv_path: str) -> DataFrame:
    return indicators.year_span(load(spark, csv_path))


def trend_reversals(spark: SparkSession, csv_path: str) -> DataFrame:
    return indicators.trend_reversals(trend_series(spark, csv_path))


def report(spark: SparkSession, csv_path: str, namespace: str = "indicator_report") -> DataFrame:
    """Store both trends as tables of ``namespace``, replacing earlier ones; report rows and years of each.

    Columns: measure, row_count, min_year, max_year.
    """
    found = None
    for measure, trend in (("incidence", incidence_trend), ("mortality", mortality_trend)):
        stored = spark.table(save_table(spark, trend(spark, csv_path), namespace, f"{measure}_trend"))
        row = stored.agg(F.count(F.lit(1)).alias("row_count"), F.min("year").alias("min_year"), F.max("year").alias("max_year")).select(
            F.lit(measure).alias("measure"), "row_count", "min_year", "max_year")
        found = row if found is None else found.unionByName(row)
    return found
