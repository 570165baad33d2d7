"""Flight analyses run over the Parquet tables of a data folder.

Each function takes a session and the folder holding ``flights``,
``airports`` and ``planes`` and returns the analysis as a lazy DataFrame;
the enriched-table, stream and report jobs also store tables as they run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casebook.plans import flight_operations, flights
from casebook.session import run_dir
from casebook.sources.tables import (
    FLIGHT_SCHEMAS,
    read_table,
    read_tables,
    register_views,
    save_table,
    store_answers,
)
from casebook.streaming import jobs as streams
from casebook.streaming.merge import table_stream

NAMESPACE = "flights"


def _flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flights")


def load_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register flights, airports and planes as temporary views; report row counts."""
    return register_views(read_tables(spark, data_dir, list(FLIGHT_SCHEMAS)))


def add_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return flights.add_metrics(_flights(spark, data_dir))


def metrics_only(spark: SparkSession, data_dir: str) -> DataFrame:
    return flights.metrics_only(_flights(spark, data_dir))


def most_delayed(spark: SparkSession, data_dir: str) -> DataFrame:
    return flights.most_delayed(_flights(spark, data_dir))


def mean_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    return flights.mean_delay(_flights(spark, data_dir))


def daily_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    return flights.daily_delay(_flights(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return flights.null_profile(_flights(spark, data_dir))


def enriched_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_tables(spark, data_dir, list(FLIGHT_SCHEMAS))
    return flights.enriched_sample(t["flights"], t["airports"], t["planes"])


def enriched(spark: SparkSession, data_dir: str, namespace: str = NAMESPACE) -> DataFrame:
    """Store every flight joined to airport and aircraft as ``<namespace>.enriched``."""
    t = read_tables(spark, data_dir, list(FLIGHT_SCHEMAS))
    wide = flights.enriched(t["flights"], t["airports"], t["planes"])
    return spark.table(save_table(spark, wide, namespace, "enriched"))


def delay_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return flights.delay_quantiles_approx(_flights(spark, data_dir))


def distinct_planes_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return flights.distinct_planes_approx(_flights(spark, data_dir))


def delay_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    return flights.delay_fit(_flights(spark, data_dir))


def dest_delay_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return flights.dest_delay_summary(_flights(spark, data_dir), read_table(spark, data_dir, "airports"))


def monthly_carrier_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return flights.monthly_carrier_rank(_flights(spark, data_dir))


def daily_delay_stream(spark: SparkSession, data_dir: str, state_dir: str | None = None,
                       max_files_per_batch: int | None = None) -> DataFrame:
    """Stream the flight records of ``data_dir`` into daily counts and mean delays."""
    state = state_dir or run_dir(spark, "flights-daily-delay")
    source = table_stream(spark, data_dir, "flights", FLIGHT_SCHEMAS["flights"],
                          max_files_per_batch)
    return streams.daily_delay(source, state)


def report(spark: SparkSession, data_dir: str, namespace: str = "flights_report") -> DataFrame:
    """The whole study: read the tables, derive metrics, summarise delays,
    profile nulls and sample the enriched join, storing every answer."""
    t = read_tables(spark, data_dir, list(FLIGHT_SCHEMAS))
    f = t["flights"]
    answers = {
        "add_metrics": flights.add_metrics(f),
        "most_delayed": flights.most_delayed(f),
        "mean_delay": flights.mean_delay(f),
        "daily_delay": flights.daily_delay(f),
        "null_profile": flights.null_profile(f),
        "dest_delay_summary": flights.dest_delay_summary(f, t["airports"]),
        "monthly_carrier_rank": flights.monthly_carrier_rank(f),
        "delay_fit": flights.delay_fit(f),
        "enriched_sample": flights.enriched_sample(f, t["airports"], t["planes"]),
    }
    return store_answers(spark, answers, namespace)


def route_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    return flights.route_delays(_flights(spark, data_dir))


def knock_on_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    return flight_operations.knock_on_delay(_flights(spark, data_dir))


def disruption_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return flight_operations.disruption_days(_flights(spark, data_dir))
