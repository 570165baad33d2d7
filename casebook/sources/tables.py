"""Reading raw tables and storing them with declared types."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from casebook.sources.files import remove_folder, subfolders

#: Folder of one copy of a stored table.
COPY_NAME = re.compile(r"(.+)-[0-9a-f]{32}")

# Declared column types of the raw tables of each study.
LOYALTY_SCHEMAS = {
    "purchases": "customer_id string, order_date date, product_id int",
    "menu": "product_id int, product_name string, price int",
    "members": "customer_id string, join_date date",
}

DELIVERY_SCHEMAS = {
    "customer_orders": (
        "order_id bigint, customer_id bigint, pizza_id int, exclusions string, "
        "extras string, order_time timestamp_ntz"
    ),
    "runner_orders": (
        "order_id bigint, runner_id bigint, pickup_time string, distance string, "
        "duration string, cancellation string"
    ),
    "runners": "runner_id bigint, registration_date date",
    "pizza_names": "pizza_id int, pizza_name string",
    "pizza_recipes": "pizza_id int, toppings string",
    "pizza_toppings": "topping_id int, topping_name string",
}

FLIGHT_SCHEMAS = {
    "flights": (
        "year int, month int, day int, dep_time int, dep_delay int, arr_time int, "
        "arr_delay int, carrier string, tailnum string, flight int, origin string, "
        "dest string, air_time int, distance int, hour int, minute int"
    ),
    "airports": (
        "faa string, name string, lat double, lon double, alt int, tz int, "
        "dst string, tzone string"
    ),
    "planes": (
        "tailnum string, year int, type string, manufacturer string, model string, "
        "engines int, seats int, speed int, engine string"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of ``data_dir`` with the schema stored in its files."""
    return spark.read.parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, names: Iterable[str]) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in names}


def checked_cast(column: str, source: T.DataType, target: T.DataType, table: str) -> Column:
    """Cast that fails the job when a non-NULL value does not fit ``target`` exactly.

    A value fits when casting it back gives the value again, so 1.9 is no
    int, a timestamp with a time of day no date, and ``'2021'`` no date.
    """
    value = F.col(column)
    if source == target:
        return value
    converted = value.try_cast(target)
    message = F.concat(
        F.lit(f"{table}.{column}: value does not fit {target.simpleString()}: "),
        value.cast("string"),
    )
    return (
        F.when(~converted.try_cast(source).eqNullSafe(value), F.raise_error(message).cast(target))
        .otherwise(converted)
        .alias(column)
    )


def conform(df: DataFrame, ddl: str, table: str) -> DataFrame:
    """Select the declared columns of ``ddl`` from ``df`` with strict casts."""
    schema = T.DataType.fromDDL(ddl)
    return df.select([checked_cast(f.name, df.schema[f.name].dataType, f.dataType, table) for f in schema.fields])


def _table_folder(spark: SparkSession, namespace: str) -> str:
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/{namespace}.db"


def _details(spark: SparkSession, qualified: str) -> dict[str, str]:
    """Provider, location and the like of a catalog table; nothing if there is no such table."""
    if not spark.catalog.tableExists(qualified):
        return {}
    return {row.col_name: row.data_type for row in spark.sql(f"DESCRIBE TABLE EXTENDED {qualified}").collect()}


#: Folders that this process stored each table in, oldest first.
_stored: dict[str, list[str]] = {}


def save_table(spark: SparkSession, df: DataFrame, namespace: str, name: str) -> str:
    """Store ``df`` as catalog table ``namespace.name``, replacing an earlier one.

    The rows go to a new folder inside the session's warehouse, and only when
    they are complete does the table point there; a failed run leaves the
    earlier table as it was.  A table of the same columns changes over in one
    step.  Readers of the earlier copy can finish: it stays until
    :func:`drop_replaced_copies`.  Returns the qualified name.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}`")
    location = f"{_table_folder(spark, namespace)}/{name}-{uuid.uuid4().hex}"
    qualified = f"`{namespace}`.`{name}`"
    df.write.parquet(location)
    details = _details(spark, qualified)
    if details.get("Provider") == "parquet" and spark.table(qualified).schema == spark.read.parquet(location).schema:
        spark.sql(f"ALTER TABLE {qualified} SET LOCATION :location", {"location": location})
    else:
        spark.sql(f"DROP TABLE IF EXISTS {qualified}")
        spark.catalog.createTable(f"{namespace}.{name}", path=location, source="parquet")
    _stored.setdefault(qualified, []).append(location)
    return qualified


def replaced_copies(spark: SparkSession, namespace: str) -> list[str]:
    """Folders of ``namespace`` that hold earlier copies of its tables, or copies that were never completed.

    Copies of other runs are for their owner to delete, once no job reads or
    writes them any more.
    """
    folder = _table_folder(spark, namespace)
    copies = [(match[1], match[0]) for match in map(COPY_NAME.fullmatch, subfolders(spark, folder)) if match]
    current = {name: _details(spark, f"`{namespace}`.`{name}`").get("Location", "") for name in {n for n, _ in copies}}
    return [f"{folder}/{copy}" for name, copy in copies if not current[name].endswith(f"/{copy}")]


def drop_replaced_copies(spark: SparkSession) -> list[str]:
    """Remove the copies that this process stored and has replaced since; returns their folders.

    Call it when no DataFrame on an earlier copy is in use any more.
    """
    dropped = []
    for folders in _stored.values():
        while len(folders) > 1:
            remove_folder(spark, folders[0])
            dropped.append(folders.pop(0))
    return dropped


def store_tables(
    spark: SparkSession,
    frames: Mapping[str, DataFrame],
    schemas: Mapping[str, str],
    namespace: str,
) -> DataFrame:
    """Typed, repeatable load of ``frames`` into catalog ``namespace``.

    Creates the namespace when absent and replaces every table (never
    appends), storing each row unchanged apart from the declared casts.
    Returns one row per table with the number of rows now stored, counted
    from the stored table itself.
    """
    counts = []
    for name, df in frames.items():
        qualified = save_table(spark, conform(df, schemas[name], name), namespace, name)
        counts.append(
            spark.table(qualified).agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(name).alias("table_name"), "row_count")
        )
    result = counts[0]
    for part in counts[1:]:
        result = result.unionByName(part)
    return result


def register_views(frames: Mapping[str, DataFrame]) -> DataFrame:
    """Register each frame as a temporary view and report its row count."""
    counts = []
    for name, df in frames.items():
        df.createOrReplaceTempView(name)
        counts.append(
            df.sparkSession.table(name).agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(name).alias("table_name"), "row_count")
        )
    result = counts[0]
    for part in counts[1:]:
        result = result.unionByName(part)
    return result


def store_answers(spark: SparkSession, answers: Mapping[str, DataFrame], namespace: str) -> DataFrame:
    """Write each answer as table ``answer_<name>`` in ``namespace``, replacing earlier ones.

    Returns one row per answer: question, table_name and the stored row count.
    """
    listing = None
    for name, df in answers.items():
        qualified = save_table(spark, df, namespace, f"answer_{name}")
        row = spark.table(qualified).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("question"),
            F.lit(f"{namespace}.answer_{name}").alias("table_name"),
            "row_count",
        )
        listing = row if listing is None else listing.unionByName(row)
    return listing
