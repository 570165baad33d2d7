"""Relational building blocks: zero-filled counts, star joins, null profiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def zero_filled(keys: DataFrame, counts: DataFrame, key: str, value: str) -> DataFrame:
    """Every row of ``keys`` with its ``value`` from ``counts``, 0 where absent."""
    return (
        keys.join(counts, key, "left")
        .select(*keys.columns, F.coalesce(F.col(value), F.lit(0)).cast("bigint").alias(value))
    )


def star_join(
    fact: DataFrame,
    dimensions: Sequence[tuple[DataFrame, str, str, dict[str, str]]],
) -> DataFrame:
    """Left-join ``fact`` to each dimension, keeping every fact row once.

    Each dimension is ``(table, fact_key, dim_key, columns)`` where
    ``columns`` maps the dimension's column to its output name, so clashing
    names (such as a plane's ``year``) are renamed rather than ambiguous.
    Dimension keys must be unique.  Lookup tables are small and Spark's
    size check broadcasts them; a large one falls back to a shuffle join.
    """
    out = fact
    for i, (table, fact_key, dim_key, columns) in enumerate(dimensions):
        join_key = f"_dim{i}_key"
        picked = table.select(
            F.col(dim_key).alias(join_key),
            *[F.col(src).alias(dst) for src, dst in columns.items()],
        )
        out = out.join(picked, out[fact_key] == picked[join_key], "left").drop(join_key)
    return out


def null_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row counting the NULLs of every column, in a single pass.

    Empty or blank text and NaN are values, not NULL.
    """
    names = list(columns) if columns is not None else df.columns
    return df.agg(*[F.count_if(F.col(c).isNull()).cast("bigint").alias(c) for c in names])
