"""Top-k, ties-kept maxima, single winners and reproducible samples."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, order: Sequence[Column]) -> DataFrame:
    """First ``k`` rows by ``order``.

    Planned as ``TakeOrderedAndProject``: every task keeps its own best
    ``k`` and only those reach the final merge, so no full sort happens.
    """
    return df.orderBy(*order).limit(k)


def rows_at_max(df: DataFrame, metric: str) -> DataFrame:
    """Rows whose ``metric`` equals its overall maximum, ties kept.

    The maximum is an uncorrelated scalar subquery, evaluated once and
    inlined into the filter, so no join or single-partition window is needed.
    """
    highest = df.agg(F.max(metric)).scalar()
    return df.filter(F.col(metric) == highest)


def single_winner(df: DataFrame, metric: str, key: str) -> DataFrame:
    """The one row with the highest ``metric``, the lowest ``key`` among ties."""
    return top_k(df.filter(F.col(metric).isNotNull()), 1, [F.desc(metric), F.asc(key)])


def seeded_sample(df: DataFrame, n: int, seed: int = 42) -> DataFrame:
    """``n`` rows chosen pseudo-randomly but reproducibly (all rows when fewer).

    Rows are ordered by a seeded 64-bit hash of all their columns and the
    first ``n`` are kept; repeated rows hash alike, so the choice depends
    only on the data, never on partitioning or task retries.
    """
    key = F.xxhash64(F.lit(seed), *[F.col(c) for c in df.columns])
    return df.withColumn("_sample_key", key).orderBy("_sample_key").limit(n).drop("_sample_key")
