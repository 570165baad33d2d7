"""Audit of the links between the raw tables of all studies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casebook.plans import links
from casebook.sources.tables import read_tables


def audit(spark: SparkSession, data_dir: str, namespace: str = "repair") -> DataFrame:
    """Count broken links and store their rows in catalog ``namespace``; see :func:`casebook.plans.links.audit`."""
    names = dict.fromkeys(name for link in links.LINKS for name in (link.table, link.target))
    return links.audit(spark, read_tables(spark, data_dir, names), namespace)
