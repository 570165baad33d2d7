"""Cutting lineage with tables in the folder that all executors share."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from casebook.session import run_dir, shared_dir

#: Session options while a step is computed.  Arrow batches are bounded by their bytes, since the default number
#: of rows takes hundreds of MB in Spark and in Python where texts are long.
STEP_OPTIONS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


@contextmanager
def _step_options(spark: SparkSession) -> Iterator[None]:
    before = {name: spark.conf.get(name) for name in STEP_OPTIONS}
    try:
        for name, value in STEP_OPTIONS.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and read back from the session's checkpoint folder.

    The files lie on shared storage, so losing an executor loses none of
    them.  The shuffle files of the computation are no longer needed then and
    are removed at once, so a job of many steps takes the disk of its largest
    step.  Spark removes the checkpoint itself when the result is no longer
    used if ``spark.cleaner.referenceTracking.cleanCheckpoints`` is on.
    """
    spark = df.sparkSession
    shared_dir(spark)
    with _step_options(spark):
        return df.select("*").checkpoint()


def written(df: DataFrame) -> DataFrame:
    """``df`` written once as Parquet in the session's checkpoint folder and read back.

    Compact where :func:`stored` keeps whole rows, so it suits tables of the
    size of the corpus.  Spark also knows its size afterwards.
    """
    spark = df.sparkSession
    path = run_dir(spark, "step")
    with _step_options(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
