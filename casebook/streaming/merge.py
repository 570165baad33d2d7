"""Keyed tables kept up to date by streaming aggregations.

Spark's state store holds the running answer of every key and survives
restarts through the stream's checkpoint.  Each micro-batch writes only the
keys that changed, to a folder named after the batch; a replayed batch
overwrites its own folder, so no row counts twice.  Batches form groups, and
each group starts with the whole table as its predecessor left it.  Readers take
the latest row of each key in the newest group, however long the stream has run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from casebook.sources.files import exists, remove_folder, subfolders

#: Batches in a group.
GROUP = 100


def table_stream(spark: SparkSession, data_dir: str, table: str, schema: str,
                 max_files_per_batch: int | None = None) -> DataFrame:
    """Stream the files of ``<table>.parquet`` in ``data_dir``, a single file or a folder of part files.

    ``max_files_per_batch`` caps how many new files one micro-batch takes.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    # As a pattern the path may name a file as well as a folder.
    return reader.parquet(f"{data_dir.rstrip('/')}/{table}[.]parquet")


class LatestTable:
    """The latest row of each key among the updates stored under ``state_dir``.

    A group of batches that this object began is removed when the second group
    after it has begun, so a table that was read stays readable for ``GROUP``
    further batches.  Groups of earlier runs stay.
    """

    def __init__(self, updates: DataFrame, keys: Sequence[str], state_dir: str):
        self.updates, self.keys = updates, list(keys)
        self.path, self.checkpoint = f"{state_dir}/updates", f"{state_dir}/_checkpoint"
        self._begun: list[int] = []

    def _groups(self) -> list[int]:
        """First batches of the groups that have begun, the newest last."""
        spark = self.updates.sparkSession
        found = sorted(int(name.removeprefix("from=")) for name in subfolders(spark, self.path))
        return [first for first in found if exists(spark, f"{self.path}/from={first}/batch={first - 1}/_SUCCESS")]

    def _begin(self, first: int) -> None:
        """Start the group of batch ``first`` with the table as the batches before it left it."""
        spark = self.updates.sparkSession
        earlier = [group for group in self._groups() if group < first]
        table = self._latest(earlier[-1]) if earlier else spark.createDataFrame([], self.updates.schema)
        table.write.mode("overwrite").parquet(f"{self.path}/from={first}/batch={first - 1}")
        self._begun.append(first)
        while len(self._begun) > 2:
            remove_folder(spark, f"{self.path}/from={self._begun.pop(0)}")

    def _write(self, batch: DataFrame, batch_id: int) -> None:
        first = batch_id - batch_id % GROUP
        if first not in self._groups():
            self._begin(first)
        batch.write.mode("overwrite").parquet(f"{self.path}/from={first}/batch={batch_id}")

    def _writer(self):
        return self.updates.writeStream.outputMode("update").foreachBatch(self._write).option(
            "checkpointLocation", self.checkpoint)

    def merge(self) -> DataFrame:
        """Take in all input available now and return the table."""
        self._writer().trigger(availableNow=True).start().awaitTermination()
        return self.read()

    def start(self, every: str = "1 minute") -> StreamingQuery:
        """Keep taking in new input every ``every`` until the returned query is stopped."""
        return self._writer().trigger(processingTime=every).start()

    def read(self) -> DataFrame:
        if not self._groups():
            self._begin(0)  # an input without rows has an empty table
        return self._latest(self._groups()[-1])

    def _latest(self, group: int) -> DataFrame:
        values = [c for c in self.updates.columns if c not in self.keys]
        rows = self.updates.sparkSession.read.parquet(f"{self.path}/from={group}")
        latest = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*values), "batch").alias("latest"))
        return latest.select(*self.keys, *(F.col(f"latest.{c}").alias(c) for c in values)).select(*self.updates.columns)
