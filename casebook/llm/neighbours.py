"""Each row together with the next one in the order of an integer key."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def with_next(rows: DataFrame, key: str, columns: Sequence[str], partitions: int | None = None) -> DataFrame:
    """``rows`` with ``next_<column>`` of the row that follows in ascending ``key``.

    The row after the last is the first.  Rows with equal keys follow each
    other by ``columns``; NULL keys come before all others.  A single row
    follows itself, and an empty table stays empty.

    The key range is cut at quantiles into one piece per task.  The first row
    of each piece is also sent to the piece before it, so rows are shuffled
    once and each task reads its piece in order, one batch at a time.  Only
    the cut points, one per task, reach Spark's driver.
    """
    spark = rows.sparkSession
    pieces = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = F.coalesce(F.col(key).cast("long"), F.lit(-(1 << 63)))
    keyed = rows.select(order.alias("_order"), *rows.columns)
    low, cuts = keyed.agg(
        F.min("_order"), F.percentile_approx("_order", [i / pieces for i in range(1, pieces)] or [0.5], 10_000)
    ).first()
    bounds = np.array(sorted({low, *cuts}) if low is not None else [0], dtype=np.int64)
    fields = [f.name for f in keyed.schema.fields]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy()
            piece = np.searchsorted(bounds, values, side="right") - 1
            first = np.flatnonzero(values == bounds[piece])
            for part, target, ahead in ((batch, piece, False),
                                        (batch.take(pa.array(first)), (piece[first] - 1) % len(bounds), True)):
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(target.astype(np.int32)), pa.array([ahead] * part.num_rows, pa.bool_())],
                    [*fields, "_piece", "_ahead"])

    dealt_schema = T.StructType([
        *keyed.schema.fields, T.StructField("_piece", T.IntegerType()), T.StructField("_ahead", T.BooleanType())])
    dealt = keyed.mapInArrow(deal, dealt_schema).repartitionById(len(bounds), F.col("_piece"))
    ordered = dealt.sortWithinPartitions("_ahead", "_order", *columns).drop("_piece", "_order")
    kept = rows.columns
    result_schema = T.StructType([
        *rows.schema.fields, *(T.StructField(f"next_{c}", rows.schema[c].dataType) for c in columns)])

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None  # the last own row, whose next row is still to come
        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([batch])
            own = table.num_rows - int(np.count_nonzero(table.column("_ahead").to_numpy()))
            if waiting is not None:
                table = pa.concat_tables([waiting, table])
                own += 1
            # every own row but the last of the batch is followed by a row of the same table
            ready = min(own, table.num_rows - 1)
            if ready:
                now, after = table.slice(0, ready), table.slice(1, ready)
                arrays = [now.column(c) for c in kept] + [after.column(c) for c in columns]
                joined = pa.table(arrays, names=[*kept, *(f"next_{c}" for c in columns)])
                yield from joined.combine_chunks().to_batches()
            waiting = table.slice(ready, 1) if own > ready else None
            if own <= ready:
                return

    return ordered.mapInArrow(pair, result_schema)
