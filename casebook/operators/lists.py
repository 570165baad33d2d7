"""Ordered lists of a group's values, built from pre-aggregated counts.

A basket such as "3,3,12" can belong to a customer holding a third of all
rows.  Collecting raw rows would put that whole group through one task, so
callers first count rows per (group, value) with an ordinary aggregation,
which combines partially before the shuffle; only the distinct values of a
group, each with its count, are collected here, and repeats are restored by
``array_repeat`` when the text is written.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sorted_entries(sort_keys: Sequence[Column], fields: dict[str, Column]) -> Column:
    """Aggregate: the group's ``fields`` structs sorted by ``sort_keys`` ascending.

    Each sort key is preceded by a NULL flag so NULL keys come after all
    values.  Use on pre-aggregated rows (one per distinct value).
    """
    keyed = []
    for i, key in enumerate(sort_keys):
        keyed.append(key.isNull().alias(f"k{i}_null"))
        keyed.append(key.alias(f"k{i}"))
    entry = F.struct(*keyed, *[v.alias(k) for k, v in fields.items()])
    return F.array_sort(F.collect_list(entry))


def repeated_values(entries: Column, value: str, count: str | None) -> Column:
    """``entries[].value`` in order, each repeated ``entries[].count`` times; NULL values skipped."""
    present = F.filter(entries, lambda e: e[value].isNotNull())
    if count is None:
        return F.transform(present, lambda e: e[value])
    return F.flatten(F.transform(
        present, lambda e: F.array_repeat(e[value], e[count].cast("int"))
    ))


def repeated_join(entries: Column, value: str, count: str | None, sep: str | None = ",") -> Column:
    """Join :func:`repeated_values` with ``sep`` (an array when ``sep`` is None).

    NULL when nothing is left.
    """
    values = repeated_values(entries, value, count)
    if sep is None:
        return F.when(F.size(values) > 0, values)
    return F.when(F.size(values) > 0, F.array_join(F.transform(values, lambda v: v.cast("string")), sep))


def ordered_value_lists(
    counts: DataFrame,
    group: Sequence[str],
    order: str,
    lists: dict[str, str],
    count: str | None = "n",
    sep: str | None = ",",
) -> DataFrame:
    """One row per group with each column of ``lists`` joined in ``order`` order.

    ``counts`` holds one row per (group, value) with its multiplicity in
    ``count`` (``None`` means once each).  ``lists`` maps output column names
    to the value column joined into them; with ``sep`` None the lists are
    arrays instead of text.
    """
    fields = {name: F.col(name) for name in dict.fromkeys(lists.values())}
    if count is not None:
        fields[count] = F.col(count)
    collected = counts.groupBy(*group).agg(
        sorted_entries([F.col(order)], fields).alias("entries")
    )
    return collected.select(
        *group,
        *[repeated_join(F.col("entries"), src, count, sep).alias(out) for out, src in lists.items()],
    )


# Largest number of copies one generated array holds when repeats are restored.
REPEAT_BLOCK = 1 << 16


def repeat_rows(df: DataFrame, count: str, block: int = REPEAT_BLOCK) -> DataFrame:
    """Each row of ``df`` repeated ``count`` times (``count`` >= 1), without ``count``.

    Restores bag semantics after rows were counted.  A row with a huge count
    is first split into blocks of at most ``block`` copies; the block rows
    are spread over tasks by a shuffle, then each block is expanded, so no
    task materialises or generates one hot group on its own.
    """
    split = _blocks(df, count, block)
    return _copies(split.repartition(*[F.col(c) for c in split.columns]), count, block)


def repeat_rows_in_order(df: DataFrame, count: str, order: Sequence[Column],
                         block: int = REPEAT_BLOCK) -> DataFrame:
    """:func:`repeat_rows` with the result sorted by ``order``.

    The counted rows are sorted, blocks of one row side by side, and expand
    where they are, so the much longer result is never shuffled.
    """
    return _copies(_blocks(df, count, block).orderBy(*order, "_block"), count, block)


def _blocks(df: DataFrame, count: str, block: int) -> DataFrame:
    """Each row once for every ``block`` copies it stands for, numbered in ``_block``."""
    last = F.floor((F.col(count) - 1) / F.lit(block)).cast("int")
    return df.withColumn("_block", F.explode(F.sequence(F.lit(0), last)))


def _copies(blocks: DataFrame, count: str, block: int) -> DataFrame:
    """The copies that each row of :func:`_blocks` stands for."""
    size = F.least(F.lit(block).cast("long"), F.col(count) - F.col("_block") * F.lit(block)).cast("int")
    return blocks.withColumn("_copy", F.explode(F.sequence(F.lit(1), size))).drop("_block", "_copy", count)
