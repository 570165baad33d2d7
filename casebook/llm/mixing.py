"""Mixing sources to target weights, spread evenly over output shards.

The documents of each source are dealt into blocks of similar size.  A source
with a target of 2.4 times its size gives every block twice and 40 percent of
them once more.  The resulting block quotas are split among the output shards
by a binary tree: at every node the left half receives a random part of the
blocks, drawn without replacement (a multivariate hypergeometric draw), so
each shard is a fair sample of the whole mix and every quota is met exactly.
Shards then take disjoint runs of each source's permuted blocks and order
their documents at random.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casebook.llm.words import WORD

#: Blocks that the whole input is cut into, and the least number for each source.
BLOCKS = 16_384
LEAST_BLOCKS = 8


def source_targets(sizes: dict[str | None, int], weights: Sequence[float], most: float) -> dict[str | None, float]:
    """Words to take from each source.

    Sources in code point order, NULL last, weigh ``weights`` in turn and
    share the total of all sizes.  No target exceeds ``most`` times its
    source's size; what is cut off is shared among the others by weight until
    none is above.
    """
    names = sorted((name for name in sizes if name is not None)) + [name for name in sizes if name is None]
    weight = {name: weights[i % len(weights)] for i, name in enumerate(names)}
    targets: dict[str | None, float] = {}
    left, open_names = float(sum(sizes.values())), list(names)
    while open_names:
        share = left / sum(weight[name] for name in open_names)
        full = [name for name in open_names if share * weight[name] > most * sizes[name]]
        if not full:
            return targets | {name: share * weight[name] for name in open_names}
        targets |= {name: float(most * sizes[name]) for name in full}
        left -= sum(most * sizes[name] for name in full)
        open_names = [name for name in open_names if name not in full]
    return targets


def split_quotas(quotas: np.ndarray, shards: int, seed: int) -> np.ndarray:
    """Blocks that each shard gets of each source; columns add up to ``quotas``."""
    result = np.zeros((shards, len(quotas)), dtype=np.int64)
    nodes = [(0, shards, np.asarray(quotas, dtype=np.int64))]
    while nodes:
        first, last, own = nodes.pop()
        if last - first == 1:
            result[first] = own
            continue
        middle = (first + last) // 2
        draws = int(own.sum()) * (middle - first) // (last - first)
        left = np.random.default_rng([seed, first, last]).multivariate_hypergeometric(own, draws, method="marginals")
        nodes += [(first, middle, left), (middle, last, own - left)]
    return result


def _draws(words: np.ndarray, target: float, rng: np.random.Generator) -> np.ndarray:
    """Permuted block numbers whose words add up to ``target`` as nearly as whole blocks can.

    Every block comes as often as ``target`` holds the whole source.  What is
    left is filled with blocks in random order, passing over those too large
    for the rest, and a last block if that comes nearer.
    """
    order = rng.permutation(len(words))
    total = int(words.sum())
    if not total:
        return order[:0]
    rounds, left = divmod(target, total)
    taken, passed = [], []
    for block in order.tolist():
        if words[block] <= left:
            taken.append(block)
            left -= int(words[block])
        else:
            passed.append(block)
    nearest = min(passed, key=lambda block: words[block], default=None)
    if nearest is not None and words[nearest] - left < left:
        taken.append(nearest)
    return rng.permutation(np.concatenate([np.tile(order, int(rounds)), np.array(taken, dtype=np.int64)]))


def _placed(docs: DataFrame, weights: Sequence[float], most: float, shards: int, seed: int,
            id_column: str, text_column: str, source_column: str) -> DataFrame:
    """Each ``row`` of ``docs`` with its ``place``, a hash of id and text, and the columns that :func:`assign` adds."""
    spark = docs.sparkSession
    size = F.regexp_count(F.coalesce(text_column, F.lit("")), F.lit(WORD)).cast("long")
    sized = docs.select(
        F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), F.col(source_column).alias("source"),
        F.xxhash64(F.lit(seed), F.col(id_column), F.col(text_column)).alias("place"), size.alias("mix_size"))
    totals = sized.groupBy("source").agg(F.sum("mix_size").alias("words")).collect()
    sizes = {row["source"]: row["words"] for row in totals}
    targets = source_targets(sizes, weights, most)
    block_words = max(1, -(-sum(sizes.values()) // BLOCKS))
    names = list(targets)
    # Arrow tables, unlike lists of rows, need no Python workers to be read.
    sources = spark.createDataFrame(pa.table({
        "known_source": pa.array(names, pa.string()),
        "blocks": pa.array([max(LEAST_BLOCKS, -(-sizes[name] // block_words)) for name in names], pa.int64()),
        "mix_source_size": pa.array([sizes[name] for name in names], pa.int64()),
        "mix_target": pa.array([targets[name] for name in names], pa.float64())}))
    known = sized.join(sources, F.col("source").eqNullSafe(F.col("known_source")), "left")
    dealt = known.withColumn("block", F.pmod("place", "blocks"))
    blocks: dict[str | None, list[tuple[int, int]]] = {name: [] for name in names}
    for row in dealt.groupBy("source", "block").agg(F.sum("mix_size").alias("words")).collect():
        blocks[row["source"]].append((row["block"], row["words"]))

    drawn = []
    for i, name in enumerate(names):
        blocks[name].sort()
        words = np.array([w for _, w in blocks[name]], dtype=np.int64)
        drawn.append(_draws(words, targets[name], np.random.default_rng([seed, i])))
    quotas = split_quotas(np.array([len(d) for d in drawn], dtype=np.int64), shards, seed)
    copies: dict[tuple[str | None, int], list[int]] = {}
    for i, name in enumerate(names):
        for block, shard in zip(drawn[i].tolist(), np.repeat(np.arange(shards), quotas[:, i]).tolist()):
            copies.setdefault((name, blocks[name][block][0]), []).append(shard)
    plan = spark.createDataFrame(pa.table({
        "plan_source": pa.array([name for name, _ in copies], pa.string()),
        "plan_block": pa.array([block for _, block in copies], pa.int64()),
        "shards": pa.array(list(copies.values()), pa.list_(pa.int32()))}))
    placed = dealt.join(
        plan, F.col("source").eqNullSafe(F.col("plan_source")) & (F.col("block") == F.col("plan_block")), "left")
    return placed.select("row", "place", "mix_size", "mix_source_size", "mix_target",
                         F.coalesce("shards", F.array().cast("array<int>")).alias("mix_shards"))


def assign(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most: float = 3, shards: int = 64,
           seed: int = 0, id_column: str = "doc_id", text_column: str = "text",
           source_column: str = "source") -> DataFrame:
    """``docs`` with the output shards that receive a copy of each document.

    Adds ``mix_size`` (words), ``mix_source_size``, ``mix_target`` (words to
    take from its source) and ``mix_shards``, one entry per copy and empty if
    the document is left out; columns of these names in ``docs`` are replaced.
    NULL texts have no words; NULL is a source like any other; repeated rows
    stay together.  Reruns give the same result.

    Only word totals reach Spark's driver: one per source and one per block,
    at most ``BLOCKS`` and ``LEAST_BLOCKS`` for each source.
    """
    added = ["mix_size", "mix_source_size", "mix_target", "mix_shards"]
    placed = _placed(docs, weights, most, shards, seed, id_column, text_column, source_column)
    return placed.select(
        *(F.col("row").getField(c).alias(c) for c in docs.columns if c not in added), *added)


def mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most: float = 3, shards: int = 64,
        seed: int = 0, id_column: str = "doc_id", text_column: str = "text",
        source_column: str = "source") -> DataFrame:
    """The mixed documents themselves, one partition per shard in random order.

    Returns the columns of ``docs``, with a row for every copy taken.
    """
    taken = _placed(docs, weights, most, shards, seed, id_column, text_column, source_column)
    copies = taken.select("row", "place", F.posexplode("mix_shards").alias("copy", "shard"))
    order = F.xxhash64(F.lit(seed + 1), F.col("place"), F.col("copy"))
    dealt = copies.repartitionById(shards, F.col("shard")).sortWithinPartitions(order)
    return dealt.select(*(F.col("row").getField(c).alias(c) for c in docs.columns))
