"""Documents that share most of their word shingles, found by an exact Jaccard join.

Two sets that overlap in 80 percent of their union must also share elements
among the first fifth of each set, in any fixed order of all shingles.  Only
that prefix is indexed:

* shingles that occur in several documents of a task are counted over the
  whole corpus, and the most frequent ones come last in the order, so they
  rarely enter a prefix;
* a rare shingle in the prefix is an index key of its own;
* a frequent one is not selective.  In short documents, where frequent
  shingles do fill prefixes, the prefix is extended by one and every pair of
  frequent shingles in it becomes a key, because similar sets share two.

Documents under one key are candidates.  Two bounds drop most of them before any
set is read, and exact intersections decide about the rest:

* each key says how many shingles of its document come no earlier in the order;
  if it holds the first ones that two documents share, they share no more than
  the smaller of these numbers;
* each set has a sketch that counts its shingles by the first bits of their
  hashes; two sets share no more than the smaller count of each class.

Large groups of copies never expand to all their pairs: equal sets are one
class, and classes already connected need no further comparison.  The documents
under a key first meet one representative, the one that shares the most keys with
others.  An edit replaces shared keys by new ones, so this is the text nearest to
what its copies were made from, and it connects even copies that have little in
common with each other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from casebook.llm.checkpoints import stored
from casebook.llm.components import connected_components
from casebook.llm.words import mix, shingles

#: Frequent shingles known to every task, 2 MB at most.  Any others count as rare, which costs time only.
FREQUENT = 1 << 18
#: A shingle is frequent from so many documents on.
FREQUENT_FROM = 10
#: Sets up to this size index pairs of frequent shingles; larger ones index them singly.
PAIRED_SIZE = 100
#: Rounds that compare each document with one representative per key, before all that is left.
STAR_ROUNDS = 1
#: Keys fall into so many classes that choose differently among equally good representatives, so a document meets several.
STARS = 8
#: Shingles that a task counts at a time.
COUNTED = 1 << 21


def _set_id(tokens: np.ndarray) -> int:
    """A 64-bit name for a set of shingles."""
    return int.from_bytes(hashlib.blake2b(tokens.tobytes(), digest_size=8).digest(), "little", signed=True)


def _texts(batch: pa.RecordBatch) -> list[bytes]:
    return [text or b"" for text in batch.column("text").cast(pa.binary()).to_pylist()]


def _repeated_shingles(texts: DataFrame, width: int) -> DataFrame:
    """Shingles that repeat among the distinct sets of a task, with their counts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets: dict[int, np.ndarray] = {}
        size = 0

        def flush() -> pa.RecordBatch:
            tokens, counts = np.unique(np.concatenate(list(sets.values())), return_counts=True)
            sets.clear()
            chosen = counts > 1
            return pa.RecordBatch.from_arrays(
                [pa.array(tokens[chosen].view(np.int64)), pa.array(counts[chosen])], ["token", "n"])

        for batch in batches:
            for text in _texts(batch):
                tokens = shingles(text, width)
                if len(tokens) and sets.setdefault(_set_id(tokens), tokens) is tokens:
                    size += len(tokens)
                if size >= COUNTED:
                    yield flush()
                    size = 0
        if sets:
            yield flush()

    return texts.select("text").mapInArrow(count, "token long, n long")


def index_keys(tokens: np.ndarray, frequent: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of a set such that any two different sets similar enough share one, and the reach of each.

    The reach is the size of the overlap with another set if the key holds
    the first shingles that both share and all later ones are shared too.
    ``frequent`` is sorted.  With sizes in the ratio of ``percent`` at least,
    two similar sets both index pairs or both index single shingles.
    """
    size = len(tokens)
    if not size:
        return tokens, np.zeros(0, dtype=np.int32)
    prefix = size - -(-percent * size // 100) + 1
    if len(frequent):
        common = frequent[np.minimum(np.searchsorted(frequent, tokens), len(frequent) - 1)] == tokens
    else:
        common = np.zeros(size, dtype=bool)
    rare, often = tokens[~common], tokens[common]
    keys = [rare[:prefix]]
    reach = [size - np.arange(len(keys[0]))]
    if size > PAIRED_SIZE or size < 3:
        keys.append(mix(often[:max(0, prefix - len(rare))]))
        reach.append(size - len(rare) - np.arange(len(keys[-1])))
    if size * percent <= PAIRED_SIZE * 100:
        extended = often[:max(0, prefix + 1 - len(rare))]
        first, second = np.triu_indices(len(extended), 1)
        keys.append(mix(extended[first] * np.uint64(3) + mix(extended[second])))
        reach.append(size - len(rare) - second + 1)
    return np.concatenate(keys), np.concatenate(reach).astype(np.int32)


def sketch(tokens: np.ndarray) -> bytes | None:
    """How many shingles of a set begin with each pattern of bits, in one byte each.

    The number of patterns is a power of two near the size of the set.  NULL
    if a count does not fit into its byte.
    """
    bits = max(4, (len(tokens) // 2).bit_length())
    counts = np.bincount((tokens >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits)
    return counts.astype(np.uint8).tobytes() if counts.max() < 256 else None


def may_overlap(left: bytes | None, right: bytes | None, percent: int) -> bool:
    """Whether the sketches of two sets leave room for ``percent`` percent of the union in common."""
    if left is None or right is None:
        return True
    one, other = sorted((np.frombuffer(left, np.uint8), np.frombuffer(right, np.uint8)), key=len)
    sizes = int(one.sum()) + int(other.sum())
    folded = other.reshape(len(one), -1).sum(axis=1)
    return (100 + percent) * int(np.minimum(one, folded).sum()) >= percent * sizes


def _classes(texts: DataFrame, frequent: np.ndarray, width: int, percent: int) -> DataFrame:
    """Every row's ``doc_id``, ``row``, ``n_shingles``, ``set_id`` (NULL without words), ``sketch`` and index ``keys`` with their ``reach``."""
    shared = texts.sparkSession.sparkContext.broadcast(frequent)
    schema = T.StructType([
        texts.schema["doc_id"], T.StructField("row", T.LongType()), T.StructField("n_shingles", T.LongType()),
        T.StructField("set_id", T.LongType()), T.StructField("sketch", T.BinaryType()),
        T.StructField("keys", T.ArrayType(T.LongType())), T.StructField("reach", T.ArrayType(T.IntegerType()))])

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, names, sketches, keys, reach = [], [], [], [np.zeros(0, np.uint64)], [np.zeros(0, np.int32)]
            for text in _texts(batch):
                tokens = shingles(text, width)
                sizes.append(len(tokens))
                names.append(_set_id(tokens) if len(tokens) else None)
                sketches.append(sketch(tokens) if len(tokens) else None)
                for column, values in zip((keys, reach), index_keys(tokens, shared.value, percent)):
                    column.append(values)
            ends = pa.array(np.cumsum([len(k) for k in keys]).astype(np.int32))
            lists = [pa.ListArray.from_arrays(ends, pa.array(values))
                     for values in (np.concatenate(keys).view(np.int64), np.concatenate(reach))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("row"), pa.array(sizes, pa.int64()), pa.array(names, pa.int64()),
                 pa.array(sketches, pa.binary()), *lists], schema.names)

    return texts.mapInArrow(index, schema)


def _sets(texts: DataFrame, width: int) -> DataFrame:
    """``set_id`` and the ``tokens`` of every text."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = [shingles(text, width) for text in _texts(batch)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([_set_id(t) for t in tokens], pa.int64()),
                 pa.array([t.view(np.int64) for t in tokens], pa.list_(pa.int64()))], ["set_id", "tokens"])

    return texts.select("text").mapInArrow(read, "set_id long, tokens array<long>")


def _may_link(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` of classes whose sketches leave room for ``percent`` percent in common."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (batch.column(c).to_pylist() for c in ("left", "right"))
            kept = [may_overlap(one, other, percent) for one, other in zip(left, right)]
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    left = sketches.select(F.col("set_id").alias("a"), F.col("sketch").alias("left"))
    right = sketches.select(F.col("set_id").alias("b"), F.col("sketch").alias("right"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "left", "right").mapInArrow(compare, "a long, b long")


def similar_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` of classes whose exact Jaccard similarity reaches ``percent``."""
    left = sets.select(F.col("set_id").alias("a"), F.col("tokens").alias("left"))
    right = sets.select(F.col("set_id").alias("b"), F.col("tokens").alias("right"))
    both = F.size(F.array_intersect("left", "right"))
    union = F.size("left") + F.size("right") - both
    # Each pair carries a set through a shuffle, so many pairs are compared in slices no larger than the sets.
    slices = -(-pairs.count() // max(1, sets.count())) or 1
    found = None
    for part in range(slices):
        own = pairs.filter(F.pmod(F.xxhash64("a", "b"), F.lit(slices)) == part)
        links = stored(own.join(left, "a").join(right, "b").filter(100 * both >= percent * union).select("a", "b"))
        found = links if found is None else found.unionByName(links)
    return found


def similar_classes(postings: DataFrame, verify: Callable[[DataFrame], DataFrame], percent: int) -> DataFrame:
    """``node`` and ``component`` of all classes linked with another.

    ``postings`` has ``key``, ``set_id``, ``size`` and ``reach``, see
    :func:`index_keys`, and ``shared``, how much a class has in common with
    others; ``verify`` returns the similar ones of the distinct pairs ``a``
    and ``b`` that it is given.
    """
    spark = postings.sparkSession
    components = spark.range(0).select(F.col("id").alias("node"), F.col("id").alias("component"))

    def may_link(one: str, other: str) -> Column:
        """Whether sizes and reach leave room for an overlap of ``percent`` percent of the union."""
        sizes = F.col(f"{one}size"), F.col(f"{other}size")
        reach = F.least(f"{one}reach", f"{other}reach")
        return (100 * F.least(*sizes) >= percent * F.greatest(*sizes)) & (
            (100 + percent) * reach >= percent * (sizes[0] + sizes[1]))

    for step in range(STAR_ROUNDS + 1):
        labelled = postings.join(components, F.col("set_id") == F.col("node"), "left").select(
            "key", "set_id", "size", "reach", "shared", F.coalesce("component", "set_id").alias("component"))
        groups = labelled.groupBy("key").agg(
            F.min(F.struct(
                (-F.col("shared")).alias("first"), F.xxhash64("set_id", F.pmod("key", F.lit(STARS)), F.lit(step)).alias("order"),
                "set_id", "size", "reach", "component")).alias("head"),
            F.min("component").alias("least"), F.max("component").alias("most"),
        ).filter(F.col("least") != F.col("most")).drop("least", "most")
        if step < STAR_ROUNDS:
            pairs = labelled.join(groups, "key").filter(
                (F.col("component") != F.col("head.component")) & may_link("", "head.")
            ).select(F.least("set_id", "head.set_id").alias("a"), F.greatest("set_id", "head.set_id").alias("b"))
        else:
            open_keys = stored(labelled.join(groups.select("key"), "key"))
            other = open_keys.select("key", *(F.col(c).alias(f"other_{c}") for c in ("set_id", "size", "reach", "component")))
            pairs = open_keys.join(other, "key").filter(
                (F.col("set_id") < F.col("other_set_id")) & (F.col("component") != F.col("other_component"))
                & may_link("", "other_")
            ).select(F.col("set_id").alias("a"), F.col("other_set_id").alias("b"))
        known = components.select(F.col("node").alias("a"), F.col("component").alias("b"))
        components = stored(connected_components(verify(pairs.distinct()).unionByName(known)))
    return components


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    width: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents connected by shingle sets at least ``percent`` percent alike.

    Returns ``doc_id``, ``n_shingles`` and ``component_id`` for every input
    row: the number of distinct runs of ``width`` words (A to Z in lower
    case; a shorter text is one shingle) and the least ``doc_id`` reachable
    by links, its own included.  Texts without words, NULL among them, are
    linked with nothing.  Shingles and sets are compared by 64-bit hashes.
    """
    texts = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    texts = texts.withColumn("row", F.xxhash64("doc_id", "text"))
    frequent = _repeated_shingles(texts, width).groupBy("token").agg(F.sum("n").alias("n")).filter(
        F.col("n") >= FREQUENT_FROM).orderBy(F.desc("n"), "token").limit(FREQUENT).select("token").toPandas()
    ordered = np.sort(frequent["token"].to_numpy(dtype=np.int64).view(np.uint64))
    indexed = stored(_classes(texts, ordered, width, percent))

    sets = indexed.filter(F.col("set_id").isNotNull())
    classes = sets.groupBy("set_id").agg(
        F.first("n_shingles").alias("size"), F.first(F.arrays_zip("keys", "reach")).alias("keys"))
    entries = classes.select("set_id", "size", F.inline("keys").alias("key", "reach"))
    shared = entries.groupBy("key").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1).select("key")
    postings = stored(entries.join(shared, "key").withColumn("shared", F.count(F.lit(1)).over(Window.partitionBy("set_id"))))
    # One row of each class that has a candidate stands for its text.
    standing = stored(sets.join(postings.select("set_id").distinct(), "set_id", "left_semi").groupBy("set_id").agg(
        F.min("row").alias("row"), F.first("sketch").alias("sketch")))

    def verify(pairs: DataFrame) -> DataFrame:
        near = stored(_may_link(pairs, standing, percent))
        named = near.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
        rows = standing.join(named, "set_id", "left_semi").select("row")
        chosen = texts.join(rows, "row", "left_semi")
        return similar_pairs(near, stored(_sets(chosen, width).dropDuplicates(["set_id"])), percent)

    components = similar_classes(postings, verify, percent)

    member = sets.select("set_id", "doc_id").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"))
    rooted = member.join(components, F.col("set_id") == F.col("node"), "left").select(
        "set_id", "doc_id", F.coalesce("component", "set_id").alias("root"))
    least = rooted.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    named = rooted.join(least, "root").select("set_id", "component_id")
    return indexed.select("doc_id", "n_shingles", "set_id").join(named, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
