"""Phrases whose words belong together, mined as relations of their occurrences.

The first relation holds the frequent words of every text, sorted by place.  In
each round it is merged with itself: an occurrence that is followed by another
one directly grows by a word.  Groups are counted over the whole corpus, and only
occurrences of frequent phrases stay for the next round, since a phrase is never
more frequent than its parts.

A relation has one row for each text, so merging needs no shuffle; only counts
are shuffled.  Frequent groups reach the tasks as a filter of fixed size.  It may
let some infrequent ones pass, which the next count drops.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casebook.llm.checkpoints import written
from casebook.llm.words import mix, window_hashes

#: Bytes of text, or a quarter as many occurrences, that a task works on at a time; one text may exceed it.
SLICE = 1 << 21
#: The filter of frequent groups has two to this power of bits, 4 MB.
FILTER_BITS = 25
#: Pieces of text end at these characters, words also at blanks and tabs.
PIECE_ENDS = ".,;:!?\n\x0b\x0c\r"

_ENDS = np.zeros(256, dtype=bool)
_ENDS[list(PIECE_ENDS.encode())] = True
_OUTSIDE = _ENDS.copy()
_OUTSIDE[[0x20, 0x09]] = True


@lru_cache(maxsize=4096)
def _language_key(lang: str) -> np.uint64:
    return np.uint64(int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest(), "little"))


def _words(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Places, hashes and byte bounds of the words; only words of one piece have consecutive places."""
    symbols = np.frombuffer(data, dtype=np.uint8)
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = ~_OUTSIDE[symbols]
    step = np.diff(inside)
    starts, ends = np.flatnonzero(step == 1), np.flatnonzero(step == -1)
    if not len(starts):
        return starts, np.zeros(0, np.uint64), starts, ends
    places = np.arange(len(starts)) + np.cumsum(_ENDS[symbols])[starts]
    return places, window_hashes(symbols.astype(np.uint64) + np.uint64(1), starts, ends), starts, ends


def _slices(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in runs of bounded size, so memory doesn't grow with the length of texts."""
    for batch in batches:
        ends = batch.column(column).offsets.to_numpy() if column == "places" else np.cumsum(
            [0, *pc.binary_length(batch.column(column)).to_pylist()])
        most = SLICE // 4 if column == "places" else SLICE
        first = 0
        while first < batch.num_rows:
            last = max(first + 1, int(np.searchsorted(ends, ends[first] + most, side="right")) - 1)
            yield batch.slice(first, last - first)
            first = last


def _found(batch: pa.RecordBatch) -> tuple[list[bytes], list[str], list[tuple[np.ndarray, ...]], list[np.ndarray]]:
    """Lower-cased texts, languages, words and items (a word of one language) of a batch."""
    data = [text.lower() for text in batch.column("text").cast(pa.binary()).to_pylist()]
    langs = batch.column("lang").to_pylist()
    found = [_words(text) for text in data]
    return data, langs, found, [mix(f[1] ^ _language_key(lang)) for f, lang in zip(found, langs)]


def _word_counts(texts: DataFrame) -> DataFrame:
    """``item``, ``lang``, ``word`` and ``a`` of every word, counted in each batch."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches, "text"):
            data, langs, found, items = _found(batch)
            sizes = [len(i) for i in items]
            distinct, first, times = np.unique(np.concatenate([*items, np.zeros(0, np.uint64)]), return_index=True, return_counts=True)
            ends = np.cumsum(sizes)
            owner = np.searchsorted(ends, first, side="right")
            places = first - (ends - sizes)[owner]
            words = [data[t][found[t][2][p]:found[t][3][p]] for t, p in zip(owner.tolist(), places.tolist())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(distinct.view(np.int64)), pa.array([langs[t] for t in owner.tolist()], pa.string()),
                 pa.array(words, pa.binary()).cast(pa.string()), pa.array(times)], ["item", "lang", "word", "a"])

    return texts.mapInArrow(count, "item long, lang string, word string, a long")


def _filter(items: DataFrame) -> Callable[[np.ndarray], np.ndarray]:
    """Test for membership in ``items`` that never denies a member; 8 MB at most reach Spark's driver."""
    slot = F.shiftrightunsigned("item", 64 - FILTER_BITS)
    rows = items.groupBy(F.shiftright(slot, 6).alias("place")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, CAST(shiftrightunsigned(item, {64 - FILTER_BITS}) & 63 AS INT))")).alias("bits")).toPandas()
    bits = np.zeros(1 << (FILTER_BITS - 6), dtype=np.uint64)
    bits[rows["place"].to_numpy(dtype=np.int64)] = rows["bits"].to_numpy(dtype=np.int64).view(np.uint64)
    shared = items.sparkSession.sparkContext.broadcast(bits)

    def test(values: np.ndarray) -> np.ndarray:
        slots = values >> np.uint64(64 - FILTER_BITS)
        return (shared.value[slots >> np.uint64(6)] >> (slots & np.uint64(63))) & np.uint64(1) == 1

    return test


def _relation_row(places: list[np.ndarray], items: list[np.ndarray]) -> pa.RecordBatch:
    """One row for each text with its sorted ``places`` and the ``items`` there."""
    ends = pa.array(np.cumsum([0, *(len(p) for p in places)]).astype(np.int32))
    columns = [np.concatenate([*places, np.zeros(0, np.int32)]).astype(np.int32),
               np.concatenate([*items, np.zeros(0, np.uint64)]).view(np.int64)]
    return pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(ends, pa.array(c)) for c in columns], ["places", "items"])


def _words_relation(texts: DataFrame, frequent: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """The occurrences of frequent words."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches, "text"):
            _, _, found, items = _found(batch)
            kept = [frequent(i) for i in items]
            yield _relation_row([f[0][k] for f, k in zip(found, kept)], [i[k] for i, k in zip(items, kept)])

    return texts.mapInArrow(read, "places array<int>, items array<long>")


def _joined(first: np.ndarray, rest: np.ndarray) -> np.ndarray:
    """Items of phrases made of two parts."""
    return mix(first * np.uint64(3) + mix(rest))


def _merged(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """Row, place, item and both parts of every occurrence that another one follows directly."""
    ends = batch.column("places").offsets.to_numpy()
    places = batch.column("places").values.to_numpy()[ends[0]:ends[-1]]
    items = batch.column("items").flatten().to_numpy().view(np.uint64)
    rows = np.repeat(np.arange(batch.num_rows), np.diff(ends))
    at = np.flatnonzero((places[1:] == places[:-1] + 1) & (rows[1:] == rows[:-1]))
    first, rest = items[at], items[at + 1]
    return rows[at], places[at], _joined(first, rest), first, rest


def _frequent_pairs(relation: DataFrame, least: int) -> DataFrame:
    """``item``, ``first``, ``rest`` and ``a`` of the frequent phrases that are a word longer."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches, "places"):
            _, _, items, first, rest = _merged(batch)
            _, index, times = np.unique(items, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(first[index].view(np.int64)), pa.array(rest[index].view(np.int64)), pa.array(times)], ["first", "rest", "a"])

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, rest = (batch.column(c).to_numpy().view(np.uint64) for c in ("first", "rest"))
            yield pa.RecordBatch.from_arrays([pa.array(_joined(first, rest).view(np.int64)), *batch.columns], ["item", *batch.schema.names])

    counted = relation.mapInArrow(count, "first long, rest long, a long").groupBy("first", "rest").agg(F.sum("a").alias("a"))
    return counted.filter(F.col("a") >= least).mapInArrow(name, "item long, first long, rest long, a long")


def _grown(relation: DataFrame, frequent: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """The occurrences of frequent phrases that are a word longer."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches, "places"):
            rows, places, items, _, _ = _merged(batch)
            kept = frequent(items)
            bounds = np.searchsorted(rows[kept], np.arange(1, batch.num_rows))
            yield _relation_row(np.split(places[kept], bounds), np.split(items[kept], bounds))

    return relation.mapInArrow(read, "places array<int>, items array<long>")


def _weakest_cut(length: int) -> Column:
    """Lowest ``score`` of cutting a phrase in two, with the counts of both parts; ties go to the first cut."""
    cuts = []
    for k in range(1, length):
        before, after = F.get("heads", F.lit(k - 1)), F.get("tails", F.lit(length - k - 1))
        # exact beyond 64 bits
        score = F.expr(f"(CAST(a AS DECIMAL(19, 0)) * 2000000) div (heads[{k - 1}] + tails[{length - k - 1}])")
        cuts.append(F.struct(score.alias("score"), F.lit(k).alias("k"), before.alias("l"), after.alias("r")))
    return F.array_min(F.array(*cuts))


def mine_phrases(docs: DataFrame, longest: int = 4, least: int = 30, absorbed_percent: int = 80,
                 text_column: str = "text", language_column: str = "lang") -> DataFrame:
    """Frequent phrases of two to ``longest`` words of each language, scored by how firmly they hold together.

    Texts are split into pieces at ``.,;:!?`` and line breaks and into words
    at blanks and tabs, A to Z read as a to z.  A phrase lies within a piece;
    overlapping occurrences all count.  Columns: ``lang`` (``und`` for NULL),
    ``phrase``, ``a`` (its occurrences, ``least`` or more), ``l`` and ``r``
    (those of the two parts at its weakest cut), ``n`` (all words of the
    language) and ``score``, ``2,000,000 a / (l + r)`` rounded down.

    A phrase that lies within a longer one goes if the longer one makes up
    ``absorbed_percent`` percent of its occurrences.  Repeated rows count each;
    NULL and empty texts have no words.  Words are compared by 64-bit hashes.
    """
    texts = docs.select(
        F.coalesce(F.col(text_column), F.lit("")).alias("text"), F.coalesce(F.col(language_column), F.lit("und")).alias("lang"))
    counts = _word_counts(texts)
    totals = written(counts.groupBy("lang").agg(F.sum("a").alias("n")))
    counted = F.array("a")
    known = written(counts.groupBy("item", "lang", "word").agg(F.sum("a").alias("a")).filter(F.col("a") >= least).select(
        "item", "lang", F.array("word").alias("words"), counted.alias("heads"), counted.alias("tails"),
        F.array().cast("array<bigint>").alias("within")))
    relation = written(_words_relation(texts, _filter(known)))

    found = None
    for length in range(2, longest + 1):
        frequent = written(_frequent_pairs(relation, least))
        head = known.select(F.col("item").alias("first"), "lang", "words", "heads", F.col("within").alias("within_first"))
        tail = known.select(F.col("item").alias("rest"), F.element_at("words", -1).alias("last"), "tails",
                            F.col("within").alias("within_rest"))
        # within: the shorter phrases inside, which are candidates of their own from two words on
        inside = F.array_distinct(F.concat("within_first", "within_rest", F.array("first", "rest"))) if length > 2 else F.col("within_first")
        known = written(frequent.join(head, "first").join(tail, "rest").select(
            "item", "lang", "a", F.concat("words", F.array("last")).alias("words"),
            F.concat("heads", F.array("a")).alias("heads"), F.concat("tails", F.array("a")).alias("tails"), inside.alias("within")))
        scored = known.select("item", "lang", F.concat_ws(" ", "words").alias("phrase"), "a", "within",
                              _weakest_cut(length).alias("cut"))
        found = scored if found is None else found.unionByName(scored)
        if length < longest:
            relation = written(_grown(relation, _filter(frequent)))

    longer = found.select(F.explode("within").alias("item"), "a").groupBy("item").agg(F.max("a").alias("longer"))
    kept = found.join(longer, "item", "left").filter(
        F.col("longer").isNull() | (100 * F.col("longer") < absorbed_percent * F.col("a")))
    return kept.join(totals, "lang").select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def best_phrases(phrases: DataFrame, most: int = 2000, parts: int = 64) -> DataFrame:
    """The first ``most`` phrases of each language with their ``rank``, by score, then frequency, then text.

    A language is ranked in ``parts`` first, of which only the first ``most``
    can be among its best, so no task sorts all phrases of a language.
    """
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(parts))
    first = phrases.withColumn("part", part).withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order))).filter(F.col("rank") <= most)
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).filter(F.col("rank") <= most)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
