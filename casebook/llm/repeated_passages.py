"""Passages that repeat across documents, found paragraph by paragraph with MinHash.

A copied passage rarely starts at a line break, so paragraphs are cut by
content: one begins at every word whose hash is the least among its
neighbours.  The same passage is then cut at the same words wherever it
stands.  Each paragraph has a few MinHash bands; all paragraphs that collide with
another document's in a band are compared exactly, and similar ones form groups.
The first occurrence of a group stays.

Where a passage begins and ends is found by comparing copy and original word by
word outwards from within its outermost paragraphs, so a copy ends exactly where
the texts part.  Only then does its length decide whether it counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from casebook.llm.batches import text_slices
from casebook.llm.checkpoints import stored
from casebook.llm.near_duplicates import similar_classes, similar_pairs
from casebook.llm.words import mix, window_hashes, word_hashes, word_spans

#: Words on either side that the first word of a paragraph is compared with.
REACH = 5
#: Words in a shingle; paragraphs with fewer are never compared.
WIDTH = 5
#: Paragraphs beyond either end of a match that are compared word by word.
BEYOND = 2


def tune_bands(similarity: float, recall: float, most: int = 64) -> tuple[int, int]:
    """Bands and hashes per band that find pairs of ``similarity`` with probability ``recall``.

    Of all such settings, the one with the fewest index entries; among equals
    the most selective.
    """
    settings = [
        (bands, -rows) for rows in range(1, 9) for bands in range(1, most + 1)
        if 1 - (1 - similarity**rows) ** bands >= recall
    ]
    bands, rows = min(settings)
    return bands, -rows


def paragraph_starts(words: np.ndarray) -> np.ndarray:
    """Numbers of the words that begin a paragraph, the first word included."""
    least = np.ones(len(words), dtype=bool)
    for step in range(1, min(REACH, len(words) - 1) + 1):
        later_is_larger = words[:-step] <= words[step:]
        least[:-step] &= later_is_larger
        least[step:] &= ~later_is_larger
    least[0] = True
    return np.flatnonzero(least)


class Paragraphs:
    """The paragraphs of one text that are long enough to compare, with their bands."""

    def __init__(self, data: bytes, bands: int, rows: int):
        words = word_hashes(data)
        starts = paragraph_starts(words) if len(words) else np.zeros(0, dtype=np.int64)
        ends = np.append(starts[1:], len(words)) if len(starts) else starts
        self.numbers = np.flatnonzero(ends - starts >= WIDTH)
        self.starts, self.ends = starts[self.numbers], ends[self.numbers]
        if not len(self.numbers):
            self.ids, self.bands = np.zeros(0, dtype=np.uint64), np.zeros((0, bands), dtype=np.uint64)
            return
        self.ids = window_hashes(words, self.starts, self.ends)
        firsts = np.arange(len(words) - WIDTH + 1)
        self.shingles = window_hashes(words, firsts, firsts + WIDTH)
        bounds = np.column_stack([self.starts, self.ends - WIDTH + 1]).ravel()
        padded = np.append(self.shingles, np.uint64(0))
        columns = []
        for band in range(bands):
            value = np.full(len(self.numbers), band, dtype=np.uint64)
            for row in range(rows):
                salted = mix(padded ^ np.uint64(1 + band * rows + row))
                value = mix(value + np.minimum.reduceat(salted, bounds)[::2])
            columns.append(value)
        self.bands = np.column_stack(columns)

    def only(self, numbers: list[int]) -> Paragraphs:
        """Forget all paragraphs but those with these numbers."""
        chosen = np.isin(self.numbers, numbers)
        self.numbers, self.starts, self.ends = self.numbers[chosen], self.starts[chosen], self.ends[chosen]
        self.ids, self.bands = self.ids[chosen], self.bands[chosen]
        return self


def _documents(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    return docs.select(
        F.coalesce(F.col(id_column).cast("long"), F.lit(-(1 << 63))).alias("doc"),
        F.col(text_column).alias("text")).filter(F.col("text").isNotNull())


def _band_entries(texts: DataFrame, bands: int, rows: int) -> DataFrame:
    """``key``, ``doc`` and the paragraph's ``number`` for every band of every paragraph."""

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            found = [Paragraphs(text, bands, rows) for text in batch.column(1).cast(pa.binary()).to_pylist()]
            keys = np.concatenate([*(f.bands for f in found), np.zeros((0, bands), dtype=np.uint64)])
            numbers = np.concatenate([*(f.numbers for f in found), np.zeros(0, dtype=np.int64)]).astype(np.int32)
            docs = np.repeat(batch.column(0).to_numpy(), [len(f.numbers) for f in found])
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.ravel().view(np.int64)), pa.array(np.repeat(docs, bands)),
                 pa.array(np.repeat(numbers, bands))], ["key", "doc", "number"])

    return texts.mapInArrow(entries, "key long, doc long, number int")


def _paragraphs(texts: DataFrame, bands: int, rows: int) -> DataFrame:
    """The paragraphs named in ``numbers`` with their place in the text, words and shingles."""
    schema = ("doc long, text_id long, number int, start int, end int, word int, n_words int, id long, "
              "shingles array<long>")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            counts, columns, shingles = [], [], []
            for text, wanted in zip(batch.column(2).cast(pa.binary()).to_pylist(), batch.column(3).to_pylist()):
                found = Paragraphs(text, bands, rows).only(wanted)
                counts.append(len(found.numbers))
                if not len(found.numbers):
                    continue
                first, last = word_spans(text)
                # character offsets: bytes that do not continue a character
                place = np.concatenate(([0], np.cumsum((np.frombuffer(text, dtype=np.uint8) & 0xC0) != 0x80)))
                columns.append(np.stack([
                    found.numbers, place[first[found.starts]], place[last[found.ends - 1]],
                    found.starts, found.ends - found.starts, found.ids.view(np.int64)]))
                shingles += [np.unique(found.shingles[a:b - WIDTH + 1]).view(np.int64)
                             for a, b in zip(found.starts.tolist(), found.ends.tolist())]
            numbers = np.concatenate([*columns, np.zeros((6, 0), dtype=np.int64)], axis=1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(batch.column(0).to_numpy(), counts)),
                 pa.array(np.repeat(batch.column(1).to_numpy(), counts)),
                 *(pa.array(column.astype(np.int32)) for column in numbers[:5]), pa.array(numbers[5]),
                 pa.array(shingles, pa.list_(pa.int64()))],
                ["doc", "text_id", "number", "start", "end", "word", "n_words", "id", "shingles"])

    return texts.select("doc", F.xxhash64("doc", "text").alias("text_id"), "text", "numbers").mapInArrow(read, schema)


def _postings(contents: DataFrame, percent: int) -> DataFrame:
    """``key``, ``set_id``, ``size``, ``reach`` and ``shared`` such that any two paragraphs similar enough share a key.

    Shingles are ordered from rare to frequent, and only as many of the first
    ones are keys as two similar paragraphs cannot both do without.  A common
    phrase therefore brings no unrelated paragraphs together.  ``shared``
    counts the shingles that a paragraph has in common with others.
    """
    single = contents.select("id", F.size("shingles").alias("size"), F.explode("shingles").alias("key"))
    shared = single.groupBy("key").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)
    ordered = single.join(shared, "key").groupBy("id", "size").agg(
        F.sort_array(F.collect_list(F.struct("n", "key"))).alias("common"))
    # Shingles of no other paragraph come first and need no key.
    prefix = F.col("size") - F.ceil(F.col("size") * percent / 100) + 1
    entries = ordered.select("id", "size", prefix.alias("prefix"), F.size("common").alias("shared"),
                             (F.col("size") - F.size("common")).alias("own"), F.posexplode("common").alias("place", "entry"))
    return entries.filter(F.col("own") + F.col("place") < F.col("prefix")).select(
        F.col("entry.key").alias("key"), F.col("id").alias("set_id"), "size",
        (F.col("size") - F.col("own") - F.col("place")).alias("reach"), "shared")


def _surroundings(texts: DataFrame) -> DataFrame:
    """The words of the paragraphs named in ``edges`` and beyond them, in the order of reading outwards.

    An edge is a paragraph's number and whether reading goes on ``after`` it
    or backwards.  ``at`` holds the character offset of each word's outer end.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            ids, numbers, afters, hashes, places = [], [], [], [], []
            for text_id, text, edges in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist(),
                                            batch.column(2).to_pylist()):
                words = word_hashes(text).view(np.int64)
                bounds = np.append(paragraph_starts(words.view(np.uint64)), len(words))
                first, last = word_spans(text)
                place = np.concatenate(([0], np.cumsum((np.frombuffer(text, dtype=np.uint8) & 0xC0) != 0x80)))
                for edge in edges:
                    number, after = edge["number"], edge["after"]
                    if after:
                        span = slice(bounds[number], bounds[min(number + 1 + BEYOND, len(bounds) - 1)])
                        hashes.append(words[span])
                        places.append(place[last[span]])
                    else:
                        span = slice(bounds[max(0, number - BEYOND)], bounds[number + 1])
                        hashes.append(words[span][::-1])
                        places.append(place[first[span]][::-1])
                    ids.append(text_id)
                    numbers.append(number)
                    afters.append(after)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(numbers, pa.int32()), pa.array(afters, pa.bool_()),
                 pa.array(hashes, pa.list_(pa.int64())), pa.array([p.astype(np.int32) for p in places], pa.list_(pa.int32()))],
                ["text_id", "number", "after", "words", "at"])

    return texts.mapInArrow(read, "text_id long, number int, after boolean, words array<long>, at array<int>")


def _extended(passages: DataFrame, texts: DataFrame) -> DataFrame:
    """``passages`` with their exact ends: as far as copy and original have the same words.

    ``left`` and ``right`` describe the outermost paragraphs of a passage and
    the ``first`` occurrence of each.  Adds ``start``, ``end`` and the same
    for the original, and ``n_words``.  A paragraph that differs from its
    original from the inner end on keeps its own bounds.
    """
    sides = (("left", False), ("right", True))
    edges = None
    for side, after in sides:
        for text_id, number in (("text_id", f"{side}.number"), (f"{side}.first.text_id", f"{side}.first.number")):
            one = passages.select(F.col(text_id).alias("text_id"), F.col(number).alias("number"), F.lit(after).alias("after"))
            edges = one if edges is None else edges.unionByName(one)
    wanted = edges.groupBy("text_id").agg(F.collect_set(F.struct("number", "after")).alias("edges"))
    named = texts.select(F.xxhash64("doc", "text").alias("text_id"), "text")
    around = stored(_surroundings(named.join(wanted, "text_id")).dropDuplicates(["text_id", "number", "after"]))

    names = ["text_id", "number", "words", "at"]
    for side, after in sides:
        chosen = around.filter(F.col("after") == after)
        own = chosen.select(*(F.col(c).alias(f"own_{c}") for c in names))
        other = chosen.select(*(F.col(c).alias(f"other_{c}") for c in names))
        passages = passages.join(
            own, (F.col("text_id") == F.col("own_text_id")) & (F.col(f"{side}.number") == F.col("own_number"))
        ).join(other, (F.col(f"{side}.first.text_id") == F.col("other_text_id"))
               & (F.col(f"{side}.first.number") == F.col("other_number")))
        same = F.zip_with("own_words", "other_words", lambda a, b: F.coalesce(a == b, F.lit(False)))
        parted = F.array_position(same, False)
        edge = "end" if after else "start"
        length = F.when(parted > 0, parted - 1).otherwise(F.size(same)).cast("int")
        passages = passages.withColumn("equal", length).withColumns({
            edge: F.coalesce(F.get("own_at", F.col("equal") - 1), F.col(f"{side}.{edge}")),
            f"first_{edge}": F.coalesce(F.get("other_at", F.col("equal") - 1), F.col(f"{side}.first.{edge}")),
            f"{edge}_words": F.when(F.col("equal") > 0, F.col("equal")).otherwise(F.col(f"{side}.n_words")),
        }).drop("equal", *own.columns, *other.columns)
    last_word = F.col("right.word") + F.col("end_words")
    first_word = F.col("left.word") + F.col("left.n_words") - F.col("start_words")
    return passages.withColumn("n_words", last_word - first_word)


def repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                      percent: int = 80, recall: float = 0.95, min_words: int = 50) -> DataFrame:
    """Passages that occur in several documents, one row for each occurrence.

    Columns: ``doc_id``; ``text_id``, a hash of the id and the text;
    ``start`` and ``end``, character offsets; ``n_words``; ``first_doc_id``,
    the document whose occurrence stays; and ``removed``, false for that
    occurrence.  Its ``n_words`` is the length of its longest copy.

    Two paragraphs are alike when the Jaccard similarity of their 5-word
    shingles reaches ``percent``; the bands find such pairs with probability
    ``recall`` and exact copies always.  Neighbouring repeated paragraphs and
    the equal words next to them count as one passage, reported from
    ``min_words`` words on, so short shared lines stay.  A text repeated under
    the same id counts once.  Ids must be integers or NULL.  NULL and short
    texts have no rows.
    """
    bands, rows = tune_bands(percent / 100, recall)
    texts = _documents(docs, id_column, text_column)
    entries = _band_entries(texts, bands, rows)
    shared = stored(entries.groupBy("key").agg(F.min("doc").alias("least"), F.max("doc").alias("most")).filter(
        F.col("least") != F.col("most")).select("key"))
    # A text bounds how many paragraphs it names.
    wanted = entries.join(shared, "key").groupBy("doc").agg(F.collect_set("number").alias("numbers"))
    found = stored(_paragraphs(texts.join(wanted, "doc"), bands, rows))

    contents = stored(found.select("id", "shingles").dropDuplicates(["id"]))
    sets = contents.select(F.col("id").alias("set_id"), F.col("shingles").alias("tokens"))
    groups = similar_classes(
        stored(_postings(contents, percent)), lambda pairs: similar_pairs(stored(pairs), sets, percent), percent)

    occurrences = found.drop("shingles").distinct().join(groups, F.col("id") == F.col("node"), "left")
    occurrences = occurrences.withColumn("group_id", F.coalesce("component", "id")).drop("node", "component", "id")
    spread = occurrences.groupBy("group_id").agg(
        F.min("doc").alias("first_doc"), F.max("doc").alias("last_doc"),
        F.min(F.struct("doc", "text_id", "number", "start", "end")).alias("first"),
    ).filter(F.col("first_doc") != F.col("last_doc")).drop("first_doc", "last_doc")
    copies = occurrences.join(spread, "group_id").filter(
        F.struct("doc", "text_id", "number") != F.struct("first.doc", "first.text_id", "first.number"))
    # Consecutive copied paragraphs of a text form one passage; a text bounds the size of each window.
    in_text = Window.partitionBy("doc", "text_id").orderBy("number")
    passages = stored(copies.withColumn("passage", F.col("number") - F.row_number().over(in_text)).groupBy(
        "doc", "text_id", "passage").agg(
        F.min(F.struct("number", "start", "word", "n_words", "first")).alias("left"),
        F.max(F.struct("number", "end", "word", "n_words", "first")).alias("right")))
    removed = stored(_extended(passages, texts).filter(F.col("n_words") >= min_words))

    null_doc = F.lit(-(1 << 63))
    # Both ends of a passage usually lie in one original; else the original is shown from its left end on.
    together = (F.col("left.first.text_id") == F.col("right.first.text_id")) & (F.col("first_end") > F.col("first_start"))
    originals = removed.select(
        F.col("left.first.doc").alias("doc"), F.col("left.first.text_id").alias("text_id"), F.col("first_start").alias("start"),
        F.when(together, F.col("first_end")).otherwise(F.col("left.first.end")).alias("end"), "n_words",
    ).groupBy("doc", "text_id", "start").agg(F.max("end").alias("end"), F.max("n_words").alias("n_words"))
    shown = removed.select("doc", "text_id", "start", "end", "n_words", F.col("left.first.doc").alias("first_doc"),
                           F.lit(True).alias("removed")).unionByName(
        originals.withColumns({"first_doc": F.col("doc"), "removed": F.lit(False)}))
    return shown.select(
        F.nullif("doc", null_doc).alias("doc_id"), "text_id", "start", "end", "n_words",
        F.nullif("first_doc", null_doc).alias("first_doc_id"), "removed")


def remove_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                             **options: float) -> DataFrame:
    """``docs`` without the copies that :func:`repeated_passages` marks as removed.

    All columns and rows stay, whatever their names; only texts get shorter.
    What remains around a removed passage keeps its own white space.
    """
    found = repeated_passages(docs, id_column, text_column, **options).filter("removed")
    cuts = found.groupBy("text_id").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("cuts"))
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")
    key = F.xxhash64(F.coalesce(F.col(id_column).cast("long"), F.lit(-(1 << 63))), F.col(text_column))
    marked = docs.select(key.alias("row_id"), row).join(cuts, F.col("row_id") == F.col("text_id"), "left")
    text = F.col("row").getField(text_column)
    # Passages may overlap, so the text goes on from the furthest end so far.
    kept = F.aggregate(
        "cuts", F.struct(F.lit("").alias("text"), F.lit(0).alias("at")),
        lambda done, cut: F.struct(
            F.concat(done["text"], F.substr(text, done["at"] + 1, F.greatest(cut["start"] - done["at"], F.lit(0)))).alias("text"),
            F.greatest(done["at"], cut["end"]).alias("at")),
        lambda done: F.concat(done["text"], F.substr(text, done["at"] + 1)))
    shorter = F.when(F.col("cuts").isNull(), text).otherwise(kept)
    return marked.select(*(
        (shorter if c == text_column else F.col("row").getField(c)).alias(c) for c in docs.columns))
