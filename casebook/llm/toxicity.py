"""Toxic passages of a text, found as segments whose words speak for toxicity.

Every word has a score: how much more often labelled toxic documents use it than
clean ones, as log-odds with a Dirichlet prior.  All words without a clear
preference share one slightly negative score.  A single scan over a text finds
all its maximal segments.  High sums also arise by chance, the more so in long
texts; extreme-value statistics of clean documents say how often, and that turns
the segments of a text into one score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from casebook.llm.checkpoints import written
from casebook.llm.words import word_hashes, word_spans

#: Words with scores of their own that the model holds at most, the surest ones first (1 MB).
VOCABULARY = 1 << 16
#: Pseudo-documents of the prior, dealt to both classes like all words are.
PRIOR = 1.0
#: Standard errors by which a word's log-odds exceed zero to count, and the least log-odds.
SURE = 3.0
LEAST = 0.7
#: Widths of the steps in which the decision threshold is looked for.
STEP = 0.25

# ASCII characters that are neither letters nor digits separate words here.
_PLAIN = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def segments(places: np.ndarray, scores: np.ndarray, other: float) -> list[tuple[float, int, int]]:
    """All maximal scoring segments as (score, first place, last place), in one pass.

    ``scores`` are positive and belong to words at the ascending ``places``;
    every word between them scores ``other``, which is negative.
    """
    # Each entry: sum before it, sum after it, first place, last place, entry before it with a lower start.
    found: list[tuple[float, float, int, int, int]] = []
    total, last = 0.0, -1
    for place, score in zip(places.tolist(), scores.tolist()):
        before = total + other * (place - last - 1)
        total, last = before + score, place
        low, first = before, place
        while True:
            lower = len(found) - 1
            while lower >= 0 and found[lower][0] >= low:
                lower = found[lower][4]
            if lower < 0 or found[lower][1] >= total:
                found.append((low, total, first, place, lower))
                break
            low, first = found[lower][0], found[lower][2]
            del found[lower:]
    return [(high - low, first, place) for low, high, first, place, _ in found]


@dataclass
class ToxicityModel:
    """Hashes of the words that speak for toxicity, with their scores, and the calibration."""

    words: np.ndarray
    scores: np.ndarray
    other: float
    #: Logarithm of the chance segments per word of clean text, and of the odds where a text becomes toxic.
    chance: float = 0.0
    threshold: float = 0.0

    def passages(self, data: bytes) -> tuple[int, list[tuple[float, int, int]]]:
        """Number of words and the segments of a text."""
        hashes = (word_hashes(data.translate(_PLAIN)) >> np.uint64(32)).astype(np.uint32)
        if not len(hashes) or not len(self.words):
            return len(hashes), []
        index = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        places = np.flatnonzero(self.words[index] == hashes)
        return len(hashes), segments(places, self.scores[index[places]], self.other)

    def evidence(self, size: int, found: list[tuple[float, int, int]]) -> float:
        """How unlikely the segments are in a clean text of ``size`` words, as a logarithm; minus infinity without any."""
        if not found:
            return -np.inf
        return float(np.logaddexp.reduce([score for score, _, _ in found])) - np.log(size) - self.chance

    def measure(self, text: Column) -> Column:
        """Struct of ``score`` (0 to 1) and ``passages``, the significant ones with character bounds."""
        model = self

        @F.pandas_udf("score double, passages array<struct<start: int, end: int, score: double>>")
        def read(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            for texts in batches:
                rows = []
                for text in texts:
                    data = (text or "").encode("utf-8", "surrogatepass")
                    size, found = model.passages(data)
                    above = model.evidence(size, found) - model.threshold
                    clear = [f for f in found if model.evidence(size, [f]) >= model.threshold]
                    shown = []
                    if clear:
                        first, last = word_spans(data.translate(_PLAIN))
                        count = lambda end: len(data[:end].decode("utf-8", "surrogatepass"))
                        shown = [{"start": count(first[a]), "end": count(last[b]), "score": score} for score, a, b in clear]
                    rows.append((1 / (1 + np.exp(-np.clip(above, -700, 700))) if found else 0.0, shown))
                yield pd.DataFrame(rows, columns=["score", "passages"])

        return read(text)


def _used_words(texts: DataFrame) -> DataFrame:
    """``id`` and the distinct words of every text, by the upper halves of their hashes."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(word_hashes(text.translate(_PLAIN)) >> np.uint64(32))
                     for text in batch.column("text").cast(pa.binary()).to_pylist()]
            ends = pa.array(np.cumsum([0, *(len(f) for f in found)]).astype(np.int32))
            words = np.concatenate([*found, np.zeros(0, np.uint64)]).astype(np.uint32).view(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.ListArray.from_arrays(ends, pa.array(words))], ["id", "words"])

    return texts.mapInArrow(read, texts.select("id").schema.add("words", T.ArrayType(T.IntegerType())))


def train(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
          label_column: str = "toxic") -> ToxicityModel:
    """Learn from all ``docs`` that ``labels`` marks 0 or 1; other labels, NULL ids and NULL texts are left out.

    A word counts once for each document, so one that repeats it a thousand
    times has no more say than others.  Labels meet only the distinct words of
    a document and later its measures, so texts are never shuffled.  Words are
    told apart by 32 bits; with ``VOCABULARY`` words in the model, one in
    65,536 others may pass for one of them.  Without documents of both labels
    the model finds nothing.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).filter(
        F.col("id").isNotNull() & F.col("text").isNotNull())
    marks = labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("toxic")).filter(
        F.col("toxic").isin(0, 1)).hint("merge")  # labels grow with the corpus
    counts = written(_used_words(texts).join(marks, "id").select("toxic", F.explode("words").alias("word")).groupBy("word").agg(
        F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")))
    toxic, clean = counts.agg(F.sum("toxic"), F.sum("clean")).first()
    if not toxic or not clean:
        return ToxicityModel(np.zeros(0, np.uint32), np.zeros(0), 0.0)
    share = toxic / (toxic + clean)
    one, other = F.col("toxic") + PRIOR * share, F.col("clean") + PRIOR * (1 - share)
    odds = F.log(one / (toxic + PRIOR)) - F.log(other / (clean + PRIOR))
    sure = odds / F.sqrt(1 / one + 1 / other)
    chosen = counts.select("word", "toxic", "clean", odds.alias("odds"), sure.alias("sure")).filter(
        (F.col("sure") >= SURE) & (F.col("odds") >= LEAST)).orderBy(F.desc("sure"), "word").limit(VOCABULARY).toPandas()
    words = chosen["word"].to_numpy(dtype=np.int32).view(np.uint32)
    order = np.argsort(words)
    rest = np.log((toxic - chosen["toxic"].sum() + PRIOR) / (toxic + PRIOR)) - np.log(
        (clean - chosen["clean"].sum() + PRIOR) / (clean + PRIOR))
    model = ToxicityModel(words[order], chosen["odds"].to_numpy(dtype=np.float64)[order], min(float(rest), -1e-6))
    if not len(words):
        return model

    # How many segments clean text has by chance, and how the evidence of both classes is spread.
    @F.pandas_udf("n_words long, n_segments long, step long")
    def spread(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            size, found = model.passages(text.encode("utf-8", "surrogatepass"))
            above = model.evidence(size, found)
            rows.append((size, len(found), -1000 if not found else int(np.clip(np.floor(above / STEP), -999, 999))))
        return pd.DataFrame(rows, columns=["n_words", "n_segments", "step"])

    steps = texts.select("id", spread("text").alias("s")).join(marks, "id").groupBy("toxic", "s.step").agg(
        F.count(F.lit(1)).alias("docs"), F.sum("s.n_words").alias("n_words"), F.sum("s.n_segments").alias("n_segments")).toPandas()
    calm = steps[steps["toxic"] == 0]
    model.chance = float(np.log((calm["n_segments"].sum() + 1) / (calm["n_words"].sum() + 1)))
    table = np.zeros((2, 2000))
    np.add.at(table, (steps["toxic"].to_numpy(dtype=int), steps["step"].to_numpy(dtype=int) + 1000), steps["docs"].to_numpy(dtype=float))
    # Documents on the wrong side of a threshold below each step; the middle of the best range counts.
    wrong = np.cumsum(table[1]) - table[1] + table[0].sum() - (np.cumsum(table[0]) - table[0])
    best = np.flatnonzero(wrong[1:] == wrong[1:].min()) + 1
    run = best[:np.flatnonzero(np.append(np.diff(best), 2) > 1)[0] + 1]
    model.threshold = STEP * (float(run.mean()) - 1000) - model.chance
    return model
