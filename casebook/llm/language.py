"""Language of a text: first the language family, then the languages within it.

Both levels use linear support vector machines on hashed character n-grams.
One-versus-one machines between families pick the family; one-versus-one
machines between its languages, trained on that family alone, then tell close
relatives apart.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from casebook.llm.words import mix

UNDETERMINED = "und"
BUCKETS = 4096
#: A text fills few buckets, so the texts to learn from are kept as these entries.
ENTRY = np.dtype([("bucket", "<u2"), ("value", "<f4")])

# Language codes by family; a code that is not listed forms a family of its own.
FAMILIES = {
    "germanic": "en de nl sv da no nb nn is af fy lb yi",
    "romance": "fr es it pt ro ca gl oc la",
    "slavic": "ru uk be pl cs sk sl hr sr bs bg mk",
    "uralic": "fi et hu",
    "baltic": "lt lv",
    "turkic": "tr az kk uz ky tk",
    "indic": "hi bn ur mr gu pa ne si",
    "semitic": "ar he mt am",
    "austronesian": "id ms tl jv",
}
FAMILY = {code: family for family, codes in FAMILIES.items() for code in codes.split()}

_LETTER = regex.compile(r"\p{L}")


def features(text: str) -> np.ndarray:
    """Unit vector of the hashed single characters, pairs and triples of the lower-cased text."""
    symbols = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.uint64)
    one = mix(symbols)
    two = symbols[:-1] * np.uint64(0x9E3779B1) + symbols[1:]
    three = two[:-1] * np.uint64(0x9E3779B1) + symbols[2:]
    counts = np.zeros(BUCKETS)
    for hashes in (one, mix(two), mix(three)):
        counts += np.bincount((hashes >> np.uint64(52)).astype(np.int64), minlength=BUCKETS)
    vector = np.sqrt(counts)
    return (vector / np.sqrt(counts.sum())).astype(np.float32)


def packed(vector: np.ndarray) -> bytes:
    """The buckets of a vector that are not zero, with their values."""
    buckets = np.flatnonzero(vector)
    entries = np.empty(len(buckets), dtype=ENTRY)
    entries["bucket"], entries["value"] = buckets, vector[buckets]
    return entries.tobytes()


def train_machine(rows: np.ndarray, signs: np.ndarray, passes: int = 20, strength: float = 1e-4) -> np.ndarray:
    """Weights (the last one a constant) of a linear support vector machine with squared hinge loss.

    ``rows`` are :func:`packed` vectors, none of them empty.  Full-batch
    gradient steps with momentum, so the result depends only on the rows,
    which both classes weigh equally.
    """
    entries = np.frombuffer(b"".join(rows), dtype=ENTRY)
    buckets, values = entries["bucket"].astype(np.intp), entries["value"].copy()
    sizes = np.array([len(row) // ENTRY.itemsize for row in rows])
    starts = np.cumsum(sizes) - sizes
    weight = np.where(signs > 0, 0.5 / max(1, (signs > 0).sum()), 0.5 / max(1, (signs < 0).sum()))
    machine = np.zeros(BUCKETS + 1)
    ahead = machine
    for step in range(passes * 10):
        slack = np.maximum(0, 1 - signs * (np.add.reduceat(values * ahead[buckets], starts) + ahead[-1]))
        pull = weight * signs * slack
        pulled = np.bincount(buckets, weights=values * np.repeat(pull, sizes), minlength=BUCKETS)
        gradient = strength * ahead - np.append(pulled, pull.sum())
        following = ahead - gradient / 2
        ahead = following + step / (step + 3) * (following - machine)
        machine = following
    return machine.astype(np.float32)


def _machines(rows: np.ndarray, labels: np.ndarray) -> dict[tuple[str, str], np.ndarray]:
    """A machine for every pair of labels; positive values mean the first."""
    result = {}
    for first, second in combinations(sorted(set(labels)), 2):
        chosen = (labels == first) | (labels == second)
        result[first, second] = train_machine(rows[chosen], np.where(labels[chosen] == first, 1.0, -1.0))
    return result


def _decide(labels: list[str], machines: Mapping[tuple[str, str], np.ndarray], vector: np.ndarray) -> tuple[str, float]:
    """The label with most votes, ties by margin, and its weakest probability against the others."""
    if len(labels) == 1:
        return labels[0], 1.0
    votes = dict.fromkeys(labels, 0.0)
    weakest = dict.fromkeys(labels, 1.0)
    for (first, second), machine in machines.items():
        chance = 1 / (1 + np.exp(-4 * float(vector @ machine[:-1] + machine[-1])))
        for label, own in ((first, chance), (second, 1 - chance)):
            votes[label] += (own >= 0.5) + own / 1000
            weakest[label] = min(weakest[label], own)
    best = max(labels, key=lambda label: votes[label])
    return best, weakest[best]


@dataclass
class LanguageModel:
    """Languages by family and the machines between families and within each."""

    languages: dict[str, list[str]]
    between: dict[tuple[str, str], np.ndarray]
    within: dict[str, dict[tuple[str, str], np.ndarray]]

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language and a score from 0 to 1; ``und`` and 0 for a text without letters."""
        if text is None or not self.languages or not _LETTER.search(text):
            return UNDETERMINED, 0.0
        vector = features(text)
        family, sure = _decide(sorted(self.languages), self.between, vector)
        language, surer = _decide(self.languages[family], self.within[family], vector)
        return language, sure * surer

    def identify(self, text: Column) -> Column:
        """Struct of ``lang`` and ``score`` for each text."""
        model = self

        @F.pandas_udf("lang string, score double")
        def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            for texts in batches:
                yield pd.DataFrame([model.predict(t) for t in texts], columns=["lang", "score"])

        # Spark repeats deterministic functions where a filter and a column both use the result,
        # each time with a Python worker of its own.
        return predict.asNondeterministic()(text)


@F.pandas_udf(BinaryType())
def _feature_bytes(texts: pd.Series) -> pd.Series:
    return texts.map(lambda text: packed(features(text)))


def train(docs: DataFrame, per_language: int = 500, text_column: str = "text",
          language_column: str = "lang", families: Mapping[str, str] = FAMILY) -> LanguageModel:
    """Learn from the labelled texts of ``docs``.

    About ``per_language`` texts of each language are used, chosen by a hash
    of the text, so the vectors gathered for training stay small at any size
    of the corpus.  NULL labels, texts without letters and repeated texts are
    left out; without any labelled text the model answers ``und``.
    """
    labelled = docs.select(F.col(language_column).alias("lang"), F.col(text_column).alias("text")).filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    # Copies are drawn together and count once, so the share is one of distinct texts.
    distinct = labelled.select("lang", F.xxhash64("text").alias("name")).distinct()
    counts = {row["lang"]: row["count"] for row in distinct.groupBy("lang").count().collect()}
    share = F.lit(None).cast("double")
    for language, count in counts.items():
        share = F.when(F.col("lang") == language, F.lit(per_language / count)).otherwise(share)
    place = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / F.lit(1 << 30)
    chosen = labelled.filter(place < share).distinct()
    sample = chosen.select("lang", _feature_bytes("text").alias("vector")).toPandas().drop_duplicates()
    if sample.empty:
        return LanguageModel({}, {}, {})
    sample = sample.sort_values(["lang", "vector"])
    rows, labels = sample["vector"].to_numpy(), sample["lang"].to_numpy()
    groups = np.array([families.get(label, label) for label in labels])
    languages = {group: sorted(set(labels[groups == group])) for group in sorted(set(groups))}
    within = {group: _machines(rows[groups == group], labels[groups == group]) for group in languages}
    return LanguageModel(languages, _machines(rows, groups), within)
