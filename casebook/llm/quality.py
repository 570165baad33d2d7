"""Quality rules: a table of thresholds compiled into one Spark projection.

Everything here is built from Spark's own expressions, so the rules run in
the JVM next to the Parquet scan, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = "\t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in a is that for it was with as on be at by this from are or an not "
    "der die das und den von zu mit sich des auf für ist im dem nicht ein eine auch es "
    "le la les de des et un une du en est que qui dans pour pas sur au avec par "
    "el los las del y se una por con no su para al lo como más"
).split()


@dataclass(frozen=True)
class Rule:
    """A measure that must lie in ``[low, high]``; None leaves that side open."""

    name: str
    measure: str
    low: float | None = None
    high: float | None = None


# Lengths in characters, symbols per word, and shares of words or lines.
RULES = (
    Rule("mean_word_length", "mean_word_length", 2.0, 16.0),
    Rule("symbols_per_word", "symbols_per_word", None, 0.25),
    Rule("stop_words", "stop_word_ratio", 0.02, None),
    Rule("repeated_lines", "dup_line_ratio", None, 0.5),
    Rule("short_lines", "words_per_line", 2.0, None),
)


def _covered_words(starts: Column, width: int) -> Column:
    """How many words the windows beginning at the ascending ``starts`` cover together."""
    gaps = F.transform(
        F.slice(starts, F.lit(2), F.greatest(F.size(starts) - 1, F.lit(0))),
        lambda start, i: F.least(start - F.get(starts, i), F.lit(width)),
    )
    total = F.aggregate(gaps, F.lit(0), lambda acc, gap: acc + gap)
    return F.when(F.size(starts) == 0, 0).otherwise(total + width)


def measure(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
            stop_words: Sequence[str] = STOP_WORDS) -> DataFrame:
    """Counts and ratios of every text, one row per input row.

    Words are runs of characters other than ASCII white space.
    ``n_repeat_words`` counts the words inside 3-word windows that occur at
    least twice in the text, the first occurrence included;
    ``n_dup_lines`` counts lines with a word that equal an earlier line.  A
    NULL or empty text measures zero everywhere.  3-word windows are compared
    by a 64-bit hash within one text.  ``stop_word_ratio`` is NULL for texts
    with fewer letters a to z than other characters in words, such as Russian
    ones, since the list names no words of their languages.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    plain = F.trim(F.translate(text, SPACES, " " * len(SPACES)))
    lines = F.filter(F.split(text, "\n"), lambda line: F.trim(F.translate(line, SPACES, " " * len(SPACES))) != "")
    empty = F.array().cast("array<string>")
    base = docs.select(
        F.col(id_column).alias("doc_id"),
        F.when(plain == "", empty).otherwise(F.split(plain, " +")).alias("words"),
        lines.alias("lines"),
        F.char_length(F.translate(plain, " ", "")).cast("long").alias("word_chars"),
        (F.char_length(text) - F.char_length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        F.char_length(F.translate(F.lower(plain), " abcdefghijklmnopqrstuvwxyz", "")).alias("n_other"),
    )
    words = F.col("words")
    window_starts = F.when(F.size(words) >= 3, F.sequence(F.lit(0), F.size(words) - 3)).otherwise(
        F.array().cast("array<int>"))
    windows = base.withColumn("windows", F.array_sort(F.transform(
        window_starts,
        lambda i: F.struct(
            F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)).alias("hash"),
            i.alias("start"),
        ),
    )))
    found = F.col("windows")
    repeated = windows.withColumn("repeated", F.array_sort(F.transform(
        F.filter(found, lambda w, i: F.coalesce(F.get(found, i - 1)["hash"] == w["hash"], F.lit(False))
                 | F.coalesce(F.get(found, i + 1)["hash"] == w["hash"], F.lit(False))),
        lambda w: w["start"],
    )))
    n_words, n_lines = F.size("words").cast("long"), F.size("lines").cast("long")
    n_dup_lines = n_lines - F.size(F.array_distinct("lines"))
    stops = F.size(F.filter("words", lambda w: F.lower(w).isin(*stop_words)))
    some = lambda n: F.greatest(n, F.lit(1))
    return repeated.select(
        "doc_id",
        n_words.alias("n_words"),
        "word_chars",
        "n_symbols",
        n_dup_lines.cast("long").alias("n_dup_lines"),
        _covered_words(F.col("repeated"), 3).cast("long").alias("n_repeat_words"),
        (F.col("word_chars") / some(n_words)).alias("mean_word_length"),
        (F.col("n_symbols") / some(n_words)).alias("symbols_per_word"),
        F.when(2 * F.col("n_other") <= F.col("word_chars"), stops / some(n_words)).alias("stop_word_ratio"),
        (n_dup_lines / some(n_lines)).alias("dup_line_ratio"),
        (n_words / some(n_lines)).alias("words_per_line"),
    )


def broken_rules(rules: Sequence[Rule] = RULES) -> Column:
    """Names of the rules that a measured row breaks, as one array expression."""
    checks = []
    for rule in rules:
        value = F.col(rule.measure)
        broken = F.lit(False)
        if rule.low is not None:
            broken = broken | (value < rule.low)
        if rule.high is not None:
            broken = broken | (value > rule.high)
        checks.append(F.when(broken, F.lit(rule.name)))
    return F.array_compact(F.array(*checks)) if checks else F.array().cast("array<string>")


def apply_rules(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                rules: Sequence[Rule] = RULES, min_words: int = 50,
                max_repeat_percent: int = 50) -> DataFrame:
    """Measures of every document with the verdict of the rules.

    ``base_failed`` marks texts of fewer than ``min_words`` words or with
    more than ``max_repeat_percent`` percent of their words in repeated
    3-word windows; ``kept`` is true for the others that break no rule, and
    ``broken`` lists the rules broken.  An empty table gives no rows; NULL
    texts fail.
    """
    measured = measure(docs, id_column, text_column)
    failed = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    return measured.withColumn("base_failed", failed).withColumn("broken", broken_rules(rules)).withColumn(
        "kept", ~F.col("base_failed") & (F.size("broken") == 0))
