"""From raw documents to training tokens, in five stages.

Every stage is a function of ``(spark, docs, data_dir)`` that works on all
documents its predecessor kept.  :func:`run` stores each result as Parquet in
the session's checkpoint folder and reads it again, so a lost executor never
repeats earlier stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.llm import byte_pairs, language, mixing, near_duplicates, repeated_passages
from casebook.llm.checkpoints import written
from casebook.llm.pieces import default_path
from casebook.session import run_dir
from casebook.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Fill in each document's language as predicted from its text; texts in no language go.

    Those are NULL texts and texts without a letter.  If no document has a
    language to learn from, all others stay as they are.
    """
    model = language.train(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    found = model.identify(F.col("text"))
    named = docs.withColumn("_found", found)
    return named.filter(F.col("_found.lang") != language.UNDETERMINED).withColumn(
        "lang", F.col("_found.lang")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the least id of each group of near duplicates.

    Rows repeated under one id count as copies as well, so one of them stays.
    """
    groups = near_duplicates.near_duplicates(docs)
    kept = groups.filter(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(
        F.col("doc_id").alias("_kept")).distinct()
    return docs.join(kept, F.col("doc_id").eqNullSafe(F.col("_kept")), "left_semi").dropDuplicates(["doc_id", "text"])


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that an earlier document already has; documents with nothing left go."""
    shorter = repeated_passages.remove_repeated_passages(docs)
    return shorter.withColumn("n_chars", F.char_length("text").cast("long")).filter(F.col("text").rlike(r"\S"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their target weights."""
    return mixing.mix(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, ready for training."""
    encoded = byte_pairs.encode(docs.select("doc_id", "lang", "source", "text"), default_path("byte_bpe_50k.tiktoken"))
    return written(encoded.select("doc_id", "lang", "source", "n_tokens", "token_ids"))


STAGES = [
    ("language", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("source mix", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    folder = run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
