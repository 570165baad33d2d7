"""Each operator applied to the ``documents`` or ``conversations`` table of a folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.llm import (
    byte_pairs,
    chat,
    collocations,
    fingerprints,
    language,
    mixing,
    near_duplicates,
    quality,
    repeated_passages,
    token_counts,
    token_files,
    toxicity,
    whitening,
)
from casebook.llm.neighbours import with_next
from casebook.llm.pieces import default_path
from casebook.session import run_dir
from casebook.sources.tables import read_table


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far fingerprints react to an edit: each text against itself with a new last quarter.

    The last quarter of every text is replaced by as many characters from the
    start of the next document.  ``near_edited`` compares the text with the
    edited one, ``near_next`` with the next document.
    """
    texts = documents(spark, data_dir).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    printed = texts.withColumn("fingerprint", fingerprints.fingerprint(F.col("text")))
    paired = with_next(printed, "doc_id", ["text", "fingerprint"])
    n_chars = F.char_length("text")
    changed = F.floor(n_chars / 4).cast("int")
    edited = paired.select(
        "doc_id",
        n_chars.cast("long").alias("n_chars"),
        "fingerprint",
        "next_fingerprint",
        F.concat(F.substr("text", F.lit(1), n_chars - changed), F.substr("next_text", F.lit(1), changed)).alias("edited"),
    ).withColumn("edited_fingerprint", fingerprints.fingerprint(F.col("edited")))
    return edited.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        "fingerprint",
        "edited_fingerprint",
        fingerprints.likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        fingerprints.likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
    )


def document_token_counts(spark: SparkSession, data_dir: str, limit: int = 1024) -> DataFrame:
    """Tokens of every document and whether they exceed a context of ``limit`` tokens."""
    counts = token_counts.count_tokens(documents(spark, data_dir), default_path("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents to a new token file and read its document index."""
    path = run_dir(spark, "token-file")
    token_files.write_token_file(documents(spark, data_dir), path, default_path("byte_bpe_50k.json"))
    return token_files.document_index(spark, path)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of every document and the verdict of the quality rules."""
    verdicts = quality.apply_rules(documents(spark, data_dir))
    return verdicts.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "broken",
    )


def document_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of all sources takes, repeats counted."""
    mixed = mixing.assign(documents(spark, data_dir))
    return mixed.select(
        "doc_id",
        F.col("mix_size").alias("size"),
        F.col("mix_source_size").alias("source_size"),
        F.col("mix_target").alias("target"),
        (F.size("mix_shards") * F.col("mix_size")).alias("taken"),
        F.col("mix_shards").alias("shards"),
    )


def held_out() -> Column:
    """True for the third of documents that the language model never learns from."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 3 == 1


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learnt from the labels of two thirds of them."""
    docs = documents(spark, data_dir)
    model = language.train(docs.filter(~held_out()))
    predicted = docs.select("doc_id", held_out().alias("held_out"), model.identify(F.col("text")).alias("found"))
    return predicted.select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the least document among its near duplicates."""
    return near_duplicates.near_duplicates(documents(spark, data_dir))


def document_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every occurrence of a passage that several documents share, and which of them to remove."""
    return repeated_passages.repeated_passages(documents(spark, data_dir))


def conversation_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """All conversations, rendered once for every participant as the assistant."""
    return chat.rotate_perspectives(read_table(spark, data_dir, "conversations"))


def document_byte_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of every document and what they decode to, as digests."""
    texts = documents(spark, data_dir).select("doc_id", "text")
    coded = byte_pairs.encode(texts, default_path("byte_bpe_50k.tiktoken"), decoded=True)
    return coded.select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The firmest phrases of every language."""
    return collocations.best_phrases(collocations.mine_phrases(documents(spark, data_dir)))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels of four fifths of them."""
    docs = documents(spark, data_dir)
    kept_back = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 0
    model = toxicity.train(docs.filter(~kept_back), read_table(spark, data_dir, "labels"))
    scored = docs.select("doc_id", kept_back.alias("held_out"), model.measure(F.col("text")).alias("found"))
    return scored.select(
        "doc_id", "held_out", F.col("found.score").alias("score"),
        (F.col("found.score") >= 0.5).cast("int").alias("predicted"), F.col("found.passages").alias("passages"))


def embedding_whitening(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings on their first eight principal components, in standard deviations."""
    return whitening.whiten(read_table(spark, data_dir, "embeddings"))
