"""Token ids of a corpus in binary blocks with compressed document boundaries.

A token file is a Parquet folder, so Spark writes it to any store, retries
lost tasks and commits it as a whole.  Each row is a block of consecutive
documents: their ids concatenated into one array, and the ends of the
documents in that array as an Elias-Fano list.  Blocks follow ``(part, block)``
in ascending document order.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casebook.llm.elias_fano import EliasFano
from casebook.llm.pieces import byte_level_tokenizer

#: A block ends with the document that brings it to so many ids.
BLOCK_IDS = 1 << 20

_FIELDS = {
    "part": pa.int32(), "block": pa.int32(), "start_in_part": pa.int64(), "n_ids": pa.int64(),
    "id_bytes": pa.int32(), "ids": pa.binary(), "doc_ids": pa.list_(pa.int64()),
    "ends_width": pa.int32(), "ends_low": pa.binary(), "ends_high": pa.binary(), "ends_samples": pa.binary(),
}
_SCHEMA = (
    "part int, block int, start_in_part long, n_ids long, id_bytes int, ids binary, doc_ids array<long>, "
    "ends_width int, ends_low binary, ends_high binary, ends_samples binary"
)


def write_token_file(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 0,
                     id_column: str = "doc_id", text_column: str = "text",
                     block_ids: int = BLOCK_IDS) -> None:
    """Encode every text, append ``end_id`` and write all ids to ``path`` in document order.

    ``path`` must not exist.  Documents are sorted by range partitions of
    their id, rows with equal ids by their text; a NULL id comes first and a
    NULL text is empty.  A task holds one block at a time.
    """

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = byte_level_tokenizer(tokenizer_path)
        part = TaskContext.get().partitionId()
        kind = "<u2" if max(tokenizer.vocabulary, end_id + 1) <= 1 << 16 else "<u4"
        end = np.array([end_id], dtype="<u4").tobytes()
        state = {"block": 0, "start": 0}
        doc_ids: list[int | None] = []
        encoded: list[bytes] = []

        def close() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(encoded), dtype="<u4")
            ends = np.cumsum([len(e) // 4 for e in encoded])
            coded = EliasFano.encode(ends, len(ids) + 1)
            row = (part, state["block"], state["start"], len(ids), np.dtype(kind).itemsize,
                   ids.astype(kind).tobytes(), list(doc_ids), coded.width, coded.low, coded.high, coded.samples)
            state["block"] += 1
            state["start"] += len(ids)
            doc_ids.clear()
            encoded.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array([value], kind) for value, kind in zip(row, _FIELDS.values())], list(_FIELDS))

        size = 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                doc_ids.append(doc_id)
                encoded.append(tokenizer.encode(text) + end)
                size += len(encoded[-1]) // 4
                if size >= block_ids:
                    yield close()
                    size = 0
        if doc_ids:
            yield close()

    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.coalesce(text_column, F.lit("")).alias("text"))
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(blocks, _SCHEMA).write.option("compression", "zstd").parquet(path)


def read_token_file(spark: SparkSession, path: str) -> DataFrame:
    """The blocks of a token file, each with ``start``, the number of ids before it.

    Blocks know their start within their part; the starts of the parts are
    summed from one row per part, which is as many as the file has tasks.
    """
    blocks = spark.read.schema(_SCHEMA).parquet(path)
    sizes = blocks.groupBy("part").agg(F.sum("n_ids").alias("part_ids"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("part", F.coalesce(F.sum("part_ids").over(before), F.lit(0)).alias("part_start"))
    return blocks.join(F.broadcast(starts), "part").withColumn("start", F.col("part_start") + F.col("start_in_part"))


def document_index(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` of every document of a token file.

    ``start`` counts the ids of all documents before it; the checksum is that
    of the document's ids as little-endian unsigned 32-bit integers.
    """

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                ids = np.frombuffer(block["ids"], dtype=f"<u{block['id_bytes']}").astype("<u4")
                coded = EliasFano(len(block["doc_ids"]), block["ends_width"], block["ends_low"],
                                  block["ends_high"], block["ends_samples"])
                ends = coded.values()
                starts = np.concatenate(([0], ends[:-1]))
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(starts.tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(block["doc_ids"], pa.int64()), pa.array(starts + block["start"]),
                     pa.array(ends - starts), pa.array(sums, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"])

    columns = ["start", "id_bytes", "ids", "doc_ids", "ends_width", "ends_low", "ends_high", "ends_samples"]
    return read_token_file(spark, path).select(*columns).mapInArrow(
        documents, "doc_id long, start long, n_tokens long, ids_crc32 long")
