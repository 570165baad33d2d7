"""Token counts of documents without building their token ids."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from casebook.llm.pieces import byte_level_tokenizer


def count_tokens(docs: DataFrame, tokenizer_path: str, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every text, one row per input row.

    Each task joins the frequencies of a document's distinct pieces with the
    token counts of all pieces met so far, which are computed once per
    distinct piece, and sums the products.  No row leaves its task, so
    repeated texts, frequent words and large sources cost no shuffle.  NULL
    counts as an empty text with no tokens.
    """
    id_field = T.StructField("doc_id", docs.schema[id_column].dataType)
    schema = T.StructType([id_field, T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = byte_level_tokenizer(tokenizer_path)
        ids = tokenizer.ids
        for batch in batches:
            sizes, totals = [], []
            for text in batch.column(1).to_pylist():
                frequencies: Counter[str] = Counter()
                total = 0
                for part, special in tokenizer.parts(text):
                    if special:
                        total += 1
                    else:
                        frequencies.update(tokenizer.pieces(part))
                total += sum([len(ids[piece]) // 4 * times for piece, times in frequencies.items()])
                sizes.append(len(text.encode("utf-8", "surrogatepass")))
                totals.append(total)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(totals, pa.int64())],
                ["doc_id", "n_bytes", "n_tokens"],
            )

    texts = docs.select(F.col(id_column).alias("doc_id"), F.coalesce(text_column, F.lit("")).alias("text"))
    return texts.mapInArrow(count, schema)
