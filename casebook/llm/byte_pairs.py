"""Byte-pair encoding and decoding as relational queries, run by DuckDB inside each Spark task.

A recursive query starts with one row per byte of each distinct piece of text.
In every round the rows join the merge table with their right neighbour, and
each piece contracts its leftmost pair of least rank, until no pair can be
merged.  Decoding joins ids with the vocabulary and concatenates in order.
"""

from __future__ import annotations

import base64
import threading
from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from casebook.llm.pieces import REMEMBERED, WORDS_FIRST

#: Bytes of new pieces in one recursive query, and tokens in one decoding query.
ENCODED_BYTES = 1 << 19
DECODED_TOKENS = 1 << 20
#: Rows converted at a time, so a task never holds the texts and ids of a whole Arrow batch.
CONVERTED_ROWS = 1000
#: Characters of text split into pieces at a time.
SPLIT_CHARS = 1 << 21

#: Seconds without a task after which a worker process gives up the vocabulary and its pieces.
IDLE_SECONDS = 5.0

#: Longer pieces, such as rows of dashes or text without spaces, contract many pairs in each round.
LONG_PIECE = 100

CONTRACT = """
WITH RECURSIVE state(piece, pos, token, merged, done) AS (
    -- merged: the token that this one and its right neighbour make, NULL if none
    SELECT piece, pos, token, merges.merged, false
    FROM (SELECT *, lead(token) OVER (PARTITION BY piece ORDER BY pos) AS following FROM symbols)
    LEFT JOIN merges ON first = token AND second = following
    UNION ALL
    SELECT piece, pos, token, merges.merged, done
    FROM (
        SELECT
            piece, pos, best IS NULL AS done,
            CASE WHEN pair = best THEN merged ELSE token END AS token,
            CASE WHEN pair = best THEN second_next WHEN next_pair = best THEN next_merged ELSE next END AS following
        FROM (
            -- best: the pair to contract now; everything is read in one pass over the sorted rows
            SELECT
                *,
                min(pair) OVER (positions ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS best,
                lag(pair) OVER positions AS last_pair,
                lead(pair) OVER positions AS next_pair,
                lead(merged) OVER positions AS next_merged,
                lead(token) OVER positions AS next,
                lead(token, 2) OVER positions AS second_next
            FROM (SELECT piece, pos, token, merged, merged::BIGINT * 1000 + pos AS pair FROM state WHERE NOT done)
            WINDOW positions AS (PARTITION BY piece ORDER BY pos)
        )
        WHERE best IS NULL OR last_pair IS DISTINCT FROM best
    )
    LEFT JOIN merges ON first = token AND second = following
)
SELECT piece, token FROM state WHERE done ORDER BY piece, pos
"""

# The same result for long pieces: every pair of least rank that overlaps no earlier one is
# contracted at once, and each position keeps only its latest token.
CONTRACT_LONG = """
WITH RECURSIVE state(piece, pos, token) USING KEY (piece, pos) AS (
    SELECT piece, pos, token FROM symbols
    UNION ALL
    -- a contracted pair leaves its token on the left and -1 on the right
    SELECT piece, pos, CASE WHEN taken THEN merged WHEN gone THEN -1 ELSE token END
    FROM (
        SELECT *, coalesce(lag(taken) OVER (PARTITION BY piece ORDER BY pos), false) AS gone
        FROM (
            -- of overlapping candidates, as in "aaa", every second one counts
            SELECT *, least_rank AND (place - min(place) OVER (PARTITION BY piece, least_rank, place - nth)) % 2 = 0 AS taken
            FROM (
                SELECT *, row_number() OVER (PARTITION BY piece, least_rank ORDER BY pos) AS nth
                FROM (
                    SELECT *,
                        coalesce(merged = min(merged) OVER (PARTITION BY piece), false) AS least_rank,
                        count(merged) OVER (PARTITION BY piece) AS candidates
                    FROM (
                        SELECT
                            piece, pos, token,
                            row_number() OVER (PARTITION BY piece ORDER BY pos) AS place,
                            lead(token) OVER (PARTITION BY piece ORDER BY pos) AS following
                        FROM state
                        WHERE token >= 0
                    )
                    LEFT JOIN merges ON first = token AND second = following
                )
                WHERE candidates > 0
            )
        )
    )
)
SELECT piece, token FROM state WHERE token >= 0 ORDER BY piece, pos
"""

DECODE = "SELECT letters FROM tokens LEFT JOIN vocabulary USING (token) ORDER BY pos"


class BytePairs:
    """The vocabulary of a rank file in a DuckDB database of this process.

    The file has a base64 token and its rank on each line.  The ids of the
    pieces met so far are remembered, up to a fixed number.
    """

    def __init__(self, path: str):
        with open(path, "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self.database = duckdb.connect(config={"threads": 1, "memory_limit": "300MB"})
        merges = pd.DataFrame(
            [(ranks[token[:i]], ranks[token[i:]], rank) for token, rank in ranks.items()
             for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks],
            columns=["first", "second", "merged"], dtype=np.int32)
        vocabulary = pd.DataFrame({
            "token": np.array(list(ranks.values()), dtype=np.int32),
            "letters": list(ranks)})
        for name, table in (("merges", merges), ("vocabulary", vocabulary)):
            self.database.register("loaded", table)
            self.database.execute(f"CREATE TABLE {name} AS SELECT * FROM loaded")
            self.database.unregister("loaded")
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int32)
        self.split = regex.compile(WORDS_FIRST).findall
        self.known: dict[str, bytes] = {}

    def _learn(self, pieces: list[str], query: str) -> None:
        """Encode new distinct pieces with one recursive query."""
        encoded = [piece.encode("utf-8", "surrogatepass") for piece in pieces]
        sizes = np.array([len(e) for e in encoded])
        data = np.frombuffer(b"".join(encoded), dtype=np.uint8)
        owner = np.repeat(np.arange(len(pieces), dtype=np.int32), sizes)
        begin = np.cumsum(sizes) - sizes
        symbols = pd.DataFrame({
            "piece": owner, "pos": (np.arange(len(data)) - begin[owner]).astype(np.int32), "token": self.bytes[data]})
        self.database.register("symbols", symbols)
        found = self.database.execute(query).fetchnumpy()
        self.database.unregister("symbols")
        ids = found["token"].astype("<u4").tobytes()
        ends = (4 * np.cumsum(np.bincount(found["piece"], minlength=len(pieces)))).tolist()
        self.known.update(zip(pieces, (ids[a:b] for a, b in zip([0, *ends], ends))))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        result: list[bytes] = []
        split: list[list[str]] = []
        size = 0
        for i, text in enumerate(texts):
            split.append(self.split(text))
            size += len(text)
            if size < SPLIT_CHARS and i + 1 < len(texts):
                continue
            if len(self.known) > REMEMBERED:
                self.known.clear()
            fresh = sorted(set().union(*split).difference(self.known))
            is_long = [len(piece.encode("utf-8", "surrogatepass")) > LONG_PIECE for piece in fresh]
            for query, wanted in ((CONTRACT, False), (CONTRACT_LONG, True)):
                group: list[str] = []
                used = 0
                for piece, long in zip(fresh, is_long):
                    if long is wanted:
                        group.append(piece)
                        used += len(piece)
                        if used >= ENCODED_BYTES:
                            self._learn(group, query)
                            group, used = [], 0
                if group:
                    self._learn(group, query)
            result += [b"".join(map(self.known.__getitem__, pieces)) for pieces in split]
            split.clear()
            size = 0
        return result

    def decode(self, encoded: list[bytes]) -> list[bytes]:
        """The bytes that the ids of each text stand for."""
        result = [b""] * len(encoded)
        first = size = 0
        for last, ids in enumerate(encoded, 1):
            size += len(ids) // 4
            if size < DECODED_TOKENS and last < len(encoded):
                continue
            part = encoded[first:last]
            ids = np.frombuffer(b"".join(part), dtype="<u4").astype(np.int32)
            self.database.register("tokens", pd.DataFrame({"pos": np.arange(len(ids), dtype=np.int32), "token": ids}))
            letters = self.database.sql(DECODE).to_arrow_table().column(0).combine_chunks()
            self.database.unregister("tokens")
            if len(ids):
                # The tokens lie one after the other, so each text is a slice of their bytes.
                _, offsets, data = letters.buffers()
                places = letters.offset + np.cumsum([0, *(len(p) // 4 for p in part)])
                ends = np.frombuffer(offsets, dtype=np.int32)[places].tolist()
                result[first:last] = [data[a:b].to_pybytes() for a, b in zip(ends, ends[1:])]
            first, size = last, 0
        return result


@lru_cache(maxsize=1)
def byte_pairs(path: str) -> BytePairs:
    """The vocabulary of ``path``, loaded once in each worker process."""
    return BytePairs(path)


_waiting: list[threading.Timer] = []


@contextmanager
def task_codec(path: str) -> Iterator[BytePairs]:
    """The vocabulary of ``path`` during one task.

    The worker process keeps it for its next task.  If none comes soon, the
    memory is free for the other steps of a job.
    """
    while _waiting:
        _waiting.pop().cancel()
    try:
        yield byte_pairs(path)
    finally:
        timer = threading.Timer(IDLE_SECONDS, byte_pairs.cache_clear)
        timer.daemon = True
        timer.start()
        _waiting.append(timer)


def _with_columns(frame: DataFrame, ranks_path: str, source: str, columns: dict[str, T.DataType], convert) -> DataFrame:
    """``frame`` with columns computed from ``source`` by ``convert(codec, values)``, in Arrow batches."""
    schema = T.StructType([
        *(field for field in frame.schema.fields if field.name not in columns),
        *(T.StructField(name, kind) for name, kind in columns.items())])
    kept = [name for name in frame.columns if name not in columns]
    place = frame.columns.index(source)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with task_codec(ranks_path) as codec:
            for batch in batches:
                for first in range(0, batch.num_rows, CONVERTED_ROWS):
                    part = batch.slice(first, CONVERTED_ROWS)
                    made = convert(codec, part.column(place).to_pylist())
                    yield pa.RecordBatch.from_arrays([*(part.column(name) for name in kept), *made], [*kept, *columns])

    return frame.mapInArrow(run, schema)


def encode(docs: DataFrame, ranks_path: str, text_column: str = "text", decoded: bool = False) -> DataFrame:
    """``docs`` with ``token_ids``, the ids of each text as little-endian unsigned 32-bit integers.

    The ids are those of the tiktoken library with the same ranks and split
    pattern and without special tokens.  ``n_tokens`` counts them.  With
    ``decoded``, the column of that name holds the bytes that the ids decode
    to.  NULL counts as an empty text, which has no ids.  Columns of these
    names in ``docs`` are replaced; all others stay.
    """
    columns = {"token_ids": T.BinaryType(), "n_tokens": T.LongType()} | ({"decoded": T.BinaryType()} if decoded else {})

    def convert(codec: BytePairs, texts: list[str | None]) -> list[pa.Array]:
        ids = codec.encode([text or "" for text in texts])
        made = [pa.array(ids, pa.binary()), pa.array([len(i) // 4 for i in ids], pa.int64())]
        return [*made, pa.array(codec.decode(ids), pa.binary())] if decoded else made

    return _with_columns(docs, ranks_path, text_column, columns, convert)


def decode(encoded: DataFrame, ranks_path: str, ids_column: str = "token_ids") -> DataFrame:
    """``encoded`` with ``decoded``, the bytes that the ids of each row stand for; NULL ids give none."""

    def convert(codec: BytePairs, ids: list[bytes | None]) -> list[pa.Array]:
        return [pa.array(codec.decode([i or b"" for i in ids]), pa.binary())]

    return _with_columns(encoded, ranks_path, ids_column, {"decoded": T.BinaryType()}, convert)
