"""Token ids, counts and files against the tokenizer libraries."""

from __future__ import annotations

import base64
import time
import uuid
import zlib

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from casebook.llm import byte_pairs, token_counts, token_files
from casebook.llm.elias_fano import EliasFano
from casebook.llm.pieces import PIECE_PATTERN, default_path
from casebook.session import run_dir
from tests.llm.samples import odd_documents

JSON, RANKS = "byte_bpe_50k.json", "byte_bpe_50k.tiktoken"


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(default_path(JSON))


@pytest.fixture(scope="module")
def encoding():
    with open(default_path(RANKS), "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    return tiktoken.Encoding("own", pat_str=PIECE_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_byte_pairs_equal_the_library_and_decode_to_the_text(spark, encoding):
    docs = odd_documents(spark)
    coded = byte_pairs.encode(docs, default_path(RANKS), decoded=True)
    assert coded.columns == [*docs.columns, "token_ids", "n_tokens", "decoded"]
    rows = coded.collect()
    assert len(rows) == docs.count()
    for row in rows:
        text = row.text or ""
        assert np.frombuffer(row.token_ids, "<u4").tolist() == encoding.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()
    again = byte_pairs.decode(coded.drop("decoded"), default_path(RANKS))
    assert {bytes(r.decoded) for r in again.collect()} == {bytes(r.decoded) for r in rows}
    assert byte_pairs.encode(docs.limit(0), default_path(RANKS)).count() == 0


def test_each_round_of_merges_sorts_once():
    codec = byte_pairs.BytePairs(default_path(RANKS))
    codec.database.execute("CREATE TABLE symbols (piece INTEGER, pos INTEGER, token INTEGER)")
    plan = codec.database.execute("EXPLAIN (FORMAT json) " + byte_pairs.CONTRACT).fetchall()[0][1]
    assert plan.count('"WINDOW"') == 2  # one to find the first pairs and one in every round


def test_unknown_ids_decode_to_nothing_and_move_no_other_text():
    codec = byte_pairs.BytePairs(default_path(RANKS))
    known, unknown = codec.encode(["some words"])[0], np.array([1 << 30], "<u4").tobytes()
    assert codec.decode([unknown, known, b"", known + unknown]) == [b"", b"some words", b"", b"some words"]


def test_counts_equal_the_library(spark, library):
    docs = odd_documents(spark)
    texts = sorted((r.text or "" for r in docs.collect()), key=len)
    expected = sorted((len(t.encode()), len(library.encode(t, add_special_tokens=False).ids)) for t in texts)
    counts = token_counts.count_tokens(docs, default_path(JSON))
    assert sorted((r.n_bytes, r.n_tokens) for r in counts.collect()) == expected
    assert token_counts.count_tokens(docs.limit(0), default_path(JSON)).count() == 0


@pytest.mark.parametrize("block_ids", [1, 500, 1 << 20])
def test_token_file_gives_back_every_document_in_order(spark, library, block_ids):
    docs = odd_documents(spark)
    path = run_dir(spark, "token-file-test")
    token_files.write_token_file(docs, path, default_path(JSON), end_id=0, block_ids=block_ids)
    found = sorted(token_files.document_index(spark, path).collect(), key=lambda r: r.start)
    start = 0
    order = sorted(docs.collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0, r.text or ""))
    for row, doc in zip(found, order, strict=True):
        ids = [*library.encode(doc.text or "", add_special_tokens=False).ids, 0]
        assert (row.doc_id, row.start, row.n_tokens) == (doc.doc_id, start, len(ids))
        assert row.ids_crc32 == zlib.crc32(np.array(ids, dtype="<u4").tobytes())
        start += len(ids)


def test_token_file_of_an_empty_table(spark):
    path = f"{run_dir(spark, 'token-file-test')}-{uuid.uuid4().hex}"
    token_files.write_token_file(odd_documents(spark).filter(F.lit(False)), path, default_path(JSON))
    assert token_files.document_index(spark, path).count() == 0


@pytest.mark.parametrize("count, bound", [(0, 1), (1, 1), (1, 1 << 40), (700, 701), (5000, 10**6), (300, 1 << 33)])
def test_elias_fano_selects_every_value(count, bound):
    values = np.sort(np.random.default_rng(1).integers(0, bound, count))
    coded = EliasFano.encode(values, bound)
    assert coded.values().tolist() == values.tolist()
    assert [coded.select(i) for i in range(count)] == values.tolist()
    with pytest.raises(IndexError):
        coded.select(count)


def test_an_idle_worker_gives_up_its_vocabulary(monkeypatch):
    monkeypatch.setattr(byte_pairs, "IDLE_SECONDS", 0.2)
    path = default_path(RANKS)
    with byte_pairs.task_codec(path) as first:
        pass
    with byte_pairs.task_codec(path) as second:
        time.sleep(0.5)
        assert second is first and byte_pairs.byte_pairs.cache_info().currsize == 1
    time.sleep(0.5)
    assert byte_pairs.byte_pairs.cache_info().currsize == 0
