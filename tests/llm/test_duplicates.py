"""Near duplicates and repeated passages against brute force on texts made up for the tests."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from casebook.llm import near_duplicates, repeated_passages
from casebook.llm.batches import text_slices
from casebook.llm.components import connected_components
from casebook.llm.words import word_hashes
from tests.llm.samples import odd_documents, words

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(rows):
    sets = {}
    for doc, text in rows:
        found = WORD.findall((text or "").lower())
        sets[doc] = {tuple(found[i:i + 5]) for i in range(max(1, len(found) - 4))} if found else set()
    root = {doc: doc for doc in sets}

    def top(doc):
        while root[doc] != doc:
            doc = root[doc]
        return doc

    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 80 * len(sets[a] | sets[b]):
                first, second = sorted((top(a), top(b)))
                root[second] = first
    return {doc: (len(sets[doc]), top(doc)) for doc in sets}


def test_groups_equal_brute_force(spark):
    chance = random.Random(3)
    base = [words(i, n).split() for i, n in enumerate((4, 8, 30, 60, 104, 120, 300))]
    rows = []
    for doc in range(400):
        text = list(chance.choice(base))
        for _ in range(chance.randrange(4)):
            text[chance.randrange(len(text))] = str(chance.randrange(9))
        rows.append((doc, " ".join(text)))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicates(docs).collect()}
    assert found == brute_force(rows)


def test_edited_copies_of_one_text_meet_it_and_not_each_other(spark, monkeypatch):
    text = words(31, 150).split()
    rows = [(0, " ".join(text))]
    for doc in range(1, 121):  # each similar to the text, but most are not similar to each other
        copy = list(text)
        for place in (doc % 10, 40 + doc % 7, 90 + doc % 11):
            copy[place] = f"edit{doc}"
        rows.append((doc, " ".join(copy)))
    met = []
    may_link = near_duplicates._may_link

    def counted(pairs, sketches, percent):
        met.append(pairs.count())
        return may_link(pairs, sketches, percent)

    monkeypatch.setattr(near_duplicates, "_may_link", counted)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    assert {r.component_id for r in near_duplicates.near_duplicates(docs).collect()} == {0}
    assert sum(met) <= 2 * len(rows)


def test_odd_rows_keep_their_place(spark):
    docs = odd_documents(spark)
    found = near_duplicates.near_duplicates(docs).collect()
    assert len(found) == docs.count()
    groups = {r.doc_id: r.component_id for r in found}
    assert groups == {1: 1, 2: 1, 3: 3, 4: 4, 5: 5, 6: 6, 7: 7, 8: 8, None: None}
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def test_sketches_never_rule_out_a_similar_pair():
    chance = np.random.default_rng(4)
    dropped = 0
    for size in (1, 5, 17, 64, 130, 900):
        for _ in range(60):
            pool = np.unique(chance.integers(0, 1 << 63, 2 * size, dtype=np.uint64) * np.uint64(2))
            shared = int(chance.integers(0, size + 1))
            one, other = np.sort(pool[:size]), np.sort(np.concatenate([pool[:shared], pool[size:2 * size - shared]]))
            similar = 100 * len(np.intersect1d(one, other)) >= 80 * len(np.union1d(one, other))
            possible = near_duplicates.may_overlap(near_duplicates.sketch(one), near_duplicates.sketch(other), 80)
            assert possible or not similar
            dropped += not possible
    assert dropped > 100
    crowded = np.arange(300, dtype=np.uint64)
    assert near_duplicates.sketch(crowded) is None and near_duplicates.may_overlap(None, None, 80)


def test_a_near_copy_without_an_id_still_links_others(spark):
    text = words(20, 100).split()
    # the second row is similar to both others, which are not similar to each other
    rows = [(5, " ".join(text)), (None, " ".join(text[8:])), (7, " ".join(text[16:]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    groups = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(docs).collect()}
    assert groups == {5: 5, None: 5, 7: 5}


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(10, 40)] + [(100, i) for i in range(101, 150)] + [(7, 7), (3, 2), (2, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 10 for i in range(10, 41)}, **{i: 100 for i in range(100, 150)}, 2: 2, 3: 2}


def test_shared_passages_are_cut_exactly_once(spark):
    """Against brute force: words of the passage go from every copy but the first, all others stay."""
    passage = [words(500 + i, 51 + 13 * i) for i in range(4)]
    rows = [(i, f"{words(i, 40 + i)} {passage[i % 4]}\n{words(1000 + i, 30)}") for i in range(40)]
    rows += [(i, words(i, 150) + "\nAll rights reserved. " + words(9, 30)) for i in range(40, 70)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    want = {}
    for doc, text in rows:
        copied = passage[doc % 4] if 4 <= doc < 40 else None
        want[doc] = text.replace(copied, "").split() if copied else text.split()
    found = repeated_passages.repeated_passages(docs).collect()
    assert {r.doc_id for r in found if not r.removed} == set(range(4))
    assert {r.doc_id for r in found if r.removed} == set(range(4, 40))
    texts = dict(rows)
    assert all(texts[r.doc_id][r.start:r.end] == passage[r.doc_id % 4] for r in found)
    assert all(r.n_words == 51 + 13 * (r.doc_id % 4) and r.first_doc_id == r.doc_id % 4 for r in found)
    shorter = {r.doc_id: r.text.split() for r in repeated_passages.remove_repeated_passages(docs).collect()}
    assert shorter == want


def test_edited_copies_are_linked_among_unrelated_paragraphs_with_a_common_phrase(spark):
    # words with rising hashes are never cut, so every text is one paragraph
    pool = sorted(set(words(70, 1200).split()), key=lambda word: int(word_hashes(word.encode())[0]))
    phrase = pool[500:512]
    chance = random.Random(5)

    def around():
        return [*sorted(chance.sample(range(500), 6)), *sorted(chance.sample(range(512, 1000), 6))]

    rows = []
    for doc in range(0, 400, 2):
        one, other = around(), around()
        if doc < 80:
            other = one
        for copy, chosen in enumerate((one, other)):
            rows.append((doc + copy, " ".join([
                *(pool[i] for i in chosen[:6]), *phrase, *(pool[i] for i in chosen[6:]), pool[1000 + copy]])))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r.first_doc_id for r in repeated_passages.repeated_passages(docs, min_words=20).collect()}
    assert found == {doc: doc // 2 * 2 for doc in range(80)}


def test_removal_keeps_odd_rows_and_columns(spark):
    docs = odd_documents(spark).withColumns({"text_id": F.col("doc_id"), "cuts": F.lit("x"), "row.id": F.lit(1)})
    kept = repeated_passages.remove_repeated_passages(docs)
    assert kept.columns == docs.columns and kept.count() == docs.count()
    assert repeated_passages.remove_repeated_passages(docs.limit(0)).count() == 0


def test_batches_are_cut_by_the_size_of_their_texts():
    texts = ["ab", None, "", "abcdefgh", "é", "a", "b"]
    batch = pa.RecordBatch.from_pydict({"n": list(range(7)), "text": pa.array(texts, pa.string())})
    cut = list(text_slices(iter([batch, batch.slice(0, 0)]), "text", most=3))
    assert [part.column("n").to_pylist() for part in cut] == [[0, 1, 2], [3], [4, 5], [6]]
