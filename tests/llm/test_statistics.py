"""Phrases, toxicity and whitening against direct computation on small tables."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from casebook.llm import collocations, queries, toxicity, whitening
from casebook.sources.tables import read_table
from tests.conftest import data_dir
from tests.llm.samples import odd_documents, words


def counted_phrases(rows, longest=4, least=30, percent=80, most=2000):
    total, times = Counter(), defaultdict(Counter)
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(lower)):
            own = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(own)
            for length in range(1, longest + 1):
                times[lang or "und"].update(tuple(own[i:i + length]) for i in range(len(own) - length + 1))
    result = []
    for lang, f in times.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        absorbed = {p[i:i + k] for p, b in frequent.items() for k in range(2, len(p)) for i in range(len(p) - k + 1)
                    if 100 * b >= percent * f[p[i:i + k]]}
        scored = []
        for p, a in frequent.items():
            if p not in absorbed:
                score, _, left, right = min(
                    (2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        result += [(lang, rank, text.decode(), -a, left, right, total[lang], -score)
                   for rank, (score, a, text, left, right) in enumerate(sorted(scored)[:most], 1)]
    return sorted(result)


def test_phrases_equal_a_direct_count(spark):
    chance = random.Random(2)
    pool = ["New", "york", "city", "of", "the", "Été", "a", "A", "x-1"]
    rows = []
    for i in range(300):
        own = [chance.choice(pool) for _ in range(chance.randrange(40))]
        text = "".join(w + chance.choice([" ", " ", " ", "\t", "  ", ", ", ".", "\n", "\r"]) for w in own) + "new york city hall"
        rows.append((text, chance.choice(["en", "fr", None])))
    rows += [(None, "en"), ("", None), ("...", "de"), ("one two", "de")]
    docs = spark.createDataFrame(rows, "text string, lang string").repartition(5)
    for least, most in ((30, 2000), (8, 20)):
        found = collocations.best_phrases(collocations.mine_phrases(docs, least=least), most)
        assert sorted(tuple(r) for r in found.collect()) == counted_phrases(rows, least=least, most=most)


def test_phrases_of_given_documents_and_odd_tables(spark):
    docs = read_table(spark, data_dir("sf0.01"), "documents")
    rows = [(r.text, r.lang) for r in docs.select("text", "lang").collect()]
    assert sorted(tuple(r) for r in queries.document_phrases(spark, data_dir("sf0.01")).collect()) == counted_phrases(rows)
    odd = odd_documents(spark).withColumns({"item": F.lit(1), "doc": F.lit("x")})
    assert collocations.mine_phrases(odd).count() == 0
    assert collocations.mine_phrases(odd.limit(0)).count() == 0


def test_segments_equal_a_quadratic_search():
    """Repeatedly taking the best segment and searching on either side of it gives the same segments."""
    chance = np.random.default_rng(1)

    def search(scores, first):
        best = max(((sum(scores[i:j]), i - j, i, j) for i in range(len(scores)) for j in range(i + 1, len(scores) + 1)), default=(0,))
        if best[0] <= 0:
            return []
        _, _, i, j = best
        return [*search(scores[:i], first), (best[0], first + i, first + j - 1), *search(scores[j:], first + j)]

    for _ in range(200):
        size = int(chance.integers(1, 25))
        places = np.flatnonzero(chance.random(size) < 0.4)
        # quarters add up exactly, odd multiples keep sums apart
        scores = chance.integers(1, 40, len(places)) / 4 + 2.0**-10 * 2.0**-places
        whole = np.full(size, -0.75)
        whole[places] = scores
        found = toxicity.segments(places, scores, -0.75)
        want = search(whole.tolist(), 0)
        assert [f[1:] for f in found] == [w[1:] for w in want]
        assert np.allclose([f[0] for f in found], [w[0] for w in want])


def test_toxicity_of_held_out_documents(spark):
    labels = read_table(spark, data_dir("sf0.1"), "labels").select("doc_id", "toxic")
    found = queries.document_toxicity(spark, data_dir("sf0.1")).filter("held_out").join(labels, "doc_id")
    right = {r.toxic: r.share for r in found.groupBy("toxic").agg(
        F.avg((F.col("predicted") == F.col("toxic")).cast("int")).alias("share")).collect()}
    assert right[0] > 0.99 and right[1] > 0.9


def test_toxic_passages_are_located(spark):
    # The insults are made-up words.
    chance = random.Random(1)
    insults = ["gnarf", "blorx", "zwick"]
    rows = []
    for i in range(300):
        own = words(i, 60).split()
        if i % 3 == 0:
            own[20:24] = chance.choices(insults, k=4)
        rows.append((i, " ".join(own), int(i % 3 == 0)))
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(labelled, labelled)
    text = f"é {words(999, 30)} gnarf, blorx! zwick {words(998, 30)}"
    docs = spark.createDataFrame([(1, text), (2, words(997, 60)), (3, ""), (4, None), (5, "Gnarf blorx")], "id long, text string")
    found = {r.id: r.m for r in docs.select("id", model.measure(F.col("text")).alias("m")).collect()}
    assert {i: m.score >= 0.5 for i, m in found.items()} == {1: True, 2: False, 3: False, 4: False, 5: True}
    assert [text[p.start:p.end] for p in found[1].passages] == ["gnarf, blorx! zwick"] and found[3].passages == []
    for odd in (odd_documents(spark).withColumn("toxic", F.lit(1)), odd_documents(spark).limit(0).withColumn("toxic", F.lit(0))):
        nothing = toxicity.train(odd, odd)
        assert {r.s for r in odd_documents(spark).select(nothing.measure(F.col("text")).score.alias("s")).collect()} == {0.0}


def test_whitening_equals_numpy(spark):
    chance = np.random.default_rng(3)
    vectors = (chance.normal(size=(3000, 12)) @ chance.normal(size=(12, 12)) / 9 + 0.3).astype(np.float32)
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [1.0] * 11, [None] * 12, [nan] * 12, [inf] + [0.0] * 11]
    rows = [(i % 2900, v.tolist()) for i, v in enumerate(vectors)] + [(None, o) for o in odd]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("x", F.lit(1))
    found = whitening.whiten(table.repartition(4), components=5, block=256).orderBy("vec_id", "component").toPandas()
    assert len(found) == 3000 * 5 and (found["n"] == 3000).all()

    x = np.floor(1024 * vectors.astype(np.float64)).astype(np.int64) + 100_000
    values, basis = np.linalg.eigh(np.cov(x.T.astype(np.float64), bias=True))
    values, basis = values[::-1], basis[:, ::-1]
    deviation = ((3000 * x - x.sum(axis=0)) ** 2).sum(axis=1)
    white = (x - x.mean(axis=0)) @ basis / np.sqrt(values)
    assert sorted(found.loc[found["component"] == 1, "deviation"]) == sorted(deviation.tolist())
    for component in range(1, 6):
        own = found[found["component"] == component]
        assert np.allclose(own["explained"], values[component - 1] / values.sum(), rtol=1e-9)
        assert np.allclose(np.sort(own["whitened"].abs()), np.sort(np.abs(white[:, component - 1])), atol=1e-7)
    assert found["identity_error"].iloc[0] < 1e-9
    assert whitening.whiten(table.limit(0)).count() == 0
    same = spark.createDataFrame([(1, [0.5, 0.25])] * 3, "vec_id long, embedding array<double>")
    assert whitening.whiten(same).count() == 0
