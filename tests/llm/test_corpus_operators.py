"""Operators over whole corpora against brute force, on small tables built here."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cinerank.llm import minhash_forest, source_mix, vector_dedup


def smallest_reachable(ids, links):
    label = {i: i for i in ids}
    while True:
        before = dict(label)
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
        if before == label:
            return label


def test_near_duplicates_equal_brute_force(spark):
    draw = random.Random(4)
    words = ["".join(draw.choices("abcdef", k=5)) for _ in range(3000)]
    texts = {}
    for group in range(12):
        text = draw.choices(words, k=120)
        for i in range(6):
            copy = list(text)
            for _ in range(i):
                copy[draw.randrange(120)] = "edited"
            texts[group * 10 + i] = " ".join(copy)
    texts |= {500: "one two", 501: "One TWO", 502: "", 503: None, 504: "word"}

    def shingles(text):
        w = (text or "").lower().split()
        return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    sets = {i: shingles(t) for i, t in texts.items()}
    links = [(a, b) for a, b in combinations(sets, 2) if sets[a] and
             100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").withColumn("n", F.lit("x"))
    got = {r.doc_id: r for r in minhash_forest.near_duplicates(docs).collect()}
    assert {i: r.component_id for i, r in got.items()} == smallest_reachable(texts, links)
    assert {i: r.n_shingles for i, r in got.items()} == {i: len(s) for i, s in sets.items()}
    assert minhash_forest.near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("crowded", [minhash_forest.CROWDED, 200])
def test_pairs_inside_a_crowd_that_is_almost_alike(spark, monkeypatch, crowded):
    # Made-up texts on one template: any two share 73 % of their shingles, partners 78 %.
    monkeypatch.setattr(minhash_forest, "CROWDED", crowded)  # the lower, the deeper regions are told apart
    template = " ".join(f"t{i}" for i in range(170))
    rows = []
    for i in range(3000):
        own = [f"w{i}x{k}" for k in range(30)]
        if i < 120:
            own[:6] = [f"p{i // 2}x{k}" for k in range(6)]
        rows.append((i, f"{template} {' '.join(own)}"))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(8)
    got = {r.doc_id: r.component_id for r in minhash_forest.near_duplicates(docs).collect()}
    assert got == {i: i - i % 2 if i < 120 else i for i in range(3000)}


def test_near_duplicate_vectors_equal_brute_force(spark):
    draw = np.random.default_rng(5)
    centres = draw.standard_normal((300, 16))
    vectors = np.concatenate([centres, centres[:60] + 0.08 * draw.standard_normal((60, 16)), centres[:20]])
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [0.0] * 16),
                                                               (902, [float("nan")] * 16), (903, [])]
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    close = np.argwhere(np.triu(unit @ unit.T >= 0.95, 1))
    got = {r.vec_id: r for r in vector_dedup.near_duplicate_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    expected = smallest_reachable([i for i, _ in rows], close.tolist())
    assert {i: r.component_id for i, r in got.items()} == expected
    counts = np.bincount(close.ravel(), minlength=len(vectors))
    assert [got[i].n_links for i in range(len(vectors))] == counts.tolist()


def test_documents_without_any_known_language_stay(spark):
    docs = spark.createDataFrame([(1, "some text", None), (2, "ein Text", None), (3, "12 !", None), (4, None, None)],
                                 "doc_id long, text string, lang string")
    kept = corpus_pipeline.identify_language(spark, docs, "").collect()
    assert sorted(tuple(r) for r in kept) == [(1, "some text", "und"), (2, "ein Text", "und")]


def test_mix_meets_targets(spark):
    draw = random.Random(6)
    sources = ["a"] * 300 + ["b"] * 60 + ["c"] * 20 + [None] * 20
    rows = [(i, "word " * draw.randint(0, 400), s) for i, s in enumerate(sources)] + [(900, None, "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = source_mix.document_mix(docs).join(docs.select("doc_id", "source"), "doc_id").toPandas()
    size = mixed.groupby("source", dropna=False)["size"].sum()
    per_source = mixed.groupby("source", dropna=False).agg({"target": "first", "taken": "sum"})
    assert (mixed.taken <= 3 * mixed["size"]).all()
    assert ((per_source.taken - per_source.target).abs() <= 2 * source_mix.BLOCK_WORDS).all()
    assert (per_source.target <= 3 * size + 1e-6).all()
    assert abs(per_source.target.sum() - size.sum()) < 1e-3
    taken = source_mix.take_mix(source_mix.mix_sources(source_mix.with_sizes(docs)), docs.columns)
    texts = {i: text for i, text, _ in rows}
    taken = taken.collect()
    assert all(r.text == texts[r.doc_id] for r in taken)  # whole, also where a quota ends
    some = mixed[mixed.taken > 0]
    copies = dict(zip(some.doc_id, -(-some.taken // some["size"])))
    assert Counter(r.doc_id for r in taken) == copies
