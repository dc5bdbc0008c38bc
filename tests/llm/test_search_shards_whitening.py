"""Sharding, whitening and lexical search against brute force, on small made-up tables."""

import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from cinerank.llm import lexical_search, sharding, whitening

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


def made_documents():
    draw = random.Random(11)
    words = ["".join(draw.choices("abcdeéÉÄ9", k=draw.randint(1, 4))) for _ in range(150)]
    texts = ["".join(draw.choice(words) + draw.choice([" ", "-", "\n", "_"]) for _ in range(draw.randint(0, 60)))
             for _ in range(700)]
    return texts + [texts[5]] * 40 + [None, "", "...", "Ab " * 400_000]


def expected_ranks(texts, items, best=10):
    counts = {i: Counter(TERM.findall(lower(t or ""))) for i, t in enumerate(texts)}
    counts = {i: c for i, c in counts.items() if c}
    documents, terms = len(counts), sum(sum(c.values()) for c in counts.values())
    holders = Counter(t for c in counts.values() for t in c)
    rows = []
    for item, text in items:
        scores = defaultdict(int)
        for term in set(TERM.findall(lower(text or ""))) & set(holders):
            weight = math.floor(1000 * math.log((2 * documents + 2) / (2 * holders[term] + 1)))
            for i, c in counts.items():
                if term in c:
                    norm = 10 + 90 * sum(c.values()) * documents // terms
                    scores[i] += weight * (1_000_000_000 * c[term] // (1000 * c[term] + 8 * norm))
        top = sorted((-s, i) for i, s in scores.items() if s > 0)[:best]
        rows += [(item, k + 1, i, -s) for k, (s, i) in enumerate(top)]
    return rows


def test_search_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "ITEMS_TOGETHER", 20)
    texts = made_documents()
    items = [(i, " ".join(texts[i].split()[:12])) for i in range(0, 60, 2)] + [(100, None), (101, "zzzz"), (102, texts[5])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("terms", F.lit("own"))
    asked = spark.createDataFrame(items, "item_id long, text string")
    got = lexical_search.rank_documents(docs.repartition(5), asked).collect()
    assert sorted(tuple(r) for r in got) == sorted(expected_ranks(texts, items))
    assert lexical_search.rank_documents(docs.limit(0), asked).count() == 0
    assert lexical_search.rank_documents(docs, asked.limit(0)).count() == 0


def test_every_entry_of_a_tree_is_found():
    draw = np.random.default_rng(3)
    cells = np.unique(draw.integers(0, 300 * 70, 4000))
    rows, columns, impacts = (cells // 70).astype(np.int32), (cells % 70).astype(np.int32), draw.integers(
        1, 50, len(cells)).astype(np.int32)
    tree = lexical_search.build_treap(rows, columns, impacts, lexical_search.height_of(300, 70))
    for row in range(0, 300, 17):
        own = sorted((-int(v), int(c)) for r, c, v in zip(rows, columns, impacts) if r == row)
        found = lexical_search.best_documents(tree, np.array([row]), np.array([2]), 100)
        assert found == [(-2 * s, c) for s, c in own]


def test_shards_are_balanced_and_keep_equal_texts(spark):
    texts = made_documents()[:-1]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("shard", F.lit(99))
    rows = sharding.shard_table(docs, 8).toPandas()
    assert sorted(rows.doc_id) == list(range(len(texts)))
    of_text, sizes = defaultdict(set), Counter()
    for r in rows.itertuples():
        text = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(text) + 16, zlib.crc32(text))
        of_text[text].add(r.shard)
        sizes[r.shard] += r.size
    assert all(len(shards) == 1 for shards in of_text.values())
    assert len(sizes) == 8 and max(sizes.values()) - min(sizes.values()) <= 8
    for _, slots in rows.groupby("shard").slot:
        assert sorted(slots) == list(range(len(slots)))
    assert sharding.shard_table(docs.limit(0), 8).count() == 0


def test_a_group_above_its_share_has_a_shard_of_its_own():
    sizes = np.array([5000] + [7, 11, 13, 17] * 100)
    shard = sharding.balance(sizes, 5)
    sums = np.bincount(shard, sizes, minlength=5)
    assert sorted(sums) == [1200, 1200, 1200, 1200, 5000]
    assert sharding.balance(np.array([3, 2]), 4).tolist() == [0, 1]


def test_written_shards_read_back(spark, tmp_path):
    texts = made_documents()[:200]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    back = spark.read.parquet(sharding.write_shards(docs, str(tmp_path / "shards"), 4)).collect()
    assert sorted((r.doc_id, r.text) for r in back) == list(enumerate(texts))
    assert {r.shard for r in back} == set(range(4))


@pytest.mark.parametrize("empty_directions", [False, True])
def test_whitening_equals_the_covariance(spark, empty_directions):
    draw = np.random.default_rng(9)
    mixed = draw.standard_normal((900, 12)) @ (draw.standard_normal((12, 12)) * 2.0 ** -np.arange(12))
    if empty_directions:
        mixed[:, 3:] = mixed[:, :1]
    rows = [(i, v.tolist()) for i, v in enumerate(mixed / 8)] + [
        (2000, None), (2001, [float("nan")] * 12), (2002, [None] * 12), (2003, []), (2004, [1.0] * 5)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("n", F.lit(0))
    got = whitening.whitened_embeddings(table.repartition(6)).toPandas()
    x = np.floor(1024 * mixed / 8).astype(np.int64) + 100_000
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    components = 4 if empty_directions else 8
    if empty_directions:
        components = int(np.sum(values > 1e-6))
    assert len(got) == 900 * components and got.identity_error.max() < 1e-9
    for k, own in got.sort_values("vec_id").groupby("component"):
        expected = (x - x.mean(axis=0)) @ axes[:, k - 1] / np.sqrt(values[k - 1])
        ours = own.whitened.to_numpy()
        assert np.allclose(ours * np.sign(ours @ expected), expected, atol=1e-6)
        assert np.allclose(own.explained, values[k - 1] / values.sum())
        assert own.deviation.tolist() == ((900 * x - x.sum(axis=0)) ** 2).sum(axis=1).tolist()
    assert whitening.whitened_embeddings(table.limit(0)).count() == 0
    same = table.where("vec_id < 2000").withColumn("embedding", F.array(F.lit(1.0), F.lit(2.0)))
    assert whitening.whitened_embeddings(same).count() == 0
