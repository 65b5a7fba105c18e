"""Signatures against exact similarity, and classes against a comparison of all pairs."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np

from quarry.llm import near_duplicates
from quarry.llm.components import connected_components
from quarry.llm.near_duplicates import dart_signature, near_duplicate_classes


def test_signature_estimates_weighted_jaccard():
    rng = np.random.default_rng(4)
    elements = rng.integers(0, 2 ** 63, 300).astype(np.uint64)
    a, b = rng.uniform(0.1, 4, 300), rng.uniform(0.1, 4, 300)
    exact = np.minimum(a, b).sum() / np.maximum(a, b).sum()
    agree = np.mean(dart_signature(elements, a, 4000) == dart_signature(elements, b, 4000))
    assert abs(agree - exact) < 0.03


def test_components(spark):
    chain = [(i, i + 1) for i in range(50)] + [(100, i) for i in range(101, 400)] + [(7, 7), (500, 501)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(chain, "x long, y long")).collect()}
    assert got == {**{i: 0 for i in range(1, 51)}, **{i: 100 for i in range(101, 400)}, 501: 500}


def jaccard(a: list[str], b: list[str]) -> float:
    x, y = (Counter(zip(*(t[i:] for i in range(5)))) if len(t) >= 5 else Counter([tuple(t)]) for t in (a, b))
    return sum((x & y).values()) / sum((x | y).values())


def test_classes_equal_all_pairs(spark):
    rng = random.Random(1)
    vocabulary = [f"w{i}" for i in range(500)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(1, 120))) for _ in range(60)]
    for source in texts[:12]:
        for _ in range(5):
            words = source.split()
            for _ in range(rng.randint(0, 3)):
                words[rng.randrange(len(words))] = "changed"
            texts.append("  ".join(words))
    hot = rng.choices(vocabulary, k=200)
    texts += [" ".join(hot[:i] + [f"new{i}"] + hot[i + 1:]) for i in range(80)]      # a large group of near copies
    texts += ["", None, " \n"] + [texts[3]] * 20 + ["word " * 3000]
    parent = list(range(len(texts)))

    def top(i: int) -> int:
        while parent[i] != i:
            i = parent[i]
        return i

    split = [(t or "").split() for t in texts]
    for i in range(len(texts)):
        for j in range(i):
            if jaccard(split[i], split[j]) >= 0.8:
                a, b = sorted((top(i), top(j)))
                parent[b] = a
    df = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)] + [(5, texts[5], 0), (None, "alone here", 0)],
                               "doc_id long, text string, words int")
    got = near_duplicate_classes(df).collect()
    assert len(got) == len(texts) + 2
    for r in got:
        assert r.class_id == (None if r.doc_id is None else top(r.doc_id))
    assert near_duplicate_classes(df.limit(0)).count() == 0


def test_copies_that_only_their_original_connects(spark, monkeypatch):
    rng = random.Random(9)
    original, texts = [f"w{k}" for k in rng.choices(range(5000), k=200)], []
    for i in range(300):
        copy = list(original)
        for k in (rng.randrange(5, 60), rng.randrange(70, 125), rng.randrange(135, 195)):
            copy[k] = f"new{i}"
        texts.append(copy)
    assert sum(jaccard(texts[0], t) >= 0.8 for t in texts) < 30 and all(jaccard(original, t) >= 0.8 for t in texts)
    df = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate([*texts, original])], "doc_id long, text string")
    for block in (near_duplicates.BLOCK_SHINGLES, 9000):        # in one block, and in several
        monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", block)
        assert {(r.class_id, r.n_similar) for r in near_duplicate_classes(df).collect()} == {(0, 301)}
