"""Gradients by differences, base scores by hand, and a model that beats single-word counts."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter
from math import log10

import numpy as np
import pytest

from quarry.llm import recurrent_lm as lm


def test_gradients():
    rng = np.random.default_rng(1)
    flat = rng.normal(scale=0.1, size=lm._N_PARAMETERS)
    words = rng.integers(-1, lm._SIZE + 1, (5, 7)).astype(np.int32)
    starts = rng.random((5, 7)) < 0.2
    before, state = lm._before(words, starts, 0), np.zeros((7, lm.HIDDEN))
    slope = np.zeros_like(flat)
    lm.window_pass(lm._parts(flat), words, starts, before, state, lm._parts(slope))
    loss = lambda f: -lm.window_pass(lm._parts(f), words, starts, before, state)[0].sum() / (words >= 0).sum()
    for k in rng.choice(np.flatnonzero(np.abs(slope) > 1e-3), 20):
        step = np.zeros_like(flat)
        step[k] = 1e-3
        assert (loss(flat + step) - loss(flat - step)) / 2e-3 == pytest.approx(slope[k], rel=0.02, abs=1e-5)


def test_scores(spark, monkeypatch):
    monkeypatch.setattr(lm, "COMMON_WORDS", 40)         # so that most words take the way of the rare ones
    rng = random.Random(4)
    follows = {f"k{i}": [f"k{(i * 7 + j) % 60}" for j in range(3)] for i in range(60)}

    def text() -> str:
        words = [rng.choice(list(follows))]
        for _ in range(rng.randint(0, 400)):
            words.append(rng.choice(follows[words[-1]]))
        return " ".join(words)

    rows = [(i, text(), 1) for i in range(700)] + [(900, None, 0), (901, "", 0), (902, "É K1\x0bK2\x85 never-seen", 0), (None, "k1 k2", 0), (3, "k4", 0), (3, "k4", 0)]
    df = spark.createDataFrame(rows, "doc_id long, text string, score int")
    got = lm.score_documents(df).collect()
    split = lambda t: [w.translate(str.maketrans("ÉK", "Ék")) for w in re.findall(r"[^\x20\x09-\x0D]+", t or "")] + [""]
    held = lambda i: zlib.crc32(("" if i is None else str(i)).encode()) % 5 == 1
    counts = Counter(w for i, t, _ in rows if not held(i) for w in split(t))
    total, kinds = sum(counts.values()), len(counts)
    base = lambda t: sum(log10((counts[w] + 0.5) / (total + 0.5 * (kinds + 1))) for w in split(t))
    assert len(got) == len(rows)
    expected = Counter((i, held(i), len(split(t)), sum(counts[w] > 0 for w in split(t)), total, round(base(t), 6)) for i, t, _ in rows)
    assert Counter((r.doc_id, r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in got) == expected
    tested = [r for r in got if r.held_out and r.n_tokens > 50]
    assert len(tested) > 50 and sum(r.score for r in tested) > sum(r.base_score for r in tested)
    assert lm.score_documents(df.limit(0)).count() == 0


def test_vocabulary_grows_with_the_corpus(spark, monkeypatch):
    models, scorer = [], lm._scorer
    monkeypatch.setattr(lm, "_scorer", lambda shared: models.append(shared.value) or scorer(shared))
    words = [f"k{i}" for i in range(1000)]
    df = spark.createDataFrame([(i, " ".join(words[i:] + words[:i])) for i in range(150)], "doc_id long, text string")
    got = lm.score_documents(df).collect()
    vocabulary, _, flat = models[0]
    assert {w.encode() for w in words} <= set(vocabulary) and len(lm._parts(flat)["embed"]) > 1000
    assert len(got) == 150 and all(r.score > 1.1 * r.base_score for r in got)


def test_only_the_words_that_are_taken_leave_the_executors(spark):
    numbers = {b"": 5, b"a": 9, b"b": 7, b"c": 7, b"d": 3, b"e": 3, b"f": 3}
    counts = spark.createDataFrame([(w, n) for w, n in numbers.items()], "word binary, n long")
    kinds = np.array([[9, 1], [7, 2], [5, 1], [3, 3]])
    for n_words, at_most, want in ((1, 2, b"a"), (2, 2, b"ab"), (3, 3, b"abc"), (1, 6, b"abc"), (5, 5, b"abcd"), (9, 9, b"abcdef")):
        words, n = lm.most_frequent(counts, kinds, n_words, at_most)
        assert words == [b"", *(bytes([c]) for c in want)] and n.tolist() == [numbers[w] for w in words]


def test_cost_of_a_word_grows_with_the_logarithm_of_the_vocabulary():
    rng = np.random.default_rng(2)
    for size in (2, 3, 480, 100_000):
        p = lm._parts(lm.first_parameters(rng.integers(1, 9, size), 5, size))
        words = np.arange(size + 1) if size < 1000 else np.array([0, size // 2, size - 1, size])
        assert all(len(lm._faced(size, words[k:k + 1])) < 8 + 1.2 * np.log2(size) for k in range(len(words)))
        if size < 1000:
            states = np.tile(np.append(rng.normal(size=lm.HIDDEN), 1).astype(np.float32), (size + 1, 1))
            assert np.exp(lm._choose(p["choice"], states, words, None)[0]).sum() == pytest.approx(1, abs=1e-5)


def test_number_of_models_is_that_of_the_cores(spark):
    texts = spark.range(400).selectExpr("concat('k', id % 7, ' m', id % 5) AS text").repartition(40)
    shared = spark.sparkContext.broadcast(([lm._END, b"k1", b"m1"], lm.first_parameters(np.array([9, 5, 5]), 9)))
    first = lm.trained_models(texts, shared).filter("slice = 0").collect()
    assert len(first) == spark.sparkContext.defaultParallelism
    assert sum(r.weight for r in first) == 400 * 3
