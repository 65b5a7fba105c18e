"""Removal against a plain comparison of all windows."""

from __future__ import annotations

import random
import re

import numpy as np

from quarry.llm import repeated_passages
from quarry.llm.repeated_passages import WINDOW, compiled, drop_repeated_passages, windows_near_phrases


def expected(docs: list[tuple[int, str]]) -> dict[int, list[str]]:
    first: dict[tuple, int] = {}
    split = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in docs}
    windows = {i: [tuple(w[k:k + WINDOW]) for k in range(len(w) - WINDOW + 1)] for i, w in split.items()}
    for i in sorted(windows):
        for w in windows[i]:
            first.setdefault(w, i)
    out = {}
    for i, words in split.items():
        gone = {j for k, w in enumerate(windows[i]) if first[w] < i for j in range(k, k + WINDOW)}
        out[i] = [w for j, w in enumerate(words) if j not in gone]
    return out


def test_removal_equals_all_windows(spark):
    rng = random.Random(9)
    vocabulary = [f"w{i}" for i in range(90)] + ["é", "\x85x"]
    new = lambda n: rng.choices(vocabulary, k=n)
    passages = [new(n) for n in (49, 50, 51, 80, 200)]
    docs = []
    for i in range(150):
        words = new(rng.randint(0, 60))
        for _ in range(rng.randint(0, 3)):
            p = rng.choice(passages)
            a = rng.randint(0, 20)
            words += p[a:rng.randint(a, len(p))] if rng.random() < 0.5 else p
            words += new(rng.randint(0, 5))
        docs.append((i, rng.choice([" ", "\n", "  \t"]).join(words)))
    docs += [(200 + i, docs[i % 3][1]) for i in range(12)] + [(300, None), (301, ""), (302, "of " * 4000), (303, "of " * 70)]
    want = expected(docs)
    df = spark.createDataFrame([(i, t, 1) for i, t in docs] + [(docs[4][0], docs[4][1], 2)], "doc_id long, text string, words int")
    got = drop_repeated_passages(df).collect()
    assert len(got) == len(docs) + 1
    for r in got:
        assert r.kept == want[r.doc_id], r.doc_id
    assert drop_repeated_passages(df.limit(0)).count() == 0


def test_texts_that_differ_in_one_word_keep_it_all(spark):
    """Among 600 words many share a letter of the automata; n4290 and n310118 also a 32-bit hash."""
    text = [f"t{i}" for i in range(71)]
    docs = [(i, " ".join(text[:35] + [word] + text[36:])) for i, word in enumerate(["n4290", "n310118", *(f"m{i}" for i in range(600))])]
    got = {r.doc_id: r.kept for r in drop_repeated_passages(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert got == {i: t.split() for i, t in docs}


def test_an_automaton_finds_every_occurrence_of_its_phrases():
    rng = np.random.default_rng(1)
    words = rng.integers(-2 ** 63, 2 ** 63 - 1, 400)
    words[300:308] = words[100:108]
    phrases = words[[*range(100, 108), *range(390, 398)]].astype(np.uint8)
    starts, first, second = windows_near_phrases(words, compiled(phrases.tobytes()))
    assert starts.tolist() == [*range(58, 101), *range(258, 301), *range(348, 351)]
    assert len(set(zip(first, second))) == len(starts)
    assert len(windows_near_phrases(words[150:250], compiled(phrases.tobytes()))[0]) == 0


def test_several_shards(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "SHARD", 3)
    passages = [" ".join(f"p{k}x{i}" for i in range(200)) for k in range(3)]
    df = spark.createDataFrame([(i, f"{passages[i % 3]} own {i}") for i in range(9)], "doc_id long, text string")
    assert {r.doc_id: len(r.kept) for r in drop_repeated_passages(df).collect()} == {i: 202 if i < 3 else 1 for i in range(9)}


def test_rows_without_id_come_last(spark):
    text = " ".join(f"t{i}" for i in range(60))
    df = spark.createDataFrame([(None, text), (None, text), (4, text + " more")], "doc_id long, text string")
    assert sorted((r.doc_id or 0, len(r.kept)) for r in drop_repeated_passages(df).collect()) == [(0, 0), (0, 0), (4, 61)]
