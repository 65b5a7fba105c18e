"""Matches against a comparison of every window with every item."""

from __future__ import annotations

import random
from collections import Counter

from quarry.llm.decontamination import benchmark_matches


def shingles(words: list[str]) -> Counter:
    return Counter(zip(*(words[k:] for k in range(5))))


def similarity(a: list[str], b: list[str]) -> float:
    x, y = shingles(a), shingles(b)
    return sum((x & y).values()) / max(1, sum((x | y).values()))


def test_matches_equal_all_windows(spark):
    rng = random.Random(12)
    vocabulary = [f"W{i}" for i in range(300)]
    new = lambda n: rng.choices(vocabulary, k=n)
    items = [(i, new(rng.randint(12, 90))) for i in range(30)] + [(40, ["of"] * 20), (41, ["too", "short"]), (42, [])]
    docs = []
    for i in range(300):
        words = new(rng.randint(0, 80))
        if i % 2:
            passage = list(rng.choice(items)[1])
            for _ in range(rng.randint(0, 2)):
                if passage:
                    passage[rng.randrange(len(passage))] = "changed"
            if i >= 200 and i % 4 == 1:                                   # halves swapped
                passage = passage[len(passage) // 2:] + passage[:len(passage) // 2]
            if i >= 200 and i % 8 == 3:
                passage.insert(len(passage) // 3, "inserted")
            words += passage[:rng.randint(len(passage) // 2, len(passage))] if i % 3 == 0 else passage
        docs.append((i, words + new(rng.randint(0, 80))))
    want = {(d, i) for d, words in docs for i, item in items if shingles(item).keys() & shingles(words).keys() and any(
        similarity(words[k:k + len(item)], item) >= 0.8 for k in range(max(1, len(words) - len(item) + 1)))}
    rows = [(i, " \n".join(w).lower(), 0) for i, w in docs]
    df = spark.createDataFrame(rows + [rows[1], (500, None, 0), (None, rows[1][1], 0)], "doc_id long, text string, words int")
    bench = spark.createDataFrame([(i, " ".join(w)) for i, w in items] + [(0, " ".join(items[0][1])), (60, None), (None, "never seen before in any text")], "item_id long, text string")
    got = benchmark_matches(df, bench).collect()
    assert len(want) > 30 and len({(r.doc_id, r.item_id) for r in got}) == len(got)
    assert {(r.doc_id, r.item_id) for r in got if r.doc_id is not None} == want
    assert {r.item_id for r in got if r.doc_id is None} == {i for d, i in want if d == 1}
    assert benchmark_matches(df, bench.limit(0)).count() == benchmark_matches(df.limit(0), bench).count() == 0


def test_swapped_halves(spark):
    words = [f"w{i}" for i in range(60)]
    df = spark.createDataFrame([(i, " ".join([f"a{i}"] * i + words[30:] + words[:30] + ["end"] * 40)) for i in range(20)], "doc_id long, text string")
    found = benchmark_matches(df, spark.createDataFrame([(1, " ".join(words))], "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.start_word) for r in found) == [(i, i) for i in range(20)]


def test_very_long_text(spark):
    item = [f"w{i}" for i in range(50)]
    text = "other words " * 500_000 + " ".join(item) + " tail" * 10
    df = spark.createDataFrame([(1, text), (2, "short")], "doc_id long, text string")
    found = benchmark_matches(df, spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")).collect()
    assert [(r.doc_id, r.start_word, r.similarity) for r in found] == [(1, 1_000_000, 1.0)]


def test_passages_cut_at_the_edge(spark):
    rng = random.Random(5)
    new = lambda n: [f"w{rng.randrange(10 ** 6)}" for _ in range(n)]
    items = [new(50) for _ in range(4000)]
    df = spark.createDataFrame([(i, " ".join(new(20) + item[5:])) for i, item in enumerate(items)], "doc_id long, text string")
    bench = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id long, text string")
    assert sorted((r.doc_id, r.item_id) for r in benchmark_matches(df, bench).collect()) == [(i, i) for i in range(4000)]
