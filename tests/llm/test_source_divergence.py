"""Distances and marked terms against plain sums over all terms."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from string import ascii_lowercase, ascii_uppercase

from quarry.llm.source_divergence import audit_sources

LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def expected(docs: list[tuple], min_documents: int, top: int) -> set:
    texts = defaultdict(list)
    for lang, source, text in docs:
        texts[lang or "", source or ""].append(re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER)))
    out = set()
    for lang in {key[0] for key in texts}:
        groups = {s: t for (la, s), t in texts.items() if la == lang}
        held = Counter(w for t in groups.values() for words in t for w in set(words))
        kept = [w for w, n in held.items() if n >= min_documents]
        counts = {s: Counter(w for words in t for w in words) for s, t in groups.items()}
        counts[None] = sum(counts.values(), Counter())
        total = {s: sum(c[w] for w in kept) for s, c in counts.items()}
        p = {s: {w: 1 + 10 ** 9 * (c[w] + 5) // (total[s] + 5 * len(kept)) for w in kept} for s, c in counts.items()}
        for s in groups:
            pairs = [(-sum(abs(p[s][w] - p[o][w]) for w in kept), o.encode(), o) for o in groups if o != s]
            terms = [(p[None][w] - p[s][w], w.encode(), w) for w in kept if counts[s][w] and p[s][w] > p[None][w]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out |= {(lang, s, part, item, -value, rank) for rank, (value, _, item) in enumerate(items, 1)}
    return out


def test_audit_equals_plain_sums(spark):
    rng = random.Random(3)
    words = [f"w{chr(97 + i)}" for i in range(26)] + ["Été", "été", "É", "中文", "\U0001F600", "￮", "x1y"]
    docs = []
    for _ in range(400):
        source = rng.choice(["a", "b", "B", "é", None, ""])
        text = "".join(rng.choice(words[ord(source[0]) % 7 if source else 0:]) + rng.choice([" ", "-", "\n", "7"]) for _ in range(rng.randint(0, 30)))
        docs.append((rng.choice(["en", "de", None]), source, text if rng.random() < 0.9 else None))
    docs += [("en", rng.choice("ab"), docs[0][2] or "wa wb")] * 60                   # copies
    docs += [("fr", s, "rare words only") for s in ("a", "b", "c")] + [("en", "void", "12 34"), ("it", "a", "alone")]
    df = spark.createDataFrame([(*d, i // 2 or None, 1) for i, d in enumerate(docs)],
                               "lang string, source string, text string, doc_id long, term int")
    got = [tuple(r) for r in audit_sources(df, min_documents=20, top_terms=5).collect()]
    want = expected(docs, 20, 5)
    assert len(got) == len(set(got)) == len(want)
    assert set(got) == want
    assert audit_sources(df.limit(0)).count() == 0
