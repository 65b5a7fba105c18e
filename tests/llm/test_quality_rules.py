"""Measures against plain Python, and lines shared across documents."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from quarry.llm import quality_rules
from quarry.llm.quality_rules import judge_quality


def measures(text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {j for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for j in range(i, i + 3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


@pytest.mark.parametrize("place_bits", [24, 4])        # with 4, most texts count as very long
def test_measures(spark, monkeypatch, place_bits):
    monkeypatch.setattr(quality_rules, "_PLACE_BITS", place_bits)
    rng = random.Random(2)
    texts = [None, "", " \t\n", "a b c a b c", "a a a a", "x" * 50000, "one two " * 9000, "é b \x85c\n\n##\n##"]
    texts += ["".join(rng.choices(["a ", "b ", "c\n", "the ", "#|", "\t", "中 "], k=rng.randint(0, 80))) for _ in range(500)]
    df = spark.createDataFrame([(i or None, t, None, 1) for i, t in enumerate(texts)], "doc_id long, text string, source string, n_words int")
    got = {r.doc_id or 0: r for r in judge_quality(df).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        r, want = got[i], measures(text or "")
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want, (text or "")[:80]
        assert r.base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0])
    assert judge_quality(df.limit(0)).count() == 0


def test_shared_lines_deplete_documents(spark):
    body = lambda i: " ".join(f"w{i}x{k}" for k in range(60))
    notice = "Notice 7: " + "all rights of this site are reserved " * 30
    rows = [(i, f"{notice}\n{i} end", "a") for i in range(8)]              # little but the notice
    rows += [(20 + i, f"{notice.upper()}\n{body(i)}\n{body(-i - 1)}\n{body(99 - i)}\n{body(300 + i)}", "a") for i in range(4)]
    rows += [(40, f"{notice}\n{body(40)}", "b")] * 2                       # another host, a repeated row
    rows += [(50 + i, body(7), "a") for i in range(9)]                     # copies of one text are one document
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    out = judge_quality(df, min_words=1, max_line_documents=5)
    got = {r.doc_id: (r.share_left, r.shared_chars) for r in out.collect()}
    assert out.count() == len(rows)
    assert all(got[i][0] < 0.1 for i in range(8)) and all(0.3 < got[20 + i][0] < 0.9 for i in range(4))
    assert got[40] == (1.0, None) and all(got[50 + i] == (1.0, None) for i in range(9))


def test_one_of_many_near_copies_is_kept(spark):
    lines = ["\n".join(" ".join(f"{text}{'abcdef'[k]}{chr(97 + j)}" for j in range(15)) for k in range(6)) for text in ("x", "y")]
    rows = [(100 * n + i, f"{text}\ncopy {'z' * (i + 1)}", "a") for n, text in enumerate(lines) for i in range(60)]
    out = judge_quality(spark.createDataFrame(rows + rows[:1], "doc_id long, text string, source string")).collect()
    assert len(out) == 121 and all(r.shared_chars for r in out)
    assert sorted(r.doc_id for r in out if r.kept) == [0, 0, 100]
