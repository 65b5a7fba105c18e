"""Spans against Python's re on hand-made texts, and terms that reveal a value."""

from __future__ import annotations

import hashlib
import random
import re

from pyspark.sql import functions as F

from quarry.llm.personal_data import document_personal_data, find_personal_data, sanitised

# The plain patterns, without the guards that keep the search linear in Spark.
PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(digits: str) -> bool:
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def expected(text: str) -> list[tuple]:
    out = []
    for rank, (kind, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub(r"\D", "", m[0])
            ok = {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")),
                  "card": 14 <= len(digits) <= 19 and luhn(digits or "1"), "phone": 10 <= len(digits) <= 15}[kind]
            if ok:
                out.append((m.start(), rank, m.end(), kind))
    return sorted(out)


# Addresses and numbers are made up for the test.
HAND_MADE = ["", None, "x", "a@b.c", "a@b", "a@b.c_d@e.f..g@h.i", "é\U0001f600 me.x+1@mail.example.com, 10.0.0.255 1.2.3.256 1.2.3.4.5.6.7.8",
             "card 4111 1111 1111 1111 and 4111-1111-1111-1112 4111  1111 1111 1111", "+1 (555) 010-9999. +49 30 123456 +1 2",
             "call +1 (555) 010-9999 4111111111111111", "0007.8.9.10", "9" * 30000, "a" * 60000 + "@", "1 " * 20000, "+" * 5000 + "1",
             "a." * 20000 + "@b" + ".c" * 20000]


def test_spans_equal_plain_patterns(spark):
    rng = random.Random(11)
    texts = HAND_MADE + ["".join(rng.choices(["a@b.c", "@", ".", "1", "4111111111111111", " ", "-", "+1", "(", "10.2.3.4", "_", "555 0100"],
                                             k=rng.randint(1, 25))) for _ in range(1500)]
    df = spark.createDataFrame([(i if i else None, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, base string")
    got = {r.doc_id or 0: [(b.start, b.rank, b.end, b.kind) for b in r.base] for r in find_personal_data(df).collect()}
    for i, text in enumerate(texts):
        assert got[i] == expected(text or ""), (text or "")[:100]
    assert find_personal_data(df.limit(0)).count() == 0


def test_revealing_terms_are_generalised_or_removed(spark, tmp_path):
    filler = ["plain words about the weather number", "other words on trade and the harbour", "words about music and the sea"]
    rows = [(i, f"{filler[i % 3]} {i}") for i in range(60)]
    rows += [(100 + i, f"the Zorblax wrote from z@example.com about thing{i} words") for i in range(4)]
    rows.append(rows[-1])
    df = spark.createDataFrame(rows, "doc_id long, text string")
    found = find_personal_data(df)
    out = {r.doc_id: r.clean for r in found.select("doc_id", sanitised(found).alias("clean")).collect()}
    assert found.count() == len(rows)
    assert out[0] == rows[0][1]
    assert out[101] == "the    [EMAIL] about thing1 words"          # Zorblax, wrote and from occur only here
    df.write.parquet(f"{tmp_path}/documents.parquet")
    digest = document_personal_data(spark, str(tmp_path)).filter(F.col("doc_id") == 101).first()
    assert digest.base_sha256 == hashlib.sha256(b"email:23:36").hexdigest()
    assert digest.spans == "term:4:11,term:12:17,term:18:22,email:23:36"


def test_revealing_terms_go_wherever_they_occur(spark):
    filler = ["plain words about the weather number", "other words on trade and the harbour", "words about music and the sea"]
    rows = [(i, f"{filler[i % 3]} {i}") for i in range(60)]
    rows += [(100 + i, f"the Zorblax wrote from z@example.com about thing{i} words") for i in range(4)]
    rows += [(200, "Zorblax came back " + "to the harbour " * 20 + "and ZORBLAX left, Zorblaxes stayed"),      # no address here
             (201, "mail z@example.com now, " + "on the weather " * 20 + "said zorblax")]
    found = find_personal_data(spark.createDataFrame(rows, "doc_id long, text string"))
    out = {r.doc_id: r.clean for r in found.select("doc_id", sanitised(found).alias("clean")).collect()}
    assert out[200] == "[NAME] came back " + "to the harbour " * 20 + "and [NAME] left, Zorblaxes stayed"
    assert out[201] == "mail [EMAIL] now, " + "on the weather " * 20 + "said [WORD]"
