"""Removed lines against a plain count over all documents."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import functions as F

from quarry.llm.line_dedup import document_shared_lines, drop_shared_lines, kept_lines

LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def expected(docs: list[tuple], min_documents: int = 3) -> dict:
    holders = defaultdict(set)
    key = lambda line: line.strip(" \t\n\x0b\f\r").translate(LOWER)
    for i, text in docs:
        for line in (text or "").split("\n"):
            holders[key(line)].add(-1 if i is None else i)
    gone = lambda i, k: len(k) >= 20 and len(holders[k]) >= min_documents and max(holders[k]) != (-1 if i is None else i)
    return {(i, text): [line for line in (text or "").split("\n") if not gone(i, key(line))] for i, text in docs}


def lines_of(rows) -> dict:
    return {(r.doc_id, r.text): r.left for r in rows}


def test_lines_equal_a_plain_count(spark):
    rng = random.Random(4)
    shared = [f"{'shared line number'} {i} {'é' * (i % 4)}" for i in range(12)] + ["x" * 19, "y" * 20, "Ä" * 20, "ä" * 20]
    vary = lambda line: rng.choice(["", " ", "\t\r"]) + rng.choice([str, str.upper, str.title])(line) + rng.choice(["", "\x0b ", " "])
    docs = [(i, "\n".join(vary(rng.choice(shared)) if rng.random() < 0.6 else f"only in document {i} {rng.random()}"
                          for _ in range(rng.randint(0, 9)))) for i in range(300)]
    docs += [(1000, None), (1001, ""), (1002, "\n\n"), (1003, "\n".join([shared[0]] * 700 + ["end"] + [shared[1]] * 90)),
             (None, shared[2] + "\nno id"), (None, shared[3]), (7, "the same id " + shared[4] + "\n" + shared[5])]
    df = spark.createDataFrame([(i, t, "k", 1) for i, t in docs + docs[:5]], "doc_id long, text string, copy string, keep int")
    got = drop_shared_lines(df).withColumn("left", kept_lines(F.split("text", "\n", -1), F.col("keep"))).collect()
    assert len(got) == len(docs) + 5
    want = {(i, t or ""): left for (i, t), left in expected(docs).items()}
    assert lines_of(got) == want
    assert all(r.n_lines - r.n_dropped == len(r.left) for r in got)
    assert drop_shared_lines(df.limit(0)).count() == 0


def test_a_line_of_all_documents_stays_in_the_last(spark, tmp_path):
    notice = "All rights reserved by this site"
    df = spark.range(4000).select(F.col("id").alias("doc_id"), F.concat(F.lit(notice + "\nnumber "), "id").alias("text"))
    df.write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in document_shared_lines(spark, str(tmp_path)).collect()}
    digest = lambda text: sha256(text.encode()).hexdigest()
    assert all(got[i][1:] == (2, 1, digest(f"number {i}")) for i in range(3999))
    assert got[3999][1:] == (2, 0, digest(f"{notice}\nnumber 3999"))
