"""The encoder against the sentencepiece library itself."""

from __future__ import annotations

import random

import pandas as pd
import sentencepiece

from quarry.llm import piece_tokenizer
from quarry.llm.piece_tokenizer import encode_and_decode, piece_encoder, read_model

# Made up for the test: spaces, control characters, scripts, and text that looks like special pieces.
ODD = ["", " ", "     ", "a", "  two  spaces   and\t\ttabs \n\n\r\n end ", "<s> </s> <unk> <0x0A> \u2581 \u2581\u2581x",
       "caf\u00e9 cafe\u0301 \ufb01n \u2460 \uff21\uff22", "\u4e2d\u6587 \u65e5\u672c\u8a9e \U0001f600\U0001f468\u200d\U0001f469", "x" * 5000, " " * 3001 + "end",
       "12.5%###***&&& http://a.b/c?d=e", "\u0000\u0001 nul", "aaaa" * 50 + " " + "ab" * 77, "\u00a0\u2003wide\u3000spaces"]


def test_ids_equal_the_library():
    coder = piece_encoder(read_model())
    library = sentencepiece.SentencePieceProcessor(model_proto=read_model())
    rng = random.Random(5)
    letters = "abcdefghij theinrs   .,\n\u00e9\u00df\u4e2d0123"
    texts = ODD + ["".join(rng.choices(letters, k=rng.randint(1, 90))) for _ in range(3000)]
    for text in texts:
        assert coder.encode(text) == library.encode(text), text[:80]


def test_frame_with_nulls_repeats_and_clashing_names(spark):
    rows = [(1, "the cat", "x"), (1, "the cat", "x"), (None, None, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    got = encode_and_decode(df, read_model()).collect()
    assert sorted((r.doc_id or 0, r.decoded, len(r.ids)) for r in got) == [(0, "", 0), (1, "the cat", 2), (1, "the cat", 2)]
    assert encode_and_decode(df.limit(0), read_model()).count() == 0


def test_ids_of_a_large_batch_are_not_held_at_once():
    texts = [f"text {k} of many" for k in range(1501)]
    parts = list(piece_tokenizer._encode_batches(read_model())(iter([pd.Series(texts)])))
    assert max(map(len, parts)) <= 200
    assert [t for part in parts for t in part["decoded"]] == texts


def test_no_pair_of_pieces_is_judged_twice(monkeypatch):
    coder, judged = piece_tokenizer.PieceEncoder(read_model()), []
    judge = coder._may_follow
    monkeypatch.setattr(coder, "_may_follow", lambda *pair: judged.append(pair) or judge(*pair))
    for k in range(300):
        coder.encode(f"thenation{k}herein")
    assert len(judged) == len(set(judged)) > 0
