"""Encoding texts into the ids of a SentencePiece BPE model, and decoding them.

A prefix of a text has exactly one token that can end its encoding.  So the encoder keeps, for
each prefix, that last token: an automaton lists the vocabulary pieces that end at a position,
and a piece fits if the last token before it may stand next to it, that is if merging the two
pieces' characters gives these two pieces again.  The ids are then read backwards.

No piece of a supported model has the white-space mark after another character, so no token
crosses the start of a word, and each word is encoded once and remembered.
"""

from __future__ import annotations

import functools
import heapq
import os
import re
from collections.abc import Callable, Iterator
from itertools import chain

import ahocorasick
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import whole_text
from quarry.sources.tables import read_table

MODEL_NAME = "piece_bpe_32k.model"
SPACE = "\u2581"                    # SentencePiece writes a space as this character
_UNITS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
_WORDS_KEPT = 400_000               # remembered words for each Python worker
_LONGEST_KEPT = 64
_TEXTS_CODED = 200


class PieceEncoder:
    """Encoder for one serialized SentencePiece BPE model."""

    def __init__(self, model: bytes):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        sp = self.processor
        self._scores: dict[str, float] = {}
        self._ids: dict[str, int] = {}
        self._automaton = ahocorasick.Automaton()
        for k in range(sp.get_piece_size()):
            if sp.is_control(k) or sp.is_unknown(k) or sp.is_byte(k) or sp.is_unused(k):
                continue
            piece = sp.id_to_piece(k)
            if SPACE in piece.lstrip(SPACE):
                raise ValueError(f"the model has pieces across word starts: {piece!r}")
            self._ids[piece], self._scores[piece] = k, sp.get_score(k)
            if len(piece) > 1:
                self._automaton.add_word(piece, piece)
        self._automaton.make_automaton()
        self._bytes = [sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self._pairs: dict[tuple[str, str], bool] = {}
        self._words: dict[str, tuple[int, ...]] = {}

    def encode(self, text: str) -> list[int]:
        """Ids of ``text``, without begin or end ids."""
        words, out = self._words, []
        for unit in _UNITS.findall(self.processor.normalize(text)):
            ids = words.get(unit)
            if ids is None:
                ids = self._encode_word(unit)
                if len(unit) <= _LONGEST_KEPT:
                    if len(words) >= _WORDS_KEPT:
                        words.clear()
                    words[unit] = ids
            out.append(ids)
        return list(chain.from_iterable(out))

    def decode(self, ids: list[int]) -> str:
        """Text of ``ids``, with bytes joined into characters."""
        return self.processor.decode(ids)

    def _encode_word(self, word: str) -> tuple[int, ...]:
        # Pieces of several spaces share one score, which leaves their order to the position.
        pieces = self._merge(word) if word.startswith(SPACE * 2) else self._last_tokens(word)
        out: list[int] = []
        for piece in pieces:
            if (known := self._ids.get(piece)) is not None:
                out.append(known)
            else:
                out += [self._bytes[b] for b in piece.encode()]
        return tuple(out)

    def _last_tokens(self, word: str) -> list[str]:
        last, pairs, found = list(word), self._pairs, -1    # the character alone, if no longer piece fits
        for end, piece in self._automaton.iter(word) if self._automaton else ():
            if end == found:
                continue
            before = end - len(piece)
            if before < 0:
                fits = self._stands(piece)
            elif (fits := pairs.get((last[before], piece))) is None:
                fits = self._may_follow(last[before], piece)
            if fits:
                last[end], found = piece, end
        out, at = [], len(word) - 1
        while at >= 0:
            out.append(last[at])
            at -= len(last[at])
        return out[::-1]

    @functools.cache
    def _stands(self, piece: str) -> bool:
        return self._merge(piece) == [piece]

    def _may_follow(self, left: str, right: str) -> bool:
        if len(self._pairs) >= _WORDS_KEPT:
            self._pairs.clear()
        fits = self._pairs[left, right] = self._merge(left + right) == [left, right]
        return fits

    def _merge(self, text: str) -> list[str]:
        """Join neighbours while their union is a piece: best score first, then leftmost."""
        symbols: list[str] = list(text)
        after = list(range(1, len(text) + 1))
        before = list(range(-1, len(text) - 1))
        scores, heap = self._scores, []

        def offer(left: int, right: int) -> None:
            if left >= 0 and right < len(symbols) and (joined := symbols[left] + symbols[right]) in scores:
                heapq.heappush(heap, (-scores[joined], left, right, joined))

        for k in range(len(text) - 1):
            offer(k, k + 1)
        while heap:
            _, left, right, joined = heapq.heappop(heap)
            if not symbols[left] or after[left] != right or symbols[left] + symbols[right] != joined:
                continue
            symbols[left], symbols[right] = joined, ""
            after[left] = after[right]
            if after[left] < len(symbols):
                before[after[left]] = left
            offer(before[left], left)
            offer(left, after[left])
        return [s for s in symbols if s]


@functools.lru_cache(maxsize=2)
def piece_encoder(model: bytes) -> PieceEncoder:
    """The encoder of a model, built once for each Python process."""
    return PieceEncoder(model)


def read_model(path: str | None = None) -> bytes:
    """Read a model file; by default ``piece_bpe_32k.model`` in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_NAME), "rb") as f:
        return f.read()


def _encode_batches(model: bytes) -> Callable:
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        coder = piece_encoder(model)
        for texts in batches:
            # A text's ids take many times its room, so only those of some texts are held at once.
            for at in range(0, len(texts), _TEXTS_CODED):
                ids = [coder.encode(t) for t in texts.iloc[at:at + _TEXTS_CODED]]
                yield pd.DataFrame({"ids": ids, "decoded": [coder.decode(i) for i in ids]})

    return encode


def encode_and_decode(docs: DataFrame, model: bytes, text_column: str = "text") -> DataFrame:
    """Add ``ids`` (array of int) and ``decoded`` (the text these ids give back) to ``docs``.

    A null text counts as empty and has no ids.  Existing columns of the two names are
    replaced; repeated rows each keep their row.  The model's bytes travel with the tasks, so
    executors need no copy of the file.
    """
    coded = F.pandas_udf(_encode_batches(model), "ids array<int>, decoded string")(whole_text(docs[text_column]))
    return docs.withColumn("ids", coded).withColumns({"decoded": F.col("ids.decoded"), "ids": F.col("ids.ids")})


def document_token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Token count and digests of the ids and the decoded text of every document."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return encode_and_decode(docs, read_model()).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
