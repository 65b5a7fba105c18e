"""Removal of long passages that an earlier document already has.

Two equal windows of ``WINDOW`` words choose the same eight-word phrase in them, the one with
the smallest hash.  Only phrases so chosen are counted, and those that different texts share are
the recurring ones.  They are compiled into Aho-Corasick automata over words, a shard of
them at a time, and all documents stream through each automaton where they lie.  Every occurrence
marks the windows around it, which are then compared by hash: a window that also starts in a
document with a smaller id is removed.

Only phrases, and hashes of windows near recurring ones, are shuffled; texts move once, to meet
the places of what they lose.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import compress

import ahocorasick
import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.common import split_words, whole_text
from quarry.session import checkpoint_root, work_folder
from quarry.sources.tables import read_table

WINDOW = 50
PHRASE = 8
SHARD = 500_000             # phrases in one automaton; it takes some 250 MB in each Python worker
_NO_ID = 2 ** 63 - 1        # rows without an id come last


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _run_hashes(words: np.ndarray, length: int, seed: int) -> np.ndarray:
    """Hash of each run of ``length`` words: a polynomial, from differences of prefix sums."""
    base = np.uint64(0x9E3779B97F4A7C15 + 2 * seed)
    inverse = np.uint64(pow(int(base), -1, 2 ** 64))
    values = _mixed(words.astype(np.uint64) + np.uint64(seed + 1))
    powers = np.cumprod(np.full(len(words), base, dtype=np.uint64))
    back = np.cumprod(np.full(len(words), inverse, dtype=np.uint64))
    sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(values * powers)])
    return _mixed((sums[length:] - sums[:-length]) * back[:len(words) - length + 1])


def _letters(words: np.ndarray) -> np.ndarray:
    """One byte for each word, the letters of the automata: nodes of a trie then have few children.
    Different words may share a letter, which the comparison of windows makes good."""
    return words.astype(np.uint8)


def chosen_phrases(words: np.ndarray) -> np.ndarray:
    """The phrases that the windows of a text choose, each as its eight letters in one number."""
    if len(words) < WINDOW:
        return np.zeros(0, dtype=np.int64)
    hashes = _run_hashes(words, PHRASE, 0)
    windows = np.lib.stride_tricks.sliding_window_view(hashes, WINDOW - PHRASE + 1)
    places = np.unique(np.arange(len(windows)) + windows.argmin(axis=1))
    phrases = np.lib.stride_tricks.sliding_window_view(_letters(words), PHRASE)[places]
    return np.unique(np.ascontiguousarray(phrases).view(np.int64))


def _choose(texts: pd.Series) -> pd.Series:
    return texts.map(chosen_phrases)


@lru_cache(maxsize=1)
def compiled(phrases: bytes) -> ahocorasick.Automaton:
    """The automaton of one shard; a Python worker keeps it for its next tasks."""
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    text = phrases.decode("latin-1")
    for at in range(0, len(text), PHRASE):
        automaton.add_word(text[at:at + PHRASE])
    automaton.make_automaton()
    return automaton


def windows_near_phrases(words: np.ndarray, automaton: ahocorasick.Automaton) -> tuple[np.ndarray, ...]:
    """Starts and two hashes of the windows that hold an occurrence of a phrase."""
    ends = np.array([end for end, _ in automaton.iter(_letters(words).tobytes().decode("latin-1"))] if len(words) >= WINDOW else [], dtype=np.int64)
    if not len(ends):
        return (np.zeros(0, dtype=np.int32), np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64))
    starts, edges = ends - PHRASE + 1, np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(edges, np.maximum(starts - (WINDOW - PHRASE), 0), 1)      # windows start up to 42 words before the phrase
    np.add.at(edges, starts + 1, -1)
    near = np.flatnonzero(np.cumsum(edges)[:len(words) - WINDOW + 1] > 0)
    return (near.astype(np.int32), *(_run_hashes(words, WINDOW, seed)[near].view(np.int64) for seed in (1, 2)))


def _seen_before(ids: np.ndarray, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Whether a row with a smaller id has the same two hashes."""
    order = np.lexsort((ids, second, first))
    new = np.ones(len(order), dtype=bool)
    new[1:] = (np.diff(first[order]) != 0) | (np.diff(second[order]) != 0)
    least = ids[order][np.flatnonzero(new)[np.cumsum(new) - 1]]
    out = np.empty(len(order), dtype=bool)
    out[order] = ids[order] > least
    return out


def _search(phrases: Broadcast) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton = compiled(phrases.value)
        for batch in batches:
            found = [windows_near_phrases(words, automaton) for words in batch["words"]]
            sizes = [len(starts) for starts, _, _ in found]
            if sum(sizes):
                start, first, second = (np.concatenate([f[i] for f in found]) for i in range(3))
                ids = np.repeat(batch["id"].to_numpy(), sizes)
                yield pd.DataFrame({"id": ids, "copy": np.repeat(batch["copy"].to_numpy(), sizes), "start": start, "first": first,
                                    "second": second, "again": _seen_before(ids, first, second)})
    return search


def _without_windows(lists: pd.Series, starts: pd.Series) -> pd.Series:
    out = []
    for words, places in zip(lists, starts):
        if words is None:
            out.append(None)
            continue
        edges = np.zeros(len(words) + 1, dtype=np.int64)
        places = np.asarray(places)
        np.add.at(edges, places, 1)
        np.add.at(edges, places + WINDOW, -1)
        out.append(list(compress(words, np.cumsum(edges)[:-1] == 0)))
    return pd.Series(out)


def repeated_windows(texts: DataFrame) -> DataFrame:
    """Windows to remove, for texts with any: ``id``, ``copy``, ``whole`` (all of it goes) and
    ``starts``.  ``texts`` has ``id``, ``text`` and two hashes of it, ``copy`` and ``copy_too``."""
    spark = texts.sparkSession
    checkpoint_root(spark)
    hashed = texts.select("id", "copy", F.transform(split_words(F.col("text")), lambda w: F.xxhash64(w)).alias("words"))
    phrases = hashed.select("copy", F.explode(F.pandas_udf(_choose, "array<long>")("words")).alias("phrase"))
    recurring = (phrases.groupBy("phrase").agg(F.min("copy").alias("a"), F.max("copy").alias("b")).filter("a <> b")
                 .select("phrase").checkpoint())
    shards = max(1, -(-recurring.count() // SHARD))
    schema, folder = "id long, copy long, start int, first long, second long, again boolean", work_folder(spark, "passages")
    for shard in range(shards):
        # One shard at a time passes through the driver: its size is bounded, whatever the corpus.
        phrases = recurring.filter(F.pmod(F.xxhash64("phrase"), F.lit(shards)) == shard).toArrow()["phrase"].to_numpy()
        of_shard = spark.sparkContext.broadcast(phrases.astype(np.int64).tobytes())
        # Columns of one document's windows take little room in a file, much less than in a checkpoint.
        hashed.mapInPandas(_search(of_shard), schema).write.parquet(f"{folder}/{shard}")
    found = spark.read.schema(schema).parquet(*(f"{folder}/{shard}" for shard in range(shards)))
    # Windows repeated within one batch of a task are settled there.  What is left has at most one
    # document a batch for each window, however common it is, and is shuffled once.
    same = Window.partitionBy("first", "second")
    later = found.filter("NOT again").withColumn("least", F.min("id").over(same)).filter("id > least")
    again = (found.filter("again").select("id", "copy", "start").unionByName(later.select("id", "copy", "start"))
             .groupBy("id", "copy").agg(F.collect_set("start").alias("starts")))
    # Phrases that only copies of one text share are not recurring: the copies go as a whole.
    keys = ["copy", "copy_too"]
    copies = (texts.select("id", *keys).join(texts.groupBy(*keys).agg(F.min("id").alias("least"), F.max("id").alias("most")).filter("least < most"), keys)
              .filter("id > least").select("id", "copy").distinct())
    return (again.withColumn("whole", F.lit(False)).unionByName(copies.withColumn("whole", F.lit(True)), allowMissingColumns=True)
            .groupBy("id", "copy").agg(F.max("whole").alias("whole"), F.first("starts", ignorenulls=True).alias("starts")))


def drop_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row for each row of ``docs``: ``doc_id``, ``n_words`` and ``kept`` (array of words).

    A word goes if a window of 50 words over it also starts in a document with a smaller id.
    Rows with a null id count as the last ones; rows that share an id never affect each other.
    Null texts and texts of fewer than 50 words lose nothing.
    """
    texts = (docs.select(docs[id_column].alias("doc_id"), F.coalesce(docs[id_column], F.lit(_NO_ID)).alias("id"),
                         whole_text(docs[text_column]).alias("text")).withColumns({"copy": F.xxhash64("text"), "copy_too": F.xxhash64(F.lit(1), "text")}))
    cut = F.pandas_udf(_without_windows, "array<string>")
    found = texts.join(repeated_windows(texts.drop("doc_id")), ["id", "copy"], "left").withColumn("words", split_words(F.col("text")))
    whole = F.coalesce("whole", F.lit(False)) & (F.size("words") >= WINDOW)
    cuts = F.col("starts").isNotNull() & ~whole
    # Only the words of texts that lose some of them go through Python.
    kept = F.when(whole, F.array().cast("array<string>")).when(cuts, cut(F.when(cuts, F.col("words")), F.when(cuts, F.col("starts")))).otherwise(F.col("words"))
    return found.select("doc_id", F.size("words").alias("n_words"), kept.alias("kept"))


def document_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without the passages of earlier ones."""
    out = drop_repeated_passages(read_table(spark, root, "documents").select("doc_id", "text"))
    return out.select("doc_id", F.col("n_words").cast("long").alias("n_words"),
                      (F.col("n_words") - F.size("kept")).cast("long").alias("n_removed"),
                      F.sha2(F.concat_ws(" ", "kept"), 256).alias("kept_sha256"))
