"""Near-duplicate documents by DartMinHash signatures.

A document is a set of five-word shingles, each weighted by its number of occurrences.  Darts
are thrown, by hash, into the region that a shingle's weight covers; a dart depends on its
place only, so documents that share weight share darts.  The earliest dart of each coordinate
forms the signature, and two documents agree in a coordinate with a probability equal to
their weighted Jaccard similarity.  Documents that agree in a whole band of coordinates are
compared exactly.

Exact copies are one node from the start.  The texts of a bucket are linked group by group: a
text is compared with all that are still without a group, and each one found does the same in
its turn, so every link that joins two groups is found.  A large bucket is cut into blocks, and
each two blocks are compared by a task of their own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain, groupby

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import split_words, whole_text
from quarry.llm.components import connected_components
from quarry.session import checkpoint_root
from quarry.sources.tables import read_table

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
BANDS, BAND_ROWS = 20, 5
BLOCK_SHINGLES = 1 << 18     # of a bucket's texts that are held together; two blocks meet in a task

_STEP = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit hash of each number."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_weights(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of the hashed ``words`` and how often each occurs.

    A text of fewer than five words is one shingle.
    """
    words = np.asarray(words).astype(np.int64).view(np.uint64)
    n = max(1, len(words) - SHINGLE_WORDS + 1)
    shingles = np.full(n, np.uint64(len(words)) if len(words) < SHINGLE_WORDS else np.uint64(0))
    for k in range(min(SHINGLE_WORDS, len(words))):
        shingles = _mixed(shingles * _STEP + words[k:k + n])
    return np.unique(shingles, return_counts=True)


def dart_signature(elements: np.ndarray, weights: np.ndarray, size: int) -> np.ndarray:
    """Weighted MinHash signature with ``size`` coordinates.

    Weight is cut into cells of one unit.  In each cell, darts arrive at random times; only the
    earliest matter, so darts are thrown up to a time at which every coordinate has probably
    been hit, and longer if one has not.
    """
    cells_each = np.ceil(weights).astype(np.int64)
    owner = np.repeat(np.arange(len(elements)), cells_each)
    level = np.arange(len(owner)) - np.repeat(np.cumsum(cells_each) - cells_each, cells_each)
    cells = _mixed(elements[owner] + level.astype(np.uint64) * _STEP)
    room = np.minimum(1.0, weights[owner] - level)
    until = size * (np.log(size) + 2) / weights.sum()
    while True:
        dart, space, time, found = cells, room, np.zeros(len(cells)), []
        while len(dart):
            dart = _mixed(dart + _STEP)
            time = time - np.log(((dart >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0 ** -53)
            early = time <= until
            dart, space, time = dart[early], space[early], time[early]
            inside = (_mixed(dart ^ _STEP) >> np.uint64(11)).astype(np.float64) * 2.0 ** -53 < space
            found.append((time[inside], dart[inside]))
        times, darts = (np.concatenate(x) for x in zip(*found))
        latest_first = np.argsort(-times, kind="stable")
        darts = darts[latest_first]
        coordinates = (_mixed(darts + np.uint64(7)) % np.uint64(size)).astype(np.int64)
        signature, hit = np.zeros(size, dtype=np.uint64), np.zeros(size, dtype=bool)
        signature[coordinates], hit[coordinates] = darts, True      # the earliest is written last
        if hit.all():
            return signature
        until *= 2


def _band_keys(words: pd.Series) -> pd.Series:
    """For each text one hash per band of its signature; none for texts without words."""
    factors = _mixed(np.arange(1, BAND_ROWS + 1, dtype=np.uint64)) | np.uint64(1)
    out = []
    for text in words:
        if not len(text):
            out.append(np.zeros(0, dtype=np.int64))
            continue
        elements, weights = shingle_weights(text)
        bands = dart_signature(elements, weights.astype(np.float64), BANDS * BAND_ROWS).reshape(BANDS, BAND_ROWS)
        out.append(_mixed((bands * factors).sum(axis=1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)).view(np.int64))
    return pd.Series(out)


def _numbered_shingles(words: np.ndarray) -> np.ndarray:
    """Shingles with repeats told apart, so that plain sets of them have the weighted similarity."""
    elements, times = shingle_weights(words)
    if len(elements) == times.sum():
        return elements
    level = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
    return np.where(level == 0, np.repeat(elements, times), _mixed(np.repeat(elements, times) + level.astype(np.uint64) * _STEP))


def linked_texts(texts: list[np.ndarray], min_similarity: float) -> list[tuple[int, int]]:
    """Links (places in ``texts``) that connect the same texts as all similar pairs would.

    Each text found is compared with all that are not yet in a group, so no pair of texts in
    different groups is left out.
    """
    sets = [_numbered_shingles(t) for t in texts]
    sizes = np.array([len(s) for s in sets])
    distinct, numbers = np.unique(np.concatenate(sets), return_inverse=True)
    ends = np.cumsum(sizes)
    held, links = np.zeros(len(distinct), dtype=bool), []
    rest, rest_numbers, group = np.arange(len(texts)), numbers, []
    while len(rest):
        if group:
            at = group.pop()
        else:
            at, rest, rest_numbers = int(rest[0]), rest[1:], rest_numbers[sizes[rest[0]]:]
            if not len(rest):
                break
        own = numbers[ends[at] - sizes[at]:ends[at]]
        held[own] = True
        rest_sizes = sizes[rest]
        shared = np.add.reduceat(held[rest_numbers], np.cumsum(rest_sizes) - rest_sizes, dtype=np.int64)
        held[own] = False
        alike = shared / (sizes[at] + rest_sizes - shared) >= min_similarity
        if alike.any():
            found = rest[alike].tolist()
            links += [(at, k) for k in found]
            group += found
            rest, rest_numbers = rest[~alike], rest_numbers[np.repeat(~alike, rest_sizes)]
    return links


def _linker(min_similarity: float) -> Callable:
    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Links within each group of rows; the rows of a group follow one another."""
        rows, links = chain.from_iterable(zip(b["met"], b["node"], b["words"]) for b in batches), []
        for _, members in groupby(rows, key=lambda row: row[0]):
            _, nodes, words = zip(*members)
            links += [(nodes[i], nodes[j]) for i, j in linked_texts(words, min_similarity)]
            if len(links) > 10_000:
                yield pd.DataFrame(links, columns=["a", "b"])
                links = []
        yield pd.DataFrame(links, columns=["a", "b"])

    return link


def similar_pairs(texts: DataFrame, buckets: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """Similar pairs of nodes (``a``, ``b``) that connect all nodes which similar pairs within buckets connect.

    ``texts`` has ``node`` and ``words``, ``buckets`` has ``bucket``, ``node`` and ``weight`` (the
    number of shingles).
    """
    # Buckets of the same texts are compared once.
    sets = (buckets.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.sum("weight").alias("total"), F.bit_xor(F.xxhash64("node")).alias("members"))
            .filter("n > 1").groupBy("n", "total", "members").agg(F.min("bucket").alias("bucket"))
            .select("bucket", F.ceil(F.col("total") / BLOCK_SHINGLES).cast("int").alias("blocks")))
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    others = F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(F.array_remove(F.sequence(F.lit(0), F.col("blocks") - 1), F.col("block")))
    met = (buckets.join(sets, "bucket").withColumn("block", block).withColumn("other", F.explode(others))
           .select("node", F.xxhash64("bucket", F.least("block", "other"), F.greatest("block", "other")).alias("met")))
    return (met.join(texts, "node").select("met", "node", "words").repartition("met").sortWithinPartitions("met")
            .mapInPandas(_linker(min_similarity), "a string, b string"))


def text_node(words: Column) -> Column:
    """Key of a text by its ``words``: equal for texts that differ in white space only."""
    return F.md5(F.concat_ws(" ", words))


def _rooted(docs: DataFrame, id_column: str, text_column: str, min_similarity: float) -> DataFrame:
    """``doc_id``, ``node`` (of the text) and ``root`` (of the class) for each row of ``docs``."""
    checkpoint_root(docs.sparkSession)
    words = split_words(whole_text(docs[text_column]))
    rows = docs.select(docs[id_column].alias("doc_id"), words.alias("list")).withColumn("node", text_node(F.col("list")))
    hashed = rows.select("doc_id", "node", F.transform("list", lambda w: F.hash(w)).alias("words"))
    weight = F.greatest(F.lit(1), F.size("words") - (SHINGLE_WORDS - 1))
    keys = hashed.select("doc_id", "node", weight.alias("weight"), F.pandas_udf(_band_keys, "array<long>")("words").alias("bands")).checkpoint()
    buckets = keys.select("node", "weight", F.explode("bands").alias("bucket")).distinct()
    shared = buckets.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("bucket")
    buckets = buckets.join(shared, "bucket").checkpoint()
    texts = (hashed.select("node", "words").join(buckets.select("node").distinct(), "node", "left_semi")
             .dropDuplicates(["node"]).checkpoint())
    roots = connected_components(similar_pairs(texts, buckets, min_similarity))
    return keys.select("doc_id", "node").join(roots, "node", "left").select("doc_id", "node", F.coalesce("root", "node").alias("root"))


def near_duplicate_classes(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                           min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """One row for each row of ``docs``: ``doc_id``, ``class_id`` and ``n_similar``.

    ``class_id`` is the smallest id among the documents connected by similarities of at least
    ``min_similarity``; a document without any is alone in its class.  ``n_similar`` is the size
    of the class.  Texts that differ in white space only are copies; null texts and texts without
    words are copies of each other.  Rows with a null id take part; a class of such rows only has
    a null ``class_id``.
    """
    rooted = _rooted(docs, id_column, text_column, min_similarity)
    classes = rooted.groupBy("root").agg(F.min("doc_id").alias("class_id"), F.count(F.lit(1)).alias("n_similar"))
    return rooted.join(classes, "root").select("doc_id", "class_id", "n_similar")


def first_of_each_class(docs: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """One row of ``docs`` for each class of near duplicates: that with the smallest ``doc_id``.

    A row without an id is taken only where no row of its class has one.
    """
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "node")).alias("first")
    firsts = _rooted(docs, "doc_id", "text", min_similarity).groupBy("root").agg(first).select("first.doc_id", "first.node")
    noded = docs.withColumn("_node", text_node(split_words(whole_text("text"))))
    kept = noded.alias("d").join(firsts.alias("f"), F.expr("d._node = f.node AND d.doc_id <=> f.doc_id"), "left_semi")
    return kept.dropDuplicates(["_node"]).drop("_node")         # a row may be repeated


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate class of every document."""
    return near_duplicate_classes(read_table(spark, root, "documents").select("doc_id", "text"))
