"""How the sources of each language differ in the words they use.

Identical texts of a language are collapsed first: each stays once, with the number of its
copies in every source, so that a text is split into terms once however often it was copied.
Document frequencies and counts are weighted by these numbers.  Sources are then compared over
the terms that they have; the terms missing from one or both of them follow from the smoothed
share of a count of zero.  All sums are whole numbers, so results do not depend on the order in
which tasks add.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.common import whole_text
from quarry.session import checkpoint_root
from quarry.sources.tables import read_table

MIN_DOCUMENTS = 30      # documents of the language that must have a term
SMOOTHING = 5           # added to every count
SCALE = 1_000_000_000   # shares are whole numbers of this part of one
TOP_TERMS = 50

# Terms are runs of letters and of anything beyond ASCII, which UTF-8 writes in bytes above 127.
_LETTERS = bytes(b | 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))
_MAX_COUNTS = 500_000   # counts that a task gathers before it passes them on


def collapsed_texts(docs: DataFrame) -> DataFrame:
    """Distinct texts per ``lang`` with their ``sources`` and the number of ``copies`` in each.

    ``docs`` has ``lang``, ``source``, ``text`` and ``id``.  Copies are counted on hashes, within
    each task first; the texts themselves move once, spread by id, and one row of each text
    survives the join with its counts.
    """
    text = [F.xxhash64("text").alias("h1"), F.xxhash64(F.lit(1), "text").alias("h2"), F.xxhash64("id").alias("row")]
    counted = (docs.select("lang", "source", *text).groupBy("lang", "h1", "h2", "source")
               .agg(F.count(F.lit(1)).alias("n"), F.min("row").alias("row"))
               .groupBy("lang", "h1", "h2").agg(F.min("row").alias("row"), F.sort_array(F.collect_list(F.struct("source", "n"))).alias("c")))
    keys = ["lang", "h1", "h2", "row"]
    return (docs.select("lang", "text", *text).join(counted, keys).dropDuplicates(keys)
            .select("lang", "text", F.col("c.source").alias("sources"), F.col("c.n").alias("copies")))


def _count_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Document frequency and count of each term, weighted by the copies of the texts."""
    documents, uses = defaultdict(Counter), defaultdict(Counter)

    def gathered() -> Iterator[pd.DataFrame]:
        for (lang, sources, copies), seen in documents.items():
            terms = list(seen)
            d = np.fromiter(seen.values(), dtype=np.int64, count=len(terms))
            c = np.fromiter(map(uses[lang, sources, copies].__getitem__, terms), dtype=np.int64, count=len(terms))
            for source, n in zip(sources, copies):
                yield pd.DataFrame({"lang": lang, "source": source, "term": terms, "d": d * n, "c": c * n})
        documents.clear()
        uses.clear()

    for batch in batches:
        for lang, text, sources, copies in zip(batch["lang"], batch["text"], batch["sources"], batch["copies"]):
            words, group = text.encode().translate(_LETTERS).split(), (lang, tuple(sources), tuple(copies))
            documents[group].update(set(words))
            uses[group].update(words)
        if sum(map(len, documents.values())) > _MAX_COUNTS:
            yield from gathered()
    yield from gathered()


def term_counts(collapsed: DataFrame) -> DataFrame:
    """``n_documents`` and ``n`` (occurrences) of every term of each ``lang`` and ``source``."""
    counted = (collapsed.mapInPandas(_count_terms, "lang string, source string, term binary, d long, c long")
               .withColumn("term", F.col("term").cast("string")))
    # Tasks have added up their texts already; dealt by term, the sums per language need no second shuffle.
    return (counted.repartition("lang", "term").groupBy("lang", "source", "term")
            .agg(F.sum("d").alias("n_documents"), F.sum("c").alias("n")))


def smoothed_share(n: Column, total: Column, terms: Column) -> Column:
    """The share of a term with ``n`` of ``total`` occurrences, exact for any whole numbers."""
    whole = lambda c: c.cast("decimal(20,0)")
    part = (whole(n + SMOOTHING) * F.lit(SCALE)).cast("decimal(38,0)")
    return F.call_function("div", part, whole(total + SMOOTHING * terms)) + 1


def audit_sources(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", lang_column: str = "lang", source_column: str = "source",
                  min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` for every source of each language.

    Part ``pair`` ranks the other sources of the language by their distance: the sum of absolute
    differences between the shares of all terms that ``min_documents`` documents of the language
    have.  Part ``term`` ranks the ``top_terms`` terms that the source has in a larger share than
    its language.  Equal values are ranked by name.  Null texts, languages and sources count as
    empty; every row counts, repeated ones too.  The id only spreads the copies of a text.  A
    source without terms, and a language without frequent ones, still have their pairs.
    """
    checkpoint_root(docs.sparkSession)
    rows = docs.select(*(whole_text(docs[c]).alias(name) for name, c in
                         (("lang", lang_column), ("source", source_column), ("text", text_column))),
                       docs[id_column].alias("id"))
    counts = term_counts(collapsed_texts(rows))
    # One row per frequent term with its sources: no more of them than the language has.
    terms = (counts.groupBy("lang", "term").agg(F.sum("n_documents").alias("n_documents"), F.sum("n").alias("lang_n"),
                                                F.collect_list(F.struct("source", "n")).alias("sources"))
             .filter(F.col("n_documents") >= min_documents).select("lang", "term", "lang_n", "sources").checkpoint())
    langs = terms.groupBy("lang").agg(F.count(F.lit(1)).alias("n_terms"), F.sum("lang_n").alias("lang_total"))
    held = terms.select("lang", "term", "lang_n", F.explode("sources").alias("s")).select("lang", "term", "lang_n", "s.*")
    totals = held.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    zero = F.lit(0).cast("long")
    groups = (rows.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
              .fillna(0, ["total", "n_terms", "lang_total"])
              .withColumn("none", F.when(F.col("n_terms") > 0, smoothed_share(zero, F.col("total"), F.col("n_terms")))).checkpoint())

    shares = (held.join(groups, ["lang", "source"])
              .withColumn("p", smoothed_share(F.col("n"), F.col("total"), F.col("n_terms")))
              .withColumn("q", smoothed_share(F.col("lang_n"), F.col("lang_total"), F.col("n_terms"))))
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    top = (shares.filter("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), (F.col("p") - F.col("q")).alias("value"))
           .withColumn("rank", F.row_number().over(by_value)).filter(F.col("rank") <= top_terms))

    other = groups.select("lang", F.col("source").alias("item"), F.col("none").alias("item_none"))
    pairs = groups.select("lang", "source", "none", "n_terms").join(other, "lang").filter("source <> item")
    apart = lambda a, b: F.abs(F.col(a) - F.col(b))
    # Terms of one source against the other's share of an absent term: equal shares at once.
    alone = (shares.groupBy("lang", "source", "p").agg(F.count(F.lit(1)).alias("k"))
             .join(other, "lang").join(groups.select("lang", "source", "none"), ["lang", "source"]).filter("source <> item")
             .groupBy("lang", "source", "item").agg(F.sum(F.col("k") * (apart("p", "item_none") - apart("none", "item_none"))).alias("alone")))
    # Terms that both have: what the two sums above got wrong about them.
    at = shares.groupBy("lang", "term").agg(F.collect_list(F.struct("source", "p", "none")).alias("has"))
    both = (at.select("lang", "has", F.explode("has").alias("a")).select("lang", "a", F.explode("has").alias("b")).filter("a.source < b.source")
            .groupBy("lang", F.col("a.source").alias("source"), F.col("b.source").alias("item"))
            .agg(F.sum(apart("a.p", "b.p") - apart("a.p", "b.none") - apart("b.p", "a.none") + apart("a.none", "b.none")).alias("both")))
    both = both.unionByName(both.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "both"))
    swapped = alone.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), F.col("alone").alias("alone_too"))
    keys = ["lang", "source", "item"]
    parts = [F.coalesce(c, F.lit(0)) for c in ("alone", "alone_too", "both")]
    distance = F.coalesce(F.col("n_terms") * apart("none", "item_none"), F.lit(0)) + parts[0] + parts[1] + parts[2]
    near = (pairs.join(alone, keys, "left").join(swapped, keys, "left").join(both, keys, "left")
            .select("lang", "source", F.lit("pair").alias("part"), "item", distance.alias("value"))
            .withColumn("rank", F.row_number().over(by_value)))
    return near.unionByName(top).select("lang", "source", "part", "item", F.col("value").cast("long").alias("value"), "rank")


def document_source_divergence(spark: SparkSession, root: str) -> DataFrame:
    """Distances between the sources of every language, and the terms that mark each source."""
    return audit_sources(read_table(spark, root, "documents"))
