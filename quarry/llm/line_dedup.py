"""Removal of lines that several documents share, decided on sorted hashes of lines.

Every line becomes a hash with its document and position.  The hashes are range-partitioned and
sorted by document (largest id first) and position, so one pass over each partition meets the
occurrence to keep first.  What comes out is a bitmap per document, with a bit for every line:
texts are neither shuffled by line nor copied until somebody applies the bitmaps.

A very common line is cut into slots by document, each sorted on its own.  A slot passes on its
first few documents only: the rest has lost the line whatever the other slots hold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.common import keyed_texts, lower_ascii
from quarry.session import checkpoint_root
from quarry.sources.tables import read_table

MIN_CHARS = 20          # shorter lines are never removed
MIN_DOCUMENTS = 3       # documents that must share a line before it goes
SLOTS = 64              # pieces that the documents of one line are cut into
WORD_BITS = 64
EDGE = " \t\n\x0b\f\r"


def line_keys(text: Column) -> Column:
    """The lines of ``text`` without white space at their ends and with A-Z lower-cased."""
    return F.transform(F.split(lower_ascii(text), "\n", -1), lambda line: F.btrim(line, F.lit(EDGE)))


def dropped_lines(texts: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``doc_id``, ``copy`` and position ``at`` of every line to remove.

    ``texts`` has ``doc_id``, ``text`` and ``copy``, a hash that tells texts under one id apart.
    """
    lines = (texts.select("doc_id", "copy", F.posexplode(line_keys(F.col("text"))).alias("at", "key"))
             .filter(F.length("key") >= min_chars)
             .select("doc_id", "copy", "at", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"),
                     F.pmod(F.xxhash64("doc_id"), F.lit(SLOTS)).cast("byte").alias("slot")))
    latest = F.col("doc_id").desc_nulls_last()
    ordered = (lines.repartitionByRange("h1", "h2", "slot").sortWithinPartitions("h1", "h2", "slot", latest, "at")
               .withColumn("nth", F.dense_rank().over(Window.partitionBy("h1", "h2", "slot").orderBy(latest))))
    # Beyond the first min_documents of a slot, lines are gone for sure; those decide about the others.
    sure = ordered.filter(F.col("nth") > min_documents)
    line = Window.partitionBy("h1", "h2")
    open_ = (ordered.filter(F.col("nth") <= min_documents)
             .withColumn("nth", F.dense_rank().over(line.orderBy(latest)))
             .withColumn("n_documents", F.max("nth").over(line))
             .filter((F.col("n_documents") >= min_documents) & (F.col("nth") > 1)))
    return sure.select("doc_id", "copy", "at").unionByName(open_.select("doc_id", "copy", "at"))


def keep_bitmaps(dropped: DataFrame) -> DataFrame:
    """One row per document that loses lines: ``doc_id``, ``copy`` and ``keep``, an array of longs.

    Bit ``i % 64`` of element ``i / 64`` is set if line ``i`` stays.  Elements after the last
    removed line are left out and stand for lines that all stay.
    """
    words = (dropped.groupBy("doc_id", "copy", F.floor(F.col("at") / WORD_BITS).cast("int").alias("word"))
             .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("at") % WORD_BITS)).alias("gone")))
    sparse = words.groupBy("doc_id", "copy").agg(F.sort_array(F.collect_list(F.struct("word", "gone"))).alias("words"))
    before = lambda i: F.when(i > 0, F.get("words", i - 1)["word"]).otherwise(-1)
    full = F.lit(-1).cast("long")
    return sparse.select("doc_id", "copy", F.flatten(F.transform("words", lambda w, i: F.concat(
        F.array_repeat(full, w["word"] - before(i) - 1), F.array(F.bitwise_not(w["gone"]))))).alias("keep"))


def kept_lines(lines: Column, keep: Column) -> Column:
    """Those elements of the array ``lines`` whose bit is set in ``keep``; a null ``keep`` keeps all."""
    bit = lambda i: F.getbit(F.get(keep, F.floor(i / WORD_BITS).cast("int")), i % WORD_BITS)
    return F.when(keep.isNull(), lines).otherwise(F.filter(lines, lambda line, i: F.coalesce(bit(i), F.lit(1)) == 1))


def drop_shared_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                      min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """One row for each row of ``docs``: ``doc_id``, ``text``, ``keep`` (see :func:`keep_bitmaps`),
    ``n_lines`` and ``n_dropped``.

    A line of at least ``min_chars`` characters that ``min_documents`` documents hold stays only
    in the document with the largest id, there in all its places.  Case of A-Z and white space
    at the ends make no difference between lines.  Null and empty texts are one empty line.
    Rows that share an id are one document; rows without an id are one document too, the one
    that comes before all others.  Other columns are left out.
    """
    checkpoint_root(docs.sparkSession)
    texts = keyed_texts(docs, id_column, text_column).drop("row_key").withColumn("copy", F.xxhash64("text"))
    # The bitmaps are small; with them written first, texts move once, if at all.
    bitmaps = keep_bitmaps(dropped_lines(texts, min_chars, min_documents)).checkpoint()
    same = texts["doc_id"].eqNullSafe(bitmaps["doc_id"]) & (texts["copy"] == bitmaps["copy"])
    gone = F.aggregate("keep", F.lit(0).cast("long"), lambda n, word: n + WORD_BITS - F.bit_count(word))
    return texts.join(bitmaps, same, "left").select(
        texts["doc_id"], "text", "keep", F.size(F.split("text", "\n", -1)).cast("long").alias("n_lines"),
        F.coalesce(gone, F.lit(0)).cast("long").alias("n_dropped"))


def document_shared_lines(spark: SparkSession, root: str) -> DataFrame:
    """Number of lines of every document, how many of them go, and a digest of what is left."""
    out = drop_shared_lines(read_table(spark, root, "documents"))
    left = F.concat_ws("\n", kept_lines(F.split("text", "\n", -1), F.col("keep")))
    return out.select("doc_id", "n_lines", "n_dropped", F.sha2(left, 256).alias("kept_sha256"))
