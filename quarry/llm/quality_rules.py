"""Rules that tell prose from junk, and the removal of lines that a site repeats everywhere.

A line that many documents of one host carry is a menu, a notice or a slogan.  Lines are
normalised and hashed, the distinct documents of each host that hold them are counted, and
lines above the limit are removed; a document with too little left is rejected.  Near copies of
one text share its lines too, so of the documents left with too little that have the same shared
lines, the first is kept.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import keyed_texts, split_words
from quarry.session import checkpoint_root
from quarry.sources.tables import read_table

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50   # words in repeated three-word windows
MAX_LINE_DOCUMENTS = 50     # documents of a host that may share a line,
MAX_LINE_SHARE = 0.001      # or this share of them, if that is more
MIN_SHARE_LEFT = 0.3        # characters that must remain without the shared lines

_PLACE_BITS = 24            # of a window's key; longer texts are sorted by hash and place, which is slower


def _repeated_words(windows: Column) -> Column:
    """Number of words in three-word windows that occur twice or more.

    ``windows`` has the hash of each window.  Where some are equal, the upper bits of each hash
    are joined with the window's place and sorted as plain numbers, so equal windows become
    neighbours; whole hashes decide whether neighbours are equal.
    """
    low = (1 << _PLACE_BITS) - 1
    place = lambda key: key.bitwiseAND(F.lit(low)).cast("int")
    keys = F.sort_array(F.transform(windows, lambda h, i: h.bitwiseAND(F.lit(~low)).bitwiseOR(i.cast("long"))))
    pairs = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))

    def counter(place: Callable[[Column], Column], hash_of: Callable[[Column], Column]) -> Callable[[Column], Column]:
        def count(ordered: Column) -> Column:
            same = lambda one, i: F.coalesce(hash_of(one) == hash_of(F.get(ordered, i)), F.lit(False))
            repeated = F.filter(ordered, lambda one, i: same(one, i + 1) | same(one, i - 1))
            places = F.sort_array(F.transform(repeated, place))
            return F.aggregate(places, F.struct(F.lit(-3).alias("last"), F.lit(0).alias("n")), lambda acc, at: F.struct(
                at.alias("last"), (acc["n"] + F.least(F.lit(3), at - acc["last"])).alias("n")), lambda acc: acc["n"])

        return count

    # transform over one row's keys binds them to a name, so that they are sorted once
    by_key = F.get(F.transform(F.array(keys), counter(place, lambda key: F.get(windows, place(key)))), 0)
    by_pair = F.get(F.transform(F.array(pairs), counter(lambda pair: pair["at"], lambda pair: pair["hash"])), 0)
    counted = F.when(F.size(windows) <= low, by_key).otherwise(by_pair)
    return F.when(F.size(F.array_distinct(windows)) < F.size(windows), counted).otherwise(0)


def text_measures(texts: DataFrame) -> DataFrame:
    """Add the per-text measures ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and
    ``n_repeat_words`` (all long) to ``texts``."""
    text, words = F.col("text"), F.col("_words")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    from_word = lambda k: F.slice("_hashes", F.lit(k), F.greatest(F.lit(0), F.size("_hashes") - 2))
    pair = lambda a, b: F.xxhash64(a, b)
    return (texts.withColumns({"_words": split_words(text), "_lines": lines})
            .withColumn("_hashes", F.transform(words, lambda w: F.xxhash64(w)))
            .withColumn("_windows", F.zip_with(F.zip_with(from_word(1), from_word(2), pair), from_word(3), pair))
            .withColumns({
                "n_words": F.size(words).cast("long"),
                "word_chars": F.length(F.concat_ws("", words)).cast("long"),
                "n_symbols": (F.length(text) - F.length(F.regexp_replace(text, r"[#*$%&|<>]+", ""))).cast("long"),
                "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
                "n_repeat_words": _repeated_words(F.col("_windows")).cast("long")})
            .drop("_words", "_lines", "_hashes", "_windows"))


def line_hashes(text: Column) -> Column:
    """Hash and length of each line.  Case, digits, ASCII punctuation and white space make no
    difference between lines."""
    letters = lambda line: F.trim(F.regexp_replace(F.lower(line), r"[\x00-\x60\x7B-\x7F]+", " "))
    return F.transform(F.split(text, "\n"), lambda line: F.struct(F.xxhash64(letters(line)).alias("line"), F.length(line).alias("chars")))


def shared_line_chars(texts: DataFrame, max_documents: int = MAX_LINE_DOCUMENTS) -> DataFrame:
    """Characters in lines above the limit, and a hash of these lines (``shared_lines``), by
    ``row_key``; rows without such lines are left out.

    ``texts`` has ``row_key``, ``host``, ``copy`` (a hash of the text: exact copies count as one
    document) and ``lines`` from :func:`line_hashes`.
    """
    lines = (texts.select("row_key", "host", "copy", F.posexplode("lines").alias("at", "l"))
             .select("row_key", "host", "copy", "at", "l.line", "l.chars").filter(F.col("line") != F.xxhash64(F.lit(""))))
    common = (lines.groupBy("host", "line").agg(F.count_distinct("copy").alias("n_documents"))
              .filter(F.col("n_documents") > max_documents))
    hosts = texts.groupBy("host").agg(F.count_distinct("copy").alias("host_documents"))
    common = common.join(hosts, "host").filter(F.col("n_documents") > MAX_LINE_SHARE * F.col("host_documents")).select("host", "line")
    return (lines.join(common, ["host", "line"]).dropDuplicates(["row_key", "at"])
            .groupBy("row_key").agg(F.sum("chars").alias("shared_chars"), F.xxhash64(F.sort_array(F.collect_set("line"))).alias("shared_lines")))


def judge_quality(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", host_column: str = "source",
                  min_words: int = MIN_WORDS, max_line_documents: int = MAX_LINE_DOCUMENTS,
                  min_share_left: float = MIN_SHARE_LEFT) -> DataFrame:
    """One row for each row of ``docs`` with its measures, ``base_failed``, ``share_left`` and ``kept``.

    ``base_failed``: fewer than ``min_words`` words, or more than half of them in repeated
    three-word windows.  ``share_left`` is the share of characters left without lines that more
    than ``max_line_documents`` documents of the host hold; below ``min_share_left`` the text is
    rejected, unless it has the smallest id of the host's texts with the same shared lines.  A null text counts as empty, null hosts are one host, repeated rows get equal results.
    """
    texts = keyed_texts(docs, id_column, text_column, host=F.coalesce(docs[host_column].cast("string"), F.lit("")))
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    left = 1 - F.coalesce("shared_chars", F.lit(0)) / F.greatest("n_chars", F.lit(1))
    # The texts are read once; what follows needs only the measures and the hashes of lines.
    checkpoint_root(docs.sparkSession)
    measured = (text_measures(texts.withColumns({"lines": line_hashes(F.col("text")), "copy": F.xxhash64("text")}))
                .withColumn("n_chars", F.length("text")).drop("text").checkpoint())
    shared = shared_line_chars(measured, max_line_documents).checkpoint()
    judged = measured.drop("copy", "lines").join(shared, "row_key", "left").withColumns({"base_failed": failed, "share_left": left})
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_key")).alias("first")
    spared = (judged.filter(~F.col("base_failed") & (F.col("share_left") < min_share_left)).groupBy("host", "shared_lines").agg(first)
              .select("first.row_key", F.lit(True).alias("spared")))
    enough = (F.col("share_left") >= min_share_left) | F.col("spared").isNotNull()
    return judged.join(spared, "row_key", "left").withColumn("kept", ~F.col("base_failed") & enough).drop("host", "shared_lines", "spared")


def document_quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    return judge_quality(read_table(spark, root, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "share_left")
