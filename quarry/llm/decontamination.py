"""Documents that contain passages of a benchmark.

A document is cut into windows of the items' lengths.  Each window gets a SimHash fingerprint of
its words, and is compared with the items whose fingerprints lie within ``RADIUS`` bits: two such
fingerprints are almost equal in at least one of ``BLOCKS`` blocks, so a join on blocks finds all of
them.  These pairs are then compared exactly, by the weighted Jaccard similarity of their five-word
shingles.

Only windows that hold enough phrases of the benchmark to be similar to an item get a fingerprint,
and of those only the ones that start with such a phrase: moving a window on to its next known
phrase never makes it less similar.  No radius is certain to hold all similar windows, as some
differ in many words at one end.  Pairs beyond it are found by the phrases that two similar texts
must share.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import keyed_texts, row_key, split_words, whole_text
from quarry.operators.broadcast import bounded_broadcast
from quarry.session import checkpoint_root
from quarry.sources.tables import read_table

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
BLOCKS, BLOCK_CHANGES = 4, 2
RADIUS = BLOCKS * (BLOCK_CHANGES + 1) - 1       # more differing bits could spread over all blocks
_BLOCK_BITS = 64 // BLOCKS
_MAX_BROADCAST_ROWS = 2_000_000     # of 24 bytes each; larger benchmarks are joined by a shuffle


def _word_hashes(text: Column) -> Column:
    return F.transform(split_words(F.lower(text)), lambda w: F.xxhash64(w))


def _shingles(words: Column) -> Column:
    """Hash of each five-word shingle of an array of hashed words."""
    n = F.greatest(F.lit(0), F.size(words) - SHINGLE_WORDS + 1)
    out = F.slice(words, F.lit(1), n)
    for k in range(1, SHINGLE_WORDS):
        out = F.zip_with(out, F.slice(words, F.lit(k + 1), n), lambda a, b: F.xxhash64(a, b))
    return out


def _numbered(ordered: Column) -> Column:
    """Sorted shingles with repeats told apart, so that set operations respect how often each occurs."""
    return F.transform(ordered, lambda s, i: F.xxhash64(s, i + 1 - F.array_position(ordered, s)))


def simhash(words: Column) -> Column:
    """64-bit SimHash of an array of word hashes: each bit is the majority of the words' bits.

    Four counters of 16 bits share a number, so 16 sums count all bits of up to 65,535 words.
    """
    lanes = 0x0001000100010001
    shifted = lambda number, by: F.call_function("shiftrightunsigned", number, by)
    sums = F.transform(F.sequence(F.lit(0), F.lit(15)), lambda k: F.aggregate(
        words, F.lit(0).cast("long"), lambda acc, w: acc + shifted(w, k).bitwiseAND(F.lit(lanes))))

    def vote(sums: Column) -> Column:
        count = lambda bit: shifted(F.get(sums, bit % 16), F.floor(bit / 16).cast("int") * 16).bitwiseAND(F.lit(0xFFFF))
        return F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("long"), lambda acc, bit: acc.bitwiseOR(
            F.when(2 * count(bit) > F.size(words), F.call_function("shiftleft", F.lit(1).cast("long"), bit)).otherwise(F.lit(0).cast("long"))))

    return F.get(F.transform(F.array(sums), vote), 0)       # binds the sums to a name, so they are added up once


def _blocks(fingerprint: Column, changes: int = 0) -> Column:
    """The blocks of a fingerprint, with all that differ from them in up to ``changes`` bits."""
    masks = [sum(1 << bit for bit in bits) for n in range(changes + 1) for bits in combinations(range(_BLOCK_BITS), n)]

    def variants(k: int) -> Column:
        block = F.shiftrightunsigned(fingerprint, k * _BLOCK_BITS).bitwiseAND(F.lit((1 << _BLOCK_BITS) - 1))
        return F.transform(F.lit(masks), lambda mask: block.bitwiseXOR(mask.cast("long")) + (k << _BLOCK_BITS))

    return F.flatten(F.array(*map(variants, range(BLOCKS))))


def _window_starts(places: Column, size: Column, length: Column, min_similarity: float) -> Column:
    """Where windows of ``length`` words start that may be similar to an item.

    ``places`` has the sorted places of the benchmark's phrases in a text of ``size`` words.
    """
    phrases, own = length - (SHINGLE_WORDS - 1), F.least(size, length) - (SHINGLE_WORDS - 1)
    needed = F.greatest(F.lit(1), F.ceil((phrases + own) * min_similarity / (1 + min_similarity) - 1e-9).cast("int"))
    enough = F.filter(places, lambda at, i: F.get(places, i + needed - 1) < at + phrases)
    return F.array_distinct(F.transform(enough, lambda at: F.least(at, F.greatest(F.lit(0), size - length))))


def _telling_phrases(numbered: Column, min_similarity: float) -> Column:
    """The lowest hashes of a text's phrases, so many that similar texts have one of them in common."""
    needed = F.ceil(F.size(numbered) * min_similarity - 1e-9).cast("int")
    return F.slice(F.sort_array(numbered), F.lit(1), F.size(numbered) - needed + 1)


def _similar_windows(docs: DataFrame, benchmark: DataFrame, min_similarity: float) -> DataFrame:
    """Windows of documents that are similar to a benchmark item, with the ``row_key`` of their document."""
    checkpoint_root(docs.sparkSession)
    items = (benchmark.select("item_id", _word_hashes(F.coalesce(benchmark["text"], F.lit(""))).alias("words")).distinct()
             .withColumn("shingles", _shingles(F.col("words"))).filter(F.size("shingles") > 0)
             .withColumn("ordered", F.sort_array("shingles"))
             .select("item_id", F.xxhash64("words").alias("item"), F.size("words").alias("length"), "shingles",
                     _numbered(F.col("ordered")).alias("item_shingles"), simhash(F.col("words")).alias("item_print")).checkpoint())
    phrases, _ = bounded_broadcast(items.select("length", F.explode("shingles").alias("shingle")).distinct(), _MAX_BROADCAST_ROWS)
    texts = keyed_texts(docs).select("doc_id", "row_key", _word_hashes(F.col("text")).alias("words"))
    # Only keys and numbers go through the explosion; the few windows found then fetch their words.
    # (An outer explosion, because the filter Spark infers for an inner one computes all shingles again.)
    starts = _window_starts(F.col("places"), F.col("size"), F.col("length"), min_similarity)
    places = (texts.select("row_key", F.size("words").alias("size"), _shingles(F.col("words")).alias("shingles"))
              .select("row_key", "size", F.posexplode_outer("shingles").alias("at", "shingle")).join(phrases, "shingle")
              .groupBy("row_key", "size", "length").agg(F.sort_array(F.collect_set("at")).alias("places"))
              .select("row_key", "length", F.explode(starts).alias("start")).checkpoint())
    places, _ = bounded_broadcast(places, _MAX_BROADCAST_ROWS // 10)
    windows = (texts.join(places, "row_key").select("doc_id", "row_key", "length", "start", F.slice("words", F.col("start") + 1, F.col("length")).alias("window"))
               .withColumn("ordered", F.sort_array(_shingles(F.col("window"))))
               .select("doc_id", "row_key", "length", "start", _numbered(F.col("ordered")).alias("own"), simhash(F.col("window")).alias("print")).checkpoint())

    def pairs(window_keys: Column, item_keys: Column, within: bool) -> DataFrame:
        """Windows and items that have a key in common, within the radius or beyond it."""
        keyed, _ = bounded_broadcast(items.select("item", "item_print", F.explode(item_keys).alias("key")).distinct(), _MAX_BROADCAST_ROWS)
        apart = F.bit_count(F.col("print").bitwiseXOR(F.col("item_print")))
        return (windows.select("row_key", "length", "start", "print", F.explode_outer(window_keys).alias("key")).join(keyed, "key")
                .filter(apart <= RADIUS if within else apart > RADIUS).select("row_key", "length", "start", "item"))

    close = pairs(_blocks(F.col("print")), _blocks(F.col("item_print"), BLOCK_CHANGES), True)
    rest = pairs(_telling_phrases(F.col("own"), min_similarity), _telling_phrases(F.col("item_shingles"), min_similarity), False)
    near = (windows.join(close.union(rest).distinct(), ["row_key", "length", "start"])
            .join(items.select("item", "item_id", "item_shingles"), "item"))
    # Jaccard similarity of the shingles, each weighted by its number of occurrences
    shared = F.size(F.array_intersect("own", "item_shingles"))
    return near.withColumn("similarity", shared / (F.size("own") + F.size("item_shingles") - shared)).filter(F.col("similarity") >= min_similarity)


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """Benchmark passages in documents: ``doc_id``, ``item_id``, ``start_word``, ``n_words`` and
    ``similarity``, with the best place for each document and item.

    Documents without a match have no row.  Items and documents of fewer than five words match
    nothing, nor do null texts.  Upper and lower case count as equal.  Rows with a null id take
    part; repeated rows of a document or an item give one row.
    """
    found = _similar_windows(docs, benchmark, min_similarity)
    best = F.max(F.struct("similarity", (-F.col("start")).alias("at"), (F.size("own") + SHINGLE_WORDS - 1).alias("n_words"))).alias("best")
    return (found.groupBy("doc_id", "item_id").agg(best)
            .select("doc_id", "item_id", (-F.col("best.at")).alias("start_word"), "best.n_words", "best.similarity"))


def without_benchmark(docs: DataFrame, benchmark: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """Rows of ``docs`` whose own text has no benchmark passage, whatever other texts share their id."""
    leaks = _similar_windows(docs, benchmark, min_similarity).select(F.col("row_key").alias("_key")).distinct()
    return docs.withColumn("_key", row_key(F.col("doc_id"), whole_text("text"))).join(leaks, "_key", "left_anti").drop("_key")


def document_benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """Documents that contain a benchmark item, and where."""
    return benchmark_matches(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
