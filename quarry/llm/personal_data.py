"""Personal data in texts, and the terms around it that give it away.

Addresses, numbers and the like are found by pattern.  Removing them is not enough where a
term near them points to the same person: if most texts that hold a rare word also hold one
e-mail address, the word stands for the address.  How strongly a term reveals a protected
value is their pointwise mutual information over the corpus, as a share of the information in
the value itself: 0 for unrelated terms, 1 for a term that never occurs without the value.
Terms above a first threshold are generalised to the kind of word they are, terms above a
second one are removed, wherever they occur: also far from the value and in texts without it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import keyed_texts
from quarry.session import work_folder
from quarry.sources.tables import read_table

# Kinds in the order in which spans with one start are listed.  Possessive repeats (++) and the
# conditions on what comes before keep the search linear and free of recursion on long runs.
_LOCAL = r"A-Za-z0-9._%+-"
_PART = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
PATTERNS = {
    "email": rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){13,18}+(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_TERM = r"(?<![\p{L}\p{N}])\p{L}[\p{L}\p{M}\p{N}]{2,}+"
_SPAN = "struct<start:int,rank:int,end:int,kind:string,value:string>"

CONTEXT_CHARS = 80          # a term this close to a protected value may stand for it
MIN_SHARED_TEXTS = 3        # fewer texts with both say nothing about the corpus
GENERALISE_ABOVE = 0.7
REMOVE_ABOVE = 0.9


def _located(text: Column, pattern: str | Column, kind: str, rank: int, found: Column) -> Column:
    """Spans of the matches ``found`` of ``pattern``; offsets in code points, end exclusive."""
    def step(acc: Column, pair: Column) -> Column:
        start = acc["at"] + F.length(pair["gap"])
        end = start + F.length(pair["value"])
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"),
                        F.lit(kind).alias("kind"), pair["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(acc["spans"], F.array(span)).alias("spans"))

    none = F.array().cast(f"array<{_SPAN}>")
    pairs = F.zip_with(F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found)), found,
                       lambda gap, value: F.struct(gap.alias("gap"), value.alias("value")))
    spans = F.aggregate(pairs, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda acc: acc["spans"])
    return F.when(F.size(found) > 0, spans).otherwise(none)


def _valid(span: Column) -> Column:
    digits = F.reverse(F.regexp_replace(span["value"], "[^0-9]", ""))
    doubled = F.transform(F.sequence(F.lit(1), F.length(digits)), lambda i: F.substr(digits, i, F.lit(1)).cast("int") * (2 - i % 2))
    luhn = F.aggregate(doubled, F.lit(0), lambda acc, d: acc + F.when(d > 9, d - 9).otherwise(d)) % 10 == 0
    return (F.when(span["kind"] == "ip", span["value"].rlike(rf"^{_PART}\.{_PART}\.{_PART}\.{_PART}$"))
            .when(span["kind"] == "card", luhn)
            .when(span["kind"] == "phone", F.length(digits).between(10, 15))
            .otherwise(True))


def add_personal_spans(texts: DataFrame) -> DataFrame:
    """Add ``base``: the spans of e-mail and IP addresses, payment cards and phone numbers in ``text``."""
    found = {}
    for kind, pattern in PATTERNS.items():
        matches = F.regexp_extract_all("text", F.lit(pattern), F.lit(0))
        needs = {"email": "@", "phone": "+"}.get(kind)
        found[f"_{kind}"] = F.when(F.contains("text", F.lit(needs)), matches).otherwise(F.array().cast("array<string>")) if needs else matches
    spans = [_located(F.col("text"), pattern, kind, rank, F.col(f"_{kind}")) for rank, (kind, pattern) in enumerate(PATTERNS.items())]
    return (texts.withColumns(found).withColumn("base", F.array_sort(F.filter(F.concat(*spans), _valid)))
            .drop(*found))


def revealing_words(searched: DataFrame, context_chars: int = CONTEXT_CHARS, min_shared: int = MIN_SHARED_TEXTS,
                    above: float = GENERALISE_ABOVE) -> DataFrame:
    """Lower-case words that reveal a protected value near which they occur, with their ``disclosure`` (0 to 1).

    ``searched`` has ``row_key``, ``witness`` (a hash of the text), ``chars`` (its length), ``base``,
    ``contexts`` (the text around each span of ``base``) and ``words``.  A word must share
    ``min_shared`` different texts with a value, so exact copies alone prove nothing.  Counts are
    combined before they are shuffled.
    """
    near = (searched.select("row_key", "witness", "chars", "base", F.explode(F.arrays_zip("base", "contexts")).alias("at"))
            .select("row_key", "witness", "chars", "base", F.col("at.base").alias("entity"), F.col("at.contexts").alias("context"))
            .withColumn("first", F.greatest(F.lit(0), F.col("entity.start") - context_chars))
            .withColumn("found", F.regexp_extract_all("context", F.lit(_TERM), F.lit(0)))
            .withColumn("term", F.explode(_located(F.col("context"), _TERM, "term", len(PATTERNS), F.col("found"))))
            .withColumns({"start": F.col("first") + F.col("term.start"), "end": F.col("first") + F.col("term.end")})
            # words cut by the edge of the context, and parts of protected values, are no terms
            .filter((F.col("first") == 0) | (F.col("term.start") > 0))
            .filter((F.col("term.end") < F.length("context")) | (F.col("end") == F.col("chars")))
            .filter(~F.exists("base", lambda b: (b["start"] < F.col("end")) & (b["end"] > F.col("start"))))
            .select("row_key", "witness", F.concat_ws(":", "entity.kind", F.lower("entity.value")).alias("entity"), F.lower("term.value").alias("word")))
    shared = (near.groupBy("entity", "word").agg(F.count_distinct("witness").alias("n_witnesses"), F.count_distinct("row_key").alias("n_both"))
              .filter(F.col("n_witnesses") >= min_shared).drop("n_witnesses"))
    holders = near.groupBy("entity").agg(F.count_distinct("row_key").alias("n_entity"))
    spread = (searched.select(F.explode(F.array_distinct(F.transform("words", lambda w: F.lower(w)))).alias("word"))
              .groupBy("word").agg(F.count(F.lit(1)).alias("n_word")))
    total = searched.agg(F.count(F.lit(1)).alias("n_texts"))
    pmi = F.log(F.col("n_texts") * F.col("n_both") / (F.col("n_entity") * F.greatest("n_word", "n_both")))
    return (shared.join(holders, "entity").join(spread, "word").crossJoin(F.broadcast(total))     # one row
            .filter(F.col("n_texts") > F.col("n_entity"))
            .withColumn("disclosure", F.least(F.lit(1.0), pmi / F.log(F.col("n_texts") / F.col("n_entity"))))
            .filter(F.col("disclosure") >= above).groupBy("word").agg(F.max("disclosure").alias("disclosure")))


def find_personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row for each row of ``docs``: ``doc_id``, ``text``, the columns ``keep``, ``base``
    (spans of personal data) and ``terms`` (spans of revealing terms with their ``disclosure``).

    A null text counts as empty; rows with a null id are kept; repeated rows get equal results.
    The texts are read twice: once to search them, whose findings go to the shared work folder,
    and once to place the revealing terms.
    """
    spark, texts = docs.sparkSession, keyed_texts(docs, id_column, text_column, **{name: docs[name] for name in keep})
    folder, text = work_folder(spark, "personal-data"), F.col("text")

    def around(span: Column) -> Column:
        first = F.greatest(F.lit(0), span["start"] - CONTEXT_CHARS)
        return F.substr(text, first + 1, span["end"] - first + CONTEXT_CHARS)

    (add_personal_spans(texts.select("row_key", "text"))
     .select("row_key", "base", F.transform("base", around).alias("contexts"), F.xxhash64("text").alias("witness"), F.length("text").alias("chars"),
             F.array_distinct(F.regexp_extract_all("text", F.lit(_TERM), F.lit(0))).alias("words"))
     .write.parquet(f"{folder}/searched"))
    searched = spark.read.parquet(f"{folder}/searched")
    revealing_words(searched).write.parquet(f"{folder}/words")
    told = (searched.select("row_key", F.explode("words").alias("value")).withColumn("word", F.lower("value"))
            .join(spark.read.parquet(f"{folder}/words"), "word")
            .groupBy("row_key").agg(F.collect_set(F.struct("value", "disclosure")).alias("told")))
    # Only texts with something to replace; as a table its size is known, so Spark broadcasts it while it is small.
    (searched.select("row_key", "base").dropDuplicates(["row_key"]).join(told, "row_key", "left")
     .filter((F.size("base") > 0) | F.col("told").isNotNull()).write.parquet(f"{folder}/marks"))

    # The words consist of letters, marks and digits, so they are patterns as they are.
    pattern = F.concat(F.lit(r"(?<![\p{L}\p{N}])(?:"), F.array_join("told.value", "|"), F.lit(r")(?![\p{L}\p{M}\p{N}])"))
    spans = _located(text, F.col("pattern"), "term", len(PATTERNS), F.regexp_extract_all("text", F.col("pattern"), F.lit(0)))
    disclosure = lambda span: F.get(F.filter("told", lambda t: t["value"] == span["value"]), F.lit(0))["disclosure"]
    free = lambda span: ~F.exists("base", lambda b: (b["start"] < span["end"]) & (b["end"] > span["start"]))
    terms = F.transform(F.filter(spans, free), lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value"),
                                                                  disclosure(s).alias("disclosure")))
    none = F.array().cast("array<struct<start:int,end:int,value:string,disclosure:double>>")
    return (texts.join(spark.read.parquet(f"{folder}/marks"), "row_key", "left").withColumn("pattern", pattern)
            .withColumns({"base": F.coalesce("base", F.array().cast(f"array<{_SPAN}>")), "terms": F.when(F.col("told").isNotNull(), terms).otherwise(none)})
            .drop("told", "pattern"))


def sanitised(found: DataFrame) -> Column:
    """Text of :func:`find_personal_data` rows with personal data replaced by its kind, such as
    ``[EMAIL]``, and revealing terms generalised (``[NAME]``, ``[WORD]``) or removed."""
    word = lambda t: F.when(t["disclosure"] >= REMOVE_ABOVE, "").when(t["value"].rlike(r"^\p{Lu}"), "[NAME]").otherwise("[WORD]")
    base = F.transform(found["base"], lambda b: F.struct(b["start"].alias("start"), b["end"].alias("end"),
                                                         F.concat(F.lit("["), F.upper(b["kind"]), F.lit("]")).alias("by")))
    terms = F.transform(found["terms"], lambda t: F.struct(t["start"].alias("start"), t["end"].alias("end"), word(t).alias("by")))
    text = found["text"]

    def step(acc: Column, span: Column) -> Column:
        kept = F.concat(acc["out"], F.substr(text, acc["at"] + 1, span["start"] - acc["at"]), span["by"])
        return F.struct(F.greatest(acc["at"], span["end"]).alias("at"),
                        F.when(span["start"] >= acc["at"], kept).otherwise(acc["out"]).alias("out"))

    spans = F.array_sort(F.concat(base, terms))
    cleaned = F.aggregate(spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step,
                          lambda acc: F.concat(acc["out"], F.substr(text, acc["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, cleaned).otherwise(text)


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of personal data and revealing terms in every document."""
    found = find_personal_data(read_table(spark, root, "documents"))
    place = lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    terms = F.transform("terms", lambda t: F.struct(t["start"].alias("start"), F.lit(len(PATTERNS)).alias("rank"), t["end"].alias("end"),
                                                    F.lit("term").alias("kind"), t["value"].alias("value")))
    number = lambda kind: F.size(F.filter("base", lambda b: b["kind"] == kind)).cast("long")
    counts = [number(kind).alias(f"n_{kind}") for kind in PATTERNS]
    return found.select("doc_id", *counts, F.sha2(F.array_join(F.transform("base", place), ","), 256).alias("base_sha256"),
                        F.array_join(F.transform(F.array_sort(F.concat("base", terms)), place), ",").alias("spans"))
