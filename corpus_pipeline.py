"""Preparation of a text corpus, stage by stage.

Each stage takes the documents that the one before has kept, and all but the last return the
columns of ``documents``.  :func:`run` writes each stage's result to the cluster's shared
folder and reads it again for the next, so a lost executor costs no more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.decontamination import without_benchmark
from quarry.llm.near_duplicates import first_of_each_class
from quarry.llm.personal_data import find_personal_data, sanitised
from quarry.llm.piece_tokenizer import encode_and_decode, read_model
from quarry.llm.quality_classifier import score_documents
from quarry.session import work_folder
from quarry.sources.tables import read_table

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, trained on the labelled ones, does not reject."""
    return score_documents(docs, read_table(spark, sf_dir, "labels")).filter("predicted = 1").select(*COLUMNS)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near duplicates.

    Of repeated rows one stays; of a group without any id too.  Different texts under one id, or
    without an id, are different documents.
    """
    return first_of_each_class(docs).select(*COLUMNS)


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any passage of the benchmark."""
    return without_benchmark(docs, read_table(spark, sf_dir, "benchmark")).select(*COLUMNS)


def remove_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data and terms that reveal it replaced in their texts."""
    found = find_personal_data(docs, keep=("lang", "source"))
    return found.withColumn("text", sanitised(found)).withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The ids of each text, their number, and whether decoding them gives the text back."""
    coded = encode_and_decode(docs, read_model())
    return coded.select("doc_id", "lang", "source", "ids", F.size("ids").cast("long").alias("n_tokens"),
                        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("same_text"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_documents),
    ("personal data", remove_personal_data),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; the result has the ids of each text that is left."""
    docs, folder = read_table(spark, sf_dir, "documents"), work_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
