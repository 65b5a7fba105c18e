"""Product catalogue text: cleaned and normalised titles, description chunks; embeddings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import clean_title, nfkc, space_word_count, words
from quarry.functions.vectors import dot_alternating
from quarry.sources.tables import read_table

# Unicode white space in RE2 syntax: ASCII white space, space separators, NEL, line and
# paragraph separators (the same set as Java's Unicode \s).
_WS_RUN_RE2 = "[\\s\\p{Zs}\\x{85}\\x{2028}\\x{2029}]+"


def product_title_clean(spark: SparkSession, root: str) -> DataFrame:
    """Titles lower-cased with every run of white space (tabs, no-break spaces included)
    collapsed to one space and the ends trimmed, with their word counts."""
    p = read_table(spark, root, "products").select("product_id", clean_title("title").alias("title_clean"))
    return p.select("product_id", "title_clean", space_word_count("title_clean").alias("word_count"))


PRODUCT_TITLE_CLEAN_SQL = f"""
WITH t AS (SELECT product_id, trim(regexp_replace(lower(title), '{_WS_RUN_RE2}', ' ', 'g')) AS title_clean FROM products)
SELECT product_id, title_clean,
       CAST(CASE WHEN title_clean = '' THEN 0 ELSE len(string_split(title_clean, ' ')) END AS INTEGER) AS word_count
FROM t
"""


def product_title_nfkc(spark: SparkSession, root: str) -> DataFrame:
    """Titles in Unicode NFKC form.

    Spark has no normalisation built-in, so this is the one Python step: an Arrow-batched
    pandas UDF calling the standard library per value, run in parallel by the executors.
    """
    p = read_table(spark, root, "products")
    return p.select("product_id", nfkc("title").alias("title_nfkc"))


def product_description_chunks(spark: SparkSession, root: str, size: int = 50) -> DataFrame:
    """Descriptions cut into consecutive chunks of ``size`` words, numbered from 0.

    Words are split, sliced and joined with built-in array functions inside the JVM; every
    word of every description is kept.
    """
    p = (read_table(spark, root, "products").select("product_id", words("description").alias("_w"))
         .where(F.size("_w") > 0))
    n_chunks = F.ceil(F.size("_w") / F.lit(size)).cast("int")
    chunks = p.select("product_id", "_w", F.explode(F.sequence(F.lit(0), n_chunks - 1)).alias("chunk_no"))
    piece = F.slice("_w", F.col("chunk_no") * size + 1, F.lit(size))
    return chunks.select("product_id", "chunk_no", F.array_join(piece, " ").alias("chunk_text"),
                         F.size(piece).alias("n_words"))


PRODUCT_DESCRIPTION_CHUNKS_SQL = f"""
WITH w AS (
  SELECT product_id, regexp_split_to_array(trim(regexp_replace(description, '{_WS_RUN_RE2}', ' ', 'g')), ' ') AS ws
  FROM products
  WHERE description IS NOT NULL AND trim(regexp_replace(description, '{_WS_RUN_RE2}', ' ', 'g')) <> ''
), c AS (
  SELECT product_id, ws, unnest(range(0, CAST(ceil(len(ws) / 50) AS BIGINT))) AS chunk_no FROM w
)
SELECT product_id, CAST(chunk_no AS INTEGER) AS chunk_no,
       array_to_string(ws[chunk_no * 50 + 1 : chunk_no * 50 + 50], ' ') AS chunk_text,
       CAST(len(ws[chunk_no * 50 + 1 : chunk_no * 50 + 50]) AS INTEGER) AS n_words
FROM c
"""


def embedding_dot_product(spark: SparkSession, root: str) -> DataFrame:
    """Dot product of each embedding with the unit vector alternating +1/8 and -1/8."""
    e = read_table(spark, root, "embeddings")
    return e.select("vec_id", "label", dot_alternating("embedding", 0.125).alias("dot"))


EMBEDDING_DOT_PRODUCT_SQL = """
SELECT vec_id, label,
       list_sum(list_transform(embedding, lambda x, j: CAST(x AS DOUBLE) * CASE WHEN (j - 1) % 2 = 0 THEN 0.125 ELSE -0.125 END)) AS dot
FROM embeddings
"""
