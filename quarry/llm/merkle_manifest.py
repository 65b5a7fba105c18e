"""A Merkle manifest of a table: a digest of every row, every source and the whole, with proofs.

The rows of a source are the leaves of a tree in which 16 neighbours have one parent.  Leaves are
numbered, and every aligned block of 256 keeps its level as one string of hex digests.  Parents
are hashes of substrings of fixed width, and what stands beside a node in its parent's substring
are its siblings.  The blocks' own digests are the leaves of the next, 256 times smaller round,
until one is left.  The digests of the sources form one more such tree, whose top is the root.

No tree passes through one task: a block is the largest piece that is ever held together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.common import lower_ascii
from quarry.operators.broadcast import bounded_broadcast
from quarry.session import checkpoint_root
from quarry.sources.tables import read_table

FAN_OUT = 16
BLOCK = FAN_OUT ** 2
DIGEST = 64                 # hex digits
RUN = FAN_OUT * DIGEST      # characters that make one parent
MAX_PLACES = 1_000_000      # rows of the table of places that may be broadcast

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
_PATH = "array<struct<left:string,right:string>>"


def digest(text: Column) -> Column:
    return F.sha2(text, 256)


def leaf_digest(*values: Column) -> Column:
    """Digest of a row: of each value its length in bytes, a colon and the value; ``-`` if null."""
    fields = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in (c.cast("string") for c in values)]
    return digest(F.concat(*fields))


def parents(level: Column) -> Column:
    """The level above a string of digests."""
    runs = F.sequence(F.lit(0), F.floor((F.length(level) - 1) / RUN).cast("int"))
    return F.concat_ws("", F.transform(runs, lambda i: digest(F.substring(level, i * RUN + 1, F.lit(RUN)))))


def siblings(level: Column, at: Column) -> Column:
    """What stands left and right of node ``at`` in its run."""
    run = F.substring(level, F.floor(at / FAN_OUT).cast("int") * RUN + 1, F.lit(RUN))
    own = at % FAN_OUT * DIGEST
    return F.struct(F.substring(run, F.lit(1), own).alias("left"), F.substring(run, own + DIGEST + 1, F.lit(RUN)).alias("right"))


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and the siblings on its way up."""
    return F.aggregate(path, leaf, lambda node, s: digest(F.concat(s["left"], node, s["right"])))


def number_nodes(nodes: DataFrame, *order: str) -> DataFrame:
    """Add ``at``, the place of each row in its ``tree`` from 0 on, and ``size``, the tree's rows.

    Rows are range-partitioned and sorted; a place is the row's place in its partition and the
    rows of the tree in the partitions before.  A large tree thus spreads over many tasks.
    """
    checkpoint_root(nodes.sparkSession)
    row = F.monotonically_increasing_id()       # partition number, then the row's place in it
    placed = (nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order).withColumn("_row", row)
              .withColumn("_part", F.call_function("shiftright", "_row", F.lit(33))).checkpoint())
    tree = Window.partitionBy("tree")
    pieces = (placed.groupBy("tree", "_part").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
              .withColumn("_before", F.sum("_n").over(tree.orderBy("_part")) - F.col("_n"))
              .withColumn("size", F.sum("_n").over(tree)).drop("_n"))
    pieces, _ = bounded_broadcast(pieces, MAX_PLACES)
    return (placed.join(pieces, ["tree", "_part"]).withColumn("at", F.col("_row") - F.col("_first") + F.col("_before"))
            .drop("_row", "_part", "_first", "_before"))


def build_trees(nodes: DataFrame) -> DataFrame:
    """Add ``top``, the root of each node's ``tree``, and ``path``, its siblings on the way there.

    ``nodes`` has ``tree``, ``at``, ``size``, ``digest`` and any other columns.  A tree of one node
    is its own root.
    """
    kept = [c for c in nodes.columns if c not in ("tree", "at", "size")]
    blocks = (nodes.groupBy("tree", "size", F.floor(F.col("at") / BLOCK).alias("block"))
              .agg(F.sort_array(F.collect_list(F.struct("at", *kept))).alias("rows"))
              .withColumn("low", F.concat_ws("", "rows.digest"))
              .withColumn("middle", F.when(F.col("size") > 1, parents(F.col("low"))))
              .withColumn("high", F.when(F.col("size") > FAN_OUT, parents(F.col("middle"))))
              .withColumn("digest", F.coalesce("high", "middle", "low")).checkpoint())
    above = blocks.filter(F.col("size") > BLOCK)
    none = F.array().cast(_PATH)
    if above.isEmpty():
        known = blocks.withColumns({"top": F.col("digest"), "above": none})
    else:
        upper = build_trees(above.select("tree", F.col("block").alias("at"), F.ceil(F.col("size") / BLOCK).alias("size"), "digest"))
        known = (blocks.join(upper.select("tree", F.col("at").alias("block"), F.col("top").alias("_top"), "path"), ["tree", "block"], "left")
                 .withColumns({"top": F.coalesce("_top", "digest"), "above": F.coalesce("path", none)}))
    place = (F.col("row.at") % BLOCK).cast("int")
    own = F.when(F.col("size") == 1, none).when(F.col("size") <= FAN_OUT, F.array(siblings(F.col("low"), place))).otherwise(
        F.array(siblings(F.col("low"), place), siblings(F.col("middle"), F.floor(place / FAN_OUT).cast("int"))))
    return (known.select("tree", "size", "low", "middle", "top", "above", F.explode("rows").alias("row"))
            .select("tree", "size", "row.at", *(f"row.{c}" for c in kept), "top", F.concat(own, "above").alias("path")))


def build_manifest(leaves: DataFrame) -> DataFrame:
    """Add ``subroot``, ``root`` and ``path`` (siblings up to the root) to the rows of ``leaves``.

    ``leaves`` has ``source``, ``doc_id``, ``digest`` and any other columns.  Leaves ascend by
    id, those without one first and equal ids by digest; sources ascend by name in UTF-8, a null
    source first.
    """
    # '0' for the null source and '1' before the others: never null, and in the right order.
    named = leaves.withColumn("tree", F.coalesce(F.concat(F.lit("1"), "source"), F.lit("0")))
    rows = build_trees(number_nodes(named, "doc_id", "digest"))
    sources = rows.filter("at = 0").select(F.lit("").alias("tree"), F.col("tree").alias("name"), F.col("top").alias("digest"))
    tops = build_trees(number_nodes(sources, "name")).select(F.col("name").alias("tree"), F.col("top").alias("root"), F.col("path").alias("rest"))
    tops, _ = bounded_broadcast(tops, MAX_PLACES // 10)
    return (rows.join(tops, "tree").withColumn("path", F.concat("path", "rest"))
            .withColumnRenamed("top", "subroot").drop("tree", "size", "at", "rest"))


def verify_documents(docs: DataFrame, changed_text: Column, changed: Column) -> DataFrame:
    """Manifest of ``docs`` and a check of every row against it: ``doc_id``, ``leaf``, ``subroot``,
    ``root``, ``proof_sha256`` (digest of all siblings), ``folded_root`` and ``verified``.

    Rows where ``changed`` is true are checked with ``changed_text`` in place of their text, as if
    it had been altered after the manifest was made.  Repeated rows are leaves of their own.
    Nulls in any column differ from empty texts.  Columns beyond those of the manifest are left out.
    """
    fields = [F.col(c) for c in FIELDS]
    leaves = docs.select("doc_id", F.col("source").cast("string").alias("source"), leaf_digest(*fields).alias("digest"),
                         F.when(changed, leaf_digest(*fields[:-1], changed_text)).alias("altered"))
    proof = F.concat_ws("", F.transform("path", lambda s: F.concat(s["left"], s["right"])))
    return (build_manifest(leaves).select("doc_id", F.col("digest").alias("leaf"), "subroot", "root", digest(proof).alias("proof_sha256"),
                                          folded(F.coalesce("altered", "digest"), F.col("path")).alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))


def document_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Manifest of all documents, checked with every fifth one (by checksum of its id) lower-cased."""
    changed = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    return verify_documents(read_table(spark, root, "documents"), lower_ascii(F.col("text")), changed)
