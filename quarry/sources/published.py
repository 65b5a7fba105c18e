"""Tables that are published together, all at once or not at all.

A run writes its rows to a new folder, one sub-folder per table, in a single write.  Only when
that is complete is the folder's name added to the list of publications.  Readers take the
latest entry of the list, so a run that stops half-way changes nothing for them, and a rerun
replaces the tables instead of adding to them.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_LIST_SCHEMA = "number long, path string"


def _latest(spark: SparkSession, folder: str):
    """Number and path of the last publication, or None."""
    try:
        return spark.read.schema(_LIST_SCHEMA).parquet(f"{folder}/published").orderBy(F.desc("number")).first()
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return None


def publish_tables(rows: DataFrame, folder: str, table_column: str) -> None:
    """Publish ``rows`` under ``folder`` as one table for each value of ``table_column``."""
    spark, folder = rows.sparkSession, folder.rstrip("/")
    path = f"{folder}/versions/{uuid.uuid4().hex}"
    rows.withColumnRenamed(table_column, "_table").write.partitionBy("_table").parquet(path)
    last = _latest(spark, folder)
    entry = spark.createDataFrame([(last.number + 1 if last else 1, path)], _LIST_SCHEMA)
    entry.coalesce(1).write.mode("append").parquet(f"{folder}/published")


def read_published(spark: SparkSession, folder: str, table: str, schema: str) -> DataFrame:
    """The latest publication of ``table``; only its own sub-folder is read."""
    last = _latest(spark, folder.rstrip("/"))
    if last is None:
        raise ValueError(f"nothing has been published in {folder}")
    try:
        return spark.read.schema(schema).parquet(f"{last.path}/_table={table}")
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], schema)
