"""A changelog sink for update-mode streams, and its reader.

File sinks only take appended rows.  Update-mode aggregates emit the new value of every key
that changed in a micro-batch, so each batch is written to its own folder ``_batch=<id>``.
A batch that is retried after a failure overwrites its own folder, which makes the sink
idempotent, and the current value of a key is the row of the highest batch id.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def changelog_writer(path: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function writing each micro-batch to ``path/_batch=<id>``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path.rstrip('/')}/_batch={batch_id}")
    return write


def read_latest(spark: SparkSession, path: str, schema: T.StructType, keys: Sequence[str]) -> DataFrame:
    """The latest row of every key in a changelog written by :func:`changelog_writer`.

    ``max_by`` is an ordinary aggregate, combined map-side, so a key that changed in many
    batches is reduced before the shuffle.
    """
    full = T.StructType([*schema.fields, T.StructField("_batch", T.LongType())])
    log = spark.read.schema(full).parquet(path)
    values = [c for c in schema.names if c not in keys]
    return (log.groupBy(*keys).agg(F.max_by(F.struct(*values), "_batch").alias("_v"))
            .select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values]))
