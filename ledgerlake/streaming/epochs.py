"""Micro-batch merges that stay exact when a batch is replayed.

Structured Streaming replays the last micro-batch after a failure. Each merge
step therefore writes what it derives from batch ``e`` into a folder named
for ``e`` (overwriting a partial earlier attempt) and builds its result only from
batches up to ``e``, so running a batch twice gives the same tables as running it once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from ledgerlake.store import TableStore

EPOCH = "epoch"
HASH_BUCKETS = 32
REBUILT = -1  # batch number of the rows that a rebuild wrote


def run_batches(stream: DataFrame, checkpoint: str,
                step: Callable[[DataFrame, int], None]) -> None:
    """Drain the stream's available input through ``step`` (one call per micro-batch)."""
    query = (stream.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def write_epoch(df: DataFrame, root: str, epoch: int) -> None:
    df.write.mode("overwrite").parquet(f"{root}/{EPOCH}={epoch}")


def read_epochs(spark: SparkSession, root: str, upto: int) -> DataFrame:
    """Everything written for batches up to and including ``upto``."""
    df = spark.read.option("basePath", root).parquet(root)
    return df.where(F.col(EPOCH) <= upto).drop(EPOCH)


def hash_bucket(*keys: Column) -> Column:
    """One of ``HASH_BUCKETS`` buckets for the first key that is not null."""
    return F.pmod(F.xxhash64(F.coalesce(*keys)), F.lit(HASH_BUCKETS)).cast("int")


def merge_batch(store: TableStore, name: str, epoch: int, parts: dict[str, DataFrame],
                result: Callable[..., DataFrame], comment: str, quality: str) -> None:
    """Merge what a batch adds to a job's state into the job's result table.

    ``parts`` are the new rows of each state table, with an integer ``bucket`` that depends on their key
    alone. Only the buckets that they fall into are read (``result`` gets their whole state, one
    DataFrame per part) and rewritten.
    """
    spark, state = store.spark, {}
    for part, rows in parts.items():
        rows.hint("rebalance", "bucket").write.mode("overwrite").partitionBy("bucket").parquet(
            f"{store.state_path(name)}/{part}/{EPOCH}={epoch}")
        state[part] = rows.schema
    # A part without rows has no bucket folders, so the schemas are given.
    written = {part: spark.read.schema(schema).parquet(f"{store.state_path(name)}/{part}/{EPOCH}={epoch}") for part, schema in state.items()}
    touched = sorted({row.bucket for rows in written.values() for row in rows.select("bucket").distinct().collect()})
    if not touched and store.has(name):
        return
    whole = []
    for part, schema in state.items():
        root = f"{store.state_path(name)}/{part}"
        rows = spark.read.schema(StructType([*schema, StructField(EPOCH, IntegerType())])).option("basePath", root).parquet(root)
        whole.append(rows.where((F.col(EPOCH) <= epoch) & F.col("bucket").isin(touched)).drop(EPOCH, "bucket"))
    store.replace_buckets(result(*whole), touched, name, epoch, comment, quality)
