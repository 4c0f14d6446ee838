"""Batch and streaming readers of stored Parquet tables."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.sources.files import MAX_FILE_AGE


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table's whole current contents (``folder/name.parquet``)."""
    return spark.read.parquet(table_path(folder, name))


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """A table's whole current contents, by path."""
    return spark.read.parquet(path)


def read_increment(spark: SparkSession, path: str, schema=None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Rows added to a Parquet table since the stream's checkpoint last saw it.

    ``path`` is a table folder, or a single Parquet file: a file is streamed
    through its folder with a glob filter on its name (a stream source must be
    a folder). Each micro-batch takes only files not seen before, however old they are.
    """
    if schema is None:
        schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if path.rstrip("/").endswith(".parquet") and _is_file(spark, path):
        folder, name = posixpath.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def read_table_increment(spark: SparkSession, folder: str, name: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    return read_increment(spark, table_path(folder, name),
                          max_files_per_trigger=max_files_per_trigger)


def _is_file(spark: SparkSession, path: str) -> bool:
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isFile())
