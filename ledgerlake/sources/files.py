"""The watched intake folder as a batch or a stream of file rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (BinaryType, LongType, StringType, StructField, StructType,
                               TimestampType)

from ledgerlake.functions.files import supported_glob

FILE_SCHEMA = StructType([
    StructField("path", StringType(), False),
    StructField("modificationTime", TimestampType(), False),
    StructField("length", LongType(), False),
    StructField("content", BinaryType(), True),
])

# The largest age in milliseconds, as days. Ages count from the newest file seen, so with a
# smaller limit one file dated far in the future would make the source skip all others.
MAX_FILE_AGE = "106751991167d"


def scan_files(spark: SparkSession, path: str, supported_only: bool = True) -> DataFrame:
    """Every file under ``path`` (recursively) as a row with its bytes."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if supported_only:
        reader = reader.option("pathGlobFilter", supported_glob())
    return reader.load(path)


def file_stream(spark: SparkSession, path: str, supported_only: bool = True,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """New files under ``path`` as a stream; the source tracks files by path."""
    reader = (spark.readStream.format("binaryFile").schema(FILE_SCHEMA)
              .option("recursiveFileLookup", "true").option("maxFileAge", MAX_FILE_AGE))
    if supported_only:
        reader = reader.option("pathGlobFilter", supported_glob())
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)
