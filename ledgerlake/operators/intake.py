"""File intake: from a folder listing (path, modificationTime, length,
content) to ``bronze_documents`` and the intake reports.

Reports that need only names, sizes and times never touch ``content``, so the
Parquet scan prunes the byte column; those that need content identity hash it
once in the scan stage and shuffle only the 64-character digest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.files import SUPPORTED_EXTENSIONS, content_id, file_extension, file_name
from ledgerlake.functions.values import utc_date

BRONZE_COLUMNS = ("document_id", "source_file_path", "source_file_name", "file_extension",
                  "file_size_bytes", "source_modified_at", "document_content", "ingested_at")


def with_extension(files: DataFrame) -> DataFrame:
    return files.withColumn("file_extension", file_extension(F.col("path")))


def keep_supported_files(files: DataFrame, extensions=SUPPORTED_EXTENSIONS) -> DataFrame:
    """Rows whose lower-cased extension is supported; others are dropped silently."""
    return with_extension(files).where(F.col("file_extension").isin(*extensions))


def register_documents(files: DataFrame, ingested_at: Column | None = None) -> DataFrame:
    """``bronze_documents`` rows for every supported file row, repeats kept."""
    supported = keep_supported_files(files)
    return supported.select(
        content_id(F.col("content")).alias("document_id"),
        F.col("path").alias("source_file_path"),
        file_name(F.col("path")).alias("source_file_name"),
        "file_extension",
        F.col("length").alias("file_size_bytes"),
        F.col("modificationTime").alias("source_modified_at"),
        F.col("content").alias("document_content"),
        (ingested_at if ingested_at is not None else F.current_timestamp()).alias("ingested_at"))


def unsupported_files(files: DataFrame) -> DataFrame:
    """Rows the intake drops: unsupported extensions and empty files, with a reason."""
    df = with_extension(files.select("path", "modificationTime", "length"))
    supported = F.col("file_extension").isin(*SUPPORTED_EXTENSIONS)
    return df.where(~supported | (F.col("length") == 0)).select(
        F.col("path").alias("source_file_path"), file_name(F.col("path")).alias("source_file_name"),
        "file_extension", F.col("length").alias("file_size_bytes"),
        F.col("modificationTime").alias("source_modified_at"),
        F.when(~supported, "UNSUPPORTED_EXTENSION").otherwise("EMPTY_FILE").alias("reason"))


def ingest_volume_by_extension(files: DataFrame) -> DataFrame:
    """Files, bytes and distinct contents per UTC day and extension."""
    df = with_extension(files).select(
        utc_date(F.col("modificationTime")).alias("day"), "file_extension", "length",
        content_id(F.col("content")).alias("document_id"))
    return df.groupBy("day", "file_extension").agg(
        F.count(F.lit(1)).alias("files"), F.sum("length").alias("bytes"),
        F.count_distinct("document_id").alias("distinct_contents")).withColumn(
        "supported", F.col("file_extension").isin(*SUPPORTED_EXTENSIONS))


def duplicate_content_groups(files: DataFrame) -> DataFrame:
    """Contents seen under two or more distinct paths."""
    df = files.select("path", "modificationTime", "length",
                      content_id(F.col("content")).alias("document_id"))
    return df.groupBy("document_id").agg(
        F.count_distinct("path").alias("path_count"), F.count(F.lit(1)).alias("row_count"),
        F.max("length").alias("length"), F.min("modificationTime").alias("first_seen"),
        F.min("path").alias("first_path")).where(F.col("path_count") >= 2).select(
        "document_id", "path_count", "row_count",
        (F.col("row_count") * F.col("length")).alias("total_bytes"), "first_seen", "first_path")


def reupload_conflicts(files: DataFrame) -> DataFrame:
    """Paths uploaded again with different bytes.

    The earliest and latest versions come from ``min``/``max`` over
    (modificationTime, digest) structs, which aggregate partially map-side.
    """
    df = files.select(F.col("path").alias("source_file_path"), "modificationTime",
                      content_id(F.col("content")).alias("document_id"))
    version = F.struct(F.col("modificationTime"), F.col("document_id"))
    return df.groupBy("source_file_path").agg(
        F.count_distinct("document_id").alias("versions"),
        F.min("modificationTime").alias("first_modified"),
        F.max("modificationTime").alias("last_modified"),
        F.min(version).alias("first"), F.max(version).alias("last")).where(
        F.col("versions") >= 2).select(
        "source_file_path", "versions", "first_modified", "last_modified",
        F.col("first.document_id").alias("ingested_document_id"),
        F.col("last.document_id").alias("latest_document_id"))


DEDUPED_COLUMNS = ("document_id", "source_file_path", "source_file_name", "file_extension",
                   "file_size_bytes", "source_modified_at")


def bronze_metadata(files: DataFrame) -> DataFrame:
    """Supported rows as bronze metadata columns (no bytes)."""
    supported = keep_supported_files(files)
    return supported.select(
        content_id(F.col("content")).alias("document_id"),
        F.col("path").alias("source_file_path"),
        file_name(F.col("path")).alias("source_file_name"), "file_extension",
        F.col("length").alias("file_size_bytes"),
        F.col("modificationTime").alias("source_modified_at"))


def first_file_per_content(meta: DataFrame, copies_col: str = "copies") -> DataFrame:
    """One row per content digest: the earliest file (ties: smallest path), with copies."""
    first = F.min(F.struct("source_modified_at", "source_file_path", "source_file_name",
                           "file_extension", "file_size_bytes"))
    return meta.groupBy("document_id").agg(first.alias("f"), F.count(F.lit(1)).alias(copies_col)).select(
        "document_id", "f.source_file_path", "f.source_file_name", "f.file_extension",
        "f.file_size_bytes", "f.source_modified_at", copies_col)


def dedupe_documents_by_content(files: DataFrame) -> DataFrame:
    return first_file_per_content(bronze_metadata(files))


LATEST_COLUMNS = ("source_file_path", "document_id", "source_file_name", "file_extension",
                  "file_size_bytes", "source_modified_at", "version_count")


def latest_version_per_path(meta: DataFrame) -> DataFrame:
    """One row per path: its latest version (ties: greatest digest) and version count."""
    latest = F.max(F.struct("source_modified_at", "document_id", "source_file_name",
                            "file_extension", "file_size_bytes"))
    return meta.groupBy("source_file_path").agg(
        latest.alias("v"), F.count_distinct("source_modified_at").alias("version_count")).select(
        "source_file_path", "v.document_id", "v.source_file_name", "v.file_extension",
        "v.file_size_bytes", "v.source_modified_at", "version_count")


def first_version_per_path(bronze: DataFrame) -> DataFrame:
    """Path-tracked ingestion: each path once, as its earliest row."""
    first = F.min(F.struct(*[F.col(c) for c in ("source_modified_at", "document_id",
                                                  "source_file_name", "file_extension",
                                                  "file_size_bytes", "ingested_at")]))
    return bronze.groupBy("source_file_path").agg(first.alias("v")).select(
        "v.document_id", "source_file_path", "v.source_file_name", "v.file_extension",
        "v.file_size_bytes", "v.source_modified_at", "v.ingested_at")


STAGE_COLUMNS = ("ingested_at", "parsed_at", "extracted_at", "processed_at")


def stamp_stage(df: DataFrame, column: str, clock: Column | None = None) -> DataFrame:
    """Add a stage time (``ingested_at``, ``parsed_at``, ``extracted_at`` or
    ``processed_at``); earlier stamps already on the rows are carried along.

    ``clock`` replaces the run time, e.g. a literal timestamp in tests.
    """
    if column not in STAGE_COLUMNS:
        raise ValueError(f"unknown stage column {column!r}; expected one of {STAGE_COLUMNS}")
    return df.withColumn(column, clock if clock is not None else F.current_timestamp())
