"""Intake tables and reports built from a folder listing table (``doc_files``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators import intake
from ledgerlake.sources.tables import read_table

FILES = "doc_files"


def files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, FILES)


def register_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every supported file row as a bronze row, with hash, name and extension."""
    return intake.register_documents(files(spark, folder))


def unsupported_files_report(spark: SparkSession, folder: str) -> DataFrame:
    return intake.unsupported_files(files(spark, folder))


def ingest_volume_by_extension(spark: SparkSession, folder: str) -> DataFrame:
    return intake.ingest_volume_by_extension(files(spark, folder))


def duplicate_content_groups(spark: SparkSession, folder: str) -> DataFrame:
    return intake.duplicate_content_groups(files(spark, folder))


def reupload_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return intake.reupload_conflicts(files(spark, folder))


def dedupe_documents_by_content(spark: SparkSession, folder: str) -> DataFrame:
    return intake.dedupe_documents_by_content(files(spark, folder))


def latest_documents_by_path(spark: SparkSession, folder: str) -> DataFrame:
    return intake.latest_version_per_path(intake.bronze_metadata(files(spark, folder)))


def parse_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every supported file row registered and decoded to ordered elements."""
    from ledgerlake.operators.parse import parse_documents as parse
    return parse(intake.register_documents(files(spark, folder)))
