"""Classification and extraction over a stored parse stage (``parsed_docs``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators import extract
from ledgerlake.sources.tables import read_table


def parsed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "parsed_docs")


def classify_documents(spark: SparkSession, folder: str) -> DataFrame:
    return extract.classify_documents(parsed(spark, folder))


def extract_fields(spark: SparkSession, folder: str) -> DataFrame:
    return extract.extract_fields(parsed(spark, folder))


def extract_line_items(spark: SparkSession, folder: str) -> DataFrame:
    return extract.extract_line_items(parsed(spark, folder))
