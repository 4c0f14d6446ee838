"""Audits of the parse and extraction stages and of the review labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators import audit, headers, reviews
from ledgerlake.schema import known_field_names, specs_from_table
from ledgerlake.sources.tables import read_table


def canonicalize_values(spark: SparkSession, folder: str) -> DataFrame:
    return audit.canonicalize_values(read_table(spark, folder, "doc_extractions"))


def mask_card_numbers(spark: SparkSession, folder: str) -> DataFrame:
    return audit.masked_payment_methods(read_table(spark, folder, "doc_extractions"))


def field_fill_rates(spark: SparkSession, folder: str) -> DataFrame:
    schema = specs_from_table(read_table(spark, folder, "field_specs"))
    fields = schema.header_names("string", "number")
    return audit.field_fill_rates(read_table(spark, folder, "doc_extractions"), fields)


def unknown_extraction_fields(spark: SparkSession, folder: str) -> DataFrame:
    known_header, known_items = known_field_names(read_table(spark, folder, "field_specs"))
    return audit.unknown_extraction_fields(read_table(spark, folder, "doc_extractions"),
                                           known_header, known_items)


def reextraction_diffs(spark: SparkSession, folder: str) -> DataFrame:
    return audit.reextraction_diffs(read_table(spark, folder, "doc_extractions"))


def parse_error_summary(spark: SparkSession, folder: str) -> DataFrame:
    return audit.parse_error_summary(read_table(spark, folder, "parsed_docs"))


def review_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return reviews.review_conflicts(read_table(spark, folder, "doc_reviews"))


def label_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return reviews.label_coverage(read_table(spark, folder, "parsed_docs"),
                                  read_table(spark, folder, "doc_reviews"))


def current_documents_by_path(spark: SparkSession, folder: str) -> DataFrame:
    """Latest validated extraction per source path, with its extraction count."""
    extracted = read_table(spark, folder, "doc_extractions")
    return headers.latest_per_path(headers.validation_with_text(extracted))
