"""Human review labels: conflicts, the settled label per document, coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_field_values(reviews: DataFrame, field: str | None = None) -> DataFrame:
    """Per (document, field) the value of the latest review; ties: smallest value, NULL last."""
    df = reviews if field is None else reviews.where(F.col("field_name") == field)
    per_time = df.groupBy("document_id", "field_name", "reviewed_at").agg(
        F.min("field_value").alias("value"))
    return per_time.groupBy("document_id", "field_name").agg(
        F.max_by("value", "reviewed_at").alias("latest_value"))


def review_conflicts(reviews: DataFrame) -> DataFrame:
    """Reviewed fields with two or more distinct values (NULL counts as one)."""
    w = Window.partitionBy("document_id", "field_name")
    df = reviews.withColumn("latest_at", F.max("reviewed_at").over(w))
    agg = df.groupBy("document_id", "field_name").agg(
        F.array_sort(F.collect_set("field_value")).alias("value_list"),
        F.max(F.col("field_value").isNull()).alias("has_null"),
        F.count_distinct("reviewer").alias("reviewers"),
        F.min(F.when(F.col("reviewed_at") == F.col("latest_at"), F.col("field_value"))).alias(
            "latest_value"))
    n_values = F.size("value_list") + F.when(F.col("has_null"), 1).otherwise(0)
    return agg.where(n_values >= 2).select("document_id", "field_name", "value_list", "has_null",
                                           "reviewers", "latest_value")


def document_type_labels(reviews: DataFrame) -> DataFrame:
    """The settled document type per reviewed document (may be NULL)."""
    return latest_field_values(reviews, "document_type").select(
        "document_id", F.col("latest_value").alias("label"))


def label_coverage(parsed: DataFrame, reviews: DataFrame) -> DataFrame:
    docs = parsed.groupBy("document_id").agg(
        F.max(F.col("parsed_document.error").isNull()).alias("parse_ok"),
        F.max(F.coalesce(F.size("parsed_document.elements"), F.lit(0)) > 0).alias("has_elements"))
    labels = document_type_labels(reviews).withColumn("reviewed", F.lit(True))
    joined = docs.join(labels, "document_id", "left")
    label = (F.when(F.col("reviewed").isNull(), "unlabelled")
             .when(F.col("label").isNull(), "none").otherwise(F.col("label")))
    return joined.groupBy(label.alias("label"), "parse_ok").agg(
        F.count(F.lit(1)).alias("documents"),
        F.count(F.when(F.col("has_elements"), 1)).alias("with_elements"))


def corrections(reviews: DataFrame, fields: list[str]) -> DataFrame:
    """The values that reviewers settled on: one row per document with a map from field to value.

    The latest review of a field counts (ties: smallest value, NULL last); reviews of other fields
    than ``fields`` are ignored.
    """
    latest = latest_field_values(reviews.where(F.col("field_name").isin(*fields)))
    return latest.groupBy("document_id").agg(
        F.map_from_entries(F.collect_list(F.struct("field_name", "latest_value"))).alias("corrected"))
