"""Learned document typing: held-out accuracy and invariance laws."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerlake.operators import learn


def test_type_model_meets_held_out_bar(spark, sf01):
    parsed = spark.read.parquet(f"{sf01}/parsed_docs.parquet")
    reviews = spark.read.parquet(f"{sf01}/doc_reviews.parquet")
    model = learn.train_document_type_model(parsed, reviews)
    assert model.held_out_documents > 0 and model.held_out_accuracy >= 0.95
    predictions = learn.predict_document_types(model, parsed)
    assert predictions.count() == parsed.select("document_id").distinct().count()
    assert {r.predicted_type for r in predictions.select("predicted_type").distinct().collect()} <= {
        "invoice", "purchase_order", "receipt", "other", None}
    empty = parsed.where(F.coalesce(F.size("parsed_document.elements"), F.lit(0)) == 0).select(
        "document_id").distinct()
    nulls = predictions.where("predicted_type is null").select("document_id")
    assert sorted(r[0] for r in empty.collect()) == sorted(r[0] for r in nulls.collect())

    # Case and surrounding white space never change a prediction.
    shouted = parsed.withColumn("parsed_document", F.struct(
        F.col("parsed_document.page_count").alias("page_count"),
        F.transform("parsed_document.elements", lambda e: F.struct(
            e["page"].alias("page"), e["position"].alias("position"), e["kind"].alias("kind"),
            F.concat(F.lit("  "), F.upper(e["text"]), F.lit(" ")).alias("text"))).alias("elements"),
        F.col("parsed_document.error").alias("error")))
    again = learn.predict_document_types(model, shouted).withColumnRenamed("predicted_type", "p2")
    diff = predictions.join(again, "document_id").where(~F.col("predicted_type").eqNullSafe(F.col("p2")))
    assert diff.count() == 0


def test_field_extractor_learns_labels_and_meets_bar(spark, sf01):
    parsed = spark.read.parquet(f"{sf01}/parsed_docs.parquet")
    reviews = spark.read.parquet(f"{sf01}/doc_reviews.parquet")
    learned = learn.train_field_labels(parsed, reviews)
    assert "date" in learned["document_date"] and "total" in learned["total_amount"]
    assert "subtotal" not in learned["total_amount"]
    extracted = learn.extract_with_learned_labels(parsed, learned)
    assert extracted.count() == parsed.count()
    accuracy = learn.field_accuracy(extracted, reviews)
    for field in ("document_type", "document_number", "document_date", "total_amount"):
        assert accuracy[field] is not None and accuracy[field] >= 0.9, field
