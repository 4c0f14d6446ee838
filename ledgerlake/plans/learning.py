"""Learned stand-ins for the hosted classifier and extractor, trained on reviews."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators import learn
from ledgerlake.sources.tables import read_table

log = logging.getLogger(__name__)


def train_document_type_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Train on reviewed labels (ids ending 0-2 held out), then type every document.

    The held-out accuracy is logged and kept on the returned DataFrame's
    ``held_out_accuracy`` attribute.
    """
    from ledgerlake.session import new_work_dir
    from ledgerlake.store import TableStore
    parsed = read_table(spark, folder, "parsed_docs")
    model = learn.train_document_type_model(parsed, read_table(spark, folder, "doc_reviews"))
    log.warning("document type model: held-out accuracy %s on %d documents",
                model.held_out_accuracy, model.held_out_documents)
    store = TableStore(spark, new_work_dir(spark, "type-model"))
    store.replace(learn.predict_document_types(model, parsed), "predicted_document_types",
                  "Learned document type of every parsed document.", "silver")
    metrics = spark.createDataFrame([(model.held_out_accuracy, model.held_out_documents)],
                                    "held_out_accuracy double, held_out_documents bigint")
    store.replace(metrics, "document_type_model_metrics",
                  "Held-out accuracy of the learned document type model.", "silver")
    predictions = store.read("predicted_document_types")
    predictions.held_out_accuracy = model.held_out_accuracy
    predictions.metrics = store.read("document_type_model_metrics")
    return predictions


def train_field_extractor(spark: SparkSession, folder: str) -> DataFrame:
    """Learn printed labels from reviewed values, then extract every parsed document.

    Returns extraction payloads shaped like the extraction stage; the held-out
    accuracy per reviewed field is logged and kept on ``held_out_accuracy``.
    """
    parsed = read_table(spark, folder, "parsed_docs")
    reviews = read_table(spark, folder, "doc_reviews")
    learned = learn.train_field_labels(parsed, reviews)
    extracted = learn.extract_with_learned_labels(parsed, learned)
    accuracy = learn.field_accuracy(extracted, reviews)
    log.warning("field extractor: learned labels %s; held-out accuracy %s", learned, accuracy)
    extracted.held_out_accuracy = accuracy
    extracted.learned_labels = learned
    return extracted
