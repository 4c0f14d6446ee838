"""Silver and gold tables built from the stored extraction stage.

Each function reads the input tables it needs from ``folder`` (one Parquet
table per name) and returns the table's DataFrame without writing it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators import curated, headers, lines, reconcile, spend
from ledgerlake.sources.tables import read_table

EXTRACTIONS = "doc_extractions"


def extractions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, EXTRACTIONS)


def silver_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every extraction row flattened, normalized, typed and validated."""
    return headers.build_documents(extractions(spark, folder))


def document_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Recalculated total, variance and ordered status of each extraction row."""
    return headers.validation_view(extractions(spark, folder))


def silver_document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """One typed, validated row per line item of every extraction row."""
    return lines.build_lines(silver_documents(spark, folder))


def gold_documents(spark: SparkSession, folder: str) -> DataFrame:
    return curated.valid_documents(silver_documents(spark, folder))


def gold_document_lines(spark: SparkSession, folder: str) -> DataFrame:
    docs = silver_documents(spark, folder)
    return curated.valid_document_lines(lines.build_lines(docs), docs)


def gold_invoices(spark: SparkSession, folder: str) -> DataFrame:
    return curated.invoices(gold_documents(spark, folder))


def gold_purchase_orders(spark: SparkSession, folder: str) -> DataFrame:
    return curated.purchase_orders(gold_documents(spark, folder))


def gold_receipts(spark: SparkSession, folder: str) -> DataFrame:
    return curated.receipts(gold_documents(spark, folder))


def gold_vendor_spend(spark: SparkSession, folder: str) -> DataFrame:
    return spend.vendor_spend(gold_documents(spark, folder))


def gold_invoice_po_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    valid = gold_documents(spark, folder)
    return reconcile.reconcile(curated.invoices(valid), curated.purchase_orders(valid))
