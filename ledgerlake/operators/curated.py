"""Curated (gold) projections of the silver tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.session import shuffled

GOLD_LINE_COLUMNS = ("document_id", "document_type", "business_document_number", "line_number",
                     "description", "quantity", "unit_price", "line_amount", "currency",
                     "line_validation_status")

HOT_SHARE = 1000


def valid_documents(documents: DataFrame) -> DataFrame:
    """Headers whose status is exactly VALID, with all their columns."""
    return documents.where(F.col("validation_status") == "VALID")


def invoices(valid: DataFrame) -> DataFrame:
    """Valid invoices under payables names. ``invoice_number`` may be NULL."""
    return valid.where(F.col("document_type") == "invoice").select(
        "document_id", "invoice_number", "purchase_order_number",
        F.col("document_date").alias("invoice_date"), "due_date",
        F.col("seller_name").alias("vendor_name"), F.col("buyer_name").alias("customer_name"),
        "currency", "subtotal", "tax_amount", "shipping_amount", "discount_amount",
        "total_amount", "payment_terms", "source_file_name", "processed_at")


def purchase_orders(valid: DataFrame) -> DataFrame:
    """Valid POs; the order number falls back to the business document number."""
    return valid.where(F.col("document_type") == "purchase_order").select(
        "document_id", F.col("business_document_number").alias("purchase_order_number"),
        F.col("document_date").alias("purchase_order_date"), "requested_ship_date",
        "buyer_name", F.col("seller_name").alias("vendor_name"), "currency", "subtotal",
        "tax_amount", "shipping_amount", "discount_amount", "total_amount", "source_file_name",
        "processed_at")


def receipts(valid: DataFrame) -> DataFrame:
    """Valid receipts; they carry no shipping or discount columns."""
    return valid.where(F.col("document_type") == "receipt").select(
        "document_id", "receipt_number", F.col("document_date").alias("transaction_date"),
        F.col("seller_name").alias("merchant_name"), "currency", "subtotal", "tax_amount",
        "total_amount", "payment_method", "source_file_name", "processed_at")


def valid_document_lines(lines: DataFrame, documents: DataFrame) -> DataFrame:
    """Lines of documents that have a VALID header, bad lines included.

    Each line appears once per VALID header row with its id, so n copies of a
    valid document with L lines give n x n x L rows. Rather than joining the
    two many-to-many sides, the VALID side is first counted per id; the join is
    then many-to-one, and each line is repeated by its count in a narrow step.

    Ids that hold more than one in ``HOT_SHARE`` of the VALID rows are joined where the
    lines are, so no task needs all lines of one id. There are fewer than
    ``HOT_SHARE`` of them, whatever the size of the tables.
    """
    counts = (valid_documents(documents).groupBy("document_id")
              .agg(F.count(F.lit(1)).alias("valid_header_rows")))
    total = counts.agg(F.sum("valid_header_rows").alias("all_rows"))
    hot = (counts.join(F.broadcast(total), F.col("valid_header_rows") * HOT_SHARE > F.col("all_rows"))
           .select("document_id", F.col("valid_header_rows").alias("hot_rows")))
    lines = lines.join(F.broadcast(hot), "document_id", "left")
    spread = lines.where(F.col("hot_rows").isNotNull()).withColumnRenamed("hot_rows", "valid_header_rows")
    others = lines.where(F.col("hot_rows").isNull()).drop("hot_rows").join(shuffled(counts), "document_id")
    joined = spread.unionByName(others)
    repeated = joined.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.col("valid_header_rows").cast("int"))))
    return repeated.select(*GOLD_LINE_COLUMNS)
