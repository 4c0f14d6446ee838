"""Silver and gold builds against the DuckDB statements of the same rules."""

from __future__ import annotations

import pytest

from ledgerlake.plans import documents as D
from ledgerlake.plans.sql_statements import composed
from tests.conftest import assert_same_rows

SCALAR_SILVER = [
    "document_id", "source_file_path", "source_file_name", "file_extension", "file_size_bytes",
    "source_modified_at", "ingested_at", "parsed_at", "extracted_at", "document_type",
    "business_document_number", "document_number", "invoice_number", "purchase_order_number",
    "receipt_number", "document_date", "due_date", "requested_ship_date", "currency",
    "seller_name", "buyer_name", "bill_to_address", "ship_to_address", "payment_method",
    "payment_terms", "notes", "subtotal", "tax_amount", "shipping_amount", "discount_amount",
    "total_amount", "calculated_total", "total_variance", "validation_status"]

BUILDS = ["validate_documents", "silver_document_lines", "gold_document_lines", "gold_invoices",
          "gold_purchase_orders", "gold_receipts", "gold_vendor_spend",
          "gold_invoice_po_reconciliation"]

SPARK_BUILD = {"validate_documents": D.document_validation,
               "silver_document_lines": D.silver_document_lines,
               "gold_document_lines": D.gold_document_lines, "gold_invoices": D.gold_invoices,
               "gold_purchase_orders": D.gold_purchase_orders, "gold_receipts": D.gold_receipts,
               "gold_vendor_spend": D.gold_vendor_spend,
               "gold_invoice_po_reconciliation": D.gold_invoice_po_reconciliation}


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
def test_silver_documents_match_sql(spark, folder_name, request):
    folder = request.getfixturevalue(folder_name)
    df = D.silver_documents(spark, folder)
    n = assert_same_rows(df, folder, composed("silver_documents"), SCALAR_SILVER)
    assert n == spark.read.parquet(f"{folder}/doc_extractions.parquet").count()


@pytest.mark.parametrize("name", BUILDS)
@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
def test_build_matches_sql(spark, name, folder_name, request):
    folder = request.getfixturevalue(folder_name)
    df = SPARK_BUILD[name](spark, folder)
    assert_same_rows(df, folder, composed(name))


def test_gold_documents_keep_all_columns(spark, sf001):
    df = D.gold_documents(spark, sf001)
    assert df.columns == list(D.headers.SILVER_DOCUMENT_COLUMNS)
    assert {r.validation_status for r in df.select("validation_status").distinct().collect()} == {"VALID"}
    assert_same_rows(df, sf001, composed("gold_documents"), SCALAR_SILVER)
