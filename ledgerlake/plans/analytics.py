"""Reports over the silver and gold tables, each built from an input folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators import curated, headers, items, lines, quality, reconcile, spend
from ledgerlake.plans import documents as D
from ledgerlake.session import materialized

AS_OF = "2025-01-31"
SPEND_CUTOFF = "2024-10-01 00:00:00+00:00"


def _valid(spark, folder):
    return curated.valid_documents(D.silver_documents(spark, folder))


def po_billed_totals(spark: SparkSession, folder: str) -> DataFrame:
    valid = _valid(spark, folder)
    return reconcile.po_billed_totals(curated.invoices(valid), curated.purchase_orders(valid))


def open_purchase_orders(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    valid = _valid(spark, folder)
    return reconcile.open_purchase_orders(curated.invoices(valid), curated.purchase_orders(valid),
                                          as_of)


def duplicate_invoice_candidates(spark: SparkSession, folder: str) -> DataFrame:
    return reconcile.duplicate_invoice_candidates(curated.invoices(_valid(spark, folder)))


def po_number_near_matches(spark: SparkSession, folder: str) -> DataFrame:
    valid = _valid(spark, folder)
    pos = curated.purchase_orders(valid)
    rec = reconcile.reconcile(curated.invoices(valid), pos)
    return reconcile.po_number_near_matches(rec, pos)


def line_level_po_match(spark: SparkSession, folder: str) -> DataFrame:
    docs = D.silver_documents(spark, folder)
    valid = curated.valid_documents(docs)
    rec = reconcile.reconcile(curated.invoices(valid), curated.purchase_orders(valid))
    return reconcile.line_level_po_match(rec, lines.build_lines(docs))


def line_subtotal_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return quality.line_subtotal_gaps(D.silver_documents(spark, folder))


def vendor_spend_month_over_month(spark: SparkSession, folder: str) -> DataFrame:
    return spend.month_over_month(D.gold_vendor_spend(spark, folder))


def top_vendors_by_spend(spark: SparkSession, folder: str) -> DataFrame:
    return spend.top_vendors_by_spend(_valid(spark, folder))


def invoice_aging_buckets(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    return spend.invoice_aging_buckets(curated.invoices(_valid(spark, folder)), as_of)


def vendor_quality_rates(spark: SparkSession, folder: str) -> DataFrame:
    return quality.vendor_quality_rates(D.silver_documents(spark, folder))


def spend_rollup_by_currency(spark: SparkSession, folder: str) -> DataFrame:
    return spend.spend_rollup_by_currency(_valid(spark, folder))


def reconciliation_status_by_vendor(spark: SparkSession, folder: str) -> DataFrame:
    return quality.reconciliation_status_by_vendor(D.gold_invoice_po_reconciliation(spark, folder))


def late_arriving_documents(spark: SparkSession, folder: str) -> DataFrame:
    return quality.late_arriving_documents(_valid(spark, folder))


def spend_changes_since(spark: SparkSession, folder: str, cutoff: str = SPEND_CUTOFF) -> DataFrame:
    extracted = D.extractions(spark, folder)
    before = extracted.where(F.col("extracted_at") < F.lit(cutoff).cast("timestamp"))
    spend_before = spend.vendor_spend(curated.valid_documents(headers.build_documents(before)))
    spend_after = spend.vendor_spend(curated.valid_documents(headers.build_documents(extracted)))
    return spend.spend_changes(spend_before, spend_after)


def stage_latency_stats(spark: SparkSession, folder: str) -> DataFrame:
    return quality.stage_latency_stats(D.extractions(spark, folder))


def review_sample_by_status(spark: SparkSession, folder: str, k: int = 20, seed: int = 7) -> DataFrame:
    return quality.review_sample_by_status(D.silver_documents(spark, folder), k, seed)


def approx_vendor_document_counts(spark: SparkSession, folder: str) -> DataFrame:
    return spend.approx_vendor_document_counts(_valid(spark, folder))


def approx_invoice_total_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return spend.approx_invoice_total_quantiles(curated.invoices(_valid(spark, folder)))


def heavy_hitter_vendors(spark: SparkSession, folder: str) -> DataFrame:
    return quality.heavy_hitter_vendors(D.silver_documents(spark, folder))


def item_spend_summary(spark: SparkSession, folder: str) -> DataFrame:
    return quality.item_spend_summary(_valid(spark, folder))


def quarantine_invalid_documents(spark: SparkSession, folder: str) -> DataFrame:
    return quality.quarantine_invalid_documents(D.silver_documents(spark, folder))


def document_status_summary(spark: SparkSession, folder: str) -> DataFrame:
    return quality.document_status_summary(D.silver_documents(spark, folder))


def line_status_summary(spark: SparkSession, folder: str) -> DataFrame:
    return quality.line_status_summary(D.silver_documents(spark, folder))


def document_families(spark: SparkSession, folder: str) -> DataFrame:
    """Connected families of extraction paths (shared content or business identity)."""
    from ledgerlake.operators.families import document_families as families
    from ledgerlake.session import checkpoint_root
    checkpoint_root(spark)
    return families(D.silver_documents(spark, folder))


def invoice_price_variance(spark: SparkSession, folder: str) -> DataFrame:
    """Unit price on each invoice against the price on the PO it matched, per item."""
    docs = D.silver_documents(spark, folder)
    valid = curated.valid_documents(docs)
    rec = reconcile.reconcile(curated.invoices(valid), curated.purchase_orders(valid))
    return reconcile.invoice_price_variance(rec, lines.build_lines(docs))


def po_consumption_by_item(spark: SparkSession, folder: str) -> DataFrame:
    return items.po_consumption_by_item(items.itemized_documents(D.extractions(spark, folder)))


def suggest_purchase_orders(spark: SparkSession, folder: str) -> DataFrame:
    """An order for each invoice that matches none by number, by the items they share."""
    documents = materialized(items.itemized_documents(D.extractions(spark, folder)), "itemized-documents")
    return items.suggest_purchase_orders(documents)
