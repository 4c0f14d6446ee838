"""The tables that are computed from other tables, and the jobs that recompute them.

``INPUTS`` says what each derived table reads. A table is stored together with the names of the
contents it was built from, so a run can tell which tables are out of date, also after a crash.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators import curated, extract, headers, lines, reconcile, reviews, spend
from ledgerlake.schema import ExtractionSchema, specs_from_table
from ledgerlake.session import new_work_dir
from ledgerlake.sources.tables import read_table
from ledgerlake.store import TableStore
from ledgerlake.streaming.epochs import REBUILT
from ledgerlake.streaming.silver import (DOCUMENTS_COMMENT, LINES_COMMENT, SILVER_DOCUMENTS,
                                         SILVER_LINES)

PARSED, EXTRACTED = "silver_parsed_documents", "silver_extracted_documents"
SILVER_COMMENTS = {SILVER_DOCUMENTS: DOCUMENTS_COMMENT, SILVER_LINES: LINES_COMMENT}
GOLD_COMMENTS = {
    "gold_documents": "Valid documents with every silver column.",
    "gold_document_lines": "Lines of documents with a valid header, bad lines included.",
    "gold_invoices": "Valid invoices under payables names.",
    "gold_purchase_orders": "Valid purchase orders; the number falls back to the business number.",
    "gold_receipts": "Valid receipts under receipt names.",
    "gold_vendor_spend": "Monthly spend per vendor, currency and document type.",
    "gold_invoice_po_reconciliation": "Valid invoices paired with the valid POs they cite.",
}
GOLD_TABLES = tuple(GOLD_COMMENTS)

# What each derived table is computed from. Tables stand after all those they read.
INPUTS = {
    SILVER_DOCUMENTS: (EXTRACTED,),
    SILVER_LINES: (SILVER_DOCUMENTS,),
    "gold_documents": (SILVER_DOCUMENTS,),
    "gold_document_lines": (SILVER_LINES, SILVER_DOCUMENTS),
    "gold_invoices": ("gold_documents",),
    "gold_purchase_orders": ("gold_documents",),
    "gold_receipts": ("gold_documents",),
    "gold_vendor_spend": ("gold_documents",),
    "gold_invoice_po_reconciliation": ("gold_invoices", "gold_purchase_orders"),
}
GOLD_BUILDERS = {
    "gold_documents": curated.valid_documents,
    "gold_document_lines": curated.valid_document_lines,
    "gold_invoices": curated.invoices,
    "gold_purchase_orders": curated.purchase_orders,
    "gold_receipts": curated.receipts,
    "gold_vendor_spend": spend.vendor_spend,
    "gold_invoice_po_reconciliation": reconcile.reconcile,
}
# Reviewed values, if there are any, that every build of the silver documents puts in place.
CORRECTIONS = "reviewed_values"
STATUS_COLUMNS = {SILVER_DOCUMENTS: "validation_status", "gold_documents": "validation_status",
                  SILVER_LINES: "line_validation_status", "gold_document_lines": "line_validation_status"}


def rebuild_table(store: TableStore, name: str, tolerance: float = headers.DEFAULT_TOLERANCE) -> DataFrame:
    """Replace one derived table in full from the tables it reads; readers switch at once."""
    built_from = {table: store.contents(table) for table in INPUTS[name]}
    inputs = [store.read(table) for table in INPUTS[name]]
    if name in GOLD_BUILDERS:
        store.replace(GOLD_BUILDERS[name](*inputs), name, GOLD_COMMENTS[name], "gold", built_from=built_from)
    else:
        if name == SILVER_DOCUMENTS:
            corrections = store.read(CORRECTIONS) if store.has(CORRECTIONS) else None
            built = headers.build_documents(*inputs, tolerance=tolerance, corrections=corrections)
        else:
            built = lines.build_lines(*inputs, tolerance)
        store.replace(built, name, SILVER_COMMENTS[name], "silver", built_from=built_from, batch=REBUILT)
    return store.read(name)


def is_stale(store: TableStore, name: str) -> bool:
    """Whether a derived table is missing or was built from other contents than its inputs have now."""
    return store.properties(name).get("built_from") != {table: store.contents(table) for table in INPUTS[name]}


def refresh_gold_tables(spark: SparkSession, store: TableStore) -> DataFrame:
    """Recompute the seven gold tables in full from the current silver tables.

    Tables are written in dependency order, each read back from its own new
    version, and each replacement is atomic for readers. Returns the row
    count each table received.
    """
    counts = [(name, rebuild_table(store, name).count()) for name in GOLD_TABLES]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def refresh_selected_tables(spark: SparkSession, store: TableStore, tables: Iterable[str] = (SILVER_LINES,),
                            tolerance: float = 0.05) -> DataFrame:
    """Rebuild the named tables in full from what is stored; nothing is parsed or extracted again.

    Named tables are rebuilt after those of them that they read, silver tables under ``tolerance``.
    All others keep their rows, even if they are out of date then; the next run of
    ``process_documents`` brings gold tables up to date. Returns one row per derived table:
    ``table_name``, ``outcome`` (REBUILT or EXCLUDED), ``row_count`` and, for tables with a status
    column, ``valid_rows``.
    """
    chosen = set(tables)
    if unknown := chosen - set(INPUTS):
        raise ValueError(f"no derived tables: {', '.join(sorted(unknown))}")
    counts = []
    for name in INPUTS:
        df = rebuild_table(store, name, tolerance) if name in chosen else store.read(name)
        status = STATUS_COLUMNS.get(name)
        valid = F.count_if(F.col(status) == "VALID") if status else F.max(F.lit(None).cast("bigint"))
        counts.append((name, "REBUILT" if name in chosen else "EXCLUDED", *df.agg(F.count("*"), valid).first()))
    return spark.createDataFrame(counts, "table_name string, outcome string, row_count bigint, valid_rows bigint")


def reextract_documents(store: TableStore, schema: ExtractionSchema,
                        tolerance: float = headers.DEFAULT_TOLERANCE) -> DataFrame:
    """Extract every stored parsed document again under another schema, and rebuild all that follows.

    No file is parsed again. Returns one row per parsed document with its new payload as JSON text
    and the columns that validation derives from it.
    """
    built_from = {PARSED: store.contents(PARSED)}
    store.replace(extract.extract_fields(store.read(PARSED), schema=schema), EXTRACTED,
                  "The extraction payload of every parsed document.", "silver", built_from=built_from, batch=REBUILT)
    for name in INPUTS:
        rebuild_table(store, name, tolerance)
    extracted = store.read(EXTRACTED).withColumn("payload_text", F.col("extracted_document"))
    return headers.normalized_headers(extracted, tolerance=tolerance).select(
        "document_id", "source_file_path", "parsed_at", F.col("payload_text").alias("extracted_document"),
        *[c for c in headers.VALIDATION_COLUMNS if c not in ("document_id", "source_file_path", "extracted_at")])


def apply_reviewed_corrections(store: TableStore, review_table: DataFrame, schema: ExtractionSchema,
                               tolerance: float = headers.DEFAULT_TOLERANCE) -> DataFrame:
    """Put reviewed values in place of extracted ones and rebuild all that follows from them.

    The reviewed values are stored, so later runs and rebuilds keep them; the stored extractions stay as
    they are. String and number header fields of the schema can be corrected. Returns the
    silver documents with ``reviewed_fields``, the number of reviewed fields of each.
    """
    fields = schema.header_names("string", "number")
    store.replace(reviews.corrections(review_table, fields), CORRECTIONS, "Reviewed values by document.", "silver")
    for name in INPUTS:
        rebuild_table(store, name, tolerance)
    counts = store.read(CORRECTIONS).select("document_id", F.size("corrected").cast("bigint").alias("reviewed_fields"))
    return store.read(SILVER_DOCUMENTS).join(counts, "document_id", "left").na.fill(0, ["reviewed_fields"])


def apply_retention(store: TableStore, cutoff: dt.datetime, tolerance: float = headers.DEFAULT_TOLERANCE) -> tuple[DataFrame, list[str]]:
    """Delete documents ingested before ``cutoff`` (a time with a zone) from every table that holds their data.

    A later copy of the same document stays. The stored parse and extraction stages lose their expired
    rows, and all tables computed from them are rebuilt, so an invoice whose only order expired becomes
    PO_NOT_FOUND. The cutoff is stored: later runs and backfills leave such documents out.
    ``bronze_documents`` keeps the received files, by which runs know what they have seen.

    Returns ``table_name``, ``rows_before`` and ``rows_after``, and the folders of older versions that
    still hold expired rows. Those written in this run are deleted here; no others are touched. A second
    run with the same cutoff rewrites nothing.
    """
    store.set_cutoff(int(cutoff.timestamp() * 1_000_000))
    stages = [name for name in (PARSED, EXTRACTED) if store.has(name)]
    names = [*stages, *INPUTS]
    before = {name: store.read(name).count() for name in names if store.has(name)}
    for name in stages:
        kept = store.unexpired(store.read(name))
        if kept.count() < before[name]:
            properties = store.properties(name)
            store.replace(kept, name, properties["comment"], properties["quality"],
                          built_from=properties.get("built_from"), batch=REBUILT)
    if store.has(CORRECTIONS):
        values = store.read(CORRECTIONS)
        kept = values.join(store.read(EXTRACTED).select("document_id"), "document_id", "left_semi")
        if kept.count() < values.count():
            store.replace(kept, CORRECTIONS, "Reviewed values by document.", "silver")
    for name in INPUTS:
        if is_stale(store, name):
            rebuild_table(store, name, tolerance)
    rows = [(name, before.get(name, 0), store.read(name).count()) for name in names]
    left = [folder for name in (*names, CORRECTIONS) for folder in store.drop_old_versions(name)]
    return store.spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_after bigint"), left


def build_silver_tables(spark: SparkSession, extracted: DataFrame, store: TableStore,
                        tolerance: float = headers.DEFAULT_TOLERANCE, with_lines: bool = True) -> None:
    """Batch build of the silver tables into the store (lines only when asked for)."""
    store.replace(headers.build_documents(extracted, tolerance=tolerance), SILVER_DOCUMENTS,
                  DOCUMENTS_COMMENT, "silver")
    if with_lines:
        rebuild_table(store, SILVER_LINES, tolerance)


def refresh_gold_from_extractions(spark: SparkSession, folder: str) -> DataFrame:
    """Silver built from ``folder``'s extraction table, then a full gold refresh."""
    store = TableStore(spark, new_work_dir(spark, "gold-refresh"))
    build_silver_tables(spark, read_table(spark, folder, "doc_extractions"), store)
    return refresh_gold_tables(spark, store)


def reextract_from_parsed(spark: SparkSession, folder: str) -> DataFrame:
    """``folder``'s parsed documents extracted under the schema of its field table."""
    store = TableStore(spark, new_work_dir(spark, "reextract"))
    store.replace(read_table(spark, folder, "parsed_docs"), PARSED, "Parsed documents.", "silver")
    return reextract_documents(store, specs_from_table(read_table(spark, folder, "field_specs")))


def corrected_from_parsed(spark: SparkSession, folder: str) -> DataFrame:
    """``folder``'s parsed documents extracted, then corrected by its reviews."""
    store = TableStore(spark, new_work_dir(spark, "corrections"))
    store.replace(extract.extract_fields(read_table(spark, folder, "parsed_docs")), EXTRACTED, "Extractions.", "silver")
    schema = specs_from_table(read_table(spark, folder, "field_specs"))
    return apply_reviewed_corrections(store, read_table(spark, folder, "doc_reviews"), schema).select(
        "document_id", "source_file_path", "document_type", "document_number", "business_document_number", "document_date",
        "currency", "seller_name", "total_amount", "calculated_total", "total_variance", "validation_status", "reviewed_fields")


def retention_from_extractions(spark: SparkSession, folder: str,
                               cutoff: dt.datetime = dt.datetime(2024, 4, 1, tzinfo=dt.timezone.utc)) -> DataFrame:
    """All tables built from ``folder``'s extractions, then rid of documents ingested before ``cutoff``."""
    store = TableStore(spark, new_work_dir(spark, "retention"))
    store.replace(read_table(spark, folder, "doc_extractions"), EXTRACTED, "Stored extractions.", "silver")
    for name in INPUTS:
        rebuild_table(store, name)
    return apply_retention(store, cutoff)[0]


def refresh_lines_from_extractions(spark: SparkSession, folder: str) -> DataFrame:
    """All derived tables built from ``folder``'s extractions, then only the silver lines again, under a
    wider tolerance."""
    store = TableStore(spark, new_work_dir(spark, "selected-refresh"))
    store.replace(read_table(spark, folder, "doc_extractions"), EXTRACTED, "Stored extractions.", "silver")
    for name in INPUTS:
        rebuild_table(store, name)
    return refresh_selected_tables(spark, store)
