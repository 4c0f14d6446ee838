"""Table builds that publish what they compute.

Each function builds its table from the input folder, writes it into a
:class:`~ledgerlake.store.TableStore` under the shared checkpoint folder
(an atomic replacement with comment and quality tier) and returns the
stored table as readers see it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators import quality
from ledgerlake.operators.intake import unsupported_files
from ledgerlake.plans.jobs import INPUTS, build_silver_tables, rebuild_table
from ledgerlake.session import new_work_dir
from ledgerlake.sources.tables import read_table
from ledgerlake.store import TableStore
from ledgerlake.streaming.silver import SILVER_DOCUMENTS, SILVER_LINES


def _silver_store(spark: SparkSession, folder: str, label: str, with_lines: bool = True) -> TableStore:
    store = TableStore(spark, new_work_dir(spark, label))
    build_silver_tables(spark, read_table(spark, folder, "doc_extractions"), store,
                        with_lines=with_lines)
    return store


def silver_documents(spark: SparkSession, folder: str) -> DataFrame:
    return _silver_store(spark, folder, "silver", with_lines=False).read(SILVER_DOCUMENTS)


def silver_document_lines(spark: SparkSession, folder: str) -> DataFrame:
    return _silver_store(spark, folder, "silver-lines").read(SILVER_LINES)


def write_gold(store: TableStore, name: str) -> DataFrame:
    """Replace one gold table, after the gold tables it reads if the store lacks them."""
    for table in INPUTS[name]:
        if not store.has(table):
            write_gold(store, table)
    return rebuild_table(store, name)


def gold_table(name: str):
    def build(spark: SparkSession, folder: str) -> DataFrame:
        store = _silver_store(spark, folder, name, with_lines=name == "gold_document_lines")
        return write_gold(store, name)
    build.__name__ = name
    build.__doc__ = f"Publish ``{name}`` from silver built out of the folder's extractions."
    return build


gold_documents = gold_table("gold_documents")
gold_document_lines = gold_table("gold_document_lines")
gold_invoices = gold_table("gold_invoices")
gold_purchase_orders = gold_table("gold_purchase_orders")
gold_receipts = gold_table("gold_receipts")
gold_vendor_spend = gold_table("gold_vendor_spend")
gold_invoice_po_reconciliation = gold_table("gold_invoice_po_reconciliation")


def quarantine_invalid_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every invalid header with its reason, written to a quarantine table."""
    store = _silver_store(spark, folder, "quarantine", with_lines=False)
    store.replace(quality.quarantine_invalid_documents(store.read(SILVER_DOCUMENTS)),
                  "quarantine_invalid_documents",
                  "Documents that fail validation, with the reason, kept for review.", "quarantine")
    return store.read("quarantine_invalid_documents")


def unsupported_files_report(spark: SparkSession, folder: str) -> DataFrame:
    """Files the intake drops (unsupported or empty), written to a quarantine table."""
    store = TableStore(spark, new_work_dir(spark, "unsupported"))
    store.replace(unsupported_files(read_table(spark, folder, "doc_files")), "quarantined_files",
                  "Files the intake drops: unsupported extensions and empty files.", "quarantine")
    return store.read("quarantined_files")
