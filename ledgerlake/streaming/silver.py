"""Incremental silver tables: extraction rows validated as they arrive.

Both streams are stateless projections (no shuffle), so a micro-batch costs
only its own rows. Rows already written keep the rules they were written
with; :func:`reprocess_documents` rebuilds under new rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators import headers, lines
from ledgerlake.sources.tables import read_increment
from ledgerlake.store import TableStore

SILVER_DOCUMENTS = "silver_documents"
SILVER_LINES = "silver_document_lines"
DOCUMENTS_COMMENT = "Every extracted document, flattened, normalized, typed and validated."
LINES_COMMENT = "One typed, validated row per line item of every silver document."


def stream_silver_documents(spark: SparkSession, extractions_path: str, store: TableStore,
                            tolerance: float = headers.DEFAULT_TOLERANCE,
                            max_files_per_trigger: int | None = None,
                            version: int | None = None, commit: bool = True) -> int:
    """Append newly arrived extraction rows to ``silver_documents``."""
    stream = read_increment(spark, extractions_path, max_files_per_trigger=max_files_per_trigger)
    docs = headers.build_documents(store.unexpired(stream), tolerance=tolerance)
    return store.append_stream(docs, SILVER_DOCUMENTS, DOCUMENTS_COMMENT, "silver",
                               version=version, commit=commit)


def stream_document_lines(spark: SparkSession, store: TableStore,
                          tolerance: float = headers.DEFAULT_TOLERANCE,
                          documents_version: int | None = None, version: int | None = None,
                          commit: bool = True) -> int:
    """Append the lines of newly appended ``silver_documents`` rows."""
    dv = documents_version or store.current_version(SILVER_DOCUMENTS)
    source = store.version_path(SILVER_DOCUMENTS, dv)
    stream = read_increment(spark, source)
    return store.append_stream(lines.build_lines(stream, tolerance), SILVER_LINES, LINES_COMMENT,
                               "silver", version=version, commit=commit)


def reprocess_documents(spark: SparkSession, extractions_path: str, store: TableStore,
                        tolerance: float = headers.DEFAULT_TOLERANCE,
                        cascade: bool = False) -> DataFrame:
    """Rebuild both silver tables from the stored extractions under new rules.

    Each table gets a fresh version and a fresh checkpoint; readers switch to
    the new version only once it is complete. Nothing is parsed or extracted
    again. Gold tables stay as they are unless ``cascade`` is set.
    """
    dv = store.next_version(SILVER_DOCUMENTS)
    stream_silver_documents(spark, extractions_path, store, tolerance, version=dv, commit=False)
    lv = store.next_version(SILVER_LINES)
    stream_document_lines(spark, store, tolerance, documents_version=dv, version=lv, commit=False)
    store.commit(SILVER_DOCUMENTS, dv, DOCUMENTS_COMMENT, "silver")
    store.commit(SILVER_LINES, lv, LINES_COMMENT, "silver")
    if cascade:
        from ledgerlake.plans.jobs import refresh_gold_tables
        refresh_gold_tables(spark, store)
    return store.read(SILVER_DOCUMENTS).select(*headers.VALIDATION_COLUMNS)
