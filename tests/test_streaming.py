"""Incremental jobs: deliveries in several waves, restarts and reruns give the
batch result."""

from __future__ import annotations

import os
import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerlake.plans import audit as A
from ledgerlake.plans import documents as D
from ledgerlake.plans import intake as I
from ledgerlake.plans.jobs import refresh_gold_tables
from ledgerlake.sources.files import file_stream
from ledgerlake.sources.tables import read_increment
from ledgerlake.store import TableStore
from ledgerlake.streaming import merges, silver

SKIP = ("processed_at", "ingested_at", "line_items", "extracted_document", "document_content")


def same_rows(a, b, skip=SKIP):
    cols = [c for c in a.columns if c in b.columns and c not in skip]
    return (a.select(*cols).exceptAll(b.select(*cols)).count() == 0
            and b.select(*cols).exceptAll(a.select(*cols)).count() == 0)


def waves(spark, folder, table, order_col, n=3):
    df = spark.read.parquet(f"{folder}/{table}.parquet")
    t = F.unix_micros(F.col(order_col)).cast("double")
    cuts = df.select(t.alias("t")).approxQuantile("t", [i / n for i in range(1, n)], 0.0)
    bounds = [None, *cuts, None]
    parts = []
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (t > lo)
        if hi is not None:
            cond = cond & (t <= hi)
        parts.append(df.where(cond))
    return parts


@pytest.fixture()
def deliver(spark, scratch):
    def make(folder, table, order_col):
        source = f"{scratch}/arrivals"
        parts = waves(spark, folder, table, order_col)

        def send(i):
            parts[i].write.mode("append").parquet(source)
        return source, send, len(parts)
    return make


def test_silver_streams_equal_batch_and_rerun_adds_nothing(spark, odd, scratch, deliver):
    source, send, n = deliver(odd, "doc_extractions", "extracted_at")
    store = TableStore(spark, f"{scratch}/store")
    for i in range(n):
        send(i)
        silver.stream_silver_documents(spark, source, store)
        silver.stream_document_lines(spark, store)
    docs = store.read(silver.SILVER_DOCUMENTS)
    count = docs.count()
    assert same_rows(docs, D.silver_documents(spark, odd))
    assert same_rows(store.read(silver.SILVER_LINES), D.silver_document_lines(spark, odd))
    silver.stream_silver_documents(spark, source, store)
    silver.stream_document_lines(spark, store)
    assert store.read(silver.SILVER_DOCUMENTS).count() == count
    assert store.properties(silver.SILVER_DOCUMENTS)["quality"] == "silver"


def test_backfill_rebuilds_with_new_tolerance(spark, sf001, scratch, deliver):
    source, send, n = deliver(sf001, "doc_extractions", "extracted_at")
    store = TableStore(spark, f"{scratch}/store")
    for i in range(n):
        send(i)
        silver.stream_silver_documents(spark, source, store)
        silver.stream_document_lines(spark, store)
    refresh_gold_tables(spark, store)
    gold_before = store.current_version("gold_documents")
    strict = silver.reprocess_documents(spark, source, store, tolerance=0.0)
    assert store.current_version("gold_documents") == gold_before
    assert strict.count() == D.extractions(spark, sf001).count()
    loose = silver.reprocess_documents(spark, source, store, tolerance=0.02, cascade=True)
    assert same_rows(loose, D.document_validation(spark, sf001))
    assert store.current_version("gold_documents") > gold_before
    assert strict.where("validation_status = 'TOTAL_MISMATCH'").count() >= loose.where(
        "validation_status = 'TOTAL_MISMATCH'").count()


@pytest.mark.parametrize("job,batch", [
    (merges.stream_vendor_spend, D.gold_vendor_spend),
    (merges.stream_reconciliation, D.gold_invoice_po_reconciliation),
    (merges.upsert_silver_documents, A.current_documents_by_path),
])
def test_merge_streams_equal_batch(spark, odd, scratch, deliver, job, batch):
    source, send, n = deliver(odd, "doc_extractions", "extracted_at")
    store = TableStore(spark, f"{scratch}/store")
    for i in range(n):
        send(i)
        result = job(spark, source, store)
    assert same_rows(result, batch(spark, odd))
    again = job(spark, source, store)
    assert same_rows(again, result)


def test_a_batch_rewrites_only_its_own_buckets(spark, sf001, scratch):
    """One late invoice changes one month; all other months keep the files they had."""
    source, store = f"{scratch}/arrivals", TableStore(spark, f"{scratch}/store")
    whole = spark.read.parquet(f"{sf001}/doc_extractions.parquet")
    late = D.gold_invoices(spark, sf001).where("invoice_date is not null").select("document_id").first()[0]
    whole.where(F.col("document_id") != late).write.parquet(source)
    merges.stream_vendor_spend(spark, source, store)
    before = set(store.read("gold_vendor_spend").inputFiles())
    whole.where(F.col("document_id") == late).write.mode("append").parquet(source)
    result = merges.stream_vendor_spend(spark, source, store)
    assert same_rows(result, D.gold_vendor_spend(spark, sf001))
    new = [f for f in result.inputFiles() if f not in before]
    assert len({f.rpartition("/")[0] for f in new}) == 1 < len(before)


def test_upsert_by_path_equals_batch(spark, odd, scratch, deliver):
    source, send, n = deliver(odd, "doc_files", "modificationTime")
    store = TableStore(spark, f"{scratch}/store")
    for i in range(n):
        send(i)
        result = merges.upsert_documents_by_path(spark, source, store)
    assert same_rows(result, I.latest_documents_by_path(spark, odd))


def test_ingest_from_folder_tracks_paths(spark, scratch):
    inbox = f"{scratch}/inbox"
    os.makedirs(f"{inbox}/sub")
    store = TableStore(spark, f"{scratch}/store")

    def write(name, data, age_days=0):
        path = f"{inbox}/{name}"
        with open(path, "wb") as fh:
            fh.write(data)
        stamp = time.time() - age_days * 86400
        os.utime(path, (stamp, stamp))

    # Made-up file contents for the test.
    write("a.pdf", b"%PDF-1.4 first")
    write("sub/b.PDF", b"%PDF-1.4 second", age_days=400)
    write("notes.txt", b"not a document")
    first = merges.ingest_new_files(spark, file_stream(spark, inbox), store,
                                   paths_unique_per_batch=True)
    assert sorted(r.source_file_name for r in first.collect()) == ["a.pdf", "b.PDF"]
    write("a.pdf", b"%PDF-1.4 re-upload with new bytes")
    write("c.docx", b"PK new file")
    second = merges.ingest_new_files(spark, file_stream(spark, inbox), store,
                                   paths_unique_per_batch=True)
    names = sorted(r.source_file_name for r in second.collect())
    assert names == ["a.pdf", "b.PDF", "c.docx"]
    kept = second.where("source_file_name = 'a.pdf'").first()
    assert bytes(kept.document_content) == b"%PDF-1.4 first"
    third = merges.ingest_new_files(spark, file_stream(spark, inbox), store,
                                   paths_unique_per_batch=True)
    assert third.count() == 3


def test_documents_after_a_backfill_and_a_crash_reach_every_table(
        spark, sf001, scratch, deliver, monkeypatch):
    from ledgerlake.streaming import documents
    source, send, n = deliver(sf001, "doc_files", "modificationTime")
    store = TableStore(spark, f"{scratch}/store")

    def process():
        documents.process_documents(spark, read_increment(spark, source), store)

    def paths(name):
        return sorted(r[0] for r in store.read(name).select("source_file_path").collect())

    def crash(*_):
        raise RuntimeError("lost before gold was refreshed")

    send(0)
    process()
    first = paths("silver_documents")
    silver.reprocess_documents(spark, store.version_path("silver_extracted_documents", 1), store,
                               cascade=True)
    for i in range(1, n):
        send(i)
    with monkeypatch.context() as patch:
        patch.setattr(documents, "refresh_gold_tables", crash)
        with pytest.raises(RuntimeError):
            process()
    process()
    assert len(first) < len(paths("silver_documents"))
    assert paths("silver_documents") == paths("silver_extracted_documents")
    valid = store.read("silver_documents").where("validation_status = 'VALID'")
    assert same_rows(store.read("gold_documents"), valid)
    ids = store.read("silver_documents").select("document_id").distinct()
    assert store.read("silver_document_lines").join(ids, "document_id", "left_anti").count() == 0


def test_dedupe_stream_equals_batch(spark, odd, scratch, deliver):
    source, send, n = deliver(odd, "doc_files", "modificationTime")
    store = TableStore(spark, f"{scratch}/store")
    for i in range(n):
        send(i)
        result = merges.dedupe_documents_by_content(spark, read_increment(spark, source), store)
    assert same_rows(result, I.dedupe_documents_by_content(spark, odd))
    again = merges.dedupe_documents_by_content(spark, read_increment(spark, source), store)
    assert same_rows(again, result)


def test_published_tables_carry_quality(spark, sf001):
    from ledgerlake.plans import published
    df = published.gold_invoice_po_reconciliation(spark, sf001)
    assert same_rows(df, D.gold_invoice_po_reconciliation(spark, sf001))
    quarantined = published.quarantine_invalid_documents(spark, sf001)
    assert quarantined.where("reason = 'VALID'").count() == 0
