"""Rebuilds and runs in any order: each path once, chosen tables only, gold up to date again."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from ledgerlake.operators import curated, headers
from ledgerlake.plans import jobs
from ledgerlake.schema import ExtractionSchema, FieldSpec, default_schema
from ledgerlake.sources.tables import read_increment
from ledgerlake.store import TableStore
from ledgerlake.streaming import documents, merges, silver
from tests.test_streaming import deliver, same_rows


def one_row_per_path(store, *tables):
    paths = [sorted(r[0] for r in store.read(name).select("source_file_path").collect()) for name in tables]
    assert paths[0] == sorted(set(paths[0])) and all(other == paths[0] for other in paths)
    return paths[0]


STAGE_TABLES = ("bronze_documents", "silver_parsed_documents", "silver_extracted_documents", "silver_documents")


def test_intake_rebuilds_and_full_runs_in_any_order(spark, sf001, scratch, deliver, monkeypatch):
    source, send, n = deliver(sf001, "doc_files", "modificationTime")
    store = TableStore(spark, f"{scratch}/store")

    def process():
        documents.process_documents(spark, read_increment(spark, source), store)

    send(0)
    merges.ingest_new_files(spark, read_increment(spark, source), store)
    waiting = store.read("bronze_documents").count()
    assert waiting and not store.has("silver_documents")
    send(1)
    with monkeypatch.context() as patch:   # a run that stops inside the stages
        patch.setattr(documents.lines, "build_lines", lambda *_: 1 / 0)
        with pytest.raises(Exception):
            process()
    process()
    assert len(one_row_per_path(store, *STAGE_TABLES)) > waiting

    # All documents fail under a tolerance below zero, so the gold tables are out of date.
    gold = store.read("gold_documents").count()
    report = jobs.refresh_selected_tables(spark, store, ["silver_documents", "silver_document_lines"], tolerance=-1)
    outcome = {r.table_name: r for r in report.collect()}
    assert outcome["silver_documents"].outcome == "REBUILT" and outcome["silver_documents"].valid_rows == 0
    assert outcome["gold_documents"].outcome == "EXCLUDED" and outcome["gold_documents"].row_count == gold > 0
    process()
    assert store.read("gold_documents").count() == 0

    jobs.refresh_selected_tables(spark, store, ["silver_documents"], tolerance=0.02)
    for i in range(2, n):
        send(i)
    process()
    one_row_per_path(store, *STAGE_TABLES)
    assert same_rows(store.read("gold_documents"), curated.valid_documents(store.read("silver_documents")))
    versions = {name: store.contents(name) for name in (*documents.STAGES, *jobs.GOLD_TABLES)}
    process()
    assert {name: store.contents(name) for name in versions} == versions

    traced = documents.trace_files(spark.read.parquet(f"{sf001}/doc_files.parquet"), store)
    assert traced.where("published").count() == store.read("gold_documents").count()
    assert traced.where("supported and parse_error is null and validation_status is null").count() == 0
    assert traced.where("not supported and (published or validation_status is not null)").count() == 0


def test_gold_follows_a_backfill_without_cascade(spark, sf001, scratch, deliver):
    source, send, _ = deliver(sf001, "doc_files", "modificationTime")
    store = TableStore(spark, f"{scratch}/store")
    send(0)
    documents.process_documents(spark, read_increment(spark, source), store)
    silver.reprocess_documents(spark, store.version_path("silver_extracted_documents", 1), store, tolerance=-1)
    assert store.read("gold_documents").count() > 0
    documents.process_documents(spark, read_increment(spark, source), store)
    assert store.read("gold_documents").count() == 0


def test_expired_documents_leave_every_table(spark, odd, scratch):
    """What stays equals tables built from the unexpired rows alone; old versions of this run are gone."""
    def build(store, extracted):
        store.replace(extracted, jobs.EXTRACTED)
        for name in jobs.INPUTS:
            jobs.rebuild_table(store, name)

    extracted = spark.read.parquet(f"{odd}/doc_extractions.parquet")
    store, expected = TableStore(spark, f"{scratch}/store"), TableStore(spark, f"{scratch}/expected")
    build(store, extracted)
    cutoff = dt.datetime(2024, 4, 1, tzinfo=dt.timezone.utc)
    build(expected, extracted.where("ingested_at >= timestamp'2024-04-01 00:00:00+00:00'"))
    report, left = jobs.apply_retention(store, cutoff)
    rows = {r.table_name: r for r in report.collect()}
    assert left == [] and len(rows) == 10 and rows[jobs.EXTRACTED].rows_before == extracted.count() > rows[jobs.EXTRACTED].rows_after
    for name in rows:
        assert same_rows(store.read(name), expected.read(name)) and len(store.committed_versions(name)) == 1

    versions = {name: store.contents(name) for name in rows}
    again, _ = jobs.apply_retention(store, cutoff)
    assert {name: store.contents(name) for name in rows} == versions
    assert again.where("rows_before != rows_after").count() == 0
    # A backfill from the source reads the expired rows again and leaves them out.
    silver.reprocess_documents(spark, f"{odd}/doc_extractions.parquet", store)
    assert store.read("silver_documents").count() == rows["silver_documents"].rows_after

    other = TableStore(spark, f"{scratch}/expected")   # versions of an earlier run are named, not deleted
    _, left = jobs.apply_retention(other, dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc))
    assert len(left) == 10 and all(other.exists(folder) for folder in left)
    assert all(other.read(name).count() == 0 for name in rows)


def test_unknown_table_is_refused(spark, scratch):
    with pytest.raises(ValueError, match="bronze_documents"):
        jobs.refresh_selected_tables(spark, TableStore(spark, scratch), ["bronze_documents"])


# A made-up order with two lines that no default field reads.
ORDER = ["Purchase Order", "Example Supply GmbH", "PO Number: PO-77", "Cost Center: 4711", "Approval Date: March 4, 2024",
         "Ship To: 1 Sample Street", "Total: 1,250.50 EUR"]
ITEMS = ["Line\tDescription\tQty\tUnit Price\tAmount\tSKU", "1\tring\t2\t5.00\t10.00\tR-1", "2\tbolt\t1\t3.00\t3.00\tB-2"]


@pytest.fixture(scope="module")
def parsed(spark):
    elements = [(1, i, "text", t) for i, t in enumerate(ORDER)] + [(1, len(ORDER) + i, "table_row", t) for i, t in enumerate(ITEMS)]
    now = dt.datetime(2024, 1, 1)
    rows = [("a", "/a.pdf", "a.pdf", "pdf", 1, now, now, (1, elements, None), now),
            ("b", "/b.png", "b.png", "png", 1, now, now, (None, None, "no decoder for image content"), now)]
    return spark.createDataFrame(rows, (
        "document_id string, source_file_path string, source_file_name string, file_extension string, file_size_bytes long, "
        "source_modified_at timestamp, ingested_at timestamp, parsed_document struct<page_count:int,elements:array<struct<"
        "page:int,position:int,kind:string,text:string>>,error:string>, parsed_at timestamp"))


def payloads(spark, scratch, parsed, schema):
    store = TableStore(spark, scratch)
    store.replace(parsed, jobs.PARSED)
    rows = jobs.reextract_documents(store, schema).collect()
    assert {r.document_id: r.validation_status for r in rows}["b"] == "MISSING_DOCUMENT_TYPE"
    assert store.read("silver_documents").count() == 2 and store.has("gold_vendor_spend")
    return {r.document_id: json.loads(r.extracted_document)["response"] for r in rows}


def test_a_field_in_or_out_of_the_schema_changes_no_other(spark, scratch, parsed):
    base = default_schema()
    before = payloads(spark, f"{scratch}/base", parsed, base)
    added = (FieldSpec("cost_center", "integer"), FieldSpec("approval_date", "string"), FieldSpec("ship", "string"), FieldSpec("total", "number"))
    changed = ExtractionSchema(tuple(f for f in base.header if f.name not in ("document_type", "ship_to_address")) + added,
                               tuple(f for f in base.items if f.name != "quantity") + (FieldSpec("sku", "string", "line_items"),))
    after = payloads(spark, f"{scratch}/changed", parsed, changed)

    new = {f.name: after["a"].pop(f.name)["value"] for f in added}
    assert new == {"cost_center": 4711, "approval_date": "2024-03-04", "ship": None, "total": 1250.5}
    assert [item.pop("sku")["value"] for item in after["a"]["line_items"]] == ["R-1", "B-2"]
    for name in ("document_type", "ship_to_address"):
        assert before["a"].pop(name)["value"] is not None
    for item in before["a"]["line_items"]:
        assert item.pop("quantity")["value"] is not None
    assert after["a"] == before["a"]
    assert after["b"].pop("line_items") == [] and all(v == {"value": None} for v in after["b"].values())


def test_lines_of_a_hot_document(spark, monkeypatch):
    """An id that holds most rows is joined apart from the others; every line still meets every header."""
    lines = spark.createDataFrame([(i, n) for i, copies in (("hot", 40), ("cold", 2), ("bad", 3)) for n in range(copies)], "document_id string, line_number int")
    for name in curated.GOLD_LINE_COLUMNS:
        if name not in lines.columns:
            lines = lines.withColumn(name, F.lit(None).cast("string"))
    docs = spark.createDataFrame([("hot", "VALID")] * 40 + [("cold", "VALID")] * 2 + [("bad", "TOTAL_MISMATCH")], "document_id string, validation_status string")
    monkeypatch.setattr(curated, "HOT_SHARE", 2)
    counts = {r.document_id: r["count"] for r in curated.valid_document_lines(lines, docs).groupBy("document_id").count().collect()}
    assert counts == {"hot": 1600, "cold": 4}


def test_status_boundaries(spark):
    """Exact cents around the tolerance, from hand-written payloads."""
    def payload(total, **more):
        fields = {"document_type": "invoice", "document_number": "1", "subtotal": 10, "total_amount": total} | more
        return json.dumps({"response": {name: {"value": value} for name, value in fields.items()}})

    cases = [(payload(10.02), "VALID"), (payload(10.03), "TOTAL_MISMATCH"), (payload(9.98), "VALID"), (payload(9.97), "TOTAL_MISMATCH"),
             (payload(-0.01), "INVALID_TOTAL_AMOUNT"), (payload(0, subtotal=None), "VALID"), (payload(8, discount_amount=-2), "VALID"),
             (payload(10, document_type=""), "UNSUPPORTED_DOCUMENT_TYPE"), (payload(10, document_type=None), "MISSING_DOCUMENT_TYPE"),
             (payload(10, document_number=" "), "VALID"), (payload(10, document_number=None), "MISSING_DOCUMENT_NUMBER"), (payload(None), "MISSING_TOTAL_AMOUNT")]
    rows = spark.createDataFrame([(str(i), text) for i, (text, _) in enumerate(cases)], "source_file_path string, extracted_document string")
    found = headers.normalized_headers(rows).select("source_file_path", "validation_status").collect()
    assert [s for _, s in sorted(((int(p), s) for p, s in found))] == [status for _, status in cases]
