"""Intake builds and reports against DuckDB statements of the same rules."""

from __future__ import annotations

import pytest

from ledgerlake.plans import intake as I
from ledgerlake.plans.sql_statements import composed
from tests.conftest import assert_same_rows

CASES = {
    "register_documents": I.register_documents,
    "unsupported_files_report": I.unsupported_files_report,
    "ingest_volume_by_extension": I.ingest_volume_by_extension,
    "duplicate_content_groups": I.duplicate_content_groups,
    "reupload_conflicts": I.reupload_conflicts,
    "dedupe_documents_by_content": I.dedupe_documents_by_content,
    "upsert_documents_by_path": I.latest_documents_by_path,
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
def test_intake_matches_sql(spark, name, folder_name, request):
    folder = request.getfixturevalue(folder_name)
    assert_same_rows(CASES[name](spark, folder), folder, composed(name))


def test_register_keeps_every_supported_row(spark, odd):
    files = spark.read.parquet(f"{odd}/doc_files.parquet")
    bronze = I.register_documents(spark, odd)
    unsupported = I.unsupported_files_report(spark, odd)
    dropped = unsupported.where("reason = 'UNSUPPORTED_EXTENSION'").count()
    assert bronze.count() + dropped == files.count()
    assert bronze.select("ingested_at").distinct().count() == 1


def test_dedupe_copies_sum_to_supported_rows(spark, odd):
    deduped = I.dedupe_documents_by_content(spark, odd)
    total = deduped.agg({"copies": "sum"}).first()[0]
    assert total == I.register_documents(spark, odd).count()
    assert deduped.count() == deduped.select("document_id").distinct().count()
