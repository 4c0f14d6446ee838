"""Audits of the parse, extraction and review stages."""

from __future__ import annotations

import json
import re

import pytest
from pyspark.sql import functions as F
from ledgerlake.operators import audit
from ledgerlake.plans import audit as A
from ledgerlake.plans.sql_statements import composed
from tests.conftest import assert_same_rows

CASES = {
    "mask_card_numbers": A.mask_card_numbers,
    "field_fill_rates": A.field_fill_rates,
    "unknown_extraction_fields": A.unknown_extraction_fields,
    "parse_error_summary": A.parse_error_summary,
    "review_conflicts": A.review_conflicts,
    "label_coverage": A.label_coverage,
    "upsert_silver_documents": A.current_documents_by_path,
    "canonicalize_values": A.canonicalize_values,
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
def test_audit_matches_sql(spark, name, folder_name, request):
    folder = request.getfixturevalue(folder_name)
    df = CASES[name](spark, folder)
    if name == "canonicalize_values":
        df = df.drop("raw_total")
    assert_same_rows(df, folder, composed(name))


def _digits_run(text: str) -> int:
    runs = re.findall(r"[0-9]+", text.replace(" ", "").replace("-", ""))
    return max((len(r) for r in runs), default=0)


def test_reextraction_diffs_compare_json_values(spark):
    rows = [
        ("d1", "/a.pdf", "2024-01-01 00:00:00",
         json.dumps({"response": {"subtotal": {"value": 10.0}, "seller_name": {"value": "Acme"},
                                  "line_items": [{"amount": {"value": 1}}]}})),
        ("d1", "/a.pdf", "2024-02-01 00:00:00",
         '{"response": {"subtotal": {"value": 10.00}, "seller_name": {"value": "ACME"}, '
         '"notes": {"value": null}, "line_items": [{"amount": {"value": 2}}]}}'),
        ("d2", "/b.pdf", "2024-01-01 00:00:00", '{"response": {"total_amount": {"value": 5}}}'),
        ("d2", "/b.pdf", "2024-01-01 00:00:00", '{"response": {"total_amount": {"value": 6}}}'),
    ]
    df = spark.createDataFrame(rows, "document_id string, source_file_path string, ts string, "
                                     "extracted_document string").withColumn(
        "extracted_at", F.col("ts").cast("timestamp"))
    got = {(r.source_file_path, r.field_name): (r.first_value, r.last_value)
           for r in audit.reextraction_diffs(df).collect()}
    assert got == {("/a.pdf", "seller_name"): ('"Acme"', '"ACME"'),
                   ("/a.pdf", "line_items"): ('[{"amount":{"value":1}}]', '[{"amount":{"value":2}}]')}
