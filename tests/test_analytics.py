"""Reports over silver and gold against DuckDB statements of the same rules,
plus the laws of the approximate and sampled reports."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerlake.plans import analytics as A
from ledgerlake.plans import documents as D
from ledgerlake.plans.sql_statements import composed
from tests.conftest import assert_same_rows

EXACT = [
    "po_billed_totals", "open_purchase_orders", "duplicate_invoice_candidates",
    "po_number_near_matches", "line_level_po_match", "line_subtotal_gaps",
    "vendor_spend_month_over_month", "top_vendors_by_spend", "invoice_aging_buckets",
    "vendor_quality_rates", "spend_rollup_by_currency", "reconciliation_status_by_vendor",
    "late_arriving_documents", "spend_changes_since", "stage_latency_stats",
    "document_status_summary", "line_status_summary", "quarantine_invalid_documents",
    "item_spend_summary", "heavy_hitter_vendors", "invoice_price_variance",
    "po_consumption_by_item", "suggest_purchase_orders",
]


@pytest.mark.parametrize("name", EXACT)
@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
def test_report_matches_sql(spark, name, folder_name, request):
    folder = request.getfixturevalue(folder_name)
    assert_same_rows(getattr(A, name)(spark, folder), folder, composed(name))


@pytest.mark.parametrize("name", [
    "invoice_price_variance", "line_level_po_match", "po_billed_totals", "open_purchase_orders", "po_number_near_matches",
    "duplicate_invoice_candidates", "vendor_spend_month_over_month", "spend_changes_since", "po_consumption_by_item",
    "suggest_purchase_orders", "reconciliation_status_by_vendor"])
def test_no_report_broadcasts_documents(spark, sf001, name):
    plan = getattr(A, name)(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_quarantine_plus_valid_is_every_row(spark, odd):
    quarantined = A.quarantine_invalid_documents(spark, odd).count()
    valid = D.gold_documents(spark, odd).count()
    assert quarantined + valid == D.extractions(spark, odd).count()


def test_approx_document_counts_close_to_exact(spark, sf01):
    approx = A.approx_vendor_document_counts(spark, sf01)
    exact = D.gold_vendor_spend(spark, sf01)
    keys = ["spend_month", "vendor_name", "currency", "document_type"]
    joined = exact.join(approx, [exact[k].eqNullSafe(approx[k]) for k in keys], "full_outer")
    rows = joined.select("document_count", "approx_documents").collect()
    assert len(rows) == exact.count() == approx.count()
    for r in rows:
        if r.document_count < 10:
            assert r.approx_documents == r.document_count
        else:
            assert abs(r.approx_documents - r.document_count) <= 0.1 * r.document_count


def test_approx_quantiles_within_rank_bound(spark, odd):
    q = A.approx_invoice_total_quantiles(spark, odd)
    inv = D.gold_invoices(spark, odd).where(F.col("total_amount").isNotNull())
    totals = {}
    for r in inv.select("vendor_name", "currency", "total_amount").collect():
        totals.setdefault((r.vendor_name, r.currency), []).append(r.total_amount)
    got = q.collect()
    assert len(got) == len(totals)
    for r in got:
        values = sorted(totals[(r.vendor_name, r.currency)])
        n = len(values)
        assert r.invoices == n
        for p, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, "quantile must be a value of the group"
            assert min(abs(rank - p * n) for rank in ranks) <= 0.01 * n + 1


def test_review_sample_laws(spark, odd):
    sample = A.review_sample_by_status(spark, odd, k=3, seed=11)
    again = A.review_sample_by_status(spark, odd, k=3, seed=11)
    rows = sample.collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, again.collect()))
    assert len(set(map(tuple, rows))) == len(rows)
    headers = D.silver_documents(spark, odd).select(
        "validation_status", "document_id", "source_file_path", "extracted_at").distinct()
    population = {}
    for r in headers.collect():
        population.setdefault(r.validation_status, set()).add(tuple(r))
    per_status = {}
    for r in rows:
        assert tuple(r) in population[r.validation_status]
        per_status[r.validation_status] = per_status.get(r.validation_status, 0) + 1
    for status, members in population.items():
        assert per_status.get(status, 0) == min(3, len(members))
