"""Data-quality views over the silver tables.

Per-document line figures are computed with array higher-order functions
over each header row's own ``line_items``; that keeps "each header row uses
its own lines" exact for repeated rows and needs no explode-and-regroup
shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators.headers import DEFAULT_TOLERANCE
from ledgerlake.operators.lines import item_status, item_values, typed_lines
from ledgerlake.operators.reconcile import party_key

MATCH_STATUSES = ("MATCHED", "INVOICE_HAS_NO_PO_NUMBER", "PO_NOT_FOUND", "VENDOR_MISMATCH",
                  "CURRENCY_MISMATCH", "INVOICE_EXCEEDS_PO")


def line_count(items: Column) -> Column:
    return F.when(items.isNull(), 0).otherwise(F.size(items)).cast("bigint")


def lines_with_status(items: Column, status: str | None = None, negate: bool = False,
                      tolerance: float = DEFAULT_TOLERANCE) -> Column:
    """Number of elements whose line status is (or, with ``negate``, is not) ``status``."""
    def keep(e):
        s = item_status(e, tolerance)
        return s != status if negate else s == status
    return F.coalesce(F.size(F.filter(items, keep)), F.lit(0)).cast("bigint")


def lines_amount_total(items: Column) -> Column:
    """Sum of the typed line amounts, NULLs ignored; NULL when all are NULL."""
    amounts = F.filter(F.transform(items, lambda e: item_values(e)["line_amount"]),
                       lambda a: a.isNotNull())
    total = F.aggregate(amounts, F.lit(0).cast("decimal(28,2)"),
                        lambda acc, a: (acc + a).cast("decimal(28,2)"))
    return F.when(F.size(amounts) > 0, total)


def document_status_summary(headers: DataFrame) -> DataFrame:
    return headers.groupBy("document_type", "validation_status").agg(
        F.count(F.lit(1)).alias("header_rows"),
        F.count_distinct("document_id").alias("distinct_documents"),
        F.sum("total_amount").alias("total_amount"))


def line_status_summary(headers: DataFrame) -> DataFrame:
    lines = typed_lines(headers, keep=("validation_status",))
    return lines.groupBy("validation_status", "line_validation_status").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("line_amount").alias("line_amount"))


def quarantine_invalid_documents(headers: DataFrame) -> DataFrame:
    return headers.where(F.col("validation_status") != "VALID").select(
        "document_id", "source_file_path", "extracted_at", "document_type",
        "business_document_number", "total_amount", "total_variance",
        F.col("validation_status").alias("reason"),
        lines_with_status(F.col("line_items"), "VALID", negate=True).alias("invalid_lines"))


def line_subtotal_gaps(headers: DataFrame) -> DataFrame:
    with_lines = headers.where(F.size("line_items") > 0)
    df = with_lines.select(
        "document_id", "source_file_path", "extracted_at", "validation_status", "subtotal",
        line_count(F.col("line_items")).alias("line_count"),
        lines_amount_total(F.col("line_items")).alias("lines_total"))
    gap = (F.col("subtotal") - F.col("lines_total")).cast("decimal(28,2)")
    return df.withColumn("gap", gap).withColumn(
        "consistent", F.coalesce(F.abs(F.col("gap")) <= F.lit(0.02).cast("decimal(18,6)"),
                                 F.lit(False)))


def vendor_quality_rates(headers: DataFrame) -> DataFrame:
    items = F.col("line_items")
    per_row = headers.select(
        party_key(F.col("seller_name")).alias("vendor_key"), "validation_status",
        line_count(items).alias("n_lines"),
        lines_with_status(items, "LINE_AMOUNT_MISMATCH").alias("n_line_mismatch"))
    agg = per_row.groupBy("vendor_key").agg(
        F.count(F.lit(1)).alias("documents"),
        F.count(F.when(F.col("validation_status") == "VALID", 1)).alias("valid"),
        F.count(F.when(F.col("validation_status") == "TOTAL_MISMATCH", 1)).alias("total_mismatch"),
        F.sum("n_lines").alias("lines"), F.sum("n_line_mismatch").alias("line_mismatch"))
    return agg.select("vendor_key", "documents", "valid", "total_mismatch",
                      (F.col("valid") / F.col("documents")).cast("double").alias("valid_rate"),
                      F.col("lines").cast("bigint"), F.col("line_mismatch").cast("bigint"))


def item_spend_summary(valid_headers: DataFrame) -> DataFrame:
    lines = typed_lines(valid_headers, keep=("currency",))
    keyed = lines.withColumn("item_key", F.lower(F.trim(F.col("description")))).where(
        F.col("item_key").isNotNull())
    return keyed.groupBy("item_key", "currency").agg(
        F.count(F.lit(1)).alias("line_rows"), F.sum("quantity").alias("total_quantity"),
        F.sum("line_amount").alias("total_amount"), F.min("unit_price").alias("min_unit_price"),
        F.max("unit_price").alias("max_unit_price"))


def late_arriving_documents(valid_headers: DataFrame, min_lag_days: int = 45) -> DataFrame:
    from ledgerlake.functions.values import utc_date, utc_month_start, utc_month_start_of_date
    df = valid_headers.where(F.col("document_date").isNotNull()).withColumn(
        "lag_days", F.datediff(utc_date(F.col("ingested_at")), F.col("document_date")))
    return df.where(F.col("lag_days") > min_lag_days).select(
        "document_id", "source_file_path", "document_type", "document_date", "ingested_at",
        "lag_days", utc_month_start_of_date(F.col("document_date")).alias("spend_month"),
        utc_month_start(F.col("ingested_at")).alias("arrival_month"))


def _seconds_between(start: str, end: str) -> Column:
    return (F.unix_micros(F.col(end)) - F.unix_micros(F.col(start))).cast("double") / 1e6


def _nearest_rank(col: str, p: float) -> Column:
    return F.expr(f"percentile_disc({p}) WITHIN GROUP (ORDER BY {col})")


def stage_latency_stats(extractions: DataFrame) -> DataFrame:
    """Nearest-rank p50/p95 and max of intake wait and processing time."""
    from ledgerlake.functions.values import utc_month_start
    df = extractions.select(
        utc_month_start(F.col("ingested_at")).alias("month"), "file_extension",
        _seconds_between("source_modified_at", "ingested_at").alias("wait_s"),
        _seconds_between("ingested_at", "extracted_at").alias("work_s"))
    return df.groupBy("month", "file_extension").agg(
        F.count(F.lit(1)).alias("files"),
        _nearest_rank("wait_s", 0.5).alias("wait_p50_s"),
        _nearest_rank("wait_s", 0.95).alias("wait_p95_s"), F.max("wait_s").alias("wait_max_s"),
        _nearest_rank("work_s", 0.5).alias("work_p50_s"),
        _nearest_rank("work_s", 0.95).alias("work_p95_s"), F.max("work_s").alias("work_max_s"))


def heavy_hitter_vendors(headers: DataFrame, share: float = 0.01) -> DataFrame:
    """Vendors holding at least ``share`` of all header rows.

    Counts are a partial-then-final aggregation by vendor; the total row count
    is a scalar subquery, so no row is paired with anything.
    """
    total = headers.select(F.count(F.lit(1))).scalar()
    counts = (headers.select(party_key(F.col("seller_name")).alias("vendor_key"))
              .where(F.col("vendor_key").isNotNull())
              .groupBy("vendor_key").agg(F.count(F.lit(1)).alias("approx_rows")))
    return counts.where(F.col("approx_rows") >= F.lit(share) * total)


def reconciliation_status_by_vendor(reconciliation: DataFrame) -> DataFrame:
    """One count column per match status (a pivot over the fixed status list)."""
    keyed = reconciliation.withColumn("vendor_key", party_key(F.col("invoice_vendor_name")))
    pivoted = keyed.groupBy("vendor_key").pivot("match_status", list(MATCH_STATUSES)).agg(
        F.count(F.lit(1)))
    cols = [F.coalesce(F.col(s), F.lit(0)).cast("bigint").alias(s.lower()) for s in MATCH_STATUSES]
    out = pivoted.select("vendor_key", *cols)
    return out.withColumn("pairs", sum((F.col(s.lower()) for s in MATCH_STATUSES), F.lit(0))
                          .cast("bigint"))


def review_sample_by_status(headers: DataFrame, k: int = 20, seed: int = 0) -> DataFrame:
    """Up to k candidates per status, uniformly at random and reproducible.

    Each distinct candidate gets a seeded hash as its random key, and the k
    smallest keys per status are kept. ``row_number() <= k`` lets Spark limit
    each group to k rows before the shuffle, so no status is gathered whole.
    """
    from pyspark.sql import Window
    cands = headers.select("validation_status", "document_id", "source_file_path",
                           "extracted_at").distinct()
    key = F.xxhash64(F.lit(seed), "document_id", "source_file_path", "extracted_at")
    w = Window.partitionBy("validation_status").orderBy(key, "document_id", "source_file_path",
                                                        "extracted_at")
    return (cands.withColumn("rn", F.row_number().over(w)).where(F.col("rn") <= k)
            .drop("rn"))
