"""Spend analytics over valid invoices and receipts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.session import shuffled

SPEND_KEYS = ("spend_month", "vendor_name", "currency", "document_type")
SPEND_COLUMNS = (*SPEND_KEYS, "document_count", "subtotal_amount", "tax_amount",
                 "shipping_amount", "total_spend")
SPEND_TYPES = ("invoice", "receipt")


def month_start(col: Column) -> Column:
    """Midnight UTC on the first day of a date's month, as a TIMESTAMP."""
    from ledgerlake.functions.values import utc_month_start_of_date
    return utc_month_start_of_date(col)


def spend_headers(valid: DataFrame) -> DataFrame:
    """The headers that count as spend: valid invoices and receipts."""
    return (valid.where(F.col("document_type").isin(*SPEND_TYPES))
            .withColumn("spend_month", month_start(F.col("document_date")))
            .withColumn("vendor_name", F.col("seller_name")))


def vendor_spend(valid: DataFrame) -> DataFrame:
    """Monthly spend per vendor, currency and type.

    A distinct document count plus four sums: Spark plans this as a partial
    aggregation on (group, document_id) followed by a pre-aggregated shuffle on
    the group keys, so a vendor with a large share of documents is spread over
    tasks by document id before its final merge.
    """
    return (spend_headers(valid).groupBy(*SPEND_KEYS).agg(
        F.count_distinct("document_id").alias("document_count"),
        F.sum("subtotal").alias("subtotal_amount"),
        F.sum("tax_amount").alias("tax_amount"),
        F.sum("shipping_amount").alias("shipping_amount"),
        F.sum("total_amount").alias("total_spend")).select(*SPEND_COLUMNS))


def approx_vendor_document_counts(valid: DataFrame, log_entries: int = 14) -> DataFrame:
    """Distinct documents per spend group from theta sketches.

    A sketch holds up to 2 to the power of ``log_entries`` digests: smaller groups are counted exactly,
    larger ones to about one percent.
    """
    return (spend_headers(valid).groupBy(*SPEND_KEYS).agg(
        F.theta_sketch_estimate(F.theta_sketch_agg("document_id", log_entries)).cast("bigint").alias("approx_documents")))


def _month_index(col: Column) -> Column:
    return F.year(col) * 12 + F.month(col)


def month_over_month(spend: DataFrame) -> DataFrame:
    """Change of spend against the calendar month just before, per series.

    A self-join on (series, month index - 1) rather than ``lag``: a gap month
    is then never bridged, and there is no per-series window that would put a
    long series in one task.
    """
    cur = (spend.where(F.col("spend_month").isNotNull())
           .select(*SPEND_KEYS, "total_spend", _month_index(F.col("spend_month")).alias("m")))
    prev = cur.select(F.col("vendor_name").alias("p_vendor"), F.col("currency").alias("p_currency"),
                      F.col("document_type").alias("p_type"), (F.col("m") + 1).alias("p_m"),
                      F.col("total_spend").alias("previous_spend"))
    cond = (cur["vendor_name"].eqNullSafe(prev["p_vendor"])
            & cur["currency"].eqNullSafe(prev["p_currency"])
            & cur["document_type"].eqNullSafe(prev["p_type"])
            & (cur["m"] == prev["p_m"]))
    joined = cur.join(shuffled(prev), cond, "left")
    change = (F.col("total_spend") - F.col("previous_spend")).cast("decimal(28,2)")
    ratio = F.when(F.col("previous_spend").isNull() | (F.col("previous_spend") == 0), None).otherwise(
        (F.col("total_spend") - F.col("previous_spend")).cast("double")
        / F.col("previous_spend").cast("double"))
    return joined.select(*SPEND_KEYS, "total_spend", "previous_spend", change.alias("change"),
                         ratio.alias("change_ratio"))


def top_vendors_by_spend(valid: DataFrame, k: int = 10) -> DataFrame:
    """The k largest vendors by spend per currency and calendar year (ties kept).

    Vendors are first aggregated, so the rank window runs over one row per
    vendor within a (currency, year); that is bounded by the vendor count.
    """
    base = spend_headers(valid).where(
        F.col("vendor_name").isNotNull() & F.col("currency").isNotNull()
        & F.col("total_amount").isNotNull() & F.col("document_date").isNotNull())
    per_vendor = base.groupBy("currency", F.year("document_date").alias("year"), "vendor_name").agg(
        F.sum("total_amount").alias("spend"), F.count_distinct("document_id").alias("documents"))
    w = Window.partitionBy("currency", "year").orderBy(F.col("spend").desc())
    ranked = per_vendor.withColumn("rank", F.rank().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select("currency", "year", "vendor_name", "spend",
                                                  "documents", "rank")


def spend_rollup_by_currency(valid: DataFrame) -> DataFrame:
    """Spend per currency, year and month with year and currency subtotals.

    ``rollup`` gives the three levels in one aggregation; the grand total level
    is dropped because amounts are never added across currencies.
    """
    base = spend_headers(valid).where(F.col("document_date").isNotNull()).select(
        "currency", F.year("document_date").alias("year"), F.month("document_date").alias("month"),
        "document_id", "total_amount")
    rolled = base.rollup("currency", "year", "month").agg(
        F.grouping_id().alias("gid"),
        F.count_distinct("document_id").alias("documents"),
        F.sum("total_amount").alias("total_spend"))
    level = (F.when(F.col("gid") == 0, "month").when(F.col("gid") == 1, "year")
             .when(F.col("gid") == 3, "currency"))
    return (rolled.where(F.col("gid") != 7)
            .select(level.alias("level"), "currency", F.col("year").cast("int"),
                    F.col("month").cast("int"), "documents", "total_spend"))


AGING_BUCKETS = ("no_due_date", "not_due", "1-30", "31-60", "61-90", "90+")


def invoice_aging_buckets(invoices: DataFrame, as_of: str = "2025-01-31") -> DataFrame:
    """Invoice counts and amounts per currency and days-past-due bucket."""
    days = F.datediff(F.lit(as_of).cast("date"), F.col("due_date"))
    bucket = (F.when(F.col("due_date").isNull(), "no_due_date").when(days <= 0, "not_due")
              .when(days <= 30, "1-30").when(days <= 60, "31-60").when(days <= 90, "61-90")
              .otherwise("90+"))
    return (invoices.withColumn("bucket", bucket).groupBy("currency", "bucket")
            .agg(F.count(F.lit(1)).alias("invoices"), F.sum("total_amount").alias("amount")))


def approx_invoice_total_quantiles(invoices: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of invoice totals per vendor and currency.

    ``percentile_approx`` keeps a bounded sketch per group, so a large vendor
    costs memory by accuracy, not by its row count.
    """
    base = invoices.where(F.col("total_amount").isNotNull())
    q = F.percentile_approx("total_amount", [0.5, 0.9, 0.99], accuracy)
    agg = base.groupBy("vendor_name", "currency").agg(
        F.count(F.lit(1)).alias("invoices"), q.alias("q"))
    return agg.select("vendor_name", "currency", "invoices",
                      F.col("q")[0].cast("decimal(18,2)").alias("p50"),
                      F.col("q")[1].cast("decimal(18,2)").alias("p90"),
                      F.col("q")[2].cast("decimal(18,2)").alias("p99"))


def spend_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Groups whose count or spend changed between two spend tables."""
    b = before.select(*[F.col(k).alias(f"b_{k}") for k in SPEND_KEYS],
                      F.col("document_count").alias("count_before"),
                      F.col("total_spend").alias("spend_before"))
    cond = None
    for k in SPEND_KEYS:
        c = after[k].eqNullSafe(b[f"b_{k}"])
        cond = c if cond is None else cond & c
    joined = after.join(shuffled(b), cond, "left")
    changed = ~(F.col("document_count").eqNullSafe(F.col("count_before"))
                & F.col("total_spend").eqNullSafe(F.col("spend_before")))
    zero = F.lit(0).cast("decimal(28,2)")
    delta = (F.coalesce(F.col("total_spend"), zero) - F.coalesce(F.col("spend_before"), zero))
    return joined.where(changed).select(
        *SPEND_KEYS, "count_before", F.col("document_count").alias("count_after"),
        "spend_before", F.col("total_spend").alias("spend_after"),
        delta.cast("decimal(28,2)").alias("delta"))


def spend_parts(valid: DataFrame) -> DataFrame:
    """Spend pre-aggregated per (group, document): the exact-distinct state.

    Parts of any number of batches recombine into spend with
    :func:`spend_from_parts`; that is what lets a stream keep exact distinct
    document counts while late documents keep arriving.
    """
    return spend_headers(valid).groupBy(*SPEND_KEYS, "document_id").agg(
        F.sum("subtotal").alias("subtotal_amount"), F.sum("tax_amount").alias("tax_amount"),
        F.sum("shipping_amount").alias("shipping_amount"),
        F.sum("total_amount").alias("total_spend"))


def spend_from_parts(parts: DataFrame) -> DataFrame:
    return parts.groupBy(*SPEND_KEYS).agg(
        F.count_distinct("document_id").alias("document_count"),
        F.sum("subtotal_amount").cast("decimal(28,2)").alias("subtotal_amount"),
        F.sum("tax_amount").cast("decimal(28,2)").alias("tax_amount"),
        F.sum("shipping_amount").cast("decimal(28,2)").alias("shipping_amount"),
        F.sum("total_spend").cast("decimal(28,2)").alias("total_spend")).select(*SPEND_COLUMNS)
