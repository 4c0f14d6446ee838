"""Invoice-to-purchase-order matching."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.rules import first_match
from ledgerlake.session import shuffled

RECONCILIATION_COLUMNS = ("invoice_document_id", "invoice_number", "invoice_po_number",
                          "invoice_vendor_name", "invoice_currency", "invoice_total",
                          "purchase_order_document_id", "matched_po_number",
                          "purchase_order_vendor_name", "purchase_order_currency",
                          "purchase_order_total", "match_status")


def po_key(number: Column) -> Column:
    """Match key of a PO number: trimmed of spaces and upper-cased."""
    return F.upper(F.trim(number))


def loose_po_key(number: Column) -> Column:
    """PO number with case and every character other than A-Z and 0-9 ignored."""
    return F.regexp_replace(F.upper(number), "[^A-Z0-9]", "")


def party_key(name: Column) -> Column:
    """Vendor comparison key: trimmed of spaces and upper-cased."""
    return F.upper(F.trim(name))


def _invoice_side(invoices: DataFrame) -> DataFrame:
    return invoices.select(
        F.col("document_id").alias("invoice_document_id"), "invoice_number",
        F.col("purchase_order_number").alias("invoice_po_number"),
        F.col("vendor_name").alias("invoice_vendor_name"),
        F.col("currency").alias("invoice_currency"),
        F.col("total_amount").alias("invoice_total"),
        po_key(F.col("purchase_order_number")).alias("invoice_po_key"))


def _po_side(pos: DataFrame) -> DataFrame:
    return pos.select(
        F.col("document_id").alias("purchase_order_document_id"),
        F.col("purchase_order_number").alias("matched_po_number"),
        F.col("vendor_name").alias("purchase_order_vendor_name"),
        F.col("currency").alias("purchase_order_currency"),
        F.col("total_amount").alias("purchase_order_total"),
        po_key(F.col("purchase_order_number")).alias("po_key"))


def match_invoices_to_pos(invoices: DataFrame, pos: DataFrame) -> DataFrame:
    """Left outer equi-join of invoices to POs on the PO key; NULL never matches.

    Pairs are kept as they are: two POs with one number give two rows. The
    plan is a shuffle join on the key; adaptive execution splits a key that
    many invoices share (placeholder numbers) across tasks.
    """
    inv = _invoice_side(invoices)
    po = _po_side(pos)
    return inv.join(shuffled(po), inv["invoice_po_key"] == po["po_key"], "left")


def match_status() -> Column:
    inv_vendor, po_vendor = F.col("invoice_vendor_name"), F.col("purchase_order_vendor_name")
    inv_cur, po_cur = F.col("invoice_currency"), F.col("purchase_order_currency")
    return first_match([
        (F.col("invoice_po_number").isNull(), "INVOICE_HAS_NO_PO_NUMBER"),
        (F.col("purchase_order_document_id").isNull(), "PO_NOT_FOUND"),
        (inv_vendor.isNotNull() & po_vendor.isNotNull()
         & (party_key(inv_vendor) != party_key(po_vendor)), "VENDOR_MISMATCH"),
        (inv_cur.isNotNull() & po_cur.isNotNull() & (inv_cur != po_cur), "CURRENCY_MISMATCH"),
        (F.col("invoice_total") > F.col("purchase_order_total"), "INVOICE_EXCEEDS_PO"),
    ], "MATCHED")


def reconcile(invoices: DataFrame, pos: DataFrame) -> DataFrame:
    """One row per (invoice, matching PO) or per unmatched invoice, with a status."""
    return (match_invoices_to_pos(invoices, pos)
            .withColumn("match_status", match_status())
            .select(*RECONCILIATION_COLUMNS))


def po_billed_totals(invoices: DataFrame, pos: DataFrame) -> DataFrame:
    """Cumulative billing per PO row: all citing invoices summed.

    Invoices are aggregated per key before the join, so the join is
    many-to-one and a heavily cited PO costs one row per PO, not per pair.
    """
    billed = (invoices.where(po_key(F.col("purchase_order_number")).isNotNull())
              .groupBy(po_key(F.col("purchase_order_number")).alias("key"))
              .agg(F.count(F.lit(1)).alias("invoice_rows"),
                   F.sum("total_amount").alias("billed_sum"),
                   F.min("currency").alias("min_currency"),
                   F.max("currency").alias("max_currency")))
    po = pos.withColumn("key", po_key(F.col("purchase_order_number")))
    joined = po.join(shuffled(billed), "key", "left")
    zero = F.lit(0).cast("decimal(28,2)")
    billed_total = F.coalesce(F.col("billed_sum"), zero).cast("decimal(28,2)")
    # Some citing invoice has a non-NULL currency other than the PO's exactly
    # when the smallest or largest such currency differs from it.
    cur = F.col("currency")
    mixed = F.coalesce(cur.isNotNull() & ((F.col("min_currency") != cur)
                                          | (F.col("max_currency") != cur)), F.lit(False))
    return joined.select(
        F.col("document_id").alias("purchase_order_document_id"), "purchase_order_number",
        "currency", F.col("total_amount").alias("purchase_order_total"),
        F.coalesce(F.col("invoice_rows"), F.lit(0)).cast("bigint").alias("invoice_rows"),
        billed_total.alias("billed_total"),
        (F.col("total_amount") - billed_total).cast("decimal(28,2)").alias("remaining"),
        (billed_total > F.col("total_amount")).alias("over_billed"),
        mixed.alias("mixed_currency"))


def open_purchase_orders(invoices: DataFrame, pos: DataFrame, as_of: str = "2025-01-31") -> DataFrame:
    """POs that no invoice cites (left anti join on the PO key)."""
    cited = invoices.select(po_key(F.col("purchase_order_number")).alias("key")).where(
        F.col("key").isNotNull())
    po = pos.withColumn("key", po_key(F.col("purchase_order_number")))
    open_po = po.join(shuffled(cited), "key", "left_anti")
    return open_po.select(
        "document_id", "purchase_order_number", "vendor_name", "currency", "total_amount",
        "purchase_order_date",
        F.datediff(F.lit(as_of).cast("date"), F.col("purchase_order_date")).alias("age_days"))


def po_number_near_matches(reconciliation: DataFrame, pos: DataFrame) -> DataFrame:
    """PO suggestions for unmatched invoices by a loose key (punctuation and case ignored)."""
    unmatched = (reconciliation.where(F.col("match_status") == "PO_NOT_FOUND")
                 .withColumn("loose", loose_po_key(F.col("invoice_po_number")))
                 .where(F.col("loose") != ""))
    po = (pos.withColumn("loose", loose_po_key(F.col("purchase_order_number")))
          .where(F.col("loose") != ""))
    joined = unmatched.join(shuffled(po), "loose", "inner")
    same_vendor = (F.col("invoice_vendor_name").isNotNull() & F.col("vendor_name").isNotNull()
                   & (party_key(F.col("invoice_vendor_name")) == party_key(F.col("vendor_name"))))
    return joined.select("invoice_document_id", "invoice_po_number",
                         F.col("document_id").alias("purchase_order_document_id"),
                         "purchase_order_number", same_vendor.alias("same_vendor"))


def duplicate_invoice_candidates(invoices: DataFrame) -> DataFrame:
    """Groups of distinct invoice documents sharing vendor and invoice number.

    The per-group id list is built from ids already de-duplicated per group by
    a first aggregation; only groups with two or more distinct ids survive.
    """
    keyed = invoices.select(
        party_key(F.col("vendor_name")).alias("vendor_key"),
        F.regexp_replace(F.upper(F.col("invoice_number")), "[^\\p{L}\\p{N}]", "").alias("number_key"),
        "document_id", "total_amount", "invoice_date")
    keyed = keyed.where((F.col("vendor_key").isNotNull()) & (F.col("vendor_key") != "")
                        & F.col("number_key").isNotNull() & (F.col("number_key") != ""))
    per_doc = keyed.groupBy("vendor_key", "number_key", "document_id").agg(
        F.count(F.lit(1)).alias("rows"), F.min("invoice_date").alias("first_date"))
    groups = per_doc.groupBy("vendor_key", "number_key").agg(
        F.count(F.lit(1)).alias("documents"), F.sum("rows").alias("invoice_rows"),
        F.array_sort(F.collect_list("document_id")).alias("document_ids"),
        F.min("first_date").alias("first_invoice_date")).where(F.col("documents") >= 2)
    totals = keyed.groupBy("vendor_key", "number_key").agg(
        F.count_distinct("total_amount").alias("distinct_totals"))
    return groups.join(shuffled(totals), ["vendor_key", "number_key"], "inner").select(
        "vendor_key", "number_key", "documents", F.col("invoice_rows").cast("bigint"),
        "document_ids", "distinct_totals", "first_invoice_date")


def line_level_po_match(reconciliation: DataFrame, lines: DataFrame) -> DataFrame:
    """Invoiced against ordered quantity per item for every invoice-PO pair.

    Lines are first summed per (document, item key), so each side of the pair
    joins one row per item; the two sides then meet in a full outer join on
    (pair, item key).
    """
    pairs = (reconciliation.where(F.col("purchase_order_document_id").isNotNull())
             .select("invoice_document_id", "purchase_order_document_id").distinct())
    per_item = (lines.withColumn("item_key", F.lower(F.trim(F.col("description"))))
                .where(F.col("item_key").isNotNull())
                .groupBy("document_id", "item_key").agg(F.sum("quantity").alias("q")))
    inv = pairs.join(shuffled(per_item.withColumnRenamed("document_id", "invoice_document_id")),
                     "invoice_document_id").withColumnRenamed("q", "invoiced_quantity")
    po = pairs.join(shuffled(per_item.withColumnRenamed("document_id", "purchase_order_document_id")),
                    "purchase_order_document_id").withColumnRenamed("q", "ordered_quantity")
    keys = ["invoice_document_id", "purchase_order_document_id", "item_key"]
    both = inv.join(po, keys, "full_outer")
    inv_q, ord_q = F.col("invoiced_quantity"), F.col("ordered_quantity")
    over = F.coalesce((inv_q.isNotNull() & ord_q.isNotNull() & (inv_q > ord_q))
                      | (ord_q.isNull() & inv_q.isNotNull()), F.lit(False))
    return both.select(*keys, inv_q.cast("decimal(28,4)").alias("invoiced_quantity"),
                       ord_q.cast("decimal(28,4)").alias("ordered_quantity"),
                       over.alias("over_quantity"))


def invoice_price_variance(reconciliation: DataFrame, lines: DataFrame) -> DataFrame:
    """Invoiced against ordered unit price per item for every invoice-PO pair.

    Prices are first reduced per (document, item key) to their highest
    unit price, so each side of a pair joins one row per item; only items
    priced on both sides are reported.
    """
    pairs = (reconciliation.where(F.col("purchase_order_document_id").isNotNull())
             .select("invoice_document_id", "purchase_order_document_id").distinct())
    per_item = (lines.withColumn("item_key", F.lower(F.trim(F.col("description"))))
                .where(F.col("item_key").isNotNull() & F.col("unit_price").isNotNull())
                .groupBy("document_id", "item_key").agg(F.max("unit_price").alias("price")))
    inv = pairs.join(shuffled(per_item.withColumnRenamed("document_id", "invoice_document_id")),
                     "invoice_document_id").withColumnRenamed("price", "invoiced_unit_price")
    po = per_item.withColumnRenamed("document_id", "purchase_order_document_id").withColumnRenamed(
        "price", "ordered_unit_price")
    both = inv.join(shuffled(po), ["purchase_order_document_id", "item_key"])
    change = (F.col("invoiced_unit_price") - F.col("ordered_unit_price")).cast("decimal(19,4)")
    return both.select("invoice_document_id", "purchase_order_document_id", "item_key",
                       "invoiced_unit_price", "ordered_unit_price", change.alias("price_change"),
                       (F.col("invoiced_unit_price") > F.col("ordered_unit_price")).alias("over_priced"))
