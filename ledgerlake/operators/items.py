"""Purchase orders and invoices compared by their items."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.operators.headers import PAYLOAD, normalized_headers
from ledgerlake.operators.lines import item_values
from ledgerlake.operators.reconcile import party_key, po_key
from ledgerlake.session import shuffled


def itemized_documents(extracted: DataFrame) -> DataFrame:
    """Valid invoices and purchase orders, each document once, with its ``items``.

    Of several extractions the latest valid one counts (ties: greatest payload text). An item has the
    ``item_key`` (lower-cased description, may be null) and the ``quantity`` of one line. ``number_key``
    is the order number that an invoice cites or an order has, as a match key.
    """
    valid = normalized_headers(extracted.withColumn("payload_text", F.col(PAYLOAD).cast("string"))).where(
        (F.col("validation_status") == "VALID") & F.col("document_type").isin("invoice", "purchase_order"))

    def item(line):
        values = item_values(line)
        return F.struct(F.lower(values["description"]).alias("item_key"), values["quantity"].alias("quantity"))

    number = F.when(F.col("document_type") == "invoice", F.col("purchase_order_number")).otherwise(F.col("business_document_number"))
    kept = F.struct(number.alias("purchase_order_number"), po_key(number).alias("number_key"), party_key(F.col("seller_name")).alias("vendor_key"),
                    "currency", "total_amount", F.transform("line_items", item).alias("items"))
    return valid.groupBy("document_type", "document_id").agg(
        F.max_by(kept, F.struct("extracted_at", "payload_text")).alias("d")).select("document_type", "document_id", "d.*")


def _quantities(documents: DataFrame, *keys: str) -> DataFrame:
    items = documents.select("document_id", *keys, F.inline("items")).where("item_key is not null")
    return items.groupBy("document_id", *keys, "item_key").agg(F.sum("quantity").alias("quantity"))


def po_consumption_by_item(documents: DataFrame) -> DataFrame:
    """Per order and item the quantity ordered and the quantity on all invoices that cite the order.

    ``documents`` come from :func:`itemized_documents`. Invoices are summed per order number and item
    before the join, so a number that many invoices cite costs one row per item.
    """
    invoiced = _quantities(documents.where("document_type = 'invoice' and number_key is not null"), "number_key").groupBy(
        "number_key", "item_key").agg(F.count("*").alias("invoices"), F.sum("quantity").alias("invoiced"))
    ordered = _quantities(documents.where("document_type = 'purchase_order'"), "purchase_order_number", "number_key")
    both = ordered.join(shuffled(invoiced), ["number_key", "item_key"], "left")
    quantity, used = F.col("quantity").cast("decimal(28,4)"), F.coalesce("invoiced", F.lit(0)).cast("decimal(28,4)")
    remaining = (quantity - used).cast("decimal(28,4)")
    return both.select(
        F.col("document_id").alias("purchase_order_document_id"), "purchase_order_number", "item_key",
        quantity.alias("ordered_quantity"), F.coalesce("invoices", F.lit(0)).alias("invoices"), used.alias("invoiced_quantity"),
        remaining.alias("remaining_quantity"), F.coalesce(remaining < 0, F.lit(False)).alias("over_invoiced"))


def _baskets(documents: DataFrame) -> DataFrame:
    """Documents with a vendor, a currency and named items; equal item sets share a ``basket``."""
    keys = F.array_sort(F.array_distinct(F.filter(F.col("items.item_key"), lambda key: key.isNotNull())))
    whole = documents.withColumn("keys", keys).where((F.size("keys") > 0) & F.col("vendor_key").isNotNull() & F.col("currency").isNotNull())
    return whole.withColumn("basket", F.sha2(F.to_json(F.struct("vendor_key", "currency", "keys")), 256))


def suggest_purchase_orders(documents: DataFrame) -> DataFrame:
    """For each invoice that cites no known order, the order of its vendor and currency with most of its items.

    Ties go to the nearest total, then to the smallest id. Documents with equal item sets are first put
    into one basket, and baskets meet through the items they share. Inside a basket the order with
    the nearest total is a neighbour in the order of totals, so invoices and orders are never paired.
    ``documents`` come from :func:`itemized_documents`.
    """
    orders = documents.where("document_type = 'purchase_order'")
    known = orders.select("number_key").where("number_key is not null").distinct()
    invoices = _baskets(documents.where("document_type = 'invoice'").join(shuffled(known), "number_key", "left_anti"))
    orders = _baskets(orders)

    index = [df.groupBy("basket").agg(*[F.first(c).alias(c) for c in ("vendor_key", "currency", "keys")]).select(
        F.col("basket").alias(side), "vendor_key", "currency", F.explode("keys").alias("key")) for df, side in ((invoices, "asked"), (orders, "offered"))]
    shared = index[0].join(shuffled(index[1]), ["vendor_key", "currency", "key"]).groupBy("asked", "offered").agg(F.count("*").alias("shared_items"))
    most = Window.partitionBy("asked").orderBy(F.desc("shared_items"))
    best = shared.withColumn("place", F.rank().over(most)).where("place = 1").drop("place")

    asked = invoices.join(shuffled(best), invoices["basket"] == best["asked"]).select(
        F.col("offered").alias("basket"), "total_amount", F.struct("document_id", F.size("keys").cast("bigint").alias("invoice_items"), "shared_items").alias("invoice"),
        F.lit(None).cast("struct<total:decimal(18,2),id:string,number:string>").alias("order"))
    offered = orders.groupBy("basket", "total_amount").agg(F.min(F.struct("document_id", "purchase_order_number")).alias("o")).select(
        "basket", "total_amount", F.lit(None).cast(asked.schema["invoice"].dataType).alias("invoice"),
        F.struct(F.col("total_amount").alias("total"), F.col("o.document_id").alias("id"), F.col("o.purchase_order_number").alias("number")).alias("order"))
    so_far = (Window.unboundedPreceding, Window.currentRow)
    near = asked.unionByName(offered).withColumns({
        side: F.last("order", ignorenulls=True).over(Window.partitionBy("basket").orderBy(by).rangeBetween(*so_far))
        for side, by in (("below", F.asc("total_amount")), ("above", F.desc("total_amount")))})

    def offer(order: str):
        gap = F.abs(F.col("total_amount") - F.col(order)["total"]).cast("decimal(18,2)")
        return F.when(F.col(order).isNotNull(), F.struct(gap.alias("total_gap"), F.col(order)["id"].alias("id"), F.col(order)["number"].alias("number")))

    return near.where("invoice is not null").select("invoice.*", F.least(offer("below"), offer("above")).alias("offer")).groupBy(
        F.col("document_id").alias("invoice_document_id"), "invoice_items", "shared_items").agg(F.min("offer").alias("offer")).select(
        "invoice_document_id", F.col("offer.id").alias("purchase_order_document_id"), F.col("offer.number").alias("purchase_order_number"),
        "invoice_items", "shared_items", "offer.total_gap")
