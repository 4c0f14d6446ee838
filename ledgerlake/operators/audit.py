"""Audits of the extraction stage: fill rates, schema drift, re-extractions,
parse failures, and the canonical and masked forms of printed values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.canonical import canonical_amount_text, canonical_currency, canonical_date
from ledgerlake.functions.masking import mask_card_numbers
from ledgerlake.functions.values import header_path, money, parse_payload, read_number, read_text
from ledgerlake.schema import HEADER_FIELDS, LINE_ITEMS

ROW_KEYS = ("document_id", "source_file_path", "extracted_at")


def _with_payload(extractions: DataFrame) -> DataFrame:
    return extractions.withColumn("v", parse_payload(F.col("extracted_document"))).where(
        F.col("extracted_document").isNotNull())


def _value(v: Column, field: str) -> Column:
    """The raw value at ``response.<field>.value`` as a VARIANT; JSON null gives NULL."""
    sub = F.try_variant_get(v, header_path(field), "variant")
    return F.when(~F.is_variant_null(sub), sub)


def canonicalize_values(extractions: DataFrame, month_first: bool = True) -> DataFrame:
    """Printed date, currency and total turned into a DATE, a code and a decimal."""
    df = _with_payload(extractions)
    v = F.col("v")
    raw_total_v = _value(v, "total_amount")
    kind = F.schema_of_variant(raw_total_v)
    total = F.when(kind == "STRING", canonical_amount_text(read_text(raw_total_v, "$"))).otherwise(
        read_number(raw_total_v, "$"))
    return df.select(
        *ROW_KEYS,
        read_text(v, header_path("document_date")).alias("raw_date"),
        canonical_date(read_text(v, header_path("document_date")), month_first).alias("document_date"),
        read_text(v, header_path("currency")).alias("raw_currency"),
        canonical_currency(read_text(v, header_path("currency"))).alias("currency"),
        read_text(raw_total_v, "$").alias("raw_total"),
        money(total).alias("total_amount"))


def masked_payment_methods(extractions: DataFrame) -> DataFrame:
    df = _with_payload(extractions).withColumn(
        "payment_method", read_text(F.col("v"), header_path("payment_method")))
    return df.where(F.col("payment_method").isNotNull()).select(
        *ROW_KEYS, "payment_method",
        mask_card_numbers(F.col("payment_method")).alias("payment_method_masked"))


def field_fill_rates(extractions: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """Share of rows that fill each header field, per normalized document type.

    One aggregation computes every field's filled count per type (partial
    aggregation map-side); ``stack`` then turns the wide row into one row per
    field.
    """
    fields = fields or [n for n, t in HEADER_FIELDS if t in ("string", "number")]
    df = _with_payload(extractions)
    v = F.col("v")
    type_v = _value(v, "document_type")
    type_key = F.when(F.schema_of_variant(type_v) == "STRING",
                      F.lower(F.trim(read_text(type_v, "$"))))
    filled = {f: F.when(_value(v, f).isNotNull(), 1).otherwise(0) for f in fields}
    per_row = df.select(type_key.alias("type_key"), *[c.alias(f"f{i}") for i, c in enumerate(filled.values())])
    agg = per_row.groupBy("type_key").agg(
        F.count(F.lit(1)).alias("documents"),
        *[F.sum(f"f{i}").alias(f"f{i}") for i in range(len(fields))])
    stack = "stack({n}, {pairs}) as (field_name, filled)".format(
        n=len(fields), pairs=", ".join(f"'{f}', f{i}" for i, f in enumerate(fields)))
    long = agg.select("type_key", "documents", F.expr(stack))
    return long.select("type_key", "field_name", "documents", F.col("filled").cast("bigint"),
                       (F.col("filled") / F.col("documents")).cast("double").alias("fill_rate"))


def unknown_extraction_fields(extractions: DataFrame, known_header: list[str],
                              known_items: list[str]) -> DataFrame:
    """Keys of payload objects that the extraction schema does not define."""
    text = F.col("extracted_document")
    df = extractions.where(text.isNotNull())
    header_keys = F.array_except(
        F.coalesce(F.json_object_keys(F.get_json_object(text, "$.response")),
                   F.array().cast("array<string>")),
        F.array(*[F.lit(k) for k in known_header]))
    elements = F.from_json(F.get_json_object(text, f"$.response.{LINE_ITEMS}"), "array<string>")
    item_keys = F.array_except(
        F.flatten(F.transform(F.coalesce(elements, F.array().cast("array<string>")),
                              lambda e: F.coalesce(F.json_object_keys(e),
                                                   F.array().cast("array<string>")))),
        F.array(*[F.lit(k) for k in known_items]))
    keyed = df.select("document_id", F.array_distinct(header_keys).alias("h"),
                      F.array_distinct(item_keys).alias("i"))
    header = keyed.select(F.lit("header").alias("level"), F.explode("h").alias("field_name"),
                          "document_id")
    items = keyed.select(F.lit("line_item").alias("level"), F.explode("i").alias("field_name"),
                         "document_id")
    return header.unionByName(items).groupBy("level", "field_name").agg(
        F.count(F.lit(1)).alias("rows"), F.min("document_id").alias("first_document_id"))


def _json_or_null(v: Column) -> Column:
    return F.when(v.isNotNull() & ~F.is_variant_null(v), F.to_json(v))


def reextraction_diffs(extractions: DataFrame) -> DataFrame:
    """Header fields that changed between a path's earliest and latest extraction.

    Per (path, time) the greatest payload text is kept first, so each end of a
    path's history is one struct and both ends come from one aggregation.
    """
    per_time = extractions.groupBy("source_file_path", "extracted_at").agg(
        F.max("extracted_document").alias("doc"))
    ends = per_time.groupBy("source_file_path").agg(
        F.count(F.lit(1)).alias("times"),
        F.min(F.struct("extracted_at", "doc")).alias("first"),
        F.max(F.struct("extracted_at", "doc")).alias("last")).where(F.col("times") >= 2)
    fv = parse_payload(F.col("first.doc"))
    lv = parse_payload(F.col("last.doc"))
    names = [n for n, _ in HEADER_FIELDS]
    cells = [F.struct(F.lit(n).alias("field_name"),
                      _json_or_null(F.try_variant_get(fv, header_path(n), "variant")).alias("a"),
                      _json_or_null(F.try_variant_get(lv, header_path(n), "variant")).alias("b"))
             for n in names]
    cells.append(F.struct(F.lit(LINE_ITEMS).alias("field_name"),
                          _json_or_null(F.try_variant_get(fv, f"$.response.{LINE_ITEMS}", "variant")).alias("a"),
                          _json_or_null(F.try_variant_get(lv, f"$.response.{LINE_ITEMS}", "variant")).alias("b")))
    exploded = ends.select("source_file_path", F.col("first.extracted_at").alias("first_extracted_at"),
                           F.col("last.extracted_at").alias("last_extracted_at"),
                           F.explode(F.array(*cells)).alias("c"))
    return exploded.where(~F.col("c.a").eqNullSafe(F.col("c.b"))).select(
        "source_file_path", F.col("c.field_name").alias("field_name"), "first_extracted_at",
        "last_extracted_at", F.col("c.a").alias("first_value"), F.col("c.b").alias("last_value"))


def parse_error_summary(parsed: DataFrame) -> DataFrame:
    return parsed.select("file_extension", F.col("parsed_document.error").alias("error"),
                         "document_id", "file_size_bytes", "parsed_at").groupBy(
        "file_extension", "error").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("document_id").alias("distinct_documents"),
        F.sum("file_size_bytes").alias("bytes"), F.max("parsed_at").alias("last_parsed_at"))
