"""Header normalization and validation: extraction rows to ``silver_documents``.

Every step is a projection over built-in expressions, so the whole build is a
single narrow stage (scan, project) that runs inside whole-stage codegen and
works unchanged on a stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ledgerlake.functions.rules import first_match
from ledgerlake.functions.values import (PLAIN_DECIMAL, header_path, iso_date, money, parse_payload,
                                         read_number, read_text)
from ledgerlake.schema import (AMOUNT_FIELDS, DATE_FIELDS, DOCUMENT_TYPES, HEADER_FIELDS, IDENTIFIER_FIELDS,
                               LINE_ITEMS, ExtractionSchema, default_schema)

DEFAULT_TOLERANCE = 0.02
PAYLOAD = "extracted_document"

# File and stage columns carried through from the extraction table.
CARRIED_COLUMNS = ("document_id", "source_file_path", "source_file_name", "file_extension",
                   "file_size_bytes", "source_modified_at", "ingested_at", "parsed_at",
                   "extracted_at")

SILVER_DOCUMENT_COLUMNS = (
    *CARRIED_COLUMNS, "processed_at", "document_type", "business_document_number",
    "document_number", "invoice_number", "purchase_order_number", "receipt_number",
    "document_date", "due_date", "requested_ship_date", "currency", "seller_name",
    "buyer_name", "bill_to_address", "ship_to_address", "payment_method", "payment_terms",
    "notes", "subtotal", "tax_amount", "shipping_amount", "discount_amount", "total_amount",
    "calculated_total", "total_variance", "validation_status", "line_items",
    "extracted_document",
)

VALIDATION_COLUMNS = ("document_id", "source_file_path", "extracted_at", "document_type",
                      "business_document_number", "total_amount", "calculated_total",
                      "total_variance", "validation_status")


def as_payload(df: DataFrame, column: str = PAYLOAD) -> DataFrame:
    """Make sure the payload column is a VARIANT, parsing JSON text if needed.

    The text is parsed inside a one-element generator. Filters on derived
    columns (such as ``validation_status == 'VALID'``) are pushed below plain
    projections with every alias inlined, which would parse the JSON again
    for each field the predicate reads; a filter cannot be pushed below the
    generator's output, so each payload is parsed exactly once.
    """
    if isinstance(df.schema[column].dataType, StringType):
        others = [c for c in df.columns if c != column]
        parsed = F.explode(F.array(parse_payload(F.col(column)))).alias(column)
        return df.select(*others, parsed)
    return df


def flatten_fields(df: DataFrame, schema: ExtractionSchema | None = None,
                   payload: str = PAYLOAD) -> DataFrame:
    """Lift every header field and the raw ``line_items`` array out of the payload.

    Strings stay text; numbers become decimal(38,18) until they are rounded.
    """
    schema = schema or default_schema()
    v = F.col(payload)
    cols: dict[str, Column] = {}
    for spec in schema.header:
        path = header_path(spec.name)
        if spec.type_word == "number":
            cols[spec.name] = read_number(v, path)
        else:
            cols[spec.name] = read_text(v, path)
    cols[LINE_ITEMS] = F.try_variant_get(v, f"$.response.{LINE_ITEMS}", "array<variant>")
    return df.withColumns(cols)


def normalize_text(df: DataFrame) -> DataFrame:
    """Trim identifiers and party names; normalize the case of type and currency.

    Only spaces are trimmed. Addresses, payment fields and notes stay as given.
    """
    cols = {"document_type": F.lower(F.trim(F.col("document_type"))),
            "currency": F.upper(F.trim(F.col("currency")))}
    for name in (*IDENTIFIER_FIELDS, "seller_name", "buyer_name"):
        cols[name] = F.trim(F.col(name))
    return df.withColumns(cols)


def parse_dates(df: DataFrame) -> DataFrame:
    """Turn the three date texts into DATE; unreadable or impossible dates are NULL."""
    return df.withColumns({name: iso_date(F.col(name)) for name in DATE_FIELDS})


def normalize_discount(discount: Column) -> Column:
    """A discount is a positive amount, whichever sign it was printed with."""
    return money(F.abs(discount))


def type_amounts(df: DataFrame) -> DataFrame:
    """Round the amounts half-up to decimal(18,2); the discount loses its sign."""
    cols = {name: money(F.col(name)) for name in AMOUNT_FIELDS if name != "discount_amount"}
    cols["discount_amount"] = normalize_discount(F.col("discount_amount"))
    return df.withColumns(cols)


def resolve_document_number(df: DataFrame) -> DataFrame:
    """First non-NULL identifier, whatever the type; a blank string counts."""
    return df.withColumn("business_document_number",
                         F.coalesce(*[F.col(n) for n in IDENTIFIER_FIELDS]))


def calculated_total(subtotal: Column, tax: Column, shipping: Column, discount: Column) -> Column:
    zero = F.lit(0).cast("decimal(18,2)")
    total = (F.coalesce(subtotal, zero) + F.coalesce(tax, zero) + F.coalesce(shipping, zero)
             - F.coalesce(discount, zero))
    return money(total)


def recompute_total(df: DataFrame) -> DataFrame:
    """``calculated_total`` = subtotal + tax + shipping - discount, NULL taken as 0."""
    return df.withColumn("calculated_total", calculated_total(
        F.col("subtotal"), F.col("tax_amount"), F.col("shipping_amount"),
        F.col("discount_amount")))


def total_variance(df: DataFrame) -> DataFrame:
    """Absolute gap between stated and calculated total; NULL without a total."""
    return df.withColumn("total_variance",
                         money(F.abs(F.col("total_amount") - F.col("calculated_total"))))


def document_status(tolerance: float = DEFAULT_TOLERANCE) -> Column:
    """The ordered header rules; the first that holds names the status."""
    doc_type = F.col("document_type")
    total = F.col("total_amount")
    tol = F.lit(tolerance).cast("decimal(18,6)")
    return first_match([
        (doc_type.isNull(), "MISSING_DOCUMENT_TYPE"),
        (~doc_type.isin(*DOCUMENT_TYPES), "UNSUPPORTED_DOCUMENT_TYPE"),
        (F.col("business_document_number").isNull(), "MISSING_DOCUMENT_NUMBER"),
        (total.isNull(), "MISSING_TOTAL_AMOUNT"),
        (total < 0, "INVALID_TOTAL_AMOUNT"),
        (F.col("total_variance") > tol, "TOTAL_MISMATCH"),
    ], "VALID")


def validate_documents(df: DataFrame, tolerance: float = DEFAULT_TOLERANCE) -> DataFrame:
    """Set ``validation_status``; rows are never dropped."""
    return df.withColumn("validation_status", document_status(tolerance))


def derive_headers(fields: DataFrame, tolerance: float = DEFAULT_TOLERANCE) -> DataFrame:
    """All steps after :func:`flatten_fields`, keeping every intermediate column."""
    df = normalize_text(fields)
    df = parse_dates(df)
    df = type_amounts(df)
    df = resolve_document_number(df)
    df = recompute_total(df)
    df = total_variance(df)
    return validate_documents(df, tolerance)


def correct_fields(fields: DataFrame, corrections: DataFrame) -> DataFrame:
    """Lay reviewed values over flattened fields, before they are normalized and validated.

    ``corrections`` has one row per ``document_id`` with ``corrected``, a map from field to value as
    text; a null value empties the field. The payload keeps what was extracted.
    """
    df = fields.join(corrections.select("document_id", "corrected"), "document_id", "left")
    corrected = F.col("corrected")
    columns = {}
    for name, type_word in HEADER_FIELDS:
        value = F.try_element_at(corrected, F.lit(name))
        if type_word == "number":
            value = F.when(value.rlike(PLAIN_DECIMAL), value.try_cast("decimal(38,18)"))
        columns[name] = F.when(F.map_contains_key(corrected, name), value).otherwise(F.col(name))
    return df.withColumns(columns)


def normalized_headers(extracted: DataFrame, schema: ExtractionSchema | None = None,
                       tolerance: float = DEFAULT_TOLERANCE, corrections: DataFrame | None = None) -> DataFrame:
    """All header steps, keeping every intermediate column."""
    df = flatten_fields(as_payload(extracted), schema)
    if corrections is not None:
        df = correct_fields(df, corrections)
    return derive_headers(df, tolerance)


def build_documents(extracted: DataFrame, schema: ExtractionSchema | None = None,
                    tolerance: float = DEFAULT_TOLERANCE,
                    processed_at: Column | None = None, corrections: DataFrame | None = None) -> DataFrame:
    """``silver_documents``: one row per extraction row, valid or not.

    ``corrections`` are reviewed values that replace extracted ones (see :func:`correct_fields`).
    """
    df = normalized_headers(extracted, schema, tolerance, corrections)
    df = df.withColumn("processed_at", processed_at if processed_at is not None
                       else F.current_timestamp())
    return df.select(*SILVER_DOCUMENT_COLUMNS)


def validation_view(extracted: DataFrame, tolerance: float = DEFAULT_TOLERANCE) -> DataFrame:
    """Only the validation columns of the header build, one row per input row."""
    return normalized_headers(extracted, tolerance=tolerance).select(*VALIDATION_COLUMNS)


CURRENT_COLUMNS = (*VALIDATION_COLUMNS, "extraction_count")


def latest_per_path(validated: DataFrame, text_col: str = "payload_text") -> DataFrame:
    """Current state per source path: the latest extraction (ties: greatest
    payload text, NULL lowest) and how many extraction rows the path has."""
    latest = F.max(F.struct(F.col("extracted_at"), F.col(text_col),
                            *[F.col(c) for c in VALIDATION_COLUMNS if c not in
                              ("source_file_path", "extracted_at")]))
    agg = validated.groupBy("source_file_path").agg(
        latest.alias("v"), F.count(F.lit(1)).alias("extraction_count"))
    return agg.select(*[F.col(f"v.{c}").alias(c) if c != "source_file_path" else F.col(c)
                        for c in VALIDATION_COLUMNS], "extraction_count")


def validation_with_text(extracted: DataFrame, tolerance: float = DEFAULT_TOLERANCE) -> DataFrame:
    """Validation columns plus the payload's original text (for tie-breaks)."""
    df = extracted.withColumn("payload_text", F.col(PAYLOAD).cast("string"))
    return normalized_headers(df, tolerance=tolerance).select(*VALIDATION_COLUMNS, "payload_text")
