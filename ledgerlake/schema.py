"""The extraction schema: which fields a document carries and their types.

One spec list drives extraction, flattening and typing, so the three can never
drift apart. The default is the accounts-payable schema: 21 header fields and
a ``line_items`` array of five-field records. A caller may load another one
from a field-spec table with :func:`specs_from_table`.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class FieldSpec:
    name: str
    type_word: str          # string, number, integer, array or object
    parent: str | None = None
    description: str = ""
    position: int = 0


# Header fields of the default schema, in their natural order, with type words.
HEADER_FIELDS: tuple[tuple[str, str], ...] = (
    ("document_type", "string"),
    ("document_number", "string"),
    ("invoice_number", "string"),
    ("purchase_order_number", "string"),
    ("receipt_number", "string"),
    ("document_date", "string"),
    ("due_date", "string"),
    ("requested_ship_date", "string"),
    ("currency", "string"),
    ("seller_name", "string"),
    ("buyer_name", "string"),
    ("bill_to_address", "string"),
    ("ship_to_address", "string"),
    ("payment_method", "string"),
    ("payment_terms", "string"),
    ("subtotal", "number"),
    ("tax_amount", "number"),
    ("shipping_amount", "number"),
    ("discount_amount", "number"),
    ("total_amount", "number"),
    ("notes", "string"),
)

# Fields of one line item, in order.
ITEM_FIELDS: tuple[tuple[str, str], ...] = (
    ("line_number", "integer"),
    ("description", "string"),
    ("quantity", "number"),
    ("unit_price", "number"),
    ("amount", "number"),
)

LINE_ITEMS = "line_items"
ITEM_ELEMENT = "line_items.element"

# Derived groupings used by the header build.
IDENTIFIER_FIELDS = ("document_number", "invoice_number", "purchase_order_number", "receipt_number")
DATE_FIELDS = ("document_date", "due_date", "requested_ship_date")
AMOUNT_FIELDS = ("subtotal", "tax_amount", "shipping_amount", "discount_amount", "total_amount")
DOCUMENT_TYPES = ("invoice", "purchase_order", "receipt")


@dataclass(frozen=True)
class ExtractionSchema:
    header: tuple[FieldSpec, ...]
    items: tuple[FieldSpec, ...]

    def header_names(self, *type_words: str) -> list[str]:
        return [f.name for f in self.header if not type_words or f.type_word in type_words]

    def item_names(self, *type_words: str) -> list[str]:
        return [f.name for f in self.items if not type_words or f.type_word in type_words]


def default_schema() -> ExtractionSchema:
    header = tuple(FieldSpec(n, t, None, position=i + 1) for i, (n, t) in enumerate(HEADER_FIELDS))
    items = tuple(FieldSpec(n, t, LINE_ITEMS, position=i + 1) for i, (n, t) in enumerate(ITEM_FIELDS))
    return ExtractionSchema(header, items)


def specs_from_table(field_specs: DataFrame) -> ExtractionSchema:
    """Read an extraction schema from a field-spec table.

    The table describes a schema (a few dozen rows), not data, so it is read
    to the driver once to build column expressions.
    """
    rows = field_specs.select("field_name", "parent_field", "type_word", "description",
                              "position").orderBy("position").collect()
    header, items = [], []
    for r in rows:
        spec = FieldSpec(r.field_name, r.type_word, r.parent_field, r.description or "", r.position)
        if r.parent_field is None:
            if r.type_word in ("string", "number", "integer"):
                header.append(spec)
        elif r.parent_field == LINE_ITEMS and r.field_name != ITEM_ELEMENT:
            items.append(spec)
    return ExtractionSchema(tuple(header), tuple(items))


def known_field_names(field_specs: DataFrame) -> tuple[list[str], list[str]]:
    """Header names (``line_items`` included) and item names a spec table defines."""
    rows = field_specs.select("field_name", "parent_field").collect()
    header = [r.field_name for r in rows if r.parent_field is None]
    items = [r.field_name for r in rows if r.parent_field == LINE_ITEMS and r.field_name != ITEM_ELEMENT]
    return header, items
