"""Line items: one row per element of each header's ``line_items`` array.

A generate (``posexplode``) and projections only: no shuffle, so the line
build runs in the same stage as the header build and streams as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.rules import first_match
from ledgerlake.functions.values import item_path, money, quantity4, read_integer, read_number, read_text
from ledgerlake.operators.headers import DEFAULT_TOLERANCE

PARENT_COLUMNS = ("document_id", "document_type", "business_document_number", "currency")

SILVER_LINE_COLUMNS = ("document_id", "document_type", "business_document_number", "line_number",
                       "description", "quantity", "unit_price", "line_amount",
                       "calculated_line_amount", "line_amount_variance", "line_validation_status",
                       "currency")


def explode_lines(documents: DataFrame, keep: tuple[str, ...] = PARENT_COLUMNS) -> DataFrame:
    """One row per item with its 0-based position and the parent's columns.

    A NULL or empty array gives no rows; a JSON null element gives a row (its
    fields then read as NULL).
    """
    return documents.select(*keep, F.posexplode("line_items").alias("item_position", "item"))


def item_values(item: Column) -> dict[str, Column]:
    """The five typed item fields of one array element.

    Works on a column or on the element variable of a higher-order function,
    so per-document line aggregates can run over the array without exploding.
    """
    return {
        "printed_line_number": read_integer(item, item_path("line_number")),
        "description": F.trim(read_text(item, item_path("description"))),
        "quantity": quantity4(read_number(item, item_path("quantity"))),
        "unit_price": quantity4(read_number(item, item_path("unit_price"))),
        "line_amount": money(read_number(item, item_path("amount"))),
    }


def item_status(item: Column, tolerance: float = DEFAULT_TOLERANCE) -> Column:
    """``line_validation_status`` of one array element."""
    v = item_values(item)
    calc = money(v["quantity"] * v["unit_price"])
    variance = money(F.abs(v["line_amount"] - calc))
    tol = F.lit(tolerance).cast("decimal(18,6)")
    return first_match([
        (v["description"].isNull(), "MISSING_DESCRIPTION"),
        (v["line_amount"].isNull(), "MISSING_LINE_AMOUNT"),
        (variance > tol, "LINE_AMOUNT_MISMATCH"),
    ], "VALID")


def flatten_line_fields(lines: DataFrame) -> DataFrame:
    """Lift the five item fields and type them."""
    return lines.withColumns(item_values(F.col("item")))


def number_lines(lines: DataFrame) -> DataFrame:
    """The printed line number, else the 1-based position; numbers may repeat."""
    return lines.withColumn("line_number",
                            F.coalesce(F.col("printed_line_number"),
                                       (F.col("item_position") + 1).cast("int")))


def recompute_line_amount(lines: DataFrame) -> DataFrame:
    """quantity x unit price in cents, and its absolute gap to the stated amount."""
    calc = money(F.col("quantity") * F.col("unit_price"))
    return (lines.withColumn("calculated_line_amount", calc)
                 .withColumn("line_amount_variance",
                             money(F.abs(F.col("line_amount") - F.col("calculated_line_amount")))))


def line_status(tolerance: float = DEFAULT_TOLERANCE) -> Column:
    tol = F.lit(tolerance).cast("decimal(18,6)")
    return first_match([
        (F.col("description").isNull(), "MISSING_DESCRIPTION"),
        (F.col("line_amount").isNull(), "MISSING_LINE_AMOUNT"),
        (F.col("line_amount_variance") > tol, "LINE_AMOUNT_MISMATCH"),
    ], "VALID")


def validate_lines(lines: DataFrame, tolerance: float = DEFAULT_TOLERANCE) -> DataFrame:
    """Set ``line_validation_status``; a NULL variance is VALID."""
    return lines.withColumn("line_validation_status", line_status(tolerance))


def typed_lines(documents: DataFrame, tolerance: float = DEFAULT_TOLERANCE,
                keep: tuple[str, ...] = PARENT_COLUMNS) -> DataFrame:
    """All line steps, keeping the requested parent columns."""
    df = explode_lines(documents, keep)
    df = flatten_line_fields(df)
    df = number_lines(df)
    df = recompute_line_amount(df)
    return validate_lines(df, tolerance)


def build_lines(documents: DataFrame, tolerance: float = DEFAULT_TOLERANCE) -> DataFrame:
    """``silver_document_lines`` from ``silver_documents`` (valid or not)."""
    return typed_lines(documents, tolerance).select(*SILVER_LINE_COLUMNS)
