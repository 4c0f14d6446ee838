"""Reading typed values out of an extraction payload (a VARIANT column).

The payload is shaped ``{"response": {FIELD: {"value": V}, ..., "line_items":
[{FIELD: {"value": V}}, ...]}}``. All readers are ``try_`` forms: an absent
path, a JSON null or a value that can't be read as the wanted type gives NULL
and never fails the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal: optional sign, digits, optional fraction. No exponent,
# no thousands separators, no surrounding text.
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

# ISO-like date text accepted for dates: YYYY, YYYY-M or YYYY-M-D (one or two
# digits), the last optionally followed by a space or 'T' and anything.
ISO_DATE_TEXT = r"(?s)^[0-9]{4}(-[0-9]{1,2}(-[0-9]{1,2}([ T].*)?)?)?$"


def _lit(s: str) -> str:
    return s.replace("\\", "\\\\").replace("'", "\\'")


def header_path(field: str) -> str:
    return f"$.response.{field}.value"


def item_path(field: str) -> str:
    return f"$.{field}.value"


def variant_get(v: Column, path: str, type_name: str) -> Column:
    return F.try_variant_get(v, path, type_name)


def read_text(v: Column, path: str) -> Column:
    """The value at ``path`` as a string (numbers give their text)."""
    return F.try_variant_get(v, path, "string")


def read_number(v: Column, path: str) -> Column:
    """A JSON number, or a string holding a plain decimal, as decimal(38,18).

    Booleans, objects, arrays and other strings give NULL.
    """
    sub = F.try_variant_get(v, path, "variant")
    kind = F.schema_of_variant(sub)
    text = F.try_variant_get(sub, "$", "string")
    as_decimal = F.try_variant_get(sub, "$", "decimal(38,18)")
    return (F.when(kind == "STRING", F.when(text.rlike(PLAIN_DECIMAL), as_decimal))
             .when(kind.isin("BIGINT", "DOUBLE", "FLOAT", "INT", "SMALLINT", "TINYINT")
                   | kind.startswith("DECIMAL"), as_decimal))


def read_integer(v: Column, path: str) -> Column:
    """A JSON integer as int; fractional or non-numeric values give NULL."""
    sub = F.try_variant_get(v, path, "variant")
    kind = F.schema_of_variant(sub)
    return F.when(kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT"),
                  F.try_variant_get(sub, "$", "int"))


def iso_date(text: Column) -> Column:
    """Date from ISO-like text; anything else, or an impossible date, is NULL."""
    trimmed = F.regexp_replace(text, r"^\s+|\s+$", "")
    return F.when(trimmed.rlike(ISO_DATE_TEXT), trimmed.try_cast("date"))


def money(amount: Column) -> Column:
    """Round half-up to cents as decimal(18,2); out of range gives NULL."""
    return amount.try_cast("decimal(18,2)")


def quantity4(amount: Column) -> Column:
    """Round half-up to four places as decimal(18,4)."""
    return amount.try_cast("decimal(18,4)")


def parse_payload(col: Column) -> Column:
    """Parse JSON text to VARIANT; malformed text gives NULL."""
    return F.try_parse_json(col)


def utc_month_start(col: Column) -> Column:
    """Midnight UTC on the first day of the month of a date or timestamp.

    ``date_trunc`` works in the session time zone; shifting by that zone's
    offset gives the UTC boundary whatever the session is set to.
    """
    if_timestamp = F.to_utc_timestamp(col.cast("timestamp"), F.current_timezone())
    return F.from_utc_timestamp(F.date_trunc("month", if_timestamp), F.current_timezone())


def utc_month_start_of_date(col: Column) -> Column:
    """Midnight UTC on the first day of a DATE's month."""
    return F.from_utc_timestamp(F.date_trunc("month", col), F.current_timezone())


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.to_date(F.to_utc_timestamp(ts, F.current_timezone()))
