"""Split texts into lower-case terms with two passes over their UTF-8 bytes."""

from __future__ import annotations

import pyarrow as pa


def fold_table(digits: bool) -> bytes:
    """A translation of bytes: A to Z become a to z, and ASCII characters that are no letters become spaces.

    With ``digits`` the digits are parts of terms too. Other characters than ASCII stay as they are.
    """
    kept = [b >= 0x80 or chr(b).isalpha() or (digits and chr(b).isdigit()) for b in range(256)]
    return bytes(bytes([b]).lower()[0] if keep else 0x20 for b, keep in enumerate(kept))


def utf8(column: pa.Array) -> list[bytes]:
    """The texts of a column as bytes; null is empty."""
    return [value or b"" for value in column.cast(pa.large_binary()).to_pylist()]
