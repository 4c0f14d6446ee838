"""Samples of labelled rows that classifiers learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(id: Column) -> Column:
    """One row in five, chosen by its id, that no classifier learns from."""
    return F.coalesce(F.crc32(id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def bounded_sample(rows: DataFrame, id: str, most: int) -> DataFrame:
    """About ``most`` rows, or all if there are fewer; chosen by a hash of the id."""
    share = most / max(rows.count(), 1)
    return rows if share >= 1 else rows.where(F.pmod(F.xxhash64(F.lit("sample"), id), F.lit(1_000_000)) < int(share * 1e6))
