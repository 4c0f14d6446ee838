"""Hand-written cases of masking, canonical dates, printed numbers and file limits."""

from __future__ import annotations

import datetime as dt
import zlib

import pytest
from pyspark.sql import functions as F
from ledgerlake.functions.decoders import DecodeError, decode_pdf
from ledgerlake.operators.families import connected_components
from ledgerlake.operators.quality import line_count


def values(spark, function, texts):
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    return [r[0] for r in rows.orderBy("i").select(function(F.col("t"))).collect()]


def test_a_missing_item_list_has_no_lines(spark):
    rows = spark.sql("SELECT CAST(NULL AS array<int>) AS items")
    assert rows.select(line_count(F.col("items"))).first()[0] == 0


def pdf(text: bytes, cut: int = 0) -> bytes:
    """A one-page file made up for the test; ``cut`` bytes of its text stream are missing."""
    packed = zlib.compress(b"BT (" + text + b") Tj ET")
    packed = packed[:len(packed) - cut]
    return (b"%PDF-1.4\n1 0 obj\n<< /Type /Pages /Kids [2 0 R] /Count 1 >>\nendobj\n"
            b"2 0 obj\n<< /Type /Page /Contents 3 0 R >>\nendobj\n3 0 obj\n<< /Filter /FlateDecode /Length "
            + str(len(packed)).encode() + b" >>\nstream\n" + packed + b"\nendstream\nendobj\n%%EOF\n")


def test_long_documents_are_read_whole_and_cut_ones_are_not():
    pages, elements = decode_pdf(pdf(b"a" * (65 * 1024 * 1024)))
    assert pages == 1 and len(elements[0][2]) == 65 * 1024 * 1024
    assert decode_pdf(pdf(b"text") + b" " * 5000)[0] == 1
    with pytest.raises(DecodeError):
        decode_pdf(pdf(b"some text", cut=6))


def test_long_chains_are_one_component(spark):
    spark.sparkContext.setCheckpointDir(spark.conf.get("spark.checkpoint.dir"))
    chain = [(i, i + 1) for i in range(40)]
    edges = spark.createDataFrame(chain + [(b, a) for a, b in chain], "src int, dst int")
    nodes = spark.range(41).select(F.col("id").cast("int").alias("node"))
    assert {r.label for r in connected_components(nodes, edges).collect()} == {0}
